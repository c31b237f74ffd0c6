"""Tests that the LSH forest finds the same pairs as brute force, regardless of partitioning."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
    words,
)
from tests.support.comparing import assert_rows_equal
from tickdock.llm.jaccard.components import connected_components
from tickdock.llm.jaccard.forest import DEPTH, Forest
from tickdock.llm.jaccard.join import JaccardJoin
from tickdock.llm.jaccard.shingles import shingle_sets
from tickdock.llm.jaccard.tiles import Tiling
from tickdock.llm.reports import near_duplicate_classes


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )


def brute_force_pairs(rows):
    sets = [shingles(text) for _, text in rows]
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2):
        if set_a and 0.8 * len(set_a) <= len(set_b) <= 1.25 * len(set_a):
            overlap = len(set_a & set_b)
            if (similarity := overlap / (len(set_a) + len(set_b) - overlap)) >= 0.8:
                yield a, b, similarity


def reference_clusters(rows):
    clusters = [{n} for n in range(len(rows))]
    link_counts = Counter()
    for a, b, _ in brute_force_pairs(rows):
        link_counts.update([a, b])
        if b not in clusters[a]:
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    for n, (doc_id, _) in enumerate(rows):
        ids = [rows[member][0] for member in clusters[n] if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), link_counts[n]


def apply_random_edits(base_words, num_edits, seed):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for word in words(num_edits, f"edit {seed}"):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


@pytest.fixture(scope="module")
def rows():
    base_words = words(150, "family")
    long_doc_words = words(30_000, "long")
    chain_words = words(400, "drift")
    texts = [
        *(apply_random_edits(base_words, 1 + seed % 4, seed) for seed in range(60)),
        *[" ".join(base_words)] * 40,
        "\n".join(base_words).upper(),
        *(
            apply_random_edits(long_doc_words, num_edits, num_edits)
            for num_edits in (0, 300, 2000)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            f"{random_text(60, 'shared passage')} {random_text(30, seed)}"
            for seed in range(30)
        ),
        # The shorter texts have similarities of exactly 0.8 and just below 0.8 to the longest.
        *(random_text(size, "edge") for size in (104, 84, 83)),
        *("Two words", "two  words", "two words more"),
    ]
    return [
        *EDGE_CASE_ROWS,
        (None, apply_random_edits(base_words, 1, "no id")),
        *enumerate(texts),
    ]


@pytest.fixture(scope="module")
def join(spark, rows):
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "root", "class_id", "fingerprint"
    )
    return JaccardJoin(docs, tiling=Tiling(block_nodes=8, block_shingles=40_000))


def test_clusters_and_link_counts_are_exact_across_tiles(join, rows, caplog):
    caplog.set_level("INFO", "tickdock")
    assert_rows_equal(join.classes(), reference_clusters(rows))
    prefix_lengths = [
        message.split()[2]
        for message in caplog.messages
        if "estimated recall" in message
    ]
    assert prefix_lengths == ["7", "5"]


def test_pairs_link_representatives_of_distinct_shingle_sets(join, rows):
    representatives = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        representatives.setdefault(shingles(text), (doc_id, text))
    distinct_rows = list(representatives.values())
    expected_pairs = [
        (distinct_rows[a][0], distinct_rows[b][0], similarity)
        for a, b, similarity in brute_force_pairs(distinct_rows)
    ]
    assert_rows_equal(join.pairs(), expected_pairs)
    assert 0.8 in [similarity for _, _, similarity in expected_pairs]
    expected_mapping = [
        (n, representatives[shingles(text)][0] if shingles(text) else n)
        for n, text in rows
    ]
    assert_rows_equal(join.representatives(), expected_mapping)


def test_keeps_one_unchanged_row_per_cluster(join, rows):
    deduped_df = join.keep_one()
    expected = {
        row
        for row, (doc_id, cluster_id, _) in zip(rows, reference_clusters(rows))
        if doc_id == cluster_id
    }
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "root"),
        [(*row, "extra") for row in expected],
    )


@pytest.fixture
def seated(monkeypatch):
    """Record the number of tile assignments for each prefix length tried."""
    counts, original_tiles = [], Tiling.tiles

    def tiles_spy(*args):
        counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(Tiling, "tiles", tiles_spy)
    return counts


def test_dense_cluster_and_shared_passage_avoid_pairwise_comparison(spark, seated):
    size, base_words = 500, words(120, "tight")
    shared_passage_texts = [
        f"{random_text(75, 'passage')} {random_text(25, f'own {n}')}"
        for n in range(size)
    ]
    texts = [
        *(apply_random_edits(base_words, 1, n) for n in range(size)),
        *shared_passage_texts,
        f"{shared_passage_texts[0]} more",
    ]
    clusters_df = JaccardJoin(
        documents(spark, enumerate(texts)), tiling=Tiling(20)
    ).classes()
    assert_rows_equal(clusters_df, reference_clusters(list(enumerate(texts))))
    assert max(seated) < size * Forest.trees / 2


def test_templated_pages_avoid_pairwise_comparison_without_losing_links(spark, seated):
    template = random_text(164, "template")
    pages = [f"{template} {random_text(21 + n % 15, f'own {n}')}" for n in range(500)]
    # Two pages have a similarity of exactly 0.8 if their non-template words total 40.
    short_pages = [
        f"{template} {random_text(num_words, f'brief {n}')}"
        for n, num_words in enumerate((19, 20, 20))
    ]
    rows = list(enumerate([*pages, *short_pages, f"{pages[14]} more"]))
    clusters_df = JaccardJoin(documents(spark, rows), tiling=Tiling(20)).classes()
    assert_rows_equal(clusters_df, reference_clusters(rows))
    assert max(seated) < len(rows) * Forest.trees


def test_deduplicates_sparse_cluster_without_pairwise_comparison(spark, seated):
    base_words = words(150, "loose")
    variants = [apply_random_edits(base_words, 3, n) for n in range(500)]
    # The first outlier links to the original only through a variant; the second is disconnected.
    outliers = [
        apply_random_edits(variants[0].split(), 3, "further"),
        apply_random_edits(base_words, 12, "apart"),
    ]
    rows = list(enumerate([*variants, " ".join(base_words), *outliers]))
    deduped_df = JaccardJoin(documents(spark, rows), tiling=Tiling(20)).keep_one()
    assert {cluster_id for _, cluster_id, _ in reference_clusters(rows)} == {0, 502}
    assert_rows_equal(deduped_df, [rows[0], rows[502]])
    assert max(seated) < len(rows) * Forest.trees


def test_empty_input_produces_no_clusters(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().collect() == join.keep_one().collect() == []


def test_near_duplicate_report_matches_brute_force(spark, medium_data):
    rows = read_stored_rows(medium_data, "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicate_classes(spark, medium_data), reference_clusters(rows)
    )


def test_prefix_length_is_reduced_only_as_needed_for_recall():
    forest = Forest()
    high_agreement = int(0.97 * forest.signature_bytes)
    low_agreement = int(0.8 * forest.signature_bytes)
    assert forest.depth_for({high_agreement: 1000}, DEPTH) == DEPTH
    assert (
        forest.depth_for({high_agreement: 1000, low_agreement: 100}, DEPTH) == DEPTH - 1
    )
    assert (
        forest.depth_for({low_agreement: 100}, DEPTH)
        == forest.depth_for({}, DEPTH)
        == DEPTH - 2
    )
    with pytest.raises(ValueError):
        Forest(threshold=0.1, trees=4)


def test_prefix_collision_rate_matches_recall_model():
    forest = Forest()

    def compute_prefixes(size):
        sets = shingle_sets(
            pa.array([random_text(size, seed) for seed in range(500)]), 5
        )
        signatures = np.frombuffer(b"".join(forest.signatures(sets)), np.uint8)
        return forest.prefixes(signatures.reshape(len(sets), -1), 5)

    assert (compute_prefixes(104) == compute_prefixes(84)).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_components_too_large_for_one_task_are_contracted(spark):
    chain = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *itertools.pairwise(chain),
        *((50, leaf) for leaf in range(20)),
        (70, 71),
        (80, 80),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_edges=30
    )
    expected = [chain, [50, *range(20)], [70, 71], [80]]
    assert_rows_equal(
        components_df,
        [(node, min(component)) for component in expected for node in component],
    )
