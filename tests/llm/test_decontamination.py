"""Tests for exact detection and removal of benchmark overlap. Benchmark items are synthetic."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal
from tests.support.plans import explain_string
from tickdock.llm import decontamination
from tickdock.llm.decontamination import Decontaminator
from tickdock.llm.reports import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tickdock.llm.support import bloom
from tickdock.llm.support.words import WordIndex
from tickdock.session import materialize

QUESTION = "Which café on the river opens first, and how long is its queue?"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def normalize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_hits(text, items):
    doc_words = normalize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalize_words(item_text)
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(doc_words) - width + 1 if width else 0):
            if tuple(doc_words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(str(n) for n in matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("set_bytes", [2**20, 250])
def test_hits_match_reference_with_single_or_multiple_hash_sets(spark, set_bytes):
    rng = random.Random(1)

    def generate_repetitive_text(size):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "-", ", \n"]) for _ in range(size)
        )

    items = [
        *(
            (n, generate_repetitive_text(size))
            for n, size in zip(range(5, 13), (5, 6, 9, 10, 11, 14, 30, 30))
        ),
        *(
            (20, None),
            (21, "..."),
            (None, "without an id"),
            (22, "TWICE"),
            (22, "twice"),
        ),
        (22, QUESTION),
    ]
    long_text = f"{random_text(60_000, 1)} {QUESTION} {random_text(60_000, 2)} twice"
    rows = [
        *EDGE_CASE_ROWS,
        *((size, generate_repetitive_text(size)) for size in range(80)),
        (99, long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_hit", "hits", "leaks", "digest"
    )
    scanned_df = Decontaminator(benchmark(spark, items), set_bytes=set_bytes).scan(docs)
    assert_rows_equal(
        scanned_df.select(
            "doc_id", "hits", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        [(doc_id, "extra", *reference_hits(text, items)) for doc_id, text in rows],
    )


def test_multiple_hash_sets_add_only_one_corpus_scan(spark, written_plans):
    items = [(n, random_text(30, f"item {n}")) for n in range(12)]
    rows = [(n, random_text(50, n)) for n in range(100)] + [
        (100 + n, text) for n, text in items
    ]
    docs = materialize(
        documents(spark, rows).withColumnRenamed("text", "corpus_text"), "corpus"
    )
    written_plans.clear()
    decontaminator = Decontaminator(benchmark(spark, items), set_bytes=600)
    assert_rows_equal(decontaminator.drop_documents(docs, "corpus_text"), rows[:100])
    assert len(written_plans) > 4
    assert sum("corpus_text" in plan for plan in written_plans) == 1


@pytest.mark.parametrize(("most_bytes", "most_errors"), [(2**20, 10), (2**12, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    monkeypatch, most_bytes, most_errors
):
    monkeypatch.setattr(bloom, "MAX_BYTES", most_bytes)
    hashes = np.random.default_rng(1).integers(2**64, size=210_000, dtype=np.uint64)
    bloom_filter = bloom.BloomFilter(10_000)
    bloom_filter.add(hashes[:10_000])
    assert len(bloom_filter.possible(hashes[:10_000])) == 10_000
    assert len(bloom_filter.possible(hashes[10_000:])) <= most_errors


def test_hash_collisions_are_not_reported_as_hits(monkeypatch):
    monkeypatch.setattr(
        WordIndex,
        "hash_runs",
        lambda _, starts, width: np.zeros(len(starts), np.uint64),
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["red fox", "blue owl"]})
    hits = decontamination._BenchmarkIndex(items, 10).search(
        pa.array(["red owl", "a blue owl"])
    )
    assert hits.field("item_ids").to_pylist() == [[], ["2"]]


def test_removes_contaminated_spans_or_documents(spark):
    decontaminator = Decontaminator(benchmark(spark, [(1, QUESTION)]))
    clean_rows = [
        (2, "Which café on the river opens first, and how are you?"),
        (3, None),
    ]
    contaminated_text = f"🙂 Before. {QUESTION.replace('river', 'RIVER:')} After."
    docs = documents(spark, [(1, contaminated_text), *clean_rows])
    assert_rows_equal(decontaminator.drop_documents(docs), clean_rows)
    assert_rows_equal(
        decontaminator.cut_spans(docs, gap="…"),
        [(1, "🙂 Before. …? After."), *clean_rows],
    )


def test_handles_empty_benchmark_and_corpus(spark):
    decontaminator = Decontaminator(benchmark(spark, []))
    assert_rows_equal(
        decontaminator.drop_documents(documents(spark, EDGE_CASE_ROWS)), EDGE_CASE_ROWS
    )
    assert decontaminator.scan(documents(spark, [])).collect() == []


def test_overlap_report_matches_reference_sql_in_single_pass(spark, sample_data):
    overlap_df = benchmark_overlap(spark, sample_data)
    assert "Exchange" not in explain_string(overlap_df)
    assert explain_string(overlap_df).count("ArrowEvalPython") == 1
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(overlap_df, expected)
