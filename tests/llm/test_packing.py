"""Tests that packing keeps each token exactly once, splits only when needed and limits padding."""

import itertools
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_stored_rows,
    token_ids,
    with_conflicting_columns,
)
from tickdock.llm.packing import Packer, best_fit
from tickdock.llm.reports import packed_pieces
from tickdock.llm.support import shards

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, random_text(n % 40, n)) for n in range(150)),
    (999, random_text(30_000, "long")),
]


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*token_ids(text), 0]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            ), len(ids)


def check_sequence_lengths(pieces, capacity):
    """Assert that pieces are contiguous and within capacity; return token counts by sequence."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, database=None)
@given(st.sampled_from([7, 16, 33]), st.lists(st.integers(1, 7), max_size=60))
def test_best_fit_selects_fullest_bin_that_fits(capacity, lengths):
    free_by_bin = {}
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, capacity, itertools.count())
    ):
        min_free = min(
            (free for free in free_by_bin.values() if free >= length), default=capacity
        )
        assert free_by_bin.get(bin_id, capacity) == min_free == capacity - offset
        free_by_bin[bin_id] = min_free - length


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    packer = Packer(capacity=96, pool_documents=40)
    docs = documents(spark, ROWS)
    pieces = packer.pack(
        with_conflicting_columns(docs, "length", "offset", "ids")
    ).collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(expected_pieces(ROWS, 96))
    check_sequence_lengths(pieces, 96)
    assert Counter(packer.pack(docs.repartition(5)).collect()) == Counter(pieces)


def test_shards_are_distributed_evenly_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_TASKS", 5)
    sharded_df = shards.repartition_into_shards(spark.range(1000), 10).select(
        "shard", spark_partition_id()
    )
    shards_per_partition = Counter(
        partition_id for _, partition_id in set(sharded_df.collect())
    )
    assert list(shards_per_partition.values()) == [2] * 5


def test_packs_all_duplicate_rows_when_they_exceed_pool_size(spark):
    docs = documents(spark, [(1, "the same")] * 100)
    assert (
        sum(
            check_sequence_lengths(
                Packer(16, pool_documents=10).pack(docs).collect(), 16
            ).values()
        )
        == 300
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    packer = Packer(capacity=12)
    docs = documents(spark, [(1, " a" * 7), (2, " b" * 8), (3, " c")])
    a, b, c = token_ids(" a b c")
    sequences = (
        packer.sequences(packer.pack(docs), pad_id=9).orderBy("length").collect()
    )
    assert [row.piece_lengths for row in sequences] == [[8], [9, 2]]
    assert [[n for (n,) in struct.iter_unpack("<I", row.ids)] for row in sequences] == [
        [a] * 7 + [0],
        [b] * 8 + [0, c, 0, 9],
    ]


def test_empty_input_produces_no_pieces(spark):
    assert Packer().pack(documents(spark, [])).collect() == []


def test_packing_report_has_correct_checksums_and_low_padding(spark, medium_data):
    pieces = packed_pieces(spark, medium_data).collect()
    expected = expected_pieces(
        read_stored_rows(medium_data, "documents", "doc_id", "text"), 1024
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (doc_id, start, length, zlib.crc32(ids), doc_tokens)
        for doc_id, start, length, ids, doc_tokens in expected
    )
    sequence_lengths = check_sequence_lengths(pieces, 1024)
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)
