import pytest
from pyspark.sql import DataFrame

from tests.support.builders import make_record, make_df
from tests.support.comparing import assert_rows_equal
from tickdock.sources.positions import LOG_POSITION
from tickdock.stores import receipts
from tickdock.stores.layouts import log_layout
from tickdock.stores.tables import Namespace

OFFSETS = [-1, 0, 1, 31, 32, 63, 64, 2**40, 2**63 - 1]
RECORDS = [
    make_record(offset, "text", partition, seconds=3600 * (offset % 3))
    for partition in (0, 1)
    for offset in OFFSETS
]


@pytest.fixture
def table(spark, target):
    return Namespace(spark, target).table("log", log_layout(LOG_POSITION))


def _append(table, records):
    df = make_df(table.spark, "topic_log", records)
    receipts.append_idempotent(table, df, LOG_POSITION, DataFrame.distinct)


@pytest.mark.parametrize("limit", [1000, 1], ids=["small batch", "backfill"])
def test_deduplicates_overlapping_batches(table, monkeypatch, limit):
    monkeypatch.setattr(receipts, "MAX_LISTED_HOURS", limit)
    monkeypatch.setattr(receipts, "MAX_BROADCAST_WORDS", limit)
    for batch in (RECORDS[::3] * 2, RECORDS[1::3], RECORDS):
        _append(table, batch)
    assert_rows_equal(table.read(), RECORDS)


def test_replayed_batch_creates_no_commit_after_compaction(table):
    _append(table, RECORDS[:5])
    _append(table, RECORDS[5:])
    table.compact()
    commit_count = table.commits.count()
    _append(table, RECORDS)
    assert table.commits.count() == commit_count


def test_consecutive_offsets_share_one_receipt(spark):
    records_df = make_df(
        spark, "topic_log", [make_record(offset, "") for offset in range(640)]
    )
    assert receipts.build_receipts(records_df, LOG_POSITION).count() == 10
