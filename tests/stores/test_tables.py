from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal
from tests.support.plans import explain_string
from tickdock.operators import execution
from tickdock.stores import tables
from tickdock.stores.read_back import append_and_verify
from tickdock.stores.tables import Layout, Namespace

TOTALS_LAYOUT = Layout(
    "name string, total bigint",
    key=("name",),
    fold=lambda df: df.groupBy("name").agg(F.sum("total").alias("total")),
    notes={"runs": "id bigint"},
)


@pytest.fixture
def store(spark, target):
    return Namespace(spark, target)


@pytest.fixture
def table(store):
    return store.table("totals", TOTALS_LAYOUT)


@pytest.fixture
def totals(spark):
    return lambda *rows: make_df(spark, TOTALS_LAYOUT.schema, rows)


def test_table_is_created_once_and_starts_empty(store, table):
    assert store.table("totals", TOTALS_LAYOUT).is_new()
    assert store.table_names() == ["totals"]
    assert table.read().columns == ["name", "total"]
    assert table.read().isEmpty()


@pytest.mark.parametrize("change", [{"schema": "name string"}, {"key": ("total",)}])
def test_opening_table_raises_on_schema_or_key_mismatch(store, table, change):
    with pytest.raises(ValueError, match="was created as"):
        store.table("totals", replace(TOTALS_LAYOUT, **change))


def test_reader_snapshot_is_isolated_from_upserts_and_compaction(table, totals):
    table.upsert(totals(("a", 1), ("a", 2), ("b", 5)))
    snapshot_df = table.read()
    table.upsert(totals(("a", 10)))
    table.compact()
    assert_rows_equal(snapshot_df, [("a", 3), ("b", 5)])
    assert_rows_equal(table.read(), [("a", 13), ("b", 5)])
    assert len(table.commits.live()) == 1


def test_failed_replace_preserves_existing_data(table, totals):
    table.replace(totals(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().withColumn("total", raise_error("full").cast("bigint"))
        )
    assert_rows_equal(table.read(), [("a", 1)])


def test_point_lookup_prunes_buckets_and_includes_later_changes(table, totals):
    table.upsert(totals(*((name, 1) for name in "abcdefgh")))
    table.compact()
    table.upsert(totals(("c", 1), ("z", 1)))
    assert "PartitionFilters: [isnotnull(key_bucket" in explain_string(
        table.get("c"), "formatted"
    )
    for name, total in [("a", 1), ("b", 1), ("c", 2), ("d", 1), ("z", 1)]:
        assert_rows_equal(table.get(name), [(name, total)])
    assert table.get(None).isEmpty()


@pytest.mark.parametrize("merging", [False, True])
def test_large_bucket_compaction_is_split_across_tasks(
    spark, table, monkeypatch, merging
):
    monkeypatch.setattr(execution, "TASK_BYTES", 500, raising=False)
    df = spark.range(1000).selectExpr("string(id) AS name", "1L AS total")
    table.upsert(df)
    if merging:
        table.compact_with(df, size=1000)
    else:
        table.upsert(df)
        table.compact()
    assert_rows_equal(table.read(), [(str(number), 2) for number in range(1000)])
    assert [commit.buckets for commit in table.commits.live()] == [2]
    rows_per_file = table.read().groupBy(input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] <= 200
    for name in ("0", "1", "500", "999"):
        assert_rows_equal(table.get(name), [(name, 2)])


@pytest.mark.parametrize("crowded", ["busy", None])
def test_merge_spreads_skewed_key_across_partitions(spark, store, crowded):
    max_partition_sizes = []

    def recording_fold(input_df):
        partition_sizes = input_df.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(partition_sizes.agg(F.max("count")).first()[0])
        return TOTALS_LAYOUT.fold(input_df)

    table = store.table("totals", replace(TOTALS_LAYOUT, fold=recording_fold))
    name_col = when(col("id") < 3, col("id").cast("string")).otherwise(crowded)
    skewed_df = spark.range(40_000, numPartitions=8).withColumns(
        {"name": name_col, "total": lit(1)}
    )
    table.compact_with(skewed_df, size=1000)
    assert_rows_equal(table.read(), [("0", 1), ("1", 1), ("2", 1), (crowded, 39_997)])
    assert max(max_partition_sizes) <= 5000


def test_inserts_and_initial_loads_preserve_existing_rows(table, totals):
    table.start_from(totals(("a", 1)))
    table.start_from(totals(("ignored", 1)))
    assert_rows_equal(table.insert_absent(totals(("a", 7), ("b", 7))), [("b", 7)])
    assert_rows_equal(table.read(), [("a", 1), ("b", 7)])


def test_small_commit_compaction_preserves_notes(spark, table, totals, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_COMMITS", 3)
    for run in range(7):
        table.append(totals(("a", 1)), runs=spark.range(run, run + 1))
        assert len(table.commits.live()) <= 3
    assert_rows_equal(table.read(), [("a", 7)])
    assert_rows_equal(table.read_note("runs"), zip(range(7)))


def test_append_and_verify_reports_mismatched_rows(table, totals, monkeypatch):
    df = totals(("a", 1), ("b", 2))
    assert append_and_verify(table, df, df.columns) is None

    original_append = table.append
    monkeypatch.setattr(
        table, "append", lambda input_df: original_append(input_df.replace(2, 3))
    )
    mismatches_df = append_and_verify(table, df, df.columns)
    assert_rows_equal(mismatches_df, [("b", 2, "missing"), ("b", 3, "unexpected")])


def test_files_remain_sorted_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_COMMITS", 2)
    table = store.table("hourly", Layout("hour bigint", sort_by="hour"))
    for _ in range(3):
        table.append(spark.range(100).selectExpr("id * 7 % 10 AS hour"))
    assert len(table.commits.live()) == 2
    for file in table.read().inputFiles():
        hours = spark.read.parquet(file).collect()
        assert hours == sorted(hours)


def test_large_commits_are_compacted_by_size_tier(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_COMMITS", 3)
    monkeypatch.setattr(tables, "SMALL_COMMIT_BYTES", 1)
    table = store.table("numbers", Layout("id bigint"))
    for _ in range(4):
        table.append(spark.range(10))
    assert (len(table.commits.live()), table.read().count()) == (2, 40)
