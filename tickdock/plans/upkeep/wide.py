"""Read and compact a wide-column table represented by its put history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from tickdock.functions.times import MAX_MICROS
from tickdock.operators.cells import (
    cell_name,
    cell_versions,
    explode_cell_writes,
    get_current_fields,
)
from tickdock.operators.joins import find_skewed_keys, salted_join, sample_rows
from tickdock.operators.ordered import last_before, time_block, as_of_join
from tickdock.session import materialize, scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.vocabulary import KEYED_COLUMNS, PAYLOAD_FIELDS

MAX_VERSIONS = 3

_VERSIONS_LAYOUT = Layout(
    "row_key string, cell_name string, version_no int, put_at timestamp, cell_value string",
    key=("row_key", "cell_name", "version_no"),
    lookup=("row_key",),
)


def get_current_rows(puts: DataFrame) -> DataFrame:
    """Return each written row with its payload fields as columns and a count of its other cells."""
    other_cell_counts = (
        explode_cell_writes(puts)
        .filter(~col("cell_name").isin([cell_name(field) for field in PAYLOAD_FIELDS]))
        .groupBy("row_key")
        .agg(count_distinct("cell_name").alias("others"))
    )
    return (
        get_current_fields(puts)
        .filter(col("last_put_at").isNotNull())
        .join(other_cell_counts, "row_key", "left")
        .select(
            *KEYED_COLUMNS,
            coalesce("others", lit(0)).alias("other_cells"),
            "last_put_at",
        )
    )


def read_cells_as_of(puts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested row's cells at time ``as_of``, or the latest cells if it is null."""
    lookups = requests.filter(col("row_key").isNotNull()).select(
        "request_id",
        "row_key",
        coalesce(unix_micros("as_of"), lit(MAX_MICROS)).alias("at"),
    )
    lookup_keys = lookups.select("row_key").distinct()
    matched_puts = salted_join(
        puts, lookup_keys, ["row_key"], "left_semi", spread_by=["put_id"]
    )
    versions = materialize(cell_versions(matched_puts), "cell-versions")

    cell_key = ["row_key", "cell_name"]
    lookup_times = lookups.select("row_key", "at").distinct()
    cells = versions.select(cell_key).distinct()
    cell_lookups = salted_join(
        lookup_times, cells, ["row_key"], "inner", spread_by=["at"]
    )
    events = versions.withColumns({"at": unix_micros("put_at"), "rank": lit(0)})
    row_keys = lookups.select("row_key").union(versions.select("row_key"))
    skewed_keys = find_skewed_keys(sample_rows(row_keys), ["row_key"])
    timestamps = lookups.select("at").union(events.select("at"))
    as_of_cells = as_of_join(
        cell_lookups,
        events,
        cell_key,
        (
            skewed_keys.blocks(time_block(sample_rows(timestamps)))
            if skewed_keys.hashes
            else None
        ),
        last_before(when(col("put_at").isNotNull(), struct("cell_value", "put_at"))),
    ).filter(col("answer").isNotNull())
    joined = salted_join(
        lookups, as_of_cells, ["row_key", "at"], "inner", spread_by=["request_id"]
    )
    return joined.select("request_id", "cell_name", "answer.*")


def compact_versions(puts: DataFrame, target: str, keep: int = MAX_VERSIONS) -> Table:
    """Overwrite the ``cell_versions`` table with the latest ``keep`` versions of each cell.

    Spark applies the limit within each task before the shuffle, so each task sends only a few rows
    to the window partition, even for a cell with many versions.
    """
    newest_first = Window.partitionBy("row_key", "cell_name").orderBy(desc("put_at"))
    ranked = cell_versions(puts).withColumn(
        "version_no", row_number().over(newest_first)
    )
    table = Namespace(puts.sparkSession, target).table(
        "cell_versions", _VERSIONS_LAYOUT
    )
    table.replace(ranked.filter(col("version_no") <= keep))
    return table


def wide_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored full and sparse puts, and return the current rows with fields as columns."""
    return get_current_rows(read_dataset(spark, data_dir, "cell_puts"))


def wide_read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup on the wide-column table for each read request."""
    puts = read_dataset(spark, data_dir, "cell_puts")
    return read_cells_as_of(puts, read_dataset(spark, data_dir, "read_requests"))


def wide_compact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored puts to the latest three versions of each cell."""
    puts = read_dataset(spark, data_dir, "cell_puts")
    return compact_versions(puts, scratch_folder(spark, "cell-versions")).read()
