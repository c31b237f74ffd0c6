"""Read, merge into and migrate an existing keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickdock.operators.cells import rows_to_cells
from tickdock.operators.joins import salted_join, prefilter_by_keys
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.plans.landing.wide import WideColumnListener
from tickdock.session import scratch_folder, write_and_reload
from tickdock.sources.datasets import read_dataset
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.layouts import CELL_COLUMNS, wide_layout
from tickdock.stores.locations import Location
from tickdock.stores.tables import Namespace, Table
from tickdock.vocabulary import KEYED_COLUMNS, PAYLOAD_FIELDS, QUOTE_TOPIC


def read_row(keyed: DataFrame, row_key: str) -> DataFrame:
    """Look up one key in plain Parquet data, relying on predicate pushdown for data skipping.

    For tables managed by this library, :meth:`Table.get` also prunes the read to one bucket.
    """
    return keyed.filter(col("row_key") == row_key)


def read_rows(keyed: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request by exact key and return the matching row with a ``found`` flag.

    If few keys are requested, the table is filtered during the scan and never shuffled.
    """
    lookups = requests.select("request_id", "row_key")
    filtered = prefilter_by_keys(keyed, lookups.select("row_key"))
    stored = filtered.select(*KEYED_COLUMNS, lit(True).alias("stored"))
    return salted_join(
        lookups, stored, ["row_key"], "left", spread_by=["request_id"]
    ).select(
        "request_id",
        "row_key",
        col("stored").isNotNull().alias("found"),
        *PAYLOAD_FIELDS,
    )


def merge_log(
    spark: SparkSession, existing: DataFrame, source: RecordSource, target: str
) -> Table:
    """Merge a log into a keyed table initialized from ``existing``, and compact the result.

    The log is parsed once, staged in a scratch folder and merged with the table into one new
    version, so the merge is atomic for readers. An interrupted merge can be rerun.
    """
    listener = KeyedListener(spark, source, target)
    listener.table.start_from(existing)
    staging = Location(spark, scratch_folder(spark, "parsed"))
    is_valid = col("reason").isNull()
    parsed = write_and_reload(listener.prepare(source.read(spark)), staging.path)
    listener.dead_letters.upsert(parsed.filter(~is_valid))
    listener.table.compact_with(parsed.filter(is_valid), staging.size())
    return listener.table


def migrate_to_cells(keyed: DataFrame, target: str) -> Table:
    """Insert keyed rows as cells into the wide-column table, leaving existing cells unchanged."""
    table = Namespace(keyed.sparkSession, target).table(
        WideColumnListener.name, wide_layout()
    )
    table.insert_absent(table.padded(rows_to_cells(keyed)))
    return table


def keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all read requests in the stored keyed table."""
    keyed = read_dataset(spark, data_dir, "keyed_store")
    return read_rows(keyed, read_dataset(spark, data_dir, "read_requests"))


def keyed_merge_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the quote topic into a copy of the stored keyed table and tag rows by origin."""
    existing = read_dataset(spark, data_dir, "keyed_store")
    source = recorded_log(data_dir, QUOTE_TOPIC)
    merged = merge_log(spark, existing, source, scratch_folder(spark, "merge"))
    origin = when(col("log_offset").isNull(), "store").otherwise("log")
    return merged.read().select(*KEYED_COLUMNS, origin.alias("origin"))


def keyed_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored keyed table into a new wide-column table, and return its cells."""
    keyed = read_dataset(spark, data_dir, "keyed_store")
    return (
        migrate_to_cells(keyed, scratch_folder(spark, "cells"))
        .read()
        .select(*CELL_COLUMNS)
    )
