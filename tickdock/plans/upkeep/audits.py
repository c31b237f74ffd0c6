"""Reconcile the stores against the log and against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)

from tickdock.operators.cells import get_current_fields
from tickdock.operators.latest import latest
from tickdock.operators.messages import BAD_TYPE, landed_messages, project_messages
from tickdock.plans.upkeep.archive import is_in_progress
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log
from tickdock.vocabulary import KEYED_COLUMNS, PAYLOAD_FIELDS, QUOTE_TOPIC


def _pack_fields(df: DataFrame, struct_name: str) -> DataFrame:
    return df.select("row_key", struct(*PAYLOAD_FIELDS).alias(struct_name))


def _differing_fields(left: str, right: str) -> Column:
    """Return the sorted names of fields that differ between two structs, using null-safe equality."""
    mismatches = [
        when(~col(left)[field].eqNullSafe(col(right)[field]), field)
        for field in sorted(PAYLOAD_FIELDS)
    ]
    return array_compact(array(*mismatches))


def audit_writes(log: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Report whether each key written by the log exists in the table with its latest values."""
    writes = landed_messages(log).select(*KEYED_COLUMNS, *LOG_POSITION.order)
    latest_writes = _pack_fields(
        latest(writes, ["row_key"], LOG_POSITION.order), "written"
    )
    is_stored = col("stored").isNotNull()
    mismatched_fields = when(
        is_stored, array_join(_differing_fields("written", "stored"), ",")
    )
    status = (
        when(~is_stored, "missing")
        .when(col("differing") != "", "differs")
        .otherwise("ok")
    )
    return (
        latest_writes.join(_pack_fields(keyed_rows, "stored"), "row_key", "left")
        .withColumn("differing", mismatched_fields.otherwise(""))
        .select("row_key", status.alias("status"), "differing")
    )


def reconcile(
    keyed_rows: DataFrame, puts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Report which stores contain each key and how many keyed and wide-column cells differ."""
    # A document still has a key even if its symbol or type excludes it from the other two stores.
    documents_with_key = project_messages(
        documents, fields=(), column="message"
    ).filter(col("reason").isNull() | (col("reason") == BAD_TYPE))
    document_counts = documents_with_key.groupBy("row_key").agg(
        count("*").alias("documents")
    )
    in_keyed = col("keyed").isNotNull()
    in_wide = col("wide").isNotNull()
    unioned = (
        _pack_fields(keyed_rows, "keyed")
        .unionByName(
            _pack_fields(get_current_fields(puts), "wide"), allowMissingColumns=True
        )
        .unionByName(document_counts, allowMissingColumns=True)
    )
    merged_by_key = unioned.groupBy("row_key").agg(
        *(
            any_value(store, True).alias(store)
            for store in ("keyed", "wide", "documents")
        )
    )
    mismatch_count = when(in_keyed & in_wide, size(_differing_fields("keyed", "wide")))
    return merged_by_key.select(
        "row_key",
        in_keyed.alias("in_keyed"),
        in_wide.alias("in_wide"),
        coalesce("documents", lit(0)).alias("documents"),
        mismatch_count.alias("differing_cells"),
    )


def find_fan_out_mismatches(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return lines whose occurrence counts differ between the completed files and the documents.

    Both sinks should receive every message. For comparison, each document is split into the lines
    it would produce in a file.
    """
    terminated_message = concat("message", lit("\n"))
    document_lines = explode(
        regexp_extract_all(terminated_message, lit(r"([^\r\n]*)(?:\r\n|\r|\n)"))
    )
    file_lines = lines.filter(~is_in_progress()).select(
        "line_text", lit(True).alias("filed")
    )
    return (
        file_lines.union(documents.select(document_lines, lit(False)))
        .groupBy("line_text")
        .agg(
            count_if("filed").alias("in_files"),
            count_if(~col("filed")).alias("in_documents"),
        )
        .filter(col("in_files") != col("in_documents"))
    )


def keyed_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored keyed table for missing or mismatched writes from the quote topic."""
    log = recorded_log(data_dir, QUOTE_TOPIC).read(spark)
    return audit_writes(log, read_dataset(spark, data_dir, "keyed_store"))


def stores_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored keyed, wide-column and document tables by row key."""
    dataset_names = ("keyed_store", "cell_puts", "stored_docs")
    return reconcile(*(read_dataset(spark, data_dir, name) for name in dataset_names))


def archive_document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose counts differ between the archived files and the stored documents."""
    lines = read_dataset(spark, data_dir, "sink_lines")
    return find_fan_out_mismatches(lines, read_dataset(spark, data_dir, "stored_docs"))
