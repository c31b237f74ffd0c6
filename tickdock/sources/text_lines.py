"""Read folders of text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from tickdock.operators.ordered import with_running_values, row_number
from tickdock.sources.positions import LINE_POSITION
from tickdock.stores.locations import Location


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning ``file_path``, ``line_no`` and ``line_text`` per line.

    ``file_path`` starts with the folder name, and line numbers start at 1 in each file. Large files
    are still read in splits: each split's numbering is offset by the line count of earlier splits.
    """
    parent = Location(spark, folder).absolute_path().rpartition("/")[0]
    uri_path = regexp_replace("_metadata.file_path", r"^[^:]*:(//[^/]*)?", "")
    path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        substr(path, lit(len(parent) + 2)).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered = with_running_values(
        lines, ["file_path"], ["read_order"], col("split_start"), line_no=row_number()
    )
    return numbered.select("file_path", "line_no", "line_text")


def lines_as_records(lines: DataFrame) -> DataFrame:
    """Map numbered lines to the record schema. Lines have no timestamp, so ``log_time`` is null."""
    return lines.select(
        *LINE_POSITION.columns,
        lit(None).cast("timestamp").alias("log_time"),
        col("line_text").cast("binary").alias("msg_value"),
    )
