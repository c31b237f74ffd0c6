"""Helpers for directories of raw files that tasks write directly or read by byte range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from tickdock.stores.locations import Location


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its URI. If it exists, it must be empty."""
    output_dir = Location(spark, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    output_dir.make_folder()
    return output_dir.uri()


def split_into_byte_ranges(
    spark: SparkSession, path: str, pattern: str, range_bytes: int
) -> DataFrame:
    """Split the files at or under a path into byte ranges, distributed over enough partitions.

    The columns are the ``file`` URI, its ``size``, the range index ``block``, and the ``start`` and
    ``end`` offsets. Only file metadata is read, and empty files produce no ranges.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(path)
        .filter(col("length") > 0)
        .select(col("_metadata.file_path").alias("file"), col("length").alias("size"))
    )
    total_bytes = files_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        total_bytes // max(range_bytes, 2**28),
    )
    blocks = sequence(lit(0).cast("bigint"), expr(f"(size - 1) div {range_bytes}"))
    start = col("block") * range_bytes
    return (
        files_df.withColumn("block", explode(blocks))
        .withColumns({"start": start, "end": least(start + range_bytes, "size")})
        .repartition(num_partitions, "file", "block")
    )
