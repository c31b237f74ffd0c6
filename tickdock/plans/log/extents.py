"""Per-partition log statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length

from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log


def compute_partition_stats(log: DataFrame) -> DataFrame:
    """Return each partition's offset and time ranges, missing offsets, duplicates and sizes."""
    records = log.groupBy(
        *LOG_POSITION.origin,
        octet_length("msg_key").alias("key_bytes"),
        octet_length("msg_value").alias("bytes"),
    ).agg(count("*").alias("copies"))
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    record_count = count("*")
    return records.groupBy(*LOG_POSITION.lane).agg(
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        record_count.alias("records"),
        (F.sum("copies") - record_count).alias("repeated_rows"),
        (last_offset - first_offset - record_count + 1).alias("missing_offsets"),
        count_if(col("bytes").isNull()).alias("null_values"),
        count_if(col("key_bytes") == 0).alias("empty_keys"),
        coalesce(F.sum("bytes"), lit(0)).alias("value_bytes"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )


def log_partition_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what a replay from the earliest offset would read in each topic partition."""
    return compute_partition_stats(recorded_log(data_dir).scan(spark))
