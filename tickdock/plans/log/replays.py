"""Compute replay start offsets and count the records reread after consumer rewinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct, unix_micros

from tickdock.functions.times import HOUR, period_start
from tickdock.operators.joins import salted_join
from tickdock.operators.ordered import counter_block, sum_before, as_of_join
from tickdock.plans.log.consumers import with_previous_offsets
from tickdock.session import materialize
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log

_PARTITION_COLUMNS = list(LOG_POSITION.lane)


def compute_replay_offsets(log: DataFrame) -> DataFrame:
    """Map each partition's UTC hours to offsets, since consumers can only seek by offset.

    An hour's records lie in ``[first_offset, end_offset)``. Replaying that hour and all later ones
    must begin at ``start_offset``, which can be lower than ``first_offset`` due to clock skew.
    """
    hour_start = period_start(unix_micros("log_time"), HOUR).alias("hour_start")
    hourly_offsets = log.groupBy(*_PARTITION_COLUMNS, hour_start).agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )
    latest_first_window = Window.partitionBy(_PARTITION_COLUMNS).orderBy(
        desc("hour_start")
    )
    return hourly_offsets.withColumn(
        "start_offset", F.min("first_offset").over(latest_first_window)
    )


def count_reread_records(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the ``records`` between the new and previous committed offsets of each rewind.

    These become duplicates in an append-only store that generates its own IDs. Offsets have gaps,
    so the count is the difference of two running counts, which avoids a range join to the records.
    """

    def build_endpoint(offset_col: str, sign: int) -> Column:
        return struct(col(offset_col).alias("at"), lit(sign).alias("sign"))

    is_rewind = col("next_offset") < col("previous_offset")
    rewind_cols = [
        "commit_id",
        "consumer",
        *_PARTITION_COLUMNS,
        "previous_offset",
        "next_offset",
    ]
    rewinds = materialize(with_previous_offsets(commits).filter(is_rewind), "rewinds")
    endpoint_array = array(
        build_endpoint("previous_offset", sign=1),
        build_endpoint("next_offset", sign=-1),
    )
    endpoints = rewinds.select(*rewind_cols, inline(endpoint_array))

    next_offset = (col("log_offset") + 1).alias("at")
    records = (
        log.select(*_PARTITION_COLUMNS, next_offset)
        .distinct()
        .withColumn("rank", lit(1))
    )
    block = counter_block(col("at"))
    running_count = sum_before(col("rank"))
    endpoint_counts = as_of_join(
        endpoints, records, _PARTITION_COLUMNS, block, running_count
    )
    return (
        salted_join(
            endpoints,
            endpoint_counts,
            [*_PARTITION_COLUMNS, "at"],
            "inner",
            spread_by=["commit_id"],
        )
        .groupBy(rewind_cols)
        .agg(F.sum(col("sign") * col("answer")).alias("records"))
    )


def log_replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partition's offsets for replaying a single hour, or from that hour onwards."""
    return compute_replay_offsets(recorded_log(data_dir).scan(spark))


def consumer_rereads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records reread after each consumer rewind."""
    commits = read_dataset(spark, data_dir, "consumer_commits")
    return count_reread_records(recorded_log(data_dir).scan(spark), commits)
