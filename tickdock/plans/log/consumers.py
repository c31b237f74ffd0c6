"""Resume positions, consumer lag and log retention derived from committed offsets."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    unix_micros,
    when,
)

from tickdock.functions.numbers import floor_div, floor_to
from tickdock.functions.times import MINUTE, SECOND
from tickdock.operators.joins import join_lookup, salted_join
from tickdock.operators.messages import message_text
from tickdock.operators.ordered import (
    equi_depth_slices,
    with_running_values,
    last_before,
    max_before,
    as_of_join,
)
from tickdock.session import materialize
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log
from tickdock.vocabulary import QUOTE_TOPIC

MAX_OFFSET_BOUNDS = 64

_PARTITION_COLUMNS = list(LOG_POSITION.lane)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer's latest (not highest) committed offset per partition as ``saved``."""
    latest_offset = max_by("next_offset", struct("committed_at", "commit_id"))
    return commits.groupBy("consumer", *_PARTITION_COLUMNS).agg(
        latest_offset.alias("saved")
    )


def with_previous_offsets(commits: DataFrame) -> DataFrame:
    """Add the commit time ``at`` and the consumer's ``previous_offset`` in the same partition."""
    timed_commits = commits.withColumn("at", unix_micros("committed_at"))
    order_cols = ["at", "commit_id"]
    return with_running_values(
        timed_commits,
        keys=["consumer", *_PARTITION_COLUMNS],
        order=order_cols,
        block=equi_depth_slices(timed_commits, order_cols),
        previous_offset=last_before(col("next_offset")),
    )


def _build_offset_filter(starts: DataFrame) -> Column:
    """Build a pushdown predicate that keeps all records from each partition's ``start`` offset.

    To limit the predicate's size when there are many partitions, adjacent partitions are bucketed
    and share their minimum start offset.
    """
    partition = col("partition_no")
    min_partition, max_partition = starts.agg(
        F.min(partition), F.max(partition)
    ).first()
    bucket_width = (
        (max_partition or 0) - (min_partition or 0)
    ) // MAX_OFFSET_BOUNDS + 1
    buckets = starts.groupBy(floor_div(partition.cast("bigint"), bucket_width))
    bucket_bounds = buckets.agg(
        F.min(partition), F.max(partition), F.min("start")
    ).collect()
    predicates = (
        partition.between(low, high) & (col("log_offset") >= start)
        for _, low, high, start in bucket_bounds
    )
    return reduce(or_, predicates, lit(False))


def get_unread_records(log: DataFrame, commits: DataFrame, consumer: str) -> DataFrame:
    """Return the records at or after a consumer's committed offsets.

    ``started_from`` is ``earliest`` if the partition has no commit or the committed offset precedes
    its earliest retained record, and ``commit`` otherwise.
    """
    committed_offsets = get_committed_offsets(commits).filter(
        col("consumer") == consumer
    )
    earliest_offsets = log.groupBy(_PARTITION_COLUMNS).agg(
        F.min("log_offset").alias("earliest")
    )
    started_from = when(col("saved") >= col("earliest"), "commit").otherwise("earliest")
    starts = earliest_offsets.join(
        committed_offsets, _PARTITION_COLUMNS, "left"
    ).select(
        *_PARTITION_COLUMNS,
        greatest("saved", "earliest").alias("start"),
        started_from.alias("started_from"),
    )
    starts = materialize(starts, "start-offsets")
    return (
        join_lookup(
            log.filter(_build_offset_filter(starts)),
            starts,
            _PARTITION_COLUMNS,
            "inner",
            ["log_offset"],
        )
        .filter(col("log_offset") >= col("start"))
        .select(*LOG_POSITION.columns, "started_from", message_text().alias("message"))
        .distinct()
    )


def _log_end_offsets_at_commits(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each partition's highest offset as of each commit time, in the ``answer`` column."""
    timed_commits = commits.withColumn("at", unix_micros("committed_at"))
    records = log.select(*LOG_POSITION.columns, unix_micros("log_time").alias("at"))
    # Pre-aggregate the log by second. Only seconds with a mid-second commit need full precision.
    visible_at = ceil_second = -floor_to(-col("at"), SECOND)
    subsecond_commits = timed_commits.filter(col("at") % SECOND != 0)
    if not subsecond_commits.isEmpty():
        commit_seconds = subsecond_commits.select(
            *_PARTITION_COLUMNS, ceil_second.alias("second")
        ).distinct()
        split_seconds = materialize(
            commit_seconds.withColumn("split", lit(True)), "split-seconds"
        )
        records = records.withColumn("second", ceil_second)
        records = join_lookup(
            records,
            split_seconds,
            commit_seconds.columns,
            "left",
            spread_by=["log_offset"],
        )
        visible_at = when(col("split"), col("at")).otherwise(ceil_second)
    time_buckets = records.groupBy(*_PARTITION_COLUMNS, visible_at.alias("at"))
    max_offsets = time_buckets.agg(F.max("log_offset").alias("rank"))
    minute = floor_to(col("at"), MINUTE)
    return as_of_join(
        timed_commits, max_offsets, _PARTITION_COLUMNS, minute, max_before(col("rank"))
    )


def compute_lag_at_commits(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the log end offset, consumer lag and a rewind flag for each commit."""
    commits_with_previous = materialize(with_previous_offsets(commits), "commits")
    joined = salted_join(
        commits_with_previous,
        _log_end_offsets_at_commits(log, commits),
        [*_PARTITION_COLUMNS, "at"],
        "left",
        ["commit_id"],
    )
    end_offset = col("answer") + 1
    committed_offset = col("next_offset")
    return joined.select(
        "commit_id",
        "consumer",
        *_PARTITION_COLUMNS,
        end_offset.alias("end_offset"),
        when(
            end_offset.isNotNull(), greatest(end_offset - committed_offset, lit(0))
        ).alias("offsets_behind"),
        coalesce(committed_offset < col("previous_offset"), lit(False)).alias(
            "rewound"
        ),
    )


def _min_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's minimum committed offset, if every consumer of its topic has one."""
    consumer_counts = commits.groupBy("topic").agg(
        count_distinct("consumer").alias("consumers")
    )
    return (
        get_committed_offsets(commits)
        .groupBy(_PARTITION_COLUMNS)
        .agg(
            count("*").alias("consumers"),
            min_by("consumer", struct("saved", "consumer")).alias("slowest_consumer"),
            F.min("saved").alias("keep_from"),
        )
        .join(consumer_counts, ["topic", "consumers"], "left_semi")
    )


def build_retention_plan(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each partition's first offset to retain, and the records and bytes before it.

    A consumer of the topic with no commit for a partition starts at its earliest record. In that
    case, or if the topic has no consumers, ``keep_from`` is null and nothing can be deleted.
    """
    records = log.select(
        *LOG_POSITION.columns, octet_length("msg_value").alias("bytes")
    )
    min_offsets = materialize(_min_committed_offsets(commits), "passed-offsets")
    is_removable = col("log_offset") < col("keep_from")
    return (
        join_lookup(
            records.distinct(),
            min_offsets,
            _PARTITION_COLUMNS,
            "left",
            spread_by=["log_offset"],
        )
        .groupBy(*_PARTITION_COLUMNS, "slowest_consumer", "keep_from")
        .agg(
            count("*").alias("records"),
            count_if(is_removable).alias("removable_records"),
            coalesce(F.sum(when(is_removable, col("bytes"))), lit(0)).alias(
                "removable_bytes"
            ),
        )
    )


def log_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote topic from the committed offsets of the stopped ``keyed`` consumer."""
    log = recorded_log(data_dir, QUOTE_TOPIC).scan(spark)
    commits = read_dataset(spark, data_dir, "consumer_commits")
    return get_unread_records(log, commits, consumer="keyed").drop("topic")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag at every commit and flag offset rewinds."""
    commits = read_dataset(spark, data_dir, "consumer_commits")
    return compute_lag_at_commits(recorded_log(data_dir).scan(spark), commits)


def log_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each partition has been read by all its consumers and can be deleted."""
    commits = read_dataset(spark, data_dir, "consumer_commits")
    return build_retention_plan(recorded_log(data_dir).scan(spark), commits)
