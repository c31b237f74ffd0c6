"""Detect sequence gaps, idle periods within a connection and outages between connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickdock.functions import json_tokens as tokens
from tickdock.functions.numbers import floor_div, floor_to
from tickdock.functions.times import HOUR, SECOND
from tickdock.operators.messages import member
from tickdock.operators.ordered import (
    counter_block,
    equi_depth_slices,
    with_running_values,
    last_before,
    max_before,
)
from tickdock.operators.quotes import filter_quote_messages
from tickdock.sources.datasets import read_dataset
from tickdock.sources.records import recorded_feed

MAX_SILENCE = 30 * SECOND
RECONNECT_DELAY = 5 * SECOND


def find_sequence_breaks(frames: DataFrame) -> DataFrame:
    """Return the quotes with a non-consecutive sequence number within their session and symbol."""
    sequence = col("sequence")
    prev_sequence = col("prev_sequence")
    quotes = (
        filter_quote_messages(frames, ["sequence"])
        .withColumn("sequence", tokens.as_long(member("sequence")))
        .filter(sequence >= 0)
        .select("session_id", "frame_no", "symbol_id", "sequence")
        .distinct()
    )
    lagged = with_running_values(
        quotes,
        keys=["session_id", "symbol_id"],
        order=["frame_no"],
        block=counter_block(col("frame_no")),
        prev_sequence=last_before(sequence),
    )
    delta = sequence - prev_sequence
    return lagged.filter(delta != 1).select(
        "session_id",
        "frame_no",
        "symbol_id",
        prev_sequence,
        sequence,
        when(delta > 0, "gap")
        .when(delta == 0, "repeat")
        .otherwise("backward")
        .alias("kind"),
        greatest(delta - 1, lit(0)).alias("skipped"),
    )


def find_silences(
    frames: DataFrame, sessions: DataFrame, max_gap: int = MAX_SILENCE
) -> DataFrame:
    """Return the activity gaps longer than ``max_gap`` in sessions with heartbeats enabled.

    Such a gap cannot fit inside a time bucket of that length, so frames are first aggregated to the
    earliest and latest timestamp per bucket, and only the buckets are sorted.
    """
    heartbeat_sessions = sessions.filter("hello.heartbeat")
    session_bounds = heartbeat_sessions.select(
        "session_id", explode(array("opened_at", "closed_at"))
    ).dropna()
    log_micros = unix_micros("log_time")
    buckets = (
        frames.select("session_id", "log_time")
        .union(session_bounds)
        .groupBy("session_id", floor_to(log_micros, max_gap).alias("slot"))
        .agg(F.min(log_micros).alias("first"), F.max(log_micros).alias("last"))
    )
    hour = floor_to(col("slot"), HOUR)
    lagged = with_running_values(
        buckets, ["session_id"], ["slot"], hour, before=last_before(col("last"))
    )
    gap = col("first") - col("before")
    silent_until = timestamp_micros("first")
    return (
        lagged.filter(gap > max_gap)
        .join(heartbeat_sessions, "session_id")
        .select(
            "session_id",
            "producer_id",
            timestamp_micros("before").alias("silent_from"),
            silent_until.alias("silent_until"),
            (gap / SECOND).alias("seconds"),
            silent_until.eqNullSafe(col("closed_at")).alias("until_close"),
        )
    )


def find_outages(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the gaps between a producer's sessions during which no session was open.

    A session with no recorded close time ends at its last frame.
    """
    last_frames = frames.groupBy("session_id").agg(
        F.max("log_time").alias("last_frame_at")
    )
    session_starts = sessions.withColumn("opened", unix_micros("opened_at"))
    end_micros = greatest("opened", unix_micros(coalesce("closed_at", "last_frame_at")))
    spans = session_starts.join(last_frames, "session_id", "left").select(
        "producer_id", "session_id", "opened", end_micros.alias("ended")
    )
    order = ["opened", "session_id"]
    with_prev_end = with_running_values(
        spans,
        ["producer_id"],
        order,
        equi_depth_slices(session_starts, order),
        reach=max_before(col("ended")),
    )
    downtime = col("opened") - col("reach")
    return with_prev_end.filter(downtime > 0).select(
        "producer_id",
        timestamp_micros("reach").alias("down_from"),
        timestamp_micros("opened").alias("down_until"),
        (downtime / SECOND).alias("seconds"),
        col("session_id").alias("next_session_id"),
        floor_div(downtime, RECONNECT_DELAY).alias("retry_waits"),
    )


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped, repeated and backward sequence numbers in the recorded frames."""
    return find_sequence_breaks(recorded_feed(data_dir).read(spark))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idle periods of over 30 seconds on connections with heartbeats enabled."""
    sessions = read_dataset(spark, data_dir, "feed_sessions")
    return find_silences(recorded_feed(data_dir).scan(spark), sessions)


def producer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a producer had no open connection."""
    sessions = read_dataset(spark, data_dir, "feed_sessions")
    return find_outages(recorded_feed(data_dir).scan(spark), sessions)
