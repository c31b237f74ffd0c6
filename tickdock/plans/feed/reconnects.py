"""Trace reconnect chains back to their root sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, lit

from tickdock.operators.chains import trace_to_roots
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import FRAME_POSITION
from tickdock.sources.records import recorded_feed
from tickdock.stores.receipts import build_receipts


def trace_session_chains(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's root session, reconnect count and cumulative frame count.

    All three are null if the chain leads into a cycle. Distinct frames are counted with 64-bit
    bitmaps to avoid shuffling one row per frame.
    """
    frame_counts = (
        build_receipts(frames, FRAME_POSITION)
        .groupBy("session_id")
        .agg(F.sum(bit_count("bits")).alias("frames"))
    )
    edges = sessions.join(frame_counts, "session_id", "left").select(
        col("session_id").alias("node"),
        col("prev_session_id").alias("parent"),
        coalesce("frames", lit(0)).alias("weight"),
    )
    traced = trace_to_roots(edges)
    return traced.toDF("session_id", "root_session_id", "reconnects", "frames_so_far")


def reconnect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every recorded connection back to the root session of its reconnect chain."""
    sessions = read_dataset(spark, data_dir, "feed_sessions")
    return trace_session_chains(recorded_feed(data_dir).scan(spark), sessions)
