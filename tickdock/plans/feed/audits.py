"""Reconcile each connection's received frames against its subscription and the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, count, lit, size, when

from tickdock.functions import json_tokens as tokens
from tickdock.operators.execution import evaluate_once
from tickdock.operators.joins import join_lookup, salted_join
from tickdock.operators.messages import decode_messages, member
from tickdock.operators.quotes import pair_name, filter_quote_messages
from tickdock.session import materialize
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import FRAME_POSITION
from tickdock.sources.records import recorded_feed, recorded_log
from tickdock.vocabulary import HEARTBEAT, KEY_FIELD, LABEL_FIELDS

_FRAME_CLASSES = ("unreadable", "heartbeats", "wrong_type", "wrong_pair", "wanted")
_QUOTE_KEY_COLUMNS = ("symbol_id", KEY_FIELD, "sequence")


def _count_frames_if(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("frames"))), lit(0))


def audit_subscriptions(
    frames: DataFrame, sessions: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Classify and count each session's frames against the subscription in its ``hello``.

    Frames are pre-aggregated by type and pair before the join with sessions, so the size of that
    join does not depend on session length.
    """
    labels = [tokens.as_string(member(name)).alias(name) for name in LABEL_FIELDS]
    labelled = decode_messages(frames, LABEL_FIELDS).select(
        *FRAME_POSITION.columns, "is_object", *labels
    )
    pairs = symbols.select("symbol_id", pair_name().alias("pair"))
    frame_counts = (
        join_lookup(
            labelled.distinct(), pairs, ["symbol_id"], "left", FRAME_POSITION.columns
        )
        .groupBy("session_id", "is_object", "type", "pair")
        .agg(count("*").alias("frames"))
    )

    def contains(array: Column, column: str) -> Column:
        return coalesce(array_contains(array, col(column)), lit(False))

    subscribed_pairs = col("hello.subscribe_filter_asset_id")
    frame_class = (
        when(~col("is_object"), "unreadable")
        .when((col("type") == HEARTBEAT) & col("hello.heartbeat"), "heartbeats")
        .when(~contains(col("hello.subscribe_data_type"), "type"), "wrong_type")
        .when(
            (size(subscribed_pairs) > 0) & ~contains(subscribed_pairs, "pair"),
            "wrong_pair",
        )
        .otherwise("wanted")
    )
    return (
        sessions.join(frame_counts, "session_id", "left")
        .withColumn("class", frame_class)
        .groupBy("session_id")
        .agg(
            *(
                _count_frames_if(col("class") == name).alias(name)
                for name in _FRAME_CLASSES
            )
        )
    )


def _quotes_with_complete_key(records: DataFrame) -> DataFrame:
    """Return the quote records whose three key columns are all non-null."""
    quotes = filter_quote_messages(records, ["sequence"])
    parsed = evaluate_once(quotes, sequence=tokens.as_long(member("sequence")))
    return parsed.dropna(subset=[KEY_FIELD, "sequence"])


def audit_delivery(frames: DataFrame, sessions: DataFrame, log: DataFrame) -> DataFrame:
    """Count each session's quotes that were lost, delivered once or duplicated in its topic.

    Both sides are aggregated by quote key before the join, so duplicates on either side do not
    cause join fan-out.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    join_keys = ["topic", *_QUOTE_KEY_COLUMNS]
    has_multiple_positions = has_multiple_values("partition_no") | has_multiple_values(
        "log_offset"
    )
    logged = (
        _quotes_with_complete_key(log)
        .groupBy(join_keys)
        .agg(has_multiple_positions.alias("repeated"))
    )
    topics = sessions.select("session_id", "topic")
    sent = (
        _quotes_with_complete_key(
            join_lookup(frames, topics, ["session_id"], "inner", ["frame_no"])
        )
        .select(*FRAME_POSITION.columns, *join_keys)
        .distinct()
        .groupBy("session_id", *join_keys)
        .agg(count("*").alias("frames"), F.min("frame_no").alias("first_frame"))
    )
    joined = salted_join(
        materialize(sent, "sent-quotes"), logged, join_keys, "left", ["session_id"]
    )
    is_duplicated = col("repeated")
    return joined.groupBy("session_id", "topic").agg(
        F.sum("frames").alias("quotes"),
        _count_frames_if(is_duplicated.isNull()).alias("lost"),
        _count_frames_if(~is_duplicated).alias("delivered_once"),
        _count_frames_if(is_duplicated).alias("duplicated"),
        F.min(when(is_duplicated.isNull(), col("first_frame"))).alias(
            "first_lost_frame"
        ),
    )


def feed_subscription_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every recorded connection's frames against its subscription."""
    return audit_subscriptions(
        recorded_feed(data_dir).read(spark),
        read_dataset(spark, data_dir, "feed_sessions"),
        read_dataset(spark, data_dir, "market_symbols"),
    )


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recorded quotes that never reached the log, or reached it more than once."""
    return audit_delivery(
        recorded_feed(data_dir).read(spark),
        read_dataset(spark, data_dir, "feed_sessions"),
        recorded_log(data_dir).read(spark),
    )
