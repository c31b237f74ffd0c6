"""Publishers that halt a session at its first invalid frame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    min_by,
    row_number,
    unix_micros,
)

from tickdock.functions.numbers import floor_div
from tickdock.functions.times import HOUR
from tickdock.operators.execution import ensure_parallelism
from tickdock.operators.ordered import counter_block, with_running_values, sum_before
from tickdock.plans.publishing.records import (
    to_log_records,
    validate_frames,
    decode_records,
    rewritten,
)
from tickdock.session import materialize, scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import FRAME_POSITION
from tickdock.sources.records import RecordSource, recorded_feed
from tickdock.stores.layouts import log_layout
from tickdock.stores.receipts import (
    append_idempotent,
    receipt_notes,
    build_receipts,
    unseen,
)
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.streaming.policies import (
    is_before_halt,
    find_first_bad_records,
    with_halts,
)
from tickdock.vocabulary import PRICE_TOPIC, QUOTE_TOPIC

ENDED_SESSIONS_LAYOUT = Layout(
    "session_id bigint, halted_at bigint, halt_reason string",
    key=("session_id",),
    fold=lambda halts: halts.groupBy("session_id").agg(
        F.min("halted_at").alias("halted_at"),
        min_by("halt_reason", "halted_at").alias("halt_reason"),
    ),
)
_BLOCK_KEY = ["session_id", "block"]
_LAST_SENT = "last_sent"
_NUMBERED_LOG_LAYOUT = Layout(
    log_layout(FRAME_POSITION, "producer_id bigint", "send_no bigint").schema,
    notes={
        **receipt_notes(FRAME_POSITION),
        _LAST_SENT: "producer_id bigint, send_no bigint",
    },
)


@dataclass(frozen=True)
class PublishResult:
    """The published ``log`` and the ``ended`` sessions, each with its halt position and reason."""

    log: Table
    ended: Table


def _record_halts_and_filter_frames(
    spark: SparkSession, source: RecordSource, ended_sessions: Table
) -> DataFrame:
    """Record each session's first invalid frame and return the valid frames that precede it."""
    # Both passes share one file listing, so frames arriving between them cannot skip validation.
    frames = source.scan(spark)
    validated = validate_frames(
        ensure_parallelism(frames, FRAME_POSITION.columns), objects_only=False
    )
    ended_sessions.replace(find_first_bad_records(validated, FRAME_POSITION))
    frames_with_halts = with_halts(frames, ended_sessions.read(), FRAME_POSITION)
    return frames_with_halts.filter(is_before_halt(FRAME_POSITION)).select(
        *frames.columns
    )


def publish_until_bad(
    spark: SparkSession, source: RecordSource, target: str, topic: str = PRICE_TOPIC
) -> PublishResult:
    """Publish each session up to its first invalid frame, as canonical JSON with an empty key."""
    namespace = Namespace(spark, target)
    log = namespace.table("published", log_layout(FRAME_POSITION))
    ended_sessions = namespace.table("ended_sessions", ENDED_SESSIONS_LAYOUT)
    frames = _record_halts_and_filter_frames(spark, source, ended_sessions)
    append_idempotent(
        log,
        to_log_records(frames, topic, key=b""),
        FRAME_POSITION,
        _deduplicate_and_canonicalize,
    )
    return PublishResult(log, ended_sessions)


def _deduplicate_and_canonicalize(frames: DataFrame) -> DataFrame:
    return rewritten(frames.distinct())


def _compute_block_offsets(
    frames: DataFrame, sessions: DataFrame, last_sent: DataFrame
) -> DataFrame:
    """Compute each session block's offset, ``before``: its producer's count of earlier frames.

    Only position columns are read, and the running total is computed over one row per block.
    """
    block_sizes = frames.groupBy(*_BLOCK_KEY).agg(
        count_distinct("frame_no").alias("frames")
    )
    opened_micros = unix_micros("opened_at").alias("opened")
    relative_offsets = with_running_values(
        block_sizes.join(
            sessions.select("session_id", "producer_id", opened_micros), "session_id"
        ),
        ["producer_id"],
        ["opened", *_BLOCK_KEY],
        floor_div(col("opened"), HOUR),
        before=sum_before(col("frames")),
    )
    base_offsets = last_sent.groupBy("producer_id").agg(
        F.max("send_no").alias("earlier")
    )
    offset = coalesce("earlier", lit(0)) + col("before")
    block_offsets = relative_offsets.join(
        base_offsets, "producer_id", "left"
    ).withColumn("before", offset)
    return materialize(
        block_offsets.select(*_BLOCK_KEY, "producer_id", "before", "frames"),
        "send-numbers",
    )


def _publish_numbered(log: Table, new_frames: DataFrame, sessions: DataFrame) -> None:
    frames = new_frames.withColumn("block", counter_block(col("frame_no")))
    block_offsets = _compute_block_offsets(frames, sessions, log.read_note(_LAST_SENT))
    rank_in_block = row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("frame_no")
    )
    ranked = (
        frames.repartition(*_BLOCK_KEY).distinct().withColumn("place", rank_in_block)
    )
    frames_with_offsets = ranked.join(block_offsets, _BLOCK_KEY, "left")
    last_send_no = F.max(col("before") + col("frames")).alias("send_no")
    log.append(
        rewritten(
            frames_with_offsets.withColumn("send_no", col("before") + col("place"))
        ),
        receipts=build_receipts(new_frames, FRAME_POSITION),
        last_sent=block_offsets.groupBy("producer_id").agg(last_send_no),
    )


def publish_with_reconnects(
    spark: SparkSession,
    source: RecordSource,
    target: str,
    sessions: DataFrame,
    topic: str = QUOTE_TOPIC,
) -> PublishResult:
    """Publish each producer's sessions in order, each up to its first invalid frame.

    ``send_no`` is a per-producer sequence number that continues across sessions. Frames whose
    session is not in ``sessions`` are still published, with null ``producer_id`` and ``send_no``.
    """
    namespace = Namespace(spark, target)
    log = namespace.table("published", _NUMBERED_LOG_LAYOUT)
    ended_sessions = namespace.table("ended_sessions", ENDED_SESSIONS_LAYOUT)
    frames = to_log_records(
        _record_halts_and_filter_frames(spark, source, ended_sessions), topic
    )
    if (new_frames := unseen(log, frames, FRAME_POSITION)) is not None:
        _publish_numbered(log, new_frames, sessions)
    return PublishResult(log, ended_sessions)


def publish_feed_stop_on_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded sessions to the price topic, each up to its first invalid frame."""
    target = scratch_folder(spark, "stop-on-bad")
    return decode_records(
        publish_until_bad(spark, recorded_feed(data_dir), target).log.read()
    )


def publish_feed_reconnecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded sessions to the quote topic with per-producer sequence numbers."""
    sessions = read_dataset(spark, data_dir, "feed_sessions")
    target = scratch_folder(spark, "reconnecting")
    log = publish_with_reconnects(spark, recorded_feed(data_dir), target, sessions).log
    return decode_records(log.read()).select(
        "session_id",
        "frame_no",
        "producer_id",
        "send_no",
        "topic",
        "msg_key",
        "msg_value",
    )
