"""Shared publisher helpers for validating frames and converting them to log records."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from tickdock.functions.canonical_json import canonical_json
from tickdock.operators.messages import NOT_OBJECT, decode_messages, message_text
from tickdock.sources.positions import FRAME_POSITION
from tickdock.sources.records import UNLIMITED_FILE_AGE, RecordSource
from tickdock.stores.commits import Commit, CommitLog
from tickdock.stores.locations import Location
from tickdock.stores.tables import ROWS, Namespace


def validate_frames(frames: DataFrame, objects_only: bool) -> DataFrame:
    """Add a ``reason`` column with each frame's validation error, or null if it is valid.

    A frame must decode to text and be strict JSON. With ``objects_only``, it must be a JSON object.
    """
    decode_error = col("fault")
    reason = decode_error if objects_only else nullif(decode_error, lit(NOT_OBJECT))
    return decode_messages(frames).select(*frames.columns, reason.alias("reason"))


def to_log_records(
    frames: DataFrame, topic: str, key: bytes | None = None
) -> DataFrame:
    """Convert frames to log records by adding a topic and a message key.

    A broker distributes null keys across partitions but routes equal keys to the same partition.
    """
    return frames.withColumns({"topic": lit(topic), "msg_key": lit(key).cast("binary")})


def rewritten(frames: DataFrame) -> DataFrame:
    """Canonicalize each frame's payload, which must be valid JSON."""
    return frames.withColumn("msg_value", canonical_json(message_text()).cast("binary"))


def decode_records(records: DataFrame) -> DataFrame:
    """Cast the key and value of published records to strings and drop ``log_time``."""
    string_columns = {
        name: col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return records.withColumns(string_columns).drop("log_time")


@dataclass(frozen=True)
class PublishedLog(RecordSource):
    """Source that reads only the committed records of a publisher's table, each exactly once.

    The stream tails the table's numbered commit manifests, which appear only after a write
    completes.
    """

    path: str
    batch_commits: int = 1000
    position = FRAME_POSITION

    def stream(self, spark: SparkSession) -> DataFrame:
        manifest_dir = CommitLog(Location(spark, self.path)).listings
        manifest_dir.make_folder()
        reader = spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=self.batch_commits
        )
        return reader.text(f"{manifest_dir.path}/*.json").select("_metadata.file_name")

    def records_of(self, batch: DataFrame) -> DataFrame:
        commit_log = CommitLog(Location(batch.sparkSession, self.path))
        manifest_numbers = (
            int(name.removesuffix(".json")) for (name,) in batch.collect()
        )
        return self._rows(
            commit_log, filter(None, map(commit_log.added_by, manifest_numbers))
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        commit_log = CommitLog(Location(spark, self.path))
        return self._rows(commit_log, commit_log.live())

    @staticmethod
    def _rows(commit_log: CommitLog, commits: Iterable[Commit]) -> DataFrame:
        table_dir = commit_log.root
        columns = Namespace(table_dir.spark, table_dir.parent.path).definition(
            table_dir.name
        )["columns"]
        reader = table_dir.spark.read.schema(", ".join(map(" ".join, columns.items())))
        return reader.parquet(
            *((commit_log.folder(commit) / ROWS).path for commit in commits)
        )
