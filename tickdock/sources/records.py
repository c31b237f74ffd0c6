"""Record sources that support streaming and batch reads with the same schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickdock.operators.execution import ensure_parallelism
from tickdock.sources.datasets import SCHEMAS, dataset_path
from tickdock.sources.positions import FRAME_POSITION, LOG_POSITION, Position
from tickdock.stores.locations import Location

# A file backlog is processed in micro-batches of this size, which limits how much a job caches.
DEFAULT_BATCH_BYTES = 256 * 2**30
# By default, a file stream silently skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


class RecordSource(ABC):
    """Base class for record sources. Reads start from the earliest record."""

    position: Position

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame whose micro-batches can be passed to :meth:`records_of`."""

    @abstractmethod
    def scan(self, spark: SparkSession) -> DataFrame:
        """Batch-read the available records with their source partitioning."""

    def records_of(self, batch: DataFrame) -> DataFrame:
        """Convert a micro-batch to records. By default, return the batch unchanged."""
        return batch

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the available records with enough partitions to decode on all cores."""
        return ensure_parallelism(self.scan(spark), self.position.columns)


def log_schema(position: Position) -> str:
    """Return the schema of a log whose records are identified by ``position``."""
    topic_field = "" if "topic" in position.columns else ", topic string"
    return f"{position.origin_schema}{topic_field}, msg_key binary, msg_value binary"


def _stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if Location(spark, path).is_file():
        # File streams require a folder or a glob, so match a single file with a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class ParquetLog(RecordSource):
    """A log stored as Parquet files. Reads all topics if ``topics`` is empty."""

    path: str
    topics: Sequence[str] = ()
    position: Position = LOG_POSITION
    batch_bytes: int | None = DEFAULT_BATCH_BYTES

    def stream(self, spark: SparkSession) -> DataFrame:
        schema = log_schema(self.position)
        return self._subscribed(
            _stream_parquet(spark, self.path, schema, self.batch_bytes)
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        return self._subscribed(
            spark.read.schema(log_schema(self.position)).parquet(self.path)
        )

    def _subscribed(self, log: DataFrame) -> DataFrame:
        return log.filter(col("topic").isin(*self.topics)) if self.topics else log


@dataclass(frozen=True)
class KafkaLog(RecordSource):
    """A source that reads Kafka topics. Requires Spark's Kafka connector on the classpath.

    ``group`` is the consumer group id; each job still tracks its own offsets.
    ``options`` are passed to the connector unchanged, e.g. credentials or an offset range.
    """

    servers: str
    topics: Sequence[str]
    batch_records: int = 1_000_000_000
    options: Mapping[str, str] = field(default_factory=dict)
    group: str | None = None
    position = LOG_POSITION

    def connector_options(self) -> dict[str, str]:
        """Return the connector options shared by streaming and batch reads."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": "earliest",
            # Split skewed Kafka partitions across multiple tasks.
            "maxRecordsPerPartition": "500000",
            **({"kafka.group.id": self.group} if self.group else {}),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.batch_records
        )
        return self.as_records(reader.options(**self.connector_options()).load())

    def scan(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka")
        return self.as_records(reader.options(**self.connector_options()).load())

    @staticmethod
    def as_records(messages: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the record schema."""
        return messages.select(
            "topic",
            col("partition").alias("partition_no"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("log_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class RecordedFeed(RecordSource):
    """Quote feed frames stored as Parquet files. ``log_time`` is when a frame was received."""

    path: str
    batch_bytes: int | None = DEFAULT_BATCH_BYTES
    position = FRAME_POSITION

    def stream(self, spark: SparkSession) -> DataFrame:
        frames = _stream_parquet(
            spark, self.path, SCHEMAS["feed_frames"], self.batch_bytes
        )
        return self.as_records(frames)

    def scan(self, spark: SparkSession) -> DataFrame:
        return self.as_records(
            spark.read.schema(SCHEMAS["feed_frames"]).parquet(self.path)
        )

    @staticmethod
    def as_records(frames: DataFrame) -> DataFrame:
        """Map feed frames to the record schema."""
        return frames.select(
            *FRAME_POSITION.columns,
            col("received_at").alias("log_time"),
            col("payload").cast("binary").alias("msg_value"),
        )


def recorded_log(data_dir: str, *topics: str) -> ParquetLog:
    """Return a source for the log in ``data_dir``, filtered to ``topics`` if any are given."""
    return ParquetLog(dataset_path(data_dir, "topic_log"), topics)


def recorded_feed(data_dir: str) -> RecordedFeed:
    """Return a source for the feed frames in ``data_dir``."""
    return RecordedFeed(dataset_path(data_dir, "feed_frames"))
