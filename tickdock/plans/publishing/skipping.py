"""Publisher that skips invalid frames and continues processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickdock.plans.publishing.records import (
    to_log_records,
    validate_frames,
    decode_records,
    rewritten,
)
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_feed
from tickdock.stores.layouts import log_layout
from tickdock.stores.receipts import append_idempotent
from tickdock.streaming.jobs import StreamJob
from tickdock.vocabulary import PRICE_TOPIC


class SkippingPublisher(StreamJob):
    """Publish JSON object frames in canonical form and route the rest to the dead-letter table."""

    name = "published"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        topic: str = PRICE_TOPIC,
    ):
        super().__init__(spark, source, target)
        self.topic = topic
        self.log = self.open_table(self.name, log_layout(self.position))
        self.dead_letters = self.open_dead_letters()

    def prepare(self, records: DataFrame) -> DataFrame:
        return validate_frames(records.distinct(), objects_only=True)

    def write(self, batch: DataFrame) -> None:
        valid_records = to_log_records(batch.filter(col("reason").isNull()), self.topic)
        append_idempotent(self.log, valid_records, self.position, rewritten)
        self.dead_letters.upsert(batch.filter(col("reason").isNotNull()))


def publish_feed_skip_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded frames to the price topic, skipping any that are not JSON objects."""
    publisher = SkippingPublisher(
        spark, recorded_feed(data_dir), scratch_folder(spark, "skip-bad")
    )
    return decode_records(publisher.run().log.read())
