"""Relay a published log to a message broker."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, row_number

from tickdock.functions.numbers import floor_div
from tickdock.operators.joins import join_lookup
from tickdock.plans.publishing.records import PublishedLog
from tickdock.plans.publishing.skipping import SkippingPublisher
from tickdock.session import materialize, scratch_folder
from tickdock.sources.records import recorded_feed
from tickdock.stores.connectors import Connector, kafka_messages
from tickdock.streaming.jobs import SingleWriteJob

RECORDS_PER_CHUNK = 2**22


class BrokerRelay(SingleWriteJob):
    """Send committed records to their topics with at-least-once delivery, like Spark's Kafka sink.

    Send order determines the last write for each key downstream. To preserve it, a single task
    sends all of a session's records in a batch, ordered by ``frame_no``. Logs with sequence numbers
    are instead partitioned by producer and ordered by ``send_no``. A sender with more than
    ``stretch_records`` records is split into chunks that are sent sequentially.
    """

    name = "relay"

    def __init__(
        self,
        spark: SparkSession,
        source: PublishedLog,
        target: str,
        broker: Connector,
        stretch_records: int = RECORDS_PER_CHUNK,
    ):
        super().__init__(spark, source, target)
        self.broker = broker
        self.stretch_records = stretch_records

    def prepare(self, records: DataFrame) -> DataFrame:
        sender = concat(lit("session "), "session_id")
        sequence_no = col("frame_no")
        if "send_no" in records.columns:
            sender = coalesce(concat(lit("producer "), "producer_id"), sender)
            sequence_no = coalesce("send_no", sequence_no)
        block = floor_div(sequence_no, self.stretch_records)
        return records.withColumns(
            {"sender": sender, "turn": sequence_no, "block": block}
        )

    def _stretches(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch in chunks, where chunk N contains the Nth block of every sender."""
        block_rank = row_number().over(Window.partitionBy("sender").orderBy("block"))
        blocks = (
            batch.select("sender", "block").distinct().withColumn("stretch", block_rank)
        )
        num_chunks = blocks.agg(F.max("stretch")).first()[0] or 1
        if num_chunks == 1:
            yield batch
            return
        chunk_lookup = materialize(blocks, "blocks")
        staging_dir = scratch_folder(self.spark, "stretches")
        chunked = join_lookup(
            batch, chunk_lookup, ["sender", "block"], "inner", spread_by=["turn"]
        )
        chunked.write.partitionBy("stretch").parquet(staging_dir)
        for chunk_no in range(1, num_chunks + 1):
            yield self.spark.read.schema(batch.schema).parquet(
                f"{staging_dir}/stretch={chunk_no}"
            )

    def write(self, batch: DataFrame) -> None:
        for chunk in self._stretches(batch):
            sorted_chunk = chunk.repartition("sender").sortWithinPartitions(
                "sender", "turn"
            )
            self.broker.append(kafka_messages(sorted_chunk))


def relay_published_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and relay the recorded frames, then return the messages a broker would receive.

    A Parquet directory simulates the broker through the same connector interface.
    """
    target = scratch_folder(spark, "relay")
    publisher = SkippingPublisher(spark, recorded_feed(data_dir), target).run()
    broker = Connector("parquet", {"path": f"{target}/broker"})
    BrokerRelay(spark, PublishedLog(publisher.log.path), target, broker).run()
    return broker.read(spark).withColumns(
        {c: col(c).cast("string") for c in ("key", "value")}
    )
