"""Monitor a topic by emitting every received message with a fixed prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from tickdock.operators.messages import message_text
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.tables import Namespace
from tickdock.streaming.console import print_lines
from tickdock.streaming.jobs import trigger_for
from tickdock.vocabulary import QUOTE_TOPIC

PREFIX = "Received: "
FOLDER_NAME = "received"


def start_watch_stream(
    spark: SparkSession,
    source: RecordSource,
    target: str,
    interval: str | None = None,
    console: bool = False,
) -> StreamingQuery:
    """Emit one line per received message, including duplicates, to a directory or the console.

    Each line is written to the ``received`` directory as a JSON object, which preserves its
    position and any embedded line breaks. In console mode, every line is printed by the executors.
    """
    store = Namespace(spark, target)
    non_null_df = source.stream(spark).filter(col("msg_value").isNotNull())
    line = concat(lit(PREFIX), message_text()).alias("line")
    writer = non_null_df.select(*source.position.columns, line).writeStream
    if console:
        writer = writer.foreachBatch(lambda batch, _: print_lines(batch.select("line")))
    else:
        writer = writer.format("json").option("path", (store.root / FOLDER_NAME).path)
    checkpoint = store.checkpoint("console" if console else FOLDER_NAME)
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_for(interval))
        .start()
    )


def print_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic from the earliest offset, and return the emitted lines."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    target = scratch_folder(spark, "watch")
    start_watch_stream(spark, source, target).awaitTermination()
    reader = spark.read.schema("partition_no int, log_offset bigint, line string")
    return reader.json(f"{target}/{FOLDER_NAME}")
