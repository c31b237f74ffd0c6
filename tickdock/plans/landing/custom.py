"""Apply a user-defined function to each record of the stream and write it to a custom sink."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, udf
from pyspark.sql.types import DataType

from tickdock.operators.messages import message_text
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.locations import Location
from tickdock.stores.receipts import append_idempotent, receipt_notes
from tickdock.stores.tables import Layout
from tickdock.streaming.jobs import StreamJob
from tickdock.streaming.sinks import ParquetFolderSink, RecordSink, deliver
from tickdock.vocabulary import QUOTE_TOPIC


class CustomListener(StreamJob):
    """Apply ``function`` to each record's text and send the position and result to a sink.

    The result is in the ``mapped`` column, typed as ``result_type``. Duplicate rows and records
    from completed batches are skipped. A sink failure fails the run, and the next run retries the
    batch with the same partitioning. :attr:`deliveries` stores each completed batch's record count.
    """

    name = "custom"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        function: Callable[[str], Any],
        result_type: DataType | str,
        make_sink: Callable[[], RecordSink],
    ):
        super().__init__(spark, source, target)
        self.function = udf(function, result_type, useArrow=True)
        self.make_sink = make_sink
        layout = Layout("records bigint", notes=receipt_notes(self.position))
        self.deliveries = self.open_table(f"{self.name}_deliveries", layout)

    def prepare(self, records: DataFrame) -> DataFrame:
        non_null_df = records.filter(col("msg_value").isNotNull())
        return non_null_df.select(*self.position.origin, message_text().alias("text"))

    def write(self, batch: DataFrame) -> None:
        append_idempotent(self.deliveries, batch, self.position, self._deliver)

    def _deliver(self, new_df: DataFrame) -> DataFrame:
        batch_no = self.deliveries.read().count() + 1
        # Save the partition count so a retry is partitioned identically, even on another cluster.
        marker = self.store.root / f"_{self.name}_parts" / str(batch_no)
        if not (is_retry := marker.exists()):
            parallelism = self.spark.sparkContext.defaultParallelism
            marker.write_text(str(max(parallelism, new_df.rdd.getNumPartitions())))
        deduped_df = new_df.repartition(
            int(marker.read_text()), *self.position.columns
        ).distinct()
        mapped_df = deduped_df.select(
            *self.position.columns, self.function("text").alias("mapped")
        )
        deliver(mapped_df, self.make_sink, batch_no, is_retry)
        return new_df.agg(count_distinct(*self.position.columns).alias("records"))


def custom_map_and_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each message's code points with a UDF and return the sink's output."""
    target = scratch_folder(spark, "custom")
    output_dir = Location(spark, target) / "lengths"
    output_dir.make_folder()
    sink_schema = pa.schema(
        {"partition_no": "int32", "log_offset": "int64", "mapped": "string"}
    )
    CustomListener(
        spark,
        recorded_log(data_dir, QUOTE_TOPIC),
        target,
        function=lambda text: str(len(text)),
        result_type="string",
        make_sink=partial(ParquetFolderSink, output_dir.uri(), sink_schema),
    ).run()
    reader = spark.read.schema("partition_no int, log_offset bigint, mapped string")
    return reader.parquet(output_dir.path)
