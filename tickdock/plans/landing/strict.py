"""Ingest the log with the ``FAIL`` bad-record policy, and report progress per partition."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tickdock.operators.messages import project_messages
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.streaming.policies import (
    IngestionHaltedError,
    BadRecordPolicy,
    is_before_halt,
)
from tickdock.vocabulary import QUOTE_TOPIC

_LOG = logging.getLogger(__name__)


class StrictKeyedListener(KeyedListener):
    """A keyed listener that halts each partition at its first bad record."""

    def __init__(self, spark: SparkSession, source: RecordSource, target: str):
        super().__init__(spark, source, target, BadRecordPolicy.FAIL)

    def report(self) -> DataFrame:
        """Report ingestion progress per partition for a run that has caught up.

        The report identifies the first bad record, counts the records ingested before it and their
        distinct keys, and counts the blocked records, including the bad one.
        """
        marked_df = self.halts.mark(self.source.scan(self.spark))
        is_ingested = is_before_halt(self.position)
        masked_df = marked_df.withColumn(
            "msg_value", when(is_ingested, col("msg_value"))
        )
        parsed_df = project_messages(masked_df, fields=())
        halt_cols = [
            col("halted_at").alias("failed_offset"),
            col("halt_reason").alias("reason"),
        ]
        landed_key = when(is_ingested, col("row_key")).alias("landed_key")
        records = parsed_df.select(
            *self.position.columns, *halt_cols, landed_key
        ).distinct()
        return records.groupBy(*self.position.lane, "failed_offset", "reason").agg(
            count("landed_key").alias("landed"),
            count_distinct("landed_key").alias("row_keys"),
            count_if(col("landed_key").isNull()).alias("held_back"),
        )


def land_keyed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each quote topic partition up to its first bad record, and report where it halted."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    listener = StrictKeyedListener(spark, source, scratch_folder(spark, "keyed-strict"))
    try:
        listener.run()
    except IngestionHaltedError as exc:
        _LOG.warning("%s", exc)
    return listener.report().drop("topic")
