"""Run the keyed, wide-column and document listeners on one topic, with separate checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, lit

from tickdock.plans.landing.documents import DocumentListener
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.plans.landing.wide import WideColumnListener
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.streaming.jobs import run_concurrently
from tickdock.vocabulary import QUOTE_TOPIC

StoreListener = KeyedListener | WideColumnListener | DocumentListener


def run_three_listeners(
    spark: SparkSession, source: RecordSource, target: str, interval: str | None = None
) -> list[StoreListener]:
    """Run the three listeners to termination and return them. A failure in one stops no others."""
    listener_classes = (KeyedListener, WideColumnListener, DocumentListener)
    listeners = [cls(spark, source, target).track_reads() for cls in listener_classes]
    run_concurrently(listeners, interval)
    return listeners


def summarize_landing_counts(listeners: Sequence[StoreListener]) -> DataFrame:
    """Count records read, records rejected and rows stored per listener and partition."""
    metrics = ("records_read", "rejected", "entries")
    metric_dfs = []
    for listener in listeners:
        tables = (listener.reads, listener.dead_letters, listener.table)
        count_exprs = (bit_count("bits"), lit(1), lit(1))
        target = lit(listener.name).alias("target")
        metric_dfs += [
            table.read().select(target, "partition_no", count_expr.alias(metric))
            for table, count_expr, metric in zip(tables, count_exprs, metrics)
        ]
    counts_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    return counts_df.groupBy("target", "partition_no").agg(
        *(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metrics)
    )


def land_three_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic into all three stores concurrently; return counts by partition."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    return summarize_landing_counts(
        run_three_listeners(spark, source, scratch_folder(spark, "three-stores"))
    )
