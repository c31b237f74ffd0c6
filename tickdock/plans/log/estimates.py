"""Capacity estimates from mergeable sketches whose size does not grow with the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    spark_partition_id,
    unix_micros,
)

from tickdock.functions.times import utc_day
from tickdock.operators.joins import join_lookup
from tickdock.operators.messages import landed_messages
from tickdock.operators.quotes import filter_timestamped_quote_messages
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# The quantile rank error is at most 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000
# Tracking this many values keeps the error of each count within 0.1% of total writes.
MAX_TRACKED_VALUES = 2000
HOT_KEY_FRACTION = 0.0075

_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
_KEY_KINDS = ("row_key", "symbol_id")
_MERGE_GROUPS = 512


def estimate_distinct_keys_by_day(log: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct row key counts per topic and UTC day."""
    log_day = utc_day(unix_micros("log_time")).alias("log_day")
    sketches = (
        landed_messages(log, fields=())
        .groupBy("topic", log_day)
        .agg(hll_sketch_agg("row_key", DISTINCT_SKETCH_BITS).alias("keys"))
    )
    cumulative_sketch = hll_union_agg("keys").over(
        Window.partitionBy("topic").orderBy("log_day")
    )
    return sketches.select(
        "topic",
        "log_day",
        hll_sketch_estimate("keys").alias("day_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_to_date"),
    )


def estimate_latency_quantiles(log: DataFrame, symbols: DataFrame) -> DataFrame:
    """Estimate exchange-to-log latency quantiles per venue and UTC day."""
    quotes = (
        filter_timestamped_quote_messages(log)
        .select(*LOG_POSITION.origin, "symbol_id", "at")
        .distinct()
    )
    venues = symbols.select("symbol_id", "venue")
    log_time_us = unix_micros("log_time")
    quantiles = percentile_approx(
        log_time_us - col("at"), [*_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        join_lookup(quotes, venues, ["symbol_id"], "inner", LOG_POSITION.columns)
        .groupBy("venue", utc_day(log_time_us).alias("log_day"))
        .agg(
            count("*").alias("quotes"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_hot_keys(
    log: DataFrame, min_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Estimate write counts for row keys and symbols with at least ``min_fraction`` of all writes.

    The log is scanned once. Per-task sketches are merged in groups first, so no single task has
    to merge a sketch from every other task.
    """

    def call_top_k(phase: str, column: str) -> Column:
        return call_function(
            f"approx_top_k_{phase}", col(column), lit(MAX_TRACKED_VALUES)
        )

    writes = landed_messages(log, fields=()).select(
        "row_key",
        nullif("symbol_id", lit("")).alias("symbol_id"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    sketches = (call_top_k("accumulate", kind).alias(kind) for kind in _KEY_KINDS)
    frequent_keys = inline(call_top_k("estimate", "sketch")).alias(
        "key_value", "writes"
    )
    return (
        writes.groupBy("group")
        .agg(count("*").alias("total"), *sketches)
        .unpivot("total", _KEY_KINDS, "key_kind", "sketch")
        # Without a grouping key, Spark fails to merge these sketches in an empty partition.
        .groupBy("key_kind")
        .agg(
            F.sum("total").alias("total"),
            call_top_k("combine", "sketch").alias("sketch"),
        )
        .select("total", "key_kind", frequent_keys)
        .filter(
            col("key_value").isNotNull()
            & (col("writes") >= min_fraction * col("total"))
        )
        .drop("total")
    )


def approx_distinct_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the keyed table's distinct rows written per day and its cumulative row count."""
    return estimate_distinct_keys_by_day(recorded_log(data_dir).read(spark))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each venue's daily median and tail latency from exchange to log."""
    symbols = read_dataset(spark, data_dir, "market_symbols")
    return estimate_latency_quantiles(recorded_log(data_dir).read(spark), symbols)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row keys and symbols that account for a large share of writes."""
    return estimate_hot_keys(recorded_log(data_dir).read(spark))
