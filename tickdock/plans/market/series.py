"""Per-symbol time series, partitioned by time block so no task holds a symbol's full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickdock.functions.numbers import floor_to
from tickdock.functions.times import MAX_MICROS, HOUR, MINUTE
from tickdock.operators.joins import salted_join, sample_rows
from tickdock.operators.ordered import (
    with_running_values,
    last_before,
    next_value,
    time_block,
    as_of_join,
)
from tickdock.operators.quotes import spread_bps, get_stored_quotes, drop_crossed_quotes
from tickdock.sources.datasets import read_dataset

FORWARD_FILL_MINUTES = 15
MAX_QUOTE_DURATION = MINUTE


def quotes_as_of(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its symbol's latest quote at or before ``as_of``, with no age limit."""
    as_of = unix_micros("as_of")
    lookups = requests.select(
        "request_id", "symbol_id", "as_of", coalesce(as_of, lit(MAX_MICROS)).alias("at")
    )
    events = quotes.select(
        "symbol_id",
        "at",
        col("tick").alias("rank"),
        struct("row_key", "bid", "ask", "at").alias("quote"),
    )
    last_quote = last_before(col("quote"))
    block = time_block(sample_rows(lookups.select("at").union(events.select("at"))))
    matches = as_of_join(lookups, events, ["symbol_id"], block, last_quote)
    return salted_join(
        lookups, matches, ["symbol_id", "at"], "left", ["request_id"]
    ).select(
        "request_id",
        col("answer.row_key").alias("quote_key"),
        col("answer.bid").alias("bid_price"),
        col("answer.ask").alias("ask_price"),
        (as_of - col("answer.at")).alias("age_us"),
    )


def resample_to_minutes(
    quotes: DataFrame, fill_minutes: int = FORWARD_FILL_MINUTES
) -> DataFrame:
    """Forward-fill each symbol's mid onto a minute grid while it is under ``fill_minutes`` old.

    Only the latest quote at each minute boundary can appear, so the rest are dropped first.
    """
    latest_aggs = [max_by(name, "tick").alias(name) for name in ("mid", "tick", "at")]
    first_minute = -floor_to(-col("at"), MINUTE)
    candidates = quotes.groupBy("symbol_id", first_minute.alias("minute")).agg(
        *latest_aggs
    )
    fill_range = sequence(
        "minute", col("minute") + (fill_minutes - 1) * MINUTE, lit(MINUTE)
    )
    return (
        candidates.withColumn("minute", explode(fill_range))
        .groupBy("symbol_id", "minute")
        .agg(*latest_aggs)
        .select(
            "symbol_id",
            timestamp_micros("minute").alias("grid_time"),
            "mid",
            (col("minute") - col("at")).alias("age_us"),
        )
    )


def compute_hourly_time_weighted_averages(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted mid and spread of uncrossed quotes per symbol and UTC hour.

    A quote is in effect until its symbol's next quote, for at most a minute, and may span an hour
    boundary.
    """
    quotes_with_next = with_running_values(
        drop_crossed_quotes(quotes).select(
            "symbol_id", "at", "tick", "mid", spread_bps().alias("spread")
        ),
        keys=["symbol_id"],
        order=["tick"],
        block=time_block(sample_rows(quotes)),
        next_at=next_value(col("at")),
    )
    quote_hour = floor_to(col("at"), HOUR)
    hour = col("hour")
    valid_until = least("next_at", col("at") + MAX_QUOTE_DURATION, hour + HOUR)
    duration = col("stood")
    total_duration = F.sum("stood")
    return (
        quotes_with_next.withColumn(
            "hour", explode(array(quote_hour, quote_hour + HOUR))
        )
        .withColumn("stood", valid_until - greatest("at", hour))
        .filter(duration > 0)
        .groupBy("symbol_id", timestamp_micros(hour).alias("hour_start"))
        .agg(
            total_duration.alias("covered_us"),
            (F.sum(col("mid") * duration) / total_duration).alias("mean_mid"),
            (F.sum(col("spread") * duration) / total_duration).alias("mean_spread_bps"),
        )
    )


def quote_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored quote in effect at each read request's ``as_of`` time."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return quotes_as_of(quotes, read_dataset(spark, data_dir, "read_requests"))


def quote_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored quotes to one-minute series, forward-filling short gaps."""
    return resample_to_minutes(
        get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    )


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly time-weighted spread and mid from the stored quotes."""
    return compute_hourly_time_weighted_averages(
        get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    )
