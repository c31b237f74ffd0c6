"""Price movement metrics: volatility, drawdown, spikes and daily top movers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    last,
    lead,
    log,
    max_by,
    min_by,
    row_number,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from tickdock.functions.numbers import floor_to
from tickdock.functions.times import MINUTE, utc_day
from tickdock.operators.execution import evaluate_once
from tickdock.operators.joins import sample_rows
from tickdock.operators.ordered import time_block, with_recent_values
from tickdock.operators.quotes import get_stored_quotes
from tickdock.sources.datasets import read_dataset

BASELINE_QUOTES = 20
MIN_BASELINE_QUOTES = 5
NORMAL_RATIO_BOUNDS = (0.9, 1.1)
MOVERS_PER_DAY = 10


def _drawdown(peak: Column, price: Column) -> Column:
    return (peak - price) / peak


def compute_daily_volatility(quotes: DataFrame) -> DataFrame:
    """Return the volatility of one-minute returns and the maximum drawdown per symbol and day.

    The maximum drawdown starts from a peak in either the same period or an earlier one. Quotes are
    therefore sorted only within periods of a minute or less, and the daily window runs over
    per-period aggregates.
    """
    period_window = Window.partitionBy("symbol_id", "period").orderBy("tick")
    running_peak = F.max("mid").over(
        period_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    period_stats = (
        quotes.withColumn("period", time_block(sample_rows(quotes)))
        .withColumn("fall", _drawdown(running_peak, col("mid")))
        .groupBy("symbol_id", "period")
        .agg(
            max_by("mid", "tick").alias("close"),
            F.max("mid").alias("high"),
            F.min("mid").alias("low"),
            F.max("fall").alias("fall"),
        )
        .withColumn("quote_day", utc_day(col("period")))
    )
    day_window = Window.partitionBy("symbol_id", "quote_day").orderBy("period")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    minute = floor_to(col("period"), MINUTE)
    current_close = col("closing")
    is_last_in_minute = ~lead(minute).over(day_window).eqNullSafe(minute)
    previous_close = last(current_close, ignorenulls=True).over(preceding_window)
    is_consecutive = previous_close["minute"] == minute - MINUTE
    metric_cols = {
        "change": when(
            is_consecutive, log(current_close["close"] / previous_close["close"])
        ),
        "fall": greatest(
            "fall", _drawdown(F.max("high").over(preceding_window), col("low"))
        ),
    }
    minute_close = when(is_last_in_minute, struct(minute.alias("minute"), "close"))
    return (
        period_stats.withColumn("closing", minute_close)
        .withColumns(metric_cols)
        .groupBy("symbol_id", "quote_day")
        .agg(
            count("change").alias("return_count"),
            sqrt(F.sum(col("change") * col("change"))).alias("volatility"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def find_price_spikes(quotes: DataFrame) -> DataFrame:
    """Return quotes whose mid deviates over 10% from the median of the symbol's previous 20."""
    prices = quotes.select("row_key", "symbol_id", "at", "tick", "mid")
    block = time_block(sample_rows(quotes))
    history = with_recent_values(
        prices, ["symbol_id"], "tick", block, "mid", BASELINE_QUOTES
    )
    history_size = size("recent")
    lower_median, upper_median = (
        get("recent", shiftright(n, 1)) for n in (history_size - 1, history_size)
    )
    return (
        evaluate_once(history, recent=sort_array("recent"))
        .filter(history_size >= MIN_BASELINE_QUOTES)
        .select(
            "row_key",
            "symbol_id",
            "mid",
            ((lower_median + upper_median) / 2).alias("baseline"),
        )
        .withColumn("ratio", col("mid") / col("baseline"))
        .filter(~col("ratio").between(*NORMAL_RATIO_BOUNDS))
    )


def rank_daily_movers(quotes: DataFrame, top_n: int = MOVERS_PER_DAY) -> DataFrame:
    """Return each UTC day's ``top_n`` symbols by absolute open-to-close mid price return."""
    relative_change = col("relative_change")
    rank_window = Window.partitionBy("quote_day").orderBy(
        F.abs(relative_change).desc(), "symbol_id"
    )
    return (
        quotes.groupBy(utc_day(col("at")).alias("quote_day"), "symbol_id")
        .agg(
            min_by("mid", "tick").alias("open_mid"),
            max_by("mid", "tick").alias("close_mid"),
            count("*").alias("quotes"),
        )
        .filter(col("quotes") >= 2)
        .withColumn(
            "relative_change", (col("close_mid") - col("open_mid")) / col("open_mid")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "quote_day", "place", "symbol_id", "open_mid", "close_mid", relative_change
        )
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown from stored quotes."""
    return compute_daily_volatility(
        get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored quotes whose price is an outlier relative to their symbol's rolling median."""
    return find_price_spikes(
        get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten symbols with the largest price change in the stored quotes."""
    return rank_daily_movers(
        get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    )
