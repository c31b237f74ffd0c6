"""Exponential moving average (EMA) over irregularly spaced quotes, without a sequential scan.

The recurrence ``smoothed = w * previous + (1 - w) * mid`` is linear, so it unrolls into a sum of
time-decayed contributions from each quote. That sum can be split anywhere, so it is computed in
stages: within each period of a minute or less, across an hour's periods, and then across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from tickdock.functions.numbers import floor_to
from tickdock.functions.times import HOUR, MINUTE
from tickdock.operators.execution import add_optimizer_barrier
from tickdock.operators.joins import sample_rows
from tickdock.operators.ordered import with_running_values, last_before, time_block
from tickdock.operators.quotes import get_stored_quotes
from tickdock.sources.datasets import read_dataset

HALF_LIFE = MINUTE

# After this many half-lives a double weight underflows to zero, so older quotes cannot contribute.
_DECAY_HORIZON = 1080 * HALF_LIFE


def _decay_factor(elapsed: Column) -> Column:
    return F.pow(0.5, elapsed / HALF_LIFE)


def _with_in_period_contributions(quotes: DataFrame) -> DataFrame:
    """Add ``in_period``: the running EMA contribution of the period's quotes after the first."""
    at = col("at")
    period_window = Window.partitionBy("symbol_id", "period").orderBy("tick")
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap = coalesce(at - lag(at).over(period_window), lit(0))
    weight = _decay_factor(at - col("period"))
    period = time_block(sample_rows(quotes)).alias("period")
    return (
        quotes.select("row_key", "symbol_id", "at", "tick", "mid", period)
        .withColumn("added", (1 - _decay_factor(gap)) * col("mid") / weight)
        .withColumn("in_period", F.sum("added").over(running_window) * weight)
        .drop("added")
    )


def _compute_period_totals(quotes: DataFrame) -> DataFrame:
    """Return the contribution of each period's first quote and of the whole period (``added``).

    The latter is scaled to the start of the hour, so that the periods of an hour can be summed.
    """
    hour = col("hour")
    first_at = col("first_at")
    last_at = col("last_at")
    periods = quotes.groupBy("symbol_id", "period").agg(
        floor_to(col("period"), HOUR).alias("hour"),
        F.min("at").alias("first_at"),
        min_by("mid", "tick").alias("first_mid"),
        F.max("at").alias("last_at"),
        max_by("in_period", "tick").alias("in_period"),
    )
    previous_weight = coalesce(_decay_factor(first_at - col("previous_at")), lit(0.0))
    first_contribution = col("first_added") / _decay_factor(first_at - hour)
    other_contributions = col("in_period") / _decay_factor(last_at - hour)
    return (
        with_running_values(
            periods, ["symbol_id"], ["period"], hour, previous_at=last_before(last_at)
        )
        .withColumn("first_added", (1 - previous_weight) * col("first_mid"))
        .withColumn("added", first_contribution + other_contributions)
    )


def _compute_hourly_carryover(periods: DataFrame) -> DataFrame:
    """Return the sum of earlier hours' contributions, decayed to the start of each hour."""
    hour = col("hour")
    lookback = (
        Window.partitionBy("symbol_id")
        .orderBy(hour)
        .rangeBetween(-_DECAY_HORIZON - HOUR, -1)
    )
    carryover = aggregate(
        collect_list(struct("hour", "added")).over(lookback),
        lit(0.0),
        lambda acc, prior: acc + prior["added"] * _decay_factor(hour - prior["hour"]),
    )
    hourly_totals = periods.groupBy("symbol_id", "hour").agg(
        F.sum("added").alias("added")
    )
    return hourly_totals.select("symbol_id", "hour", carryover.alias("inherited"))


def _get_period_start_prices(periods: DataFrame) -> DataFrame:
    """Return the smoothed price at the first quote of each period, and that quote's time."""
    hour_window = Window.partitionBy("symbol_id", "hour").orderBy("period")
    in_hour_total = F.sum("added").over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_total = col("inherited") + coalesce(in_hour_total, lit(0.0))
    start_price = prior_total * _decay_factor(col("first_at") - col("hour")) + col(
        "first_added"
    )
    return periods.join(
        _compute_hourly_carryover(periods), ["symbol_id", "hour"]
    ).select("symbol_id", "period", "first_at", start_price.alias("opening"))


def compute_ema_prices(quotes: DataFrame) -> DataFrame:
    """Compute ``smoothed`` at each quote: the EMA of its symbol's mid, with a one-minute half-life."""
    contributions = _with_in_period_contributions(quotes)
    start_prices = _get_period_start_prices(
        _compute_period_totals(add_optimizer_barrier(contributions))
    )
    smoothed = col("opening") * _decay_factor(col("at") - col("first_at")) + col(
        "in_period"
    )
    return contributions.join(start_prices, ["symbol_id", "period"], "left").select(
        "row_key", "symbol_id", "mid", smoothed.alias("smoothed")
    )


def smoothed_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMA of each symbol's mid price over its full stored history."""
    return compute_ema_prices(
        get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    )
