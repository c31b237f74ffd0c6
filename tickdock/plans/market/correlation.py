"""Pairwise correlation of symbol returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log, when

from tickdock.functions.numbers import floor_div
from tickdock.functions.times import MINUTE
from tickdock.operators.correlation import compute_correlations
from tickdock.operators.quotes import get_closing_quotes, get_stored_quotes
from tickdock.sources.datasets import read_dataset

MIN_COMMON_MINUTES = 3


def compute_minute_returns(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's log return (``change``) between the closes of consecutive minutes."""
    # Emit each close twice: as the end price of its own minute and the start price of the next.
    closes = get_closing_quotes(quotes, MINUTE).withColumn(
        "ahead", explode(lit([0, 1]))
    )
    close, previous_close = (
        F.max(when(col("ahead") == shift, col("mid"))) for shift in (0, 1)
    )
    minute_no = floor_div(col("period"), MINUTE) + col("ahead")
    return (
        closes.groupBy("symbol_id", minute_no.alias("minute_no"))
        .agg(log(close / previous_close).alias("change"))
        .filter(col("change").isNotNull())
    )


def correlate_returns(quotes: DataFrame) -> DataFrame:
    """Correlate one-minute returns pairwise for symbols with at least three minutes in common."""
    return (
        compute_correlations(
            compute_minute_returns(quotes).toDF("name", "time", "value")
        )
        .toDF("symbol_a", "symbol_b", "minutes", "correlation")
        .filter(col("minutes") >= MIN_COMMON_MINUTES)
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the one-minute returns of the symbols in the stored quotes."""
    return correlate_returns(
        get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    )
