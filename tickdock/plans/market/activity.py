"""Aggregate daily quote activity by venue, by pair, by both and in total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from tickdock.functions.times import utc_day
from tickdock.operators.joins import join_lookup
from tickdock.operators.medians import compute_exact_medians
from tickdock.operators.quotes import pair_name, spread_bps, get_stored_quotes
from tickdock.session import materialize
from tickdock.sources.datasets import read_dataset
from tickdock.vocabulary import UNLISTED

ROLLUP_LABEL = "*"

# The grouping dimensions for each grain.
_GRAINS = {
    "venue_pair": ("venue", "pair"),
    "venue": ("venue",),
    "pair": ("pair",),
    "total": (),
}
_GROUP_COLUMNS = ["quote_day", "grain", "venue", "pair"]


def _group_key_for_grain(grain: str) -> Column:
    def label_dimension(dimension: str) -> Column:
        value = (
            coalesce(dimension, lit(UNLISTED))
            if dimension in _GRAINS[grain]
            else lit(ROLLUP_LABEL)
        )
        return value.alias(dimension)

    return struct(
        lit(grain).alias("grain"), label_dimension("venue"), label_dimension("pair")
    )


def _explode_grains(df: DataFrame, symbols: DataFrame, spread_by: str) -> DataFrame:
    """Explode each row into one row per grain, with the group key for its ``symbol_id``."""
    symbol_lookup = symbols.select("symbol_id", "venue", pair_name().alias("pair"))
    joined = join_lookup(df, symbol_lookup, ["symbol_id"], "left", [spread_by])
    return joined.select(
        *df.columns, inline(array(*map(_group_key_for_grain, _GRAINS)))
    )


def build_activity_cube(quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the quote count, distinct symbol count and exact median spread for each group."""
    spreads = quotes.groupBy(
        utc_day(col("at")).alias("quote_day"), "symbol_id", spread_bps().alias("value")
    ).agg(count("*").alias("weight"))
    spreads = materialize(spreads, "spreads")

    daily_symbol_counts = spreads.groupBy("quote_day", "symbol_id").agg(
        F.sum("weight").alias("quotes")
    )
    counts = (
        _explode_grains(daily_symbol_counts, symbols, spread_by="quote_day")
        .groupBy(_GROUP_COLUMNS)
        .agg(F.sum("quotes").alias("quotes"), count("*").alias("symbols"))
    )
    medians = compute_exact_medians(
        _explode_grains(spreads, symbols, spread_by="value"), _GROUP_COLUMNS
    )
    return counts.join(medians, _GROUP_COLUMNS).withColumnRenamed(
        "median", "median_spread_bps"
    )


def market_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's stored quotes by venue, by pair, by both and in total."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return build_activity_cube(quotes, read_dataset(spark, data_dir, "market_symbols"))
