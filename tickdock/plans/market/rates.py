"""Multi-hop exchange rates over a conversion graph built from closing quotes."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    min_by,
    struct,
    timestamp_micros,
)

from tickdock.functions.times import DAY, HOUR, utc_day
from tickdock.operators.quotes import (
    get_closing_quotes,
    get_stored_quotes,
    drop_crossed_quotes,
)
from tickdock.session import materialize
from tickdock.sources.datasets import read_dataset

REFERENCE_ASSET = "USD"
MAX_TRADES = 4


def _build_conversion_edges(
    closes: DataFrame, symbols: DataFrame, sell_price_col: str, buy_price_col: str
) -> DataFrame:
    """Return both directed edges per listed symbol's close: ``asset`` to ``into`` at ``rate``."""

    def build_edge(source_col: str, target_col: str, rate: Column) -> Column:
        return struct(
            col(source_col).alias("asset"),
            col(target_col).alias("into"),
            rate.alias("rate"),
        )

    edge_array = array(
        build_edge("base_asset", "quote_asset", col(sell_price_col)),
        build_edge("quote_asset", "base_asset", 1 / col(buy_price_col)),
    )
    edges = closes.join(symbols, "symbol_id").select(
        "period", "symbol_id", inline(edge_array)
    )
    return materialize(edges, "conversions")


def compute_reference_rates(
    quotes: DataFrame, symbols: DataFrame, reference_asset: str = REFERENCE_ASSET
) -> DataFrame:
    """Price each asset in ``reference_asset`` at daily closing mids, using the fewest hops.

    Runs a breadth-first search over all days at once, with one join per hop. Ties between
    equally short paths are broken by the lowest ``symbol_id``.
    """
    edges = _build_conversion_edges(
        get_closing_quotes(quotes, DAY), symbols, "mid", "mid"
    )
    non_reference_edges = edges.filter(col("asset") != reference_asset)
    candidates = non_reference_edges.filter(col("into") == reference_asset).withColumn(
        "worth", lit(1.0)
    )
    rates = None
    for hops in count(1):
        new_rates = candidates.groupBy("period", "asset").agg(
            lit(hops).alias("hops"),
            F.min("symbol_id").alias("via_symbol"),
            min_by(col("rate") * col("worth"), "symbol_id").alias("worth"),
        )
        rates = materialize(
            new_rates if rates is None else rates.union(new_rates), "rates"
        )
        frontier = rates.filter(col("hops") == hops)
        if frontier.isEmpty():
            break
        frontier_rates = frontier.select("period", col("asset").alias("into"), "worth")
        unvisited_edges = non_reference_edges.join(
            rates, ["period", "asset"], "left_anti"
        )
        candidates = unvisited_edges.join(frontier_rates, ["period", "into"])
    quote_day = utc_day(col("period")).alias("quote_day")
    return rates.select(quote_day, "asset", "hops", "via_symbol", "worth")


def find_best_conversions(
    quotes: DataFrame,
    symbols: DataFrame,
    reference_asset: str = REFERENCE_ASSET,
    max_trades: int = MAX_TRADES,
) -> DataFrame:
    """Return the maximum amount of each asset that one unit of ``reference_asset`` can buy.

    Trades are priced at each hour's closing bids and asks. Only an asset's best amount after a
    given number of trades can lead to a later optimum, so each step keeps one row per hour and
    asset instead of enumerating paths.
    """
    edges = _build_conversion_edges(
        get_closing_quotes(drop_crossed_quotes(quotes), HOUR), symbols, "bid", "ask"
    )
    candidates = edges.filter(col("asset") == reference_asset).withColumn(
        "amount", lit(1.0)
    )
    amounts_by_step = []
    for step in range(1, max_trades + 1):
        best_amounts = candidates.groupBy("period", col("into").alias("asset")).agg(
            F.max(col("amount") * col("rate")).alias("amount")
        )
        amounts_by_step.append(best_amounts.withColumn("trades", lit(step)))
        candidates = edges.join(best_amounts, ["period", "asset"])
    return (
        reduce(DataFrame.union, amounts_by_step)
        .groupBy(timestamp_micros("period").alias("hour_start"), "asset")
        .agg(
            F.max("amount").alias("best_amount"), F.min("trades").alias("fewest_trades")
        )
    )


def asset_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily USD rate, converting through as many pairs as needed."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    rates = compute_reference_rates(
        quotes, read_dataset(spark, data_dir, "market_symbols")
    )
    return rates.withColumnRenamed("worth", "usd_rate")


def best_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best USD-to-asset rates within four trades; USD-to-USD above 1 is arbitrage."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return find_best_conversions(
        quotes, read_dataset(spark, data_dir, "market_symbols")
    )
