"""Build consolidated books and detect crossed markets across venues that quote the same pair."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    col,
    count,
    element_at,
    explode,
    lit,
    row_number,
    sequence,
    size,
    struct,
    timestamp_micros,
    when,
)

from tickdock.functions.numbers import floor_div
from tickdock.functions.times import MINUTE, SECOND
from tickdock.operators.joins import join_lookup, sample_rows
from tickdock.operators.ordered import with_running_values, forward_fill, time_block
from tickdock.operators.quotes import (
    get_closing_quotes,
    pair_name,
    get_stored_quotes,
    drop_crossed_quotes,
)
from tickdock.operators.spans import merge_spans
from tickdock.session import materialize
from tickdock.sources.datasets import read_dataset

SYMBOLS_PER_PAGE = 16
MAX_QUOTE_AGE = MINUTE
CROSSING_SLOT = 10 * SECOND


def _index_symbols_by_pair(symbols: DataFrame) -> DataFrame:
    """Index each pair's symbols from 0 in venue order (``seat``) and count them (``seats``)."""
    pair_window = Window.partitionBy("pair")
    return symbols.withColumn("pair", pair_name()).select(
        "symbol_id",
        "venue",
        "pair",
        (row_number().over(pair_window.orderBy("venue", "symbol_id")) - 1).alias(
            "seat"
        ),
        count("*").over(pair_window).alias("seats"),
    )


def _best_price(
    side: str, select_best: Callable[[Column], Column], sign: int
) -> Column:
    """Return the best price, times ``sign`` so lower is better, and the first venue quoting it."""
    prices = col("book")[side]
    position = array_position(prices, select_best(prices)).cast("int")
    price = select_best(prices) * sign
    venue = element_at("book.venue", position)
    return when(
        position.isNotNull(), struct(price.alias("price"), venue.alias("venue"))
    )


def _best_prices_per_page(
    indexed_quotes: DataFrame, page_size: int, block: Column
) -> DataFrame:
    """Return the best bid (``buyer``) and ask (``seller``) per quote and page of its pair."""
    pages = sequence(lit(0), floor_div(col("seats") - 1, page_size))
    paged_quotes = indexed_quotes.withColumn("page", explode(pages)).select(
        "row_key", "pair", "page", "seat", "at", "tick", "bid", "ask", "venue"
    )
    index_in_page = col("seat") - col("page") * page_size
    current_quote = struct("at", "bid", "ask", "venue")
    latest_quotes = {
        f"offer_{index}": forward_fill(when(index_in_page == index, current_quote))
        for index in range(page_size)
    }
    stale_cutoff = col("at") - MAX_QUOTE_AGE
    fresh_quotes = (
        when(col(name)["at"] >= stale_cutoff, col(name)) for name in latest_quotes
    )
    return (
        with_running_values(
            paged_quotes, ["pair", "page"], ["tick"], block, **latest_quotes
        )
        .withColumn("book", array_compact(array(*fresh_quotes)))
        .select(
            "row_key",
            "pair",
            size("book").alias("symbols"),
            _best_price("bid", array_max, sign=-1).alias("buyer"),
            _best_price("ask", array_min, sign=1).alias("seller"),
        )
    )


def build_consolidated_book(
    quotes: DataFrame, symbols: DataFrame, page_size: int = SYMBOLS_PER_PAGE
) -> DataFrame:
    """Return the pair's best bid and ask across all venues as of each quote of a listed symbol.

    The book holds each symbol's latest quote for up to a minute. A single ordered pass
    forward-fills one column per symbol of the pair, avoiding a self-join. Pairs with more than
    ``page_size`` symbols are split into *pages* of symbols, whose results are then combined.
    """
    indexed_symbols = materialize(_index_symbols_by_pair(symbols), "seats")
    max_symbols_per_pair = indexed_symbols.agg(F.max("seats")).first()[0] or 1
    indexed_quotes = join_lookup(
        quotes, indexed_symbols, ["symbol_id"], "inner", spread_by=["tick"]
    )
    books = _best_prices_per_page(
        indexed_quotes,
        min(max_symbols_per_pair, page_size),
        time_block(sample_rows(quotes)),
    )
    if max_symbols_per_pair > page_size:
        books = books.groupBy("row_key", "pair").agg(
            F.sum("symbols").cast("int").alias("symbols"),
            F.min("buyer").alias("buyer"),
            F.min("seller").alias("seller"),
        )
    return books.select(
        "row_key",
        "pair",
        "symbols",
        (-col("buyer.price")).alias("best_bid"),
        col("buyer.venue").alias("bid_venue"),
        col("seller.price").alias("best_ask"),
        col("seller.venue").alias("ask_venue"),
    )


def find_crossing_episodes(
    quotes: DataFrame, symbols: DataFrame, slot_us: int = CROSSING_SLOT
) -> DataFrame:
    """Return runs of consecutive time slots where a pair's highest bid exceeded its lowest ask."""
    bid = col("bid")
    ask = col("ask")
    slot_start = col("period")
    closes = get_closing_quotes(drop_crossed_quotes(quotes), slot_us)
    pairs = symbols.select("symbol_id", pair_name().alias("pair"))
    crossed_slots = (
        join_lookup(closes, pairs, ["symbol_id"], "inner", spread_by=["period"])
        .groupBy("pair", "period")
        .agg(F.max(bid).alias("bid"), F.min(ask).alias("ask"))
        .filter(bid > ask)
        .select(
            "pair",
            slot_start.alias("since"),
            (slot_start + slot_us).alias("until"),
            (10000 * (bid - ask) / ask).alias("max_edge_bps"),
        )
    )
    return merge_spans(
        crossed_slots, ["pair"], gap=0, max_edge_bps=F.max("max_edge_bps")
    ).select(
        "pair",
        timestamp_micros("since").alias("started_at"),
        timestamp_micros("until").alias("ended_at"),
        "max_edge_bps",
    )


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's best bid and offer across venues after every stored quote."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return build_consolidated_book(
        quotes, read_dataset(spark, data_dir, "market_symbols")
    )


def cross_venue_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the episodes in which one venue's bid exceeded another's ask for the same pair."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return find_crossing_episodes(
        quotes, read_dataset(spark, data_dir, "market_symbols")
    )
