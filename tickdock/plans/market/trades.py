"""Compute execution costs by matching the feed's trades to the prevailing quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tickdock.functions import json_tokens as tokens
from tickdock.functions.numbers import is_positive_finite
from tickdock.functions.times import (
    MINUTE,
    parse_exchange_micros,
    exchange_tick,
    utc_day,
)
from tickdock.operators.execution import evaluate_once
from tickdock.operators.joins import sample_rows
from tickdock.operators.messages import decode_messages, member
from tickdock.operators.ordered import with_running_values, last_before, time_block
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log
from tickdock.vocabulary import KEY_FIELD, LABEL_FIELDS, QUOTE, TRADE

MAX_QUOTE_AGE = MINUTE

_NUMERIC_FIELDS = ("bid_price", "ask_price", "price", "size")


def _build_trade_quote_timeline(log: DataFrame) -> DataFrame:
    """Parse the log once into distinct trades and the last ``mid`` per symbol and microsecond."""
    time_text = tokens.as_string(member(KEY_FIELD))
    messages = evaluate_once(
        decode_messages(log, [KEY_FIELD, *LABEL_FIELDS, *_NUMERIC_FIELDS]),
        symbol_id=tokens.as_string(member("symbol_id")),
        at=parse_exchange_micros(time_text),
        **{name: tokens.as_double(member(name)) for name in _NUMERIC_FIELDS},
    )
    has_bid, has_ask, has_price, has_size = (
        is_positive_finite(col(n)) for n in _NUMERIC_FIELDS
    )
    is_quote = tokens.equals_string(member("type"), QUOTE) & has_bid & has_ask
    is_trade = tokens.equals_string(member("type"), TRADE) & has_price & has_size

    tick = exchange_tick(time_text, col("at")).alias("tick")
    trade = when(is_trade, struct(tick, "price", "size"))
    mid = when(is_quote, (col("bid_price") + col("ask_price")) / 2)
    return (
        messages.filter(
            (col("symbol_id") != "") & col("at").isNotNull() & (is_quote | is_trade)
        )
        .groupBy("symbol_id", "at", trade.alias("trade"))
        .agg(max_by(mid, struct(tick, *LOG_POSITION.order)).alias("mid"))
    )


def match_trades_to_quotes(
    log: DataFrame, max_quote_age: int = MAX_QUOTE_AGE
) -> DataFrame:
    """Add the ``mid`` of the symbol's latest quote to each trade, or null if that quote is stale.

    Trades are deduplicated on symbol, exchange time, price and size. A quote in the same microsecond
    as a trade sorts before it. Partitioning by time block keeps any task from holding a whole symbol.
    """
    last_quote = last_before(when(col("trade").isNull(), struct("at", "mid")))
    block = time_block(_build_trade_quote_timeline(sample_rows(log)))
    events = with_running_values(
        _build_trade_quote_timeline(log),
        ["symbol_id"],
        ["at", "trade"],
        block,
        quote=last_quote,
    )
    mid = when(col("at") - col("quote.at") <= max_quote_age, col("quote.mid"))
    trades = events.filter(col("trade").isNotNull())
    return trades.select(
        "symbol_id", "at", "trade.price", "trade.size", mid.alias("mid")
    )


def aggregate_daily_costs(trades: DataFrame) -> DataFrame:
    """Aggregate :func:`match_trades_to_quotes` output by symbol and UTC day, weighted by trade size.

    The effective spread is twice the distance from the mid: the cost of a round trip at that price.
    """
    price = col("price")
    size = col("size")
    mid = col("mid")
    weighted_spread_sum = F.sum(size * (20_000 * F.abs(price - mid) / mid))
    return trades.groupBy("symbol_id", utc_day(col("at")).alias("trade_day")).agg(
        count("*").alias("trades"),
        F.sum(size).alias("volume"),
        (F.sum(size * price) / F.sum(size)).alias("vwap"),
        count(mid).alias("matched"),
        (weighted_spread_sum / F.sum(when(mid.isNotNull(), size))).alias(
            "effective_spread_bps"
        ),
    )


def trade_execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily traded volume, VWAP and effective spread."""
    return aggregate_daily_costs(
        match_trades_to_quotes(recorded_log(data_dir).read(spark))
    )
