"""Parse typed quotes from the log or from the keyed table's string columns.

A valid quote has the type ``quote``, a non-empty symbol, a valid and strictly formatted exchange
time, and a positive, finite bid and ask. Both readers add these columns:

``at``    the exchange time in microseconds
``tick``  the exchange time in tenths of a microsecond, which orders a symbol's quotes
``bid``, ``ask``, ``mid``  the prices as doubles
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, max_by

from tickdock.functions import json_tokens as tokens
from tickdock.functions.numbers import floor_to, is_positive_finite, parse_json_number
from tickdock.functions.times import MINUTE, parse_exchange_micros, exchange_tick
from tickdock.operators.execution import evaluate_once
from tickdock.operators.messages import decode_messages, member
from tickdock.vocabulary import KEY_FIELD, LABEL_FIELDS, QUOTE


def _to_priced_quotes(df: DataFrame, time_col: str) -> DataFrame:
    bid, ask = col("bid"), col("ask")
    is_valid = col("at").isNotNull() & is_positive_finite(bid) & is_positive_finite(ask)
    return df.filter(is_valid).withColumns(
        {"tick": exchange_tick(col(time_col), col("at")), "mid": (bid + ask) / 2}
    )


def parse_stored_quotes(keyed_df: DataFrame) -> DataFrame:
    """Parse the keyed table's quotes. ``at``, ``bid`` and ``ask`` are null if unparseable."""
    return evaluate_once(
        keyed_df.filter(col("type") == QUOTE),
        at=parse_exchange_micros(col("row_key")),
        bid=parse_json_number(col("bid_price")),
        ask=parse_json_number(col("ask_price")),
    )


def get_stored_quotes(keyed_df: DataFrame) -> DataFrame:
    """Return the keyed table's valid quotes. The table's key guarantees unique ticks."""
    return _to_priced_quotes(
        parse_stored_quotes(keyed_df.filter(col("symbol_id") != "")), "row_key"
    )


def filter_quote_messages(records: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Return the records of type quote whose symbol is a string.

    Adds ``symbol_id`` and ``time_exchange`` (if it is a string), and also decodes ``names``.
    """
    decoded = decode_messages(records, [KEY_FIELD, *LABEL_FIELDS, *names])
    quotes = decoded.filter(
        tokens.equals_string(member("type"), QUOTE)
        & tokens.is_string(member("symbol_id"))
    )
    return quotes.withColumns(
        {name: tokens.as_string(member(name)) for name in ("symbol_id", KEY_FIELD)}
    )


def filter_timestamped_quote_messages(records: DataFrame) -> DataFrame:
    """Apply :func:`filter_quote_messages` and require a valid exchange time, ignoring prices."""
    parsed = evaluate_once(
        filter_quote_messages(records), at=parse_exchange_micros(col(KEY_FIELD))
    )
    return parsed.filter(col("at").isNotNull())


def parse_logged_quotes(records: DataFrame) -> DataFrame:
    """Parse the log's quote messages. ``at``, ``bid`` and ``ask`` are null if unparseable."""
    return evaluate_once(
        filter_quote_messages(records, ["bid_price", "ask_price"]),
        at=parse_exchange_micros(col(KEY_FIELD)),
        bid=tokens.as_double(member("bid_price")),
        ask=tokens.as_double(member("ask_price")),
    )


def get_logged_quotes(records: DataFrame) -> DataFrame:
    """Return the log's valid quotes. Their prices must be JSON numbers, not strings."""
    return _to_priced_quotes(
        parse_logged_quotes(records).filter(col("symbol_id") != ""), KEY_FIELD
    )


def quote_minute() -> Column:
    """Return the start of a quote's minute in microseconds."""
    return floor_to(col("at"), MINUTE)


def spread_bps() -> Column:
    """Return a quote's spread in basis points of its mid price."""
    return 10000 * (col("ask") - col("bid")) / col("mid")


def pair_name() -> Column:
    """Return a listed symbol's trading pair, such as ``BTC/USD``."""
    return concat("base_asset", lit("/"), "quote_asset")


def drop_crossed_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes whose bid exceeds their ask."""
    return quotes.filter(col("bid") <= col("ask"))


def get_closing_quotes(quotes: DataFrame, length: int) -> DataFrame:
    """Return the last ``bid``, ``ask`` and ``mid`` per symbol and ``period`` of ``length``."""
    return quotes.groupBy("symbol_id", floor_to(col("at"), length).alias("period")).agg(
        *(max_by(price, "tick").alias(price) for price in ("bid", "ask", "mid"))
    )
