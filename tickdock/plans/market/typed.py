"""Parse the all-string keyed table into typed quotes, and report data quality by venue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    timestamp_micros,
    when,
)

from tickdock.functions.numbers import (
    finite_or_null,
    is_positive_finite,
    parse_json_integer,
    parse_json_number,
)
from tickdock.operators.joins import join_lookup
from tickdock.operators.quotes import parse_stored_quotes, get_stored_quotes
from tickdock.session import scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.stores.layouts import KEYED_SCHEMA
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.vocabulary import UNLISTED

_TYPED_QUOTES_LAYOUT = Layout(
    """row_key string, quote_time timestamp, symbol_id string, venue string, base_asset string,
    quote_asset string, bid_price double, ask_price double, bid_size double, ask_size double,
    sequence bigint""",
    key=("row_key",),
)
_REJECTED_QUOTES_LAYOUT = Layout(f"{KEYED_SCHEMA}, reason string", key=("row_key",))


@dataclass(frozen=True)
class TypedQuotes:
    """Output tables: typed ``quotes``, and rejected quote rows with their reason in ``refused``."""

    quotes: Table
    refused: Table


def _is_valid_number(number: Column) -> Column:
    return coalesce(is_positive_finite(number), lit(False))


def build_typed_quotes(
    keyed: DataFrame, symbols: DataFrame, target: str
) -> TypedQuotes:
    """Write the typed and rejected quote tables, overwriting any previous run's output."""
    enriched = join_lookup(
        get_stored_quotes(keyed), symbols, ["symbol_id"], "left", ["row_key"]
    )
    typed = enriched.withColumns(
        {
            "quote_time": timestamp_micros("at"),
            "bid_price": col("bid"),
            "ask_price": col("ask"),
            "bid_size": finite_or_null(parse_json_number(col("bid_size"))),
            "ask_size": finite_or_null(parse_json_number(col("ask_size"))),
            "sequence": parse_json_integer(col("sequence")),
        }
    )
    reason = (
        when(nullif("symbol_id", lit("")).isNull(), "no_symbol")
        .when(col("at").isNull(), "bad_time")
        .when(
            ~_is_valid_number(col("bid")) | ~_is_valid_number(col("ask")), "bad_price"
        )
    )
    rejected = (
        parse_stored_quotes(keyed)
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
    )

    store = Namespace(keyed.sparkSession, target)
    tables = TypedQuotes(
        quotes=store.table("typed_quotes", _TYPED_QUOTES_LAYOUT),
        refused=store.table("untyped_quotes", _REJECTED_QUOTES_LAYOUT),
    )
    tables.quotes.replace(typed)
    tables.refused.replace(rejected.hint("rebalance"))
    return tables


def compute_venue_quality(keyed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count each venue's quote rows and failures per quality check. A row may fail several."""
    bid, ask = col("bid"), col("ask")
    no_bid, no_ask = (
        coalesce(p, lit("")).isin("", "None") for p in ("bid_price", "ask_price")
    )
    bid_size, ask_size = (
        parse_json_number(col(size)) for size in ("bid_size", "ask_size")
    )
    has_valid_prices = _is_valid_number(bid) & _is_valid_number(ask)
    metric_conditions = {
        "quotes": lit(True),
        "bad_time": col("at").isNull(),
        "absent_price": no_bid | no_ask,
        "bad_price": ~(no_bid | _is_valid_number(bid))
        | ~(no_ask | _is_valid_number(ask)),
        "bad_size": ~_is_valid_number(bid_size) | ~_is_valid_number(ask_size),
        "crossed": has_valid_prices & (bid > ask),
        "locked": has_valid_prices & (bid == ask),
    }
    return (
        parse_stored_quotes(keyed)
        .groupBy("symbol_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .join(symbols, "symbol_id", "left")
        .groupBy(coalesce("venue", lit(UNLISTED)).alias("venue"))
        .agg(*(F.sum(name).alias(name) for name in metric_conditions))
    )


def typed_quote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed quote table, with venue and assets, from the stored keyed table."""
    keyed = read_dataset(spark, data_dir, "keyed_store")
    symbols = read_dataset(spark, data_dir, "market_symbols")
    return build_typed_quotes(
        keyed, symbols, scratch_folder(spark, "typed")
    ).quotes.read()


def quote_quality_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each venue's stored quotes with invalid values or a crossed or locked book."""
    keyed = read_dataset(spark, data_dir, "keyed_store")
    return compute_venue_quality(keyed, read_dataset(spark, data_dir, "market_symbols"))
