"""Rebuild a consolidated quote history from the retained log and all stores.

No single source is complete: log records expire, the keyed table overwrites rows, and each listener
has gaps. The history also flags which sources contain each quote, showing what each could restore.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from tickdock.operators.cells import with_put_fields
from tickdock.operators.quotes import get_logged_quotes, get_stored_quotes
from tickdock.session import scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.sources.records import recorded_log
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.vocabulary import KEY_FIELD

STORE_DATASETS = ("stored_docs", "sink_lines", "keyed_store", "cell_puts")

_QUOTE_COLUMNS = ("symbol_id", KEY_FIELD, "bid_price", "ask_price")
_SOURCE_FLAGS = ("in_log", "in_documents", "in_files", "in_keyed", "in_wide")
_HISTORY_LAYOUT = Layout(
    "symbol_id string, time_exchange string, bid_price double, ask_price double, "
    + ", ".join(f"{flag} boolean" for flag in _SOURCE_FLAGS),
    key=_QUOTE_COLUMNS,
)


def _union_tagged_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    tagged = (df.withColumn("source", lit(name)) for name, df in sources.items())
    return reduce(DataFrame.union, tagged)


def rebuild_history(
    log: DataFrame,
    documents: DataFrame,
    lines: DataFrame,
    keyed: DataFrame,
    puts: DataFrame,
    target: str,
) -> Table:
    """Overwrite ``quote_history`` with one row per distinct symbol, exchange time, bid and ask.

    Each file line and each put is processed independently, even if incomplete or later overwritten.
    Each source is read once, and a single aggregation shuffles only the four quote columns.
    """
    raw_sources = {
        "in_log": log.select("msg_value"),
        "in_documents": documents.select(col("message").cast("binary")),
        "in_files": lines.select(col("line_text").cast("binary")),
    }
    fields = ("row_key", "symbol_id", "type", "bid_price", "ask_price")
    row_sources = {
        "in_keyed": keyed.select(*fields),
        "in_wide": with_put_fields(puts).select(*fields),
    }
    parsed = get_logged_quotes(_union_tagged_sources(raw_sources)).select(
        "symbol_id", KEY_FIELD, "bid", "ask", "source"
    )
    typed = get_stored_quotes(_union_tagged_sources(row_sources)).select(
        "symbol_id", "row_key", "bid", "ask", "source"
    )

    flags = (bool_or(col("source") == name).alias(name) for name in _SOURCE_FLAGS)
    table = Namespace(log.sparkSession, target).table("quote_history", _HISTORY_LAYOUT)
    table.replace(
        parsed.union(typed)
        .toDF(*_QUOTE_COLUMNS, "source")
        .groupBy(*_QUOTE_COLUMNS)
        .agg(*flags)
    )
    return table


def rebuild_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the quote history from the log and all four stores, flagging each quote's sources."""
    stores = (read_dataset(spark, data_dir, name) for name in STORE_DATASETS)
    log = recorded_log(data_dir).read(spark)
    return rebuild_history(log, *stores, scratch_folder(spark, "history")).read()
