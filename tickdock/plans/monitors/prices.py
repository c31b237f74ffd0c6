"""Live price monitors: the latest quote and one-minute OHLC bars for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros

from tickdock.operators.latest import latest
from tickdock.operators.quotes import get_logged_quotes, quote_minute
from tickdock.session import scratch_folder
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log
from tickdock.stores.tables import Layout
from tickdock.streaming.summaries import CountingSummary, MinMaxSummary

# Log position breaks ties between quotes with the same exchange time.
_QUOTE_ORDER = ("tick", *LOG_POSITION.order)
_ORDERED_MID_TYPE = (
    "struct<tick bigint, log_offset bigint, partition_no int, topic string, mid double>"
)


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return latest(quotes, ["symbol_id"], _QUOTE_ORDER, last_heard=F.max("last_heard"))


class LatestQuotes(MinMaxSummary):
    """Latest quote per symbol by exchange time. Late arrivals never overwrite a newer quote."""

    name = "latest_quotes"
    layout = Layout(
        f"""symbol_id string, at bigint, tick bigint, bid double, ask double, last_heard timestamp,
        {LOG_POSITION.schema}""",
        key=("symbol_id",),
        fold=_get_latest_quotes,
    )

    def prepare(self, records: DataFrame) -> DataFrame:
        return get_logged_quotes(records).withColumnRenamed("log_time", "last_heard")

    def result(self) -> DataFrame:
        return self.table.read().select(
            "symbol_id",
            timestamp_micros("at").alias("quote_time"),
            col("bid").alias("bid_price"),
            col("ask").alias("ask_price"),
            "last_heard",
        )


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol_id", "minute").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high_mid").alias("high_mid"),
        F.min("low_mid").alias("low_mid"),
        F.sum("quotes").alias("quotes"),
    )


class MinuteBars(CountingSummary):
    """Mid-price OHLC bars per symbol and minute of exchange time."""

    name = "minute_bars"
    layout = Layout(
        f"""symbol_id string, minute bigint, first {_ORDERED_MID_TYPE}, last {_ORDERED_MID_TYPE},
        high_mid double, low_mid double, quotes bigint""",
        key=("symbol_id", "minute"),
        fold=_merge_bars,
    )

    def prepare(self, records: DataFrame) -> DataFrame:
        quotes = get_logged_quotes(records)
        return quotes.select(
            *self.position.origin, "symbol_id", "at", "tick", "mid"
        ).distinct()

    def summarize(self, new_records: DataFrame) -> DataFrame:
        ordered_mid = struct(*_QUOTE_ORDER, "mid")
        mid = col("mid")
        bar_columns = {
            "first": ordered_mid,
            "last": ordered_mid,
            "high_mid": mid,
            "low_mid": mid,
        }
        return _merge_bars(
            new_records.withColumns(
                {**bar_columns, "minute": quote_minute(), "quotes": lit(1)}
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "symbol_id",
            timestamp_micros("minute").alias("bar_start"),
            col("first.mid").alias("open_mid"),
            "high_mid",
            "low_mid",
            col("last.mid").alias("close_mid"),
            "quotes",
        )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log into a table of the latest quote per symbol and return it."""
    target = scratch_folder(spark, "latest")
    return LatestQuotes(spark, recorded_log(data_dir), target).run().result()


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log into a table of one-minute bars and return it."""
    return (
        MinuteBars(spark, recorded_log(data_dir), scratch_folder(spark, "bars"))
        .run()
        .result()
    )
