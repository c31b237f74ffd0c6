"""Deduplicate quotes that arrive on several topics, and compare the topics' latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from tickdock.functions.numbers import floor_div
from tickdock.functions.times import HOUR
from tickdock.operators.quotes import get_logged_quotes
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.receipts import filter_to_batch_hours
from tickdock.stores.tables import Layout
from tickdock.streaming.jobs import StreamJob
from tickdock.streaming.summaries import MinMaxSummary
from tickdock.vocabulary import KEY_FIELD, PRICE_TOPIC, QUOTE_TOPIC

_QUOTE_COLUMNS = ["symbol_id", KEY_FIELD, "bid_price", "ask_price"]
_DISTINCT_QUOTES_LAYOUT = Layout(
    "symbol_id string, time_exchange string, bid_price double, ask_price double, hour bigint",
    sort_by="hour",
)
_TOPIC_BY_ARRIVAL_COLUMN = {"main_time": QUOTE_TOPIC, "price_time": PRICE_TOPIC}


class DistinctQuotes(StreamJob):
    """Append deduplicated quotes, regardless of when duplicates arrive or how they are formatted.

    Duplicates share an exchange time, so a batch is compared only with stored quotes from the same
    hours. The files are sorted by hour, so this lookup avoids a full scan.
    """

    name = "distinct_quotes"

    def __init__(self, spark: SparkSession, source: RecordSource, target: str):
        super().__init__(spark, source, target)
        self.table = self.open_table(self.name, _DISTINCT_QUOTES_LAYOUT)

    def prepare(self, records: DataFrame) -> DataFrame:
        quotes = get_logged_quotes(records).withColumnsRenamed(
            {"bid": "bid_price", "ask": "ask_price"}
        )
        return quotes.select(
            *_QUOTE_COLUMNS, floor_div(col("at"), HOUR).alias("hour")
        ).distinct()

    def write(self, batch: DataFrame) -> None:
        if not self.table.is_new():
            batch = batch.join(
                filter_to_batch_hours(batch, self.table.read()),
                batch.columns,
                "left_anti",
            )
        self.table.append(batch)

    def result(self) -> DataFrame:
        """Return the distinct quotes read so far."""
        return self.table.read().select(_QUOTE_COLUMNS)


def _get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("symbol_id", KEY_FIELD).agg(
        *(F.min(t).alias(t) for t in _TOPIC_BY_ARRIVAL_COLUMN)
    )


class TopicArrivalTimes(MinMaxSummary):
    """Track each quote's first arrival on each topic, without a stream-stream join's time bound."""

    name = "topic_race"
    layout = Layout(
        "symbol_id string, time_exchange string, main_time timestamp, price_time timestamp",
        key=("symbol_id", KEY_FIELD),
        fold=_get_first_arrivals,
    )

    def prepare(self, records: DataFrame) -> DataFrame:
        topic = col("topic")
        return get_logged_quotes(
            records.filter(topic.isin(*_TOPIC_BY_ARRIVAL_COLUMN.values()))
        ).withColumns(
            {
                column: when(topic == name, col("log_time"))
                for column, name in _TOPIC_BY_ARRIVAL_COLUMN.items()
            }
        )

    def result(self) -> DataFrame:
        lead_us = unix_micros("price_time") - unix_micros("main_time")
        outcome = (
            when(col("price_time").isNull(), "main_only")
            .when(col("main_time").isNull(), "price_only")
            .when(lead_us > 0, "main_first")
            .when(lead_us < 0, "price_first")
            .otherwise("tie")
        )
        return self.table.read().withColumns({"lead_us": lead_us, "outcome": outcome})


def stream_dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into a deduplicated quote table, and return it."""
    target = scratch_folder(spark, "distinct-quotes")
    return DistinctQuotes(spark, recorded_log(data_dir), target).run().result()


def stream_topic_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into a table of which topic received each quote first, and return it."""
    return (
        TopicArrivalTimes(spark, recorded_log(data_dir), scratch_folder(spark, "race"))
        .run()
        .result()
    )
