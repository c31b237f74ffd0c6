"""Live traffic monitors: sliding-window rates per topic and quote bursts per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_micros, unix_micros

from tickdock.functions.numbers import floor_to
from tickdock.functions.times import MINUTE, period_start
from tickdock.operators.quotes import get_logged_quotes
from tickdock.operators.spans import merge_spans
from tickdock.plans.log.profiles import READABLE_KINDS, classify_messages
from tickdock.session import scratch_folder
from tickdock.sources.records import recorded_log
from tickdock.stores.tables import Layout
from tickdock.streaming.summaries import CountingSummary
from tickdock.vocabulary import HEARTBEAT

# A window raises an alert if its share of unreadable records exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 50
BURST_GAP = MINUTE

_TRAFFIC_METRICS = ("records", "value_bytes", "unreadable", "heartbeats")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic", "window_start").agg(
        *(F.sum(c).alias(c) for c in _TRAFFIC_METRICS)
    )


class SlidingRates(CountingSummary):
    """Traffic per topic over five-minute windows of log time, sliding every minute."""

    name = "sliding_rates"
    layout = Layout(
        ", ".join(
            [
                "topic string, window_start timestamp",
                *(f"{c} bigint" for c in _TRAFFIC_METRICS),
            ]
        ),
        key=("topic", "window_start"),
        fold=_sum_window_counts,
    )

    def prepare(self, records: DataFrame) -> DataFrame:
        return classify_messages(records)

    def summarize(self, new_records: DataFrame) -> DataFrame:
        # Pre-aggregate by minute to avoid expanding every record into five windows.
        minute = period_start(unix_micros("log_time"), MINUTE).alias("minute")
        minute_counts = new_records.groupBy("topic", minute).agg(
            count("*").alias("records"),
            F.sum("value_bytes").alias("value_bytes"),
            count_if(~col("kind").isin(*READABLE_KINDS)).alias("unreadable"),
            count_if(col("kind") == HEARTBEAT).alias("heartbeats"),
        )
        window = F.window("minute", "5 minutes", "1 minute")
        return _sum_window_counts(
            minute_counts.withColumn("window_start", window["start"])
        )

    def result(self) -> DataFrame:
        alert = col("unreadable") * ALERT_RATE_DENOMINATOR > col("records")
        return self.table.read().withColumn("alert", alert)


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    return merge_spans(bursts, ["symbol_id"], BURST_GAP, quotes=F.sum("quotes"))


class ActivityBursts(CountingSummary):
    """Sessionize quotes per symbol with a one-minute max gap. A late quote may merge two bursts."""

    name = "activity_bursts"
    layout = Layout(
        "symbol_id string, since bigint, until bigint, quotes bigint",
        key=("symbol_id", "since"),
        fold=_merge_bursts,
        lookup=("symbol_id",),
    )

    def prepare(self, records: DataFrame) -> DataFrame:
        return (
            get_logged_quotes(records)
            .select(*self.position.origin, "symbol_id", "at")
            .distinct()
        )

    def summarize(self, new_records: DataFrame) -> DataFrame:
        # Quotes in a gap-sized time bucket belong to the same burst, so only buckets need sorting.
        buckets = new_records.groupBy(
            "symbol_id", floor_to(col("at"), BURST_GAP).alias("slot")
        ).agg(
            F.min("at").alias("since"),
            F.max("at").alias("until"),
            count("*").alias("quotes"),
        )
        return _merge_bursts(buckets)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "symbol_id",
            timestamp_micros("since").alias("first_time"),
            timestamp_micros("until").alias("last_time"),
            "quotes",
        )


def stream_sliding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log into a table of sliding-window rates and return it with alert flags."""
    target = scratch_folder(spark, "rates")
    return SlidingRates(spark, recorded_log(data_dir), target).run().result()


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log into a table of quote bursts per symbol and return it."""
    target = scratch_folder(spark, "bursts")
    return ActivityBursts(spark, recorded_log(data_dir), target).run().result()
