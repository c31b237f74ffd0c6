"""End-to-end pipeline: filter the feed by subscription, publish it to a log and ingest that log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickdock.operators.joins import join_lookup
from tickdock.operators.messages import project_messages
from tickdock.operators.quotes import pair_name
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.plans.publishing.records import PublishedLog, to_log_records
from tickdock.session import scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.sources.records import RecordSource, recorded_feed
from tickdock.stores.layouts import log_layout
from tickdock.stores.receipts import append_idempotent
from tickdock.streaming.jobs import StreamJob, run_concurrently
from tickdock.vocabulary import HEARTBEAT, KEYED_COLUMNS, QUOTE, QUOTE_TOPIC


@dataclass(frozen=True)
class Subscription:
    """Filter criteria for the feed. An empty ``pairs`` matches every symbol."""

    data_types: Sequence[str] = (QUOTE,)
    pairs: Sequence[str] = ("BTC/USD",)
    heartbeat: bool = True

    def select(
        self, messages: DataFrame, symbols: DataFrame, id_columns: Sequence[str]
    ) -> DataFrame:
        """Filter projected messages by this subscription. ``id_columns`` identify each message."""
        is_subscribed = col("type").isin(*self.data_types)
        flagged = messages
        if self.pairs:
            pair_symbols = symbols.filter(pair_name().isin(*self.pairs))
            pair_symbols = pair_symbols.select("symbol_id", lit(True).alias("in_pairs"))
            flagged = join_lookup(
                messages, pair_symbols, ["symbol_id"], "left", id_columns
            )
            is_subscribed &= col("in_pairs")
        if self.heartbeat:
            is_subscribed |= col("type") == HEARTBEAT
        return flagged.filter(is_subscribed).select(*messages.columns)


class SubscribedPublisher(StreamJob):
    """Publish subscribed frames byte for byte and route invalid frames to the dead-letter table."""

    name = "subscribed"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        symbols: DataFrame,
        subscription: Subscription = Subscription(),
        topic: str = QUOTE_TOPIC,
    ):
        super().__init__(spark, source, target)
        self.symbols = symbols
        self.subscription = subscription
        self.topic = topic
        self.log = self.open_table(self.name, log_layout(self.position))
        self.dead_letters = self.open_dead_letters()

    def prepare(self, records: DataFrame) -> DataFrame:
        return project_messages(records, fields=()).drop("row_key", "has_time")

    def write(self, batch: DataFrame) -> None:
        is_valid = col("reason").isNull()
        subscribed = self.subscription.select(
            batch.filter(is_valid), self.symbols, self.position.columns
        )
        append_idempotent(
            self.log,
            to_log_records(subscribed, self.topic),
            self.position,
            DataFrame.distinct,
        )
        self.dead_letters.upsert(batch.filter(~is_valid))


def run_feed_to_table(
    spark: SparkSession,
    source: RecordSource,
    target: str,
    symbols: DataFrame,
    subscription: Subscription = Subscription(),
    trigger_interval: str | None = None,
) -> KeyedListener:
    """Run the publisher and the listener that consumes its log, each from its own checkpoint."""
    publisher = SubscribedPublisher(spark, source, target, symbols, subscription)
    listener = KeyedListener(spark, PublishedLog(publisher.log.path), target)
    if trigger_interval:
        run_concurrently([publisher, listener], trigger_interval)
    else:
        publisher.run()
        listener.run()
    return listener


def feed_to_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded BTC/USD quotes and heartbeats into a new keyed table via a log."""
    symbols = read_dataset(spark, data_dir, "market_symbols")
    target = scratch_folder(spark, "chain")
    listener = run_feed_to_table(spark, recorded_feed(data_dir), target, symbols)
    return listener.table.read().select(*KEYED_COLUMNS)
