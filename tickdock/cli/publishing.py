"""CLI commands that write to a log: ``publish``, ``chain``, ``mirror`` and ``relay``."""

from __future__ import annotations

from argparse import ArgumentParser, BooleanOptionalAction

from pyspark.sql import SparkSession

from tickdock.cli import options as shared
from tickdock.cli.options import Action, Subparsers, Options
from tickdock.plans.log.mirror import mirror_topic
from tickdock.plans.publishing.chain import Subscription, run_feed_to_table
from tickdock.plans.publishing.daily import DailyPublisher
from tickdock.plans.publishing.records import PublishedLog
from tickdock.plans.publishing.relay import BrokerRelay
from tickdock.plans.publishing.skipping import SkippingPublisher
from tickdock.plans.publishing.stopping import (
    publish_until_bad,
    publish_with_reconnects,
)
from tickdock.sources.records import ParquetLog, RecordedFeed
from tickdock.stores.connectors import kafka_connector
from tickdock.vocabulary import PRICE_TOPIC, QUOTE_TOPIC


def _publish_skip_bad(spark: SparkSession, options: Options) -> None:
    """Publish frames that are valid JSON objects and skip the rest."""
    publisher = SkippingPublisher(spark, options.feed, options.target, options.topic)
    publisher.run(options.every)


def _publish_stop_on_bad(spark: SparkSession, options: Options) -> None:
    """Publish each session up to its first invalid frame."""
    result = publish_until_bad(spark, options.feed, options.target, options.topic)
    shared.output_result(result.ended.read(), options)


def _publish_reconnecting(spark: SparkSession, options: Options) -> None:
    """Publish each producer's sessions in order, ending a session at its first invalid frame."""
    sessions = shared.read_optional(spark, options.sessions, "feed_sessions")
    result = publish_with_reconnects(
        spark, options.feed, options.target, sessions, options.topic
    )
    shared.output_result(result.ended.read(), options)


def _publish_incremental(spark: SparkSession, options: Options) -> None:
    """Publish frames added since the last run, then exit."""
    report = (
        DailyPublisher(spark, options.feed, options.target, options.topic)
        .run()
        .run_report()
    )
    shared.output_result(report.orderBy("run_day"), options)


def _publish_and_ingest(spark: SparkSession, options: Options) -> None:
    """Publish the subscribed frames to a log and ingest that log into the keyed table."""
    symbols = shared.read_optional(spark, options.symbols, "market_symbols")
    subscription = Subscription(options.data_types, options.pairs, options.heartbeat)
    run_feed_to_table(
        spark, options.feed, options.target, symbols, subscription, options.every
    )


def _mirror_topic(spark: SparkSession, options: Options) -> None:
    """Append one topic of a Parquet log to another, preserving order within each partition."""
    log = ParquetLog(options.log).scan(spark)
    mirror_topic(log, options.from_topic, options.to_topic, options.target)


def _relay_to_kafka(spark: SparkSession, options: Options) -> None:
    """Forward a publisher's log to a Kafka cluster."""
    if not options.broker:
        raise shared.UsageError("name the cluster with --broker or KAFKA_BROKER")
    source = PublishedLog(f"{options.target}/{options.table}")
    BrokerRelay(spark, source, options.target, kafka_connector(options.broker)).run(
        options.every
    )


def _add_reader_command(
    subparsers: Subparsers, name: str, action: Action
) -> ArgumentParser:
    command = shared.add_job_command(subparsers, name, action)
    command.add_argument(
        "--feed", required=True, type=RecordedFeed, help="Parquet feed frames"
    )
    return command


def _add_publisher_command(
    subparsers: Subparsers, name: str, action: Action, topic: str
) -> ArgumentParser:
    command = _add_reader_command(subparsers, name, action)
    command.add_argument(
        "--topic", default=topic, help="the topic to publish to (%(default)s)"
    )
    return command


def add_commands(subparsers: Subparsers) -> None:
    """Register the publishing commands."""
    publish = shared.add_command_group(
        subparsers, "publish", "Copy frames of the feed into a log."
    )
    shared.add_interval_option(
        _add_publisher_command(publish, "skip-bad", _publish_skip_bad, PRICE_TOPIC)
    )
    shared.add_output_options(
        _add_publisher_command(
            publish, "stop-on-bad", _publish_stop_on_bad, PRICE_TOPIC
        )
    )
    reconnecting = _add_publisher_command(
        publish, "reconnecting", _publish_reconnecting, QUOTE_TOPIC
    )
    reconnecting.add_argument(
        "--sessions", required=True, help="Parquet list of the connections"
    )
    shared.add_output_options(reconnecting)
    shared.add_output_options(
        _add_publisher_command(publish, "daily", _publish_incremental, QUOTE_TOPIC)
    )

    chain = _add_reader_command(subparsers, "chain", _publish_and_ingest)
    shared.add_symbols_option(chain)
    chain.add_argument("--data-types", nargs="+", default=Subscription.data_types)
    chain.add_argument(
        "--pairs", nargs="*", default=Subscription.pairs, help="none means all"
    )
    chain.add_argument(
        "--heartbeat", action=BooleanOptionalAction, default=Subscription.heartbeat
    )
    shared.add_interval_option(chain)

    mirror = shared.add_job_command(subparsers, "mirror", _mirror_topic)
    mirror.add_argument(
        "--log", required=True, help="Parquet log files with both topics"
    )
    mirror.add_argument("--from-topic", default=PRICE_TOPIC)
    mirror.add_argument("--to-topic", default=QUOTE_TOPIC)

    relay = shared.add_job_command(subparsers, "relay", _relay_to_kafka)
    relay.add_argument(
        "--table", default=SkippingPublisher.name, help="the publisher's log"
    )
    shared.add_broker_option(relay)
    shared.add_interval_option(relay)
