"""Shared CLI options. Addresses and the topic take their defaults from environment variables."""

from __future__ import annotations

import csv
import os
import sys
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickdock.plans.catalog import get_description
from tickdock.sources.datasets import SCHEMAS
from tickdock.sources.records import KafkaLog, ParquetLog, RecordSource
from tickdock.stores.tables import Namespace
from tickdock.vocabulary import QUOTE_TOPIC

Subparsers = _SubParsersAction
Options = Namespace
Action = Callable[[SparkSession, Options], object]


class UsageError(ValueError):
    """Raised when a command is missing required options or input."""


def add_command_group(subparsers: Subparsers, name: str, summary: str) -> Subparsers:
    """Add a command group and return its subparsers."""
    parser = subparsers.add_parser(name, help=summary, description=summary)
    return parser.add_subparsers(required=True, metavar="KIND")


def add_command(
    subparsers: Subparsers, name: str, summary: str, action: Action
) -> ArgumentParser:
    """Add a command that runs ``action``."""
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(action=action)
    return parser


def add_target_option(parser: ArgumentParser) -> None:
    """Add ``--target``, the directory for tables and checkpoints."""
    default = os.environ.get("SINK_DIR")
    parser.add_argument(
        "--target",
        default=default,
        required=not default,
        help="folder of tables ($SINK_DIR)",
    )


def add_job_command(
    subparsers: Subparsers, name: str, action: Action
) -> ArgumentParser:
    """Add a command with a ``--target`` option, using the action's docstring as help text."""
    parser = add_command(subparsers, name, get_description(action), action)
    add_target_option(parser)
    return parser


def add_symbols_option(parser: ArgumentParser) -> None:
    """Add ``--symbols``, the path to the feed's symbol reference data."""
    parser.add_argument(
        "--symbols", required=True, help="Parquet list of the feed's symbols"
    )


def add_output_options(parser: ArgumentParser) -> None:
    """Add ``--out``, the output directory used by :func:`output_result`."""
    parser.add_argument(
        "--out", help="new folder for the result; else all of it is printed"
    )


def print_rows(df: DataFrame) -> None:
    """Print every row as tab-separated values, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, csv.excel_tab, lineterminator="\n")
    writer.writerow(df.columns)
    string_df = df.select(*(df[name].cast("string") for name in df.columns))
    writer.writerows(string_df.toLocalIterator())


def output_result(df: DataFrame, options: Options) -> None:
    """Write a DataFrame to ``--out`` as Parquet, or print all rows if the option is unset."""
    if options.out:
        df.write.parquet(options.out)
    else:
        print_rows(df)


def add_interval_option(parser: ArgumentParser) -> None:
    """Add ``--every``, the trigger interval for a long-running streaming job."""
    parser.add_argument(
        "--every", help="run without end, polling at this interval: '5 seconds'"
    )


def add_broker_option(parser: ArgumentParser) -> None:
    """Add ``--broker``, the Kafka bootstrap servers."""
    parser.add_argument(
        "--broker",
        default=os.environ.get("KAFKA_BROKER"),
        help="Kafka servers ($KAFKA_BROKER)",
    )


def add_log_options(parser: ArgumentParser) -> None:
    """Add the source options used by :func:`log_source`."""
    add_broker_option(parser)
    parser.add_argument("--log", help="Parquet log files to read in place of a broker")
    parser.add_argument(
        "--topic",
        default=os.environ.get("KAFKA_TOPIC", QUOTE_TOPIC),
        help="topics, separated by commas ($KAFKA_TOPIC)",
    )
    parser.add_argument(
        "--group",
        default=os.environ.get("KAFKA_GROUP"),
        help="consumer group ($KAFKA_GROUP)",
    )


def log_source(options: Options) -> RecordSource:
    """Return the Parquet or Kafka source specified by the options."""
    topics = options.topic.split(",")
    if options.log:
        return ParquetLog(options.log, topics)
    if options.broker:
        return KafkaLog(options.broker, topics, group=options.group)
    raise UsageError("name the log with --log, --broker or KAFKA_BROKER")


def read_optional(
    spark: SparkSession, path: str | None, dataset: str
) -> DataFrame | None:
    """Read Parquet files using the dataset's schema, or return None if no path is given."""
    return spark.read.schema(SCHEMAS[dataset]).parquet(path) if path else None


def require_store_with_table(
    spark: SparkSession, options: Options, table_name: str
) -> Namespace:
    """Return the target namespace, raising ``UsageError`` if the table does not exist."""
    store = Namespace(spark, options.target)
    if table_name not in store.table_names():
        raise UsageError(f"{options.target} has no table {table_name}")
    return store
