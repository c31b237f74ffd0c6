"""Commands that consume a topic log: ``land``, ``monitor`` and ``serve``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession

from tickdock.cli import options as shared
from tickdock.cli.options import Action, Subparsers, Options, log_source
from tickdock.plans.catalog import get_description
from tickdock.plans.landing.documents import DocumentListener, PrefixedIdListener
from tickdock.plans.landing.files import FilesAndDocumentsListener, TextFileListener
from tickdock.plans.landing.history import HistoryListener
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.plans.landing.live import ServiceSettings, serve
from tickdock.plans.landing.quarantine import DeadLetterListener
from tickdock.plans.landing.side_by_side import run_three_listeners
from tickdock.plans.landing.strict import StrictKeyedListener
from tickdock.plans.landing.watch import start_watch_stream
from tickdock.plans.landing.wide import WideColumnListener
from tickdock.plans.monitors.copies import DistinctQuotes, TopicArrivalTimes
from tickdock.plans.monitors.prices import LatestQuotes, MinuteBars
from tickdock.plans.monitors.traffic import ActivityBursts, SlidingRates
from tickdock.stores.rolling import RollingPolicy
from tickdock.streaming.jobs import StreamJob
from tickdock.streaming.policies import IngestionHaltedError, BadRecordPolicy
from tickdock.vocabulary import KEYED_COLUMNS

_MONITORS = (
    LatestQuotes,
    MinuteBars,
    DistinctQuotes,
    TopicArrivalTimes,
    SlidingRates,
    ActivityBursts,
)
_ROLLING_DEFAULTS = asdict(RollingPolicy())


def _add_reader_command(
    subparsers: Subparsers, name: str, summary: str, action: Action
) -> ArgumentParser:
    parser = shared.add_command(subparsers, name, summary, action)
    shared.add_log_options(parser)
    shared.add_target_option(parser)
    return parser


def _add_listener_command(
    subparsers: Subparsers,
    kind: type[StreamJob],
    settings: Callable[[SparkSession, Options], dict] = lambda spark, options: {},
) -> ArgumentParser:
    def run_listener(spark: SparkSession, options: Options) -> None:
        listener = kind(
            spark, log_source(options), options.target, **settings(spark, options)
        )
        if options.print:
            listener.print_messages()
        if options.compact and options.every:
            listener.keep_compact()
        listener.run(options.every, options.consumer)
        if options.compact:
            listener.compact()
        if kind in _MONITORS:
            shared.output_result(listener.result(), options)

    parser = _add_reader_command(
        subparsers, kind.name.replace("_", "-"), get_description(kind), run_listener
    )
    shared.add_interval_option(parser)
    parser.add_argument(
        "--consumer", help="name of the read position; a new one replays the log"
    )
    parser.add_argument(
        "--compact", action="store_true", help="keep the tables compacted"
    )
    parser.add_argument("--print", action="store_true", help="also print every message")
    return parser


def _keyed_settings(spark: SparkSession, options: Options) -> dict:
    return {
        "on_bad": options.on_bad,
        "key": options.key,
        "drop_control": options.drop_control,
    }


def _prefixed_settings(spark: SparkSession, options: Options) -> dict:
    return {"existing": shared.read_optional(spark, options.existing, "stored_docs")}


def _rolling_settings(spark: SparkSession, options: Options) -> dict:
    return {
        "policy": RollingPolicy(
            **{name: getattr(options, name) for name in _ROLLING_DEFAULTS}
        )
    }


def _run_strict_listener(spark: SparkSession, options: Options) -> None:
    listener = StrictKeyedListener(spark, log_source(options), options.target)
    try:
        listener.run()
    except IngestionHaltedError:
        shared.output_result(listener.report(), options)
        raise
    shared.output_result(listener.report(), options)


def _run_three_listeners(spark: SparkSession, options: Options) -> None:
    run_three_listeners(spark, log_source(options), options.target, options.every)


def _stream_to_console(spark: SparkSession, options: Options) -> None:
    source = log_source(options)
    to_console = not options.to_folder
    start_watch_stream(
        spark, source, options.target, options.every, to_console
    ).awaitTermination()


def _serve(spark: SparkSession, options: Options) -> None:
    try:
        settings = ServiceSettings.from_environment()
    except ValueError as error:
        raise shared.UsageError(error) from error
    serve(spark, settings)


def _add_listener_commands(land: Subparsers) -> None:
    keyed_parser = _add_listener_command(land, KeyedListener, _keyed_settings)
    keyed_parser.add_argument(
        "--key",
        nargs="+",
        choices=KEYED_COLUMNS,
        default=["row_key"],
        metavar="COLUMN",
        help="the columns that identify a row (row_key)",
    )
    keyed_parser.add_argument(
        "--drop-control", action="store_true", help="keep only complete quotes"
    )
    wide_parser = _add_listener_command(
        land, WideColumnListener, lambda spark, options: {"on_bad": options.on_bad}
    )
    for parser in (keyed_parser, wide_parser):
        parser.add_argument(
            "--on-bad",
            choices=list(BadRecordPolicy),
            default=BadRecordPolicy.QUARANTINE,
            help="what to do about a record that cannot be landed (%(default)s)",
        )

    documents_parser = _add_listener_command(
        land, DocumentListener, lambda spark, options: {"echo": options.echo}
    )
    documents_parser.add_argument(
        "--echo", action="store_true", help="also write the messages as text"
    )
    prefixed_parser = _add_listener_command(
        land, PrefixedIdListener, _prefixed_settings
    )
    prefixed_parser.add_argument(
        "--existing", help="Parquet documents that a new table starts with"
    )

    for kind in (TextFileListener, FilesAndDocumentsListener):
        parser = _add_listener_command(land, kind, _rolling_settings)
        for name, default in _ROLLING_DEFAULTS.items():
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=int, default=default
            )
    for kind in (HistoryListener, DeadLetterListener):
        _add_listener_command(land, kind)


def add_commands(subparsers: Subparsers) -> None:
    """Register the ``land``, ``monitor`` and ``serve`` commands."""
    land = shared.add_command_group(
        subparsers, "land", "Land a log in tables or files."
    )
    _add_listener_commands(land)
    strict_parser = _add_reader_command(
        land, "strict", "Land each partition up to a bad record.", _run_strict_listener
    )
    shared.add_output_options(strict_parser)
    shared.add_interval_option(
        _add_reader_command(
            land, "three-stores", "Fill all three stores.", _run_three_listeners
        )
    )
    print_parser = _add_reader_command(
        land, "print", "Print every message.", _stream_to_console
    )
    print_parser.add_argument(
        "--to-folder", action="store_true", help="write them to files instead"
    )
    shared.add_interval_option(print_parser)

    monitor = shared.add_command_group(
        subparsers, "monitor", "Keep a live summary of a log."
    )
    for kind in _MONITORS:
        shared.add_output_options(_add_listener_command(monitor, kind))
    shared.add_command(
        subparsers, "serve", "Fill external stores, as the environment says.", _serve
    )
