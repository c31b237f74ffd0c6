"""Commands that build derived tables and models from ingested data: ``derive`` and ``fit``."""

from __future__ import annotations

from argparse import ArgumentParser
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickdock.cli import options as shared
from tickdock.cli.options import Action, Subparsers, Options, read_optional
from tickdock.operators.quotes import get_stored_quotes
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.plans.market.typed import build_typed_quotes
from tickdock.plans.models.anomalies import find_anomalies
from tickdock.plans.models.direction import fit_direction
from tickdock.plans.models.liquidity import fit_liquidity_classes
from tickdock.plans.models.results import ModelRun
from tickdock.plans.models.spread import fit_spread
from tickdock.plans.upkeep.documents import deduplicate_documents
from tickdock.plans.upkeep.keyed import migrate_to_cells
from tickdock.plans.upkeep.wide import MAX_VERSIONS, compact_versions
from tickdock.stores.layouts import open_keyed_table
from tickdock.vocabulary import KEYED_COLUMNS


def _read_keyed_table(spark: SparkSession, options: Options) -> DataFrame:
    if options.keyed:
        return read_optional(spark, options.keyed, "keyed_store")
    store = shared.require_store_with_table(spark, options, KeyedListener.name)
    return open_keyed_table(store, KeyedListener.name).read().select(*KEYED_COLUMNS)


def _build_typed_quotes(spark: SparkSession, options: Options) -> None:
    """Build the typed quote table from the keyed table."""
    symbols_df = read_optional(spark, options.symbols, "market_symbols")
    tables = build_typed_quotes(
        _read_keyed_table(spark, options), symbols_df, options.target
    )
    print(
        tables.quotes.read().count(),
        "quotes,",
        tables.refused.read().count(),
        "refused",
    )


def _migrate_to_wide_column(spark: SparkSession, options: Options) -> None:
    """Migrate the keyed table into the wide-column table."""
    migrate_to_cells(_read_keyed_table(spark, options), options.target)


def _compact_cell_versions(spark: SparkSession, options: Options) -> None:
    """Compact the put history, retaining the latest versions of each cell."""
    compact_versions(
        read_optional(spark, options.puts, "cell_puts"), options.target, options.keep
    )


def _deduplicate_documents(spark: SparkSession, options: Options) -> None:
    """Remove duplicate documents created by replays."""
    documents_df = read_optional(spark, options.documents, "stored_docs")
    print(
        deduplicate_documents(documents_df, options.target).removed.read().count(),
        "removed",
    )


def _save_scores(model_run: ModelRun) -> None:
    model_run.scored.write.parquet((model_run.folder / "scores").path)
    print(model_run.folder.path)


def _train_direction_model(spark: SparkSession, options: Options) -> None:
    """Train a model to predict whether a symbol's next quote moves up or down."""
    quotes_df = get_stored_quotes(_read_keyed_table(spark, options))
    _save_scores(fit_direction(quotes_df, options.target, options.cutoff))


def _train_spread_model(spark: SparkSession, options: Options) -> None:
    """Train a model to forecast each symbol's spread for the next minute."""
    quotes_df = get_stored_quotes(_read_keyed_table(spark, options))
    _save_scores(fit_spread(quotes_df, options.target, options.cutoff))


def _cluster_liquidity(spark: SparkSession, options: Options) -> None:
    """Cluster symbol-days into liquidity classes."""
    _save_scores(
        fit_liquidity_classes(
            get_stored_quotes(_read_keyed_table(spark, options)), options.target
        )
    )


def _detect_anomalies(spark: SparkSession, options: Options) -> None:
    """Fit a traffic baseline per venue and score 15-minute windows for anomalies."""
    symbols_df = read_optional(spark, options.symbols, "market_symbols")
    _save_scores(
        find_anomalies(
            shared.log_source(options).read(spark), symbols_df, options.target
        )
    )


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_keyed_reader_command(
    subparsers: Subparsers, name: str, action: Action
) -> ArgumentParser:
    parser = shared.add_job_command(subparsers, name, action)
    parser.add_argument(
        "--keyed", help="Parquet rows to read in place of the landed keyed table"
    )
    return parser


def add_commands(subparsers: Subparsers) -> None:
    """Register the ``derive`` and ``fit`` commands."""
    derive_group = shared.add_command_group(
        subparsers, "derive", "Build further tables from landed data."
    )
    shared.add_symbols_option(
        _add_keyed_reader_command(derive_group, "typed-quotes", _build_typed_quotes)
    )
    _add_keyed_reader_command(derive_group, "cells", _migrate_to_wide_column)
    versions_parser = shared.add_job_command(
        derive_group, "cell-versions", _compact_cell_versions
    )
    versions_parser.add_argument("puts", help="Parquet puts")
    versions_parser.add_argument(
        "--keep", type=int, default=MAX_VERSIONS, help="versions of each cell"
    )
    dedup_parser = shared.add_job_command(
        derive_group, "clean-documents", _deduplicate_documents
    )
    dedup_parser.add_argument("documents", help="Parquet documents")

    fit_group = shared.add_command_group(
        subparsers, "fit", "Fit a model, and save it with its scores."
    )
    for name, action in (
        ("direction", _train_direction_model),
        ("spread", _train_spread_model),
    ):
        _add_keyed_reader_command(fit_group, name, action).add_argument(
            "--cutoff",
            required=True,
            type=_parse_datetime,
            help="learn before and score from this time",
        )
    _add_keyed_reader_command(fit_group, "liquidity", _cluster_liquidity)
    anomalies_parser = shared.add_job_command(fit_group, "anomalies", _detect_anomalies)
    shared.add_log_options(anomalies_parser)
    shared.add_symbols_option(anomalies_parser)
