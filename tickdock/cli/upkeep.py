"""The ``store`` commands, which query and maintain the data written by the listeners."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickdock.cli import options as shared
from tickdock.cli.options import (
    Subparsers,
    Options,
    add_job_command,
    read_optional,
    require_store_with_table,
)
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.plans.landing.quarantine import upsert_recovered_messages, redrive
from tickdock.plans.landing.wide import WideColumnListener
from tickdock.plans.upkeep.archive import backfill_from_folder, compact_archive
from tickdock.plans.upkeep.documents import DocumentStore
from tickdock.plans.upkeep.keyed import merge_log
from tickdock.plans.upkeep.puts import CellStore
from tickdock.plans.upkeep.rebuild import STORE_DATASETS, rebuild_history
from tickdock.sources.text_lines import read_numbered_lines
from tickdock.stores.layouts import dead_letter_layout, open_keyed_table
from tickdock.stores.tables import Namespace

_KEY_LOOKUP_TABLES = (KeyedListener.name, WideColumnListener.name)


def _list_tables(spark: SparkSession, options: Options) -> None:
    """List the tables."""
    print(*Namespace(spark, options.target).table_names(), sep="\n")


def _list_unused_paths(spark: SparkSession, options: Options) -> None:
    """List the paths that a retention job can delete while no writer is running."""
    print(*Namespace(spark, options.target).unused_paths(), sep="\n")


def _get_row(spark: SparkSession, options: Options) -> None:
    """Look up a row by key."""
    table = open_keyed_table(
        require_store_with_table(spark, options, options.table), options.table
    )
    shared.print_rows(table.get(*options.key))


def _put_cells(spark: SparkSession, options: Options) -> None:
    """Write cells to one row of the wide-column table and read the row back."""
    if not all("=" in cell for cell in options.cells):
        raise shared.UsageError("give each cell as NAME=VALUE")
    cells = dict(cell.split("=", 1) for cell in options.cells)
    shared.print_rows(CellStore(spark, options.target).put_row(options.key, cells))


def _apply_puts(spark: SparkSession, options: Options) -> None:
    """Apply a batch of puts to the wide-column table and list cells that fail read-back checks."""
    puts = read_optional(spark, options.puts, "cell_puts")
    shared.output_result(CellStore(spark, options.target).put(puts), options)


def _rebuild_history(spark: SparkSession, options: Options) -> None:
    """Rebuild a unified quote history from the log and Parquet exports of the four stores."""
    stores = (
        read_optional(spark, vars(options)[name], name) for name in STORE_DATASETS
    )
    history = rebuild_history(
        shared.log_source(options).read(spark), *stores, options.target
    )
    print(history.read().count(), "quotes in", history.path)


def _export_table(spark: SparkSession, options: Options) -> None:
    """Export a table's current snapshot as plain Parquet for other tools or a data directory."""
    table = open_keyed_table(
        require_store_with_table(spark, options, options.table), options.table
    )
    table.read().write.parquet(options.folder)


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge a log into an existing keyed table and commit a single compacted version."""
    existing = read_optional(spark, options.existing, "keyed_store")
    merge_log(spark, existing, shared.log_source(options), options.target)


def _insert_documents(spark: SparkSession, options: Options) -> None:
    """Insert documents by client-supplied ID without overwriting, and print counts by outcome."""
    existing = read_optional(spark, options.existing, "stored_docs")
    inserts = read_optional(spark, options.inserts, "doc_inserts")
    outcomes = DocumentStore(spark, options.target, existing).insert_if_absent(inserts)
    shared.print_rows(outcomes.groupBy("outcome").count())


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill missing keys in the keyed table from a directory of text files."""
    print(
        backfill_from_folder(spark, options.folder, options.target).added.count(),
        "rows added",
    )


def _compact_archive(spark: SparkSession, options: Options) -> None:
    """Compact hourly text files into daily files and print the output directory."""
    print(
        compact_archive(
            read_numbered_lines(spark, options.folder), options.target
        ).folder
    )


def _redrive_dead_letters(spark: SparkSession, options: Options) -> None:
    """Redrive dead letters rejected only for being wrapped in an array or a string."""
    store = require_store_with_table(spark, options, options.table)
    retry_log = redrive(
        store.table(options.table, dead_letter_layout()).read(), options.target
    )
    if options.land:
        upsert_recovered_messages(
            retry_log, open_keyed_table(store, KeyedListener.name)
        )
    print(retry_log.read().count(), "messages in the retry log")


def add_commands(subparsers: Subparsers) -> None:
    """Register the ``store`` subcommands."""
    store = shared.add_command_group(
        subparsers, "store", "Read and maintain the landed tables."
    )
    add_job_command(store, "list", _list_tables)
    add_job_command(store, "unused", _list_unused_paths)

    get = add_job_command(store, "get", _get_row)
    get.add_argument("table", choices=_KEY_LOOKUP_TABLES)
    get.add_argument("key", nargs="+", help="a value for each key column")

    put = add_job_command(store, "put", _put_cells)
    put.add_argument("key", help="the row key")
    put.add_argument("cells", nargs="+", metavar="NAME=VALUE")

    apply_puts = add_job_command(store, "apply-puts", _apply_puts)
    apply_puts.add_argument("puts", help="Parquet puts")
    shared.add_output_options(apply_puts)

    rebuild = add_job_command(store, "rebuild-history", _rebuild_history)
    shared.add_log_options(rebuild)
    for name in STORE_DATASETS:
        rebuild.add_argument(
            f"--{name.replace('_', '-')}", required=True, help="Parquet files"
        )

    export = add_job_command(store, "export", _export_table)
    export.add_argument("table", choices=_KEY_LOOKUP_TABLES)
    export.add_argument("folder", help="a new folder")

    merge = add_job_command(store, "merge", _merge)
    merge.add_argument(
        "--existing", required=True, help="Parquet rows that the table starts with"
    )
    shared.add_log_options(merge)

    insert = add_job_command(store, "insert", _insert_documents)
    insert.add_argument("inserts", help="Parquet inserts")
    insert.add_argument(
        "--existing", help="Parquet documents that a new table starts with"
    )

    add_job_command(store, "backfill", _backfill).add_argument("folder")
    add_job_command(store, "compact-archive", _compact_archive).add_argument("folder")

    recover = add_job_command(store, "redrive", _redrive_dead_letters)
    recover.add_argument("table", help="a table of dead letters")
    recover.add_argument(
        "--land", action="store_true", help="also upsert into the keyed table"
    )
