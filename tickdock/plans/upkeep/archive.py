"""Backfill the keyed table from archived text files, and compact those files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    format_string,
    instr,
    lit,
    regexp_count,
    row_number,
    split_part,
    substr,
    when,
)

from tickdock.functions.numbers import floor_div, floor_to
from tickdock.operators.execution import cached
from tickdock.operators.joins import join_lookup
from tickdock.operators.latest import latest
from tickdock.operators.messages import project_messages
from tickdock.operators.ordered import (
    equi_depth_slices,
    with_running_values,
    sum_before,
)
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.session import materialize, scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import LINE_POSITION
from tickdock.sources.text_lines import lines_as_records, read_numbered_lines
from tickdock.stores.commits import VERSION, CommitLog
from tickdock.stores.layouts import dead_letter_layout, keyed_layout
from tickdock.stores.locations import Location
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.stores.text_files import write_text_files
from tickdock.vocabulary import KEYED_COLUMNS

IN_PROGRESS_SUFFIX = ".inprogress"
LINES_PER_FILE = 1_000_000

_CHUNKS_PER_FILE = 16
_NUMBERED_LINE_COLUMNS = ("folder_day", "day_line_no", "line")
_IN_PROGRESS_FILES_LAYOUT = Layout("file_path string, lines bigint")


def is_in_progress() -> Column:
    """Return a predicate matching lines from files that were still being written."""
    return col("file_path").endswith(IN_PROGRESS_SUFFIX)


@dataclass(frozen=True)
class BackfillResult:
    """The rows a backfill ``added`` to the keyed ``table``, and the lines it rejected."""

    added: DataFrame
    table: Table
    dead_letters: Table


def backfill_from_lines(
    lines: DataFrame, target: str, existing: DataFrame | None = None
) -> BackfillResult:
    """Insert keys missing from the keyed table, using each key's last line in the completed files.

    A new table is seeded from ``existing``. Stored rows are never updated, so the backfill is
    idempotent.
    """
    namespace = Namespace(lines.sparkSession, target)
    table = namespace.table(KeyedListener.name, keyed_layout())
    dead_letters = namespace.table(
        "archive_dead_letters", dead_letter_layout(LINE_POSITION)
    )
    if existing is not None:
        table.start_from(existing)

    is_valid = col("reason").isNull()
    validated = project_messages(lines_as_records(lines.filter(~is_in_progress())))
    with cached(
        validated.withColumn("msg_value", when(~is_valid, col("msg_value")))
    ) as messages:
        valid_messages = messages.filter(is_valid).select(
            *KEYED_COLUMNS, *LINE_POSITION.columns
        )
        latest_rows = latest(valid_messages, ["row_key"], LINE_POSITION.order)
        dead_letters.upsert(messages.filter(~is_valid))
        return BackfillResult(
            table.insert_absent(table.padded(latest_rows)), table, dead_letters
        )


def backfill_from_folder(
    spark: SparkSession, folder: str, target: str, existing: DataFrame | None = None
) -> BackfillResult:
    """Run :func:`backfill_from_lines` on the text files under ``folder``."""
    return backfill_from_lines(read_numbered_lines(spark, folder), target, existing)


@dataclass(frozen=True)
class CompactArchive:
    """Compaction output: the root ``folder``, numbered ``lines`` and skipped ``unfinished`` files."""

    folder: str
    lines: DataFrame
    unfinished: Table


def _extract_folder_day() -> Column:
    slash_pos = instr("file_path", "/")
    return when(slash_pos > 0, substr("file_path", slash_pos + 1, lit(10))).otherwise(
        ""
    )


def _daily_folder_name(day: Column) -> Column:
    """Build the folder name for a day, hex-encoding values that may not be path-safe."""
    plain_name = concat(lit("day-"), day)
    return when(day.rlike(r"\A[0-9-]*\z"), plain_name).otherwise(
        concat(lit("hex-"), F.hex(day))
    )


def _check_line_counts(source_lines: DataFrame, output_dir: Location) -> None:
    """Raise ``OSError`` if any daily folder's line count differs from that of its source files."""
    expected = source_lines.select(
        _daily_folder_name(_extract_folder_day()).alias("folder"),
        (regexp_count("line_text", lit("\n")) + 1).alias("lacking"),
    )
    output_lines = output_dir.spark.read.text(
        output_dir.path, lineSep="\n", recursiveFileLookup=True
    )
    actual = output_lines.select(
        split_part("_metadata.file_path", lit("/"), lit(-2)), lit(-1)
    )
    count_diffs = (
        expected.union(actual).groupBy("folder").agg(F.sum("lacking").alias("lacking"))
    )
    if mismatch := count_diffs.filter(col("lacking") != 0).first():
        raise OSError(
            f"The compacted folder {mismatch.folder} is short of {mismatch.lacking} lines."
        )


def _assign_daily_files(source_lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Number each day's lines and assign them to output files of about ``lines_per_file`` lines.

    Source file chunks are assigned using only their line counts, so the text is shuffled once.
    """
    chunk_no = floor_div(col("line_no"), max(1, lines_per_file // _CHUNKS_PER_FILE))
    lines = source_lines.withColumn("stretch", chunk_no)
    chunk_key = ["file_path", "stretch"]
    chunk_sizes = materialize(lines.groupBy(*chunk_key).count(), "stretches")
    chunk_offsets = with_running_values(
        chunk_sizes.withColumn("folder_day", _extract_folder_day()),
        ["folder_day"],
        chunk_key,
        equi_depth_slices(chunk_sizes, chunk_key),
        before=sum_before(col("count")),
    )
    first_line_no = floor_to(col("before"), lines_per_file) + 1
    file_name = format_string(
        "%s/from-%015d.txt", _daily_folder_name(col("folder_day")), first_line_no
    )
    chunk_offsets = materialize(
        chunk_offsets.withColumn("file_name", file_name), "stretches"
    )

    file_window = Window.partitionBy("file_name").orderBy(*LINE_POSITION.order)
    day_line_no = first("before").over(file_window) + row_number().over(file_window)
    assigned = join_lookup(
        lines, chunk_offsets, chunk_key, "inner", spread_by=["line_no"]
    )
    numbered_lines = assigned.withColumns(
        {"day_line_no": day_line_no, "line": col("line_text")}
    )
    return numbered_lines.select("file_name", *_NUMBERED_LINE_COLUMNS)


def compact_archive(
    lines: DataFrame, target: str, lines_per_file: int = LINES_PER_FILE
) -> CompactArchive:
    """Compact each day's completed files in path order. Output file names preserve that order.

    The output is committed as a single version, and only if its line counts match the source. A
    rerun replaces it with a new version. The source files are not modified.
    """
    namespace = Namespace(lines.sparkSession, target)
    source_lines = lines.filter(~is_in_progress())
    assigned_lines = _assign_daily_files(source_lines, lines_per_file)
    commit_log = CommitLog(namespace.root / "daily_archive")
    with commit_log.writing(VERSION, replaces=commit_log.live()) as version_dir:
        (version_dir / "days").make_folder()
        written_lines = write_text_files(
            assigned_lines, (version_dir / "days").uri(), *_NUMBERED_LINE_COLUMNS
        )
        numbered_lines = materialize(
            written_lines.withColumnRenamed("line", "line_text"), "day-lines"
        )
        _check_line_counts(source_lines, version_dir / "days")

    in_progress_table = namespace.table("unfinished_files", _IN_PROGRESS_FILES_LAYOUT)
    skipped_by_file = lines.filter(is_in_progress()).groupBy("file_path")
    in_progress_table.replace(skipped_by_file.agg(count("*").alias("lines")))
    return CompactArchive(
        (version_dir / "days").path, numbered_lines, in_progress_table
    )


def archive_backfill_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored keyed table from the archive and return the inserted rows."""
    backfill = backfill_from_lines(
        read_dataset(spark, data_dir, "sink_lines"),
        scratch_folder(spark, "backfill"),
        existing=read_dataset(spark, data_dir, "keyed_store"),
    )
    return backfill.added.select(*KEYED_COLUMNS)


def archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the hourly text files into daily files and return their numbered lines."""
    lines = read_dataset(spark, data_dir, "sink_lines")
    return compact_archive(lines, scratch_folder(spark, "archive")).lines
