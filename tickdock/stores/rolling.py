"""Text file sink with hourly directories and files that roll over on size, age or inactivity.

Rollover uses record timestamps, so a backfill produces the same file boundaries as a live run. The
newest file stays *open* between batches: its pending lines are stored in the last commit and added
to the next batch. Closed files are staged in the commit and then moved to the output directory, so
readers never see partial files. Open and staged files are recovered on restart.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    format_string,
    lag,
    lead,
    lit,
    max_by,
    octet_length,
    pmod,
    regexp_count,
    struct,
    substr,
    unix_seconds,
    when,
    xxhash64,
)

from tickdock.functions.numbers import floor_div
from tickdock.functions.times import SECOND, utc_day
from tickdock.operators.joins import join_lookup
from tickdock.session import write_and_reload
from tickdock.sources.positions import Position
from tickdock.stores.locations import Location
from tickdock.stores.receipts import receipt_notes, build_receipts, unseen
from tickdock.stores.tables import ROWS, Layout, Namespace
from tickdock.stores.text_files import move_files, write_text_files

FOLDER_NAME = "sink.log"

_HOUR_SECONDS = 3600
_ALL_MOVED_MARKER = "_all_moved"
_LISTING_SCHEMA = """
    file_path string, lines bigint, bytes bigint, first_time timestamp, last_time timestamp,
    closed_by string"""


@dataclass(frozen=True)
class RollingPolicy:
    """File rollover thresholds. Files also roll over at the end of each hour."""

    max_bytes: int = 128 * 2**20
    max_age_seconds: int = 30 * 60
    max_idle_seconds: int = 5 * 60


def _line_bytes() -> Column:
    return octet_length("line") + 1


def plan_files(
    seconds: DataFrame, policy: RollingPolicy, clock: int | None
) -> DataFrame:
    """Assign each ``second`` and its ``bytes`` to a file, identified by its ``opened`` time.

    ``closed_by`` is ``size``, ``age``, ``idle`` or ``hour``. It is null for the file still open at
    epoch second ``clock``, which the caller may close as ``stop``. A file that exceeds the size
    limit in its last second is split across multiple ``writers``. Each window partition has at
    most 3,600 rows, one per second of the hour.
    """
    second = col("second")
    hour_window = Window.partitionBy("hour").orderBy("second")
    gap_seconds = second - lag(second).over(hour_window)
    is_session_start = coalesce(gap_seconds > policy.max_idle_seconds, lit(True))
    age_window = Window.partitionBy("hour", "resumed", "age").orderBy("second")
    bytes_before = F.sum("bytes").over(age_window) - col("bytes")
    segmented_df = (
        seconds.withColumn("hour", floor_div(second, _HOUR_SECONDS))
        .withColumn("resumed", when(is_session_start, second))
        .withColumn("resumed", F.max("resumed").over(hour_window))
        .withColumn("age", floor_div(second - col("resumed"), policy.max_age_seconds))
        .withColumn("next", lead(struct("resumed", "age")).over(hour_window))
        .withColumn("piece", floor_div(bytes_before, policy.max_bytes))
    )

    file_window = Window.partitionBy("hour", "resumed", "age", "piece")
    last_second = F.max(second).over(file_window)
    file_size = F.sum("bytes").over(file_window)
    next_file = max_by("next", second).over(file_window)
    seconds_to_hour_end = (col("hour") + 1) * _HOUR_SECONDS - last_second
    closed_by = (
        when(next_file["resumed"] != col("resumed"), "idle")
        .when(next_file["age"] != col("age"), "age")
        .when(next_file.isNotNull() | (file_size >= policy.max_bytes), "size")
        .when(last_second == lit(clock), None)
        .when(seconds_to_hour_end > policy.max_idle_seconds, "idle")
        .otherwise("hour")
    )
    return segmented_df.select(
        "second",
        F.min(second).over(file_window).alias("opened"),
        ceil(file_size / policy.max_bytes).alias("writers"),
        closed_by.alias("closed_by"),
    )


def _file_stem(commit_number: int) -> Column:
    """Build a file name prefix from the UTC date, hour and second, so names sort by time."""
    opened = col("opened")
    day = utc_day(opened * SECOND).cast("string")
    hour = pmod(floor_div(opened, _HOUR_SECONDS), lit(24))
    second = pmod(opened, lit(_HOUR_SECONDS))
    return format_string(f"%s--%02d/part-%04d-{commit_number}-", day, hour, second)


def _stage_files(
    closed_df: DataFrame, position: Position, staging_dir: Location
) -> DataFrame:
    """Return the file listing. Evaluating it writes the staged files, using a single shuffle."""
    line_count = regexp_count(concat("line", lit("\n")), lit(r"\r\n?|\n"))
    file_window = Window.partitionBy("file_name").orderBy(*position.order)
    record_key = struct(*position.columns)
    sorted_df = (
        closed_df.withColumn(
            "is_copy", lag(record_key).over(file_window).eqNullSafe(record_key)
        )
        .filter(~col("is_copy"))
        .select("file_name", "closed_by", "log_time", "line")
        .withColumns({"lines": line_count, "bytes": _line_bytes()})
    )
    written_df = write_text_files(
        sorted_df, staging_dir.uri(), *sorted_df.drop("line").columns
    )
    files_df = written_df.groupBy("file_name", "closed_by").agg(
        F.sum("lines").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
    return files_df.withColumn("file_path", concat(lit(f"{FOLDER_NAME}/"), "file_name"))


def _get_max_epoch_second(lines: DataFrame) -> int | None:
    return lines.agg(unix_seconds(F.max("log_time"))).first()[0]


class RollingFiles:
    """Rolling text files under a namespace's ``sink.log`` directory, tracked in a listing table."""

    def __init__(self, namespace: Namespace, position: Position, policy: RollingPolicy):
        self.position = position
        self.policy = policy
        self.folder = namespace.root / FOLDER_NAME
        self.folder.make_folder()
        self.listing = namespace.table(
            "text_files", Layout(_LISTING_SCHEMA, notes=receipt_notes(position))
        )
        self._lock = threading.RLock()
        self._written_at = time.monotonic()

    def read_lines(self) -> DataFrame:
        """Return the ``line`` values of all closed files. Lines end at LF, CRLF or CR."""
        return self.folder.spark.read.text(
            self.folder.path, recursiveFileLookup=True
        ).toDF("line")

    def write(self, lines: DataFrame, keep_open: bool) -> None:
        """Write each record's ``line`` exactly once, skipping records already written."""
        with self._lock:
            pending_df = self._recover()
            new_df = unseen(self.listing, lines, self.position)
            if new_df is None:
                return
            new_df = new_df.select(*self.position.origin, "line")
            self._roll(
                new_df if pending_df is None else new_df.unionByName(pending_df),
                close_as=None if keep_open else "stop",
                receipts=build_receipts(lines, self.position),
            )
            self._written_at = time.monotonic()

    def close(self, reason: str = "stop") -> None:
        """Finalize the open file and any staged files, including those left by a crashed run."""
        with self._lock:
            pending_df = self._recover()
            if pending_df is not None:
                self._roll(pending_df, close_as=reason)

    def close_if_idle(self) -> None:
        """Close the open file if wall-clock time since the last write exceeds the idle timeout."""
        if time.monotonic() - self._written_at > self.policy.max_idle_seconds:
            self.close("idle")

    def compact_listing(self) -> None:
        """Close the open file, which is stored in the last commit, then compact the listing."""
        with self._lock:
            self.close()
            self.listing.compact()

    def _recover(self) -> DataFrame | None:
        """Publish the last commit's staged files and return its pending lines, if any."""
        commits = self.listing.commits.live()
        if not commits:
            return None
        folder = self.listing.commits.folder(commits[-1])
        self._publish(folder)
        if not (folder / "open").exists():
            return None
        schema = f"{self.position.origin_schema}, line string"
        pending_df = folder.spark.read.schema(schema).parquet((folder / "open").path)
        return None if pending_df.isEmpty() else pending_df

    def _publish(self, folder: Location) -> None:
        """Move a commit's staged files to the output directory, unless already published."""
        staging_dir = folder / "staged"
        if staging_dir.exists() and not (staging_dir / _ALL_MOVED_MARKER).exists():
            listing_df = folder.spark.read.schema(_LISTING_SCHEMA).parquet(
                (folder / ROWS).path
            )
            file_names_df = listing_df.select(
                substr("file_path", lit(len(FOLDER_NAME) + 2))
            )
            move_files(file_names_df, staging_dir.uri(), self.folder.uri())
            (staging_dir / _ALL_MOVED_MARKER).touch()

    def _plan(self, df: DataFrame, folder: Location) -> DataFrame:
        """Materialize the :func:`plan_files` result. Duplicate records only make files smaller."""
        seconds_df = df.groupBy("second").agg(F.sum(_line_bytes()).alias("bytes"))
        # The input includes the open file's lines, so a late batch cannot move the clock backward.
        plan_df = plan_files(seconds_df, self.policy, clock=_get_max_epoch_second(df))
        named_df = plan_df.withColumn(
            "stem", _file_stem(self.listing.commits.count() + 1)
        ).drop("opened")
        return write_and_reload(named_df, (folder / "plan").path)

    def _roll(self, lines: DataFrame, close_as: str | None, **notes: DataFrame) -> None:
        """Commit lines as files. Without ``close_as``, the newest stays open if policy allows."""
        df = lines.withColumn("second", unix_seconds("log_time"))
        is_open = col("closed_by").isNull()
        key_cols = self.position.columns
        with self.listing.changing() as folder:
            plan_df = self._plan(df, folder)
            if close_as:
                plan_df = plan_df.fillna({"closed_by": close_as})
            else:
                opened_at = lit(plan_df.filter(is_open).agg(F.min("second")).first()[0])
                pending_df = df.filter(col("second") >= opened_at).drop("second")
                pending_df.write.parquet((folder / "open").path)
            closed_df = join_lookup(
                df, plan_df.filter(~is_open), ["second"], "inner", spread_by=key_cols
            )
            writer_id = pmod(xxhash64(*key_cols), col("writers"))
            named_df = closed_df.withColumn("file_name", concat("stem", writer_id))
            self.listing.write_to(
                folder, _stage_files(named_df, self.position, folder / "staged"), notes
            )
        self._publish(folder)
