"""Parquet tables whose append and upsert cost scales with batch size rather than table size."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tickdock.operators.execution import tasks_for
from tickdock.operators.joins import find_skewed_keys, prefilter_by_keys, sample_rows
from tickdock.stores.commits import CHANGE, VERSION, Commit, CommitLog
from tickdock.stores.locations import Location

BUCKET_BYTES = 256 * 2**20
MIN_BUCKET_BYTES = 512 * 2**10
MAX_BUCKETS = 65_536
SMALL_COMMIT_BYTES = 256 * 2**20
MAX_SMALL_COMMITS = 16
ROWS = "rows"

_BUCKET_COLUMN = "key_bucket"
_DEFINITION_FILE = "_table.json"


@dataclass(frozen=True)
class Layout:
    """A table's schema, keys and storage options.

    Attributes:
        schema: The row schema as a DDL string.
        key: The primary key columns, if any.
        fold: Merge function that returns one row per key, for tables that support upserts. The
            result must not depend on how the input was previously split or partially merged.
        lookup: The key columns used for point lookups. Defaults to the full key.
        notes: Schemas of small side tables committed together with the rows. Their files are
            sorted by the first column, so filters on it can skip most data.
        families: The column families of a wide-column table.
        sort_by: A column to sort each file by, including after merges, so filters on it can skip
            most data.
    """

    schema: str
    key: Sequence[str] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None
    lookup: Sequence[str] = ()
    notes: Mapping[str, str] = field(default_factory=dict)
    families: Sequence[str] = ()
    sort_by: str | None = None


class Table:
    """A directory of Parquet commits. Upserts are appended, then merged on read or compaction."""

    def __init__(self, root: Location, layout: Layout):
        """Open or create the table. Raise ``ValueError`` if its stored definition differs."""
        self.spark = root.spark
        self.path = root.path
        self.layout = layout
        self.commits = CommitLog(root)
        self.schema = StructType.fromDDL(layout.schema)
        self._lookup = list(layout.lookup or layout.key)

        declared = {
            "columns": {
                column.name: column.dataType.simpleString() for column in self.schema
            },
            "key": list(layout.key),
            "families": list(layout.families),
        }
        definition_file = root / _DEFINITION_FILE
        if not definition_file.exists():
            definition_file.write_text(json.dumps(declared))
        elif (stored := json.loads(definition_file.read_text())) != declared:
            raise ValueError(f"{root.path} was created as {stored}, not as {declared}")

    def is_new(self) -> bool:
        """Return whether the table has no commits."""
        return self.commits.count() == 0

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits are not visible in the result."""
        commits = self.commits.live()
        return self._folded(self._scan(commits), commits)

    def read_note(self, name: str) -> DataFrame:
        """Return all committed rows of the named side table."""
        return self._scan(self.commits.live(), name)

    def get(self, *values: object) -> DataFrame:
        """Look up a key, scanning one bucket of the compacted version plus any later changes."""
        key_values = {
            name: lit(value).cast(self.schema[name].dataType)
            for name, value in zip(self._lookup, values, strict=True)
        }
        commits = self.commits.live()
        df = self._scan([commit for commit in commits if not commit.buckets])
        for version in (commit for commit in commits if commit.buckets):
            df = df.unionByName(self._scan_bucket(version, list(key_values.values())))
        for name, value in key_values.items():
            df = df.filter(col(name) == value)
        return self._folded(df, commits)

    def get_all(self, lookup_df: DataFrame) -> DataFrame:
        """Look up the keys in ``lookup_df``. For small key sets, only matches are shuffled."""
        commits = self.commits.live()
        keys_df = lookup_df.select(*self._lookup).distinct()
        df = self._folded(prefilter_by_keys(self._scan(commits), keys_df), commits)
        return df.join(keys_df, self._lookup, "left_semi")

    def append(self, df: DataFrame, **notes: DataFrame) -> DataFrame:
        """Commit rows and side tables, and return the rows as read back. Keys must be unique."""
        with self.changing() as folder:
            self.write_to(folder, df, notes)
        return self.spark.read.schema(self.schema).parquet((folder / ROWS).path)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Commit rows whose keys may be duplicated in the batch or already exist in the table."""
        return self.append(self.layout.fold(df.select(*self.schema.names)))

    def insert_absent(self, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose keys are not in the table. Input keys must be unique."""
        key = list(self.layout.key)
        if commits := self.commits.live():
            df = df.join(self._scan(commits).select(*key), key, "left_anti")
        return self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        self._publish_version(self.commits.live(), df)

    def start_from(self, df: DataFrame) -> None:
        """Seed a new table with ``df``. Do nothing if the table already has commits."""
        if self.is_new():
            self.replace(self.padded(df))

    def padded(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from ``df`` as typed nulls."""
        missing_fields = [
            column for column in self.schema if column.name not in df.columns
        ]
        return df.select(
            "*", *(lit(None).cast(c.dataType).alias(c.name) for c in missing_fields)
        )

    def compact(self) -> None:
        """Compact all commits into one version, bucketed by key if the table has one."""
        commits = self.commits.live()
        if not commits or (
            len(commits) == 1 and (commits[0].buckets or not self._lookup)
        ):
            return
        if not self._lookup:
            self._merge(commits)
            return
        df, num_buckets = self._by_bucket(
            self._scan(commits), sum(commit.size for commit in commits)
        )
        self._publish_version(commits, self._folded(df, commits), num_buckets)

    def compact_with(self, df: DataFrame, size: int) -> None:
        """Upsert ``df`` (about ``size`` bytes) and compact the table in a single commit."""
        commits = self.commits.live()
        combined_df = self._scan(commits).union(
            self._fold_crowded_keys(df.select(*self.schema.names))
        )
        partitioned_df, num_buckets = self._by_bucket(
            combined_df, size + sum(commit.size for commit in commits)
        )
        self._publish_version(commits, self.layout.fold(partitioned_df), num_buckets)

    def compact_if_due(self) -> None:
        """Compact a keyed table once its changes reach half the size of the compacted version.

        This bounds write amplification, regardless of how long a job runs.
        """
        commits = self.commits.live()
        uncompacted_bytes = sum(commit.size for commit in commits if not commit.buckets)
        if self._lookup and 3 * uncompacted_bytes >= sum(
            commit.size for commit in commits
        ):
            self.compact()

    @contextmanager
    def changing(self) -> Iterator[Location]:
        """Start a change commit and yield its directory for :meth:`write_to` and related files."""
        with self.commits.writing(CHANGE) as folder:
            yield folder
        self._merge_small_commits()

    def write_to(
        self,
        folder: Location,
        df: DataFrame,
        notes: Mapping[str, DataFrame],
        num_buckets: int = 0,
    ) -> None:
        """Write rows and side tables to the directory of an in-progress commit."""
        df = df.select(*self.schema.names).to(self.schema)
        if num_buckets:
            bucketed_df = df.withColumn(
                _BUCKET_COLUMN, _bucket_id(self._lookup, num_buckets)
            )
            sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self._lookup)
            sorted_df.write.partitionBy(_BUCKET_COLUMN).parquet((folder / ROWS).path)
        elif self.layout.sort_by:
            df.sortWithinPartitions(self.layout.sort_by).write.parquet(
                (folder / ROWS).path
            )
        else:
            df.write.parquet((folder / ROWS).path)
        for name in self.layout.notes:
            if name in notes:
                notes[name].write.parquet((folder / name).path)
            else:
                (folder / name).make_folder()

    def _merge_small_commits(self) -> None:
        """Run size-tiered compaction to limit the number of live commits in long-running jobs.

        The latest change commit is left untouched.
        """
        candidates = [
            commit for commit in self.commits.live()[:-1] if not commit.buckets
        ]
        for tier in set(map(_size_tier, candidates)):
            tier_commits = [
                commit for commit in candidates if _size_tier(commit) == tier
            ]
            if len(tier_commits) >= MAX_SMALL_COMMITS:
                self._merge(tier_commits)

    def _merge(self, commits: list[Commit]) -> None:
        df = self._folded(self._scan(commits), commits)
        self._publish_version(
            commits, df.hint("rebalance", *filter(None, [self.layout.sort_by]))
        )

    def _publish_version(
        self, replaced: list[Commit], df: DataFrame, num_buckets: int = 0
    ) -> None:
        side_tables = self.layout.notes if replaced else ()
        notes = {
            name: _cluster_by_first_column(self._scan(replaced, name))
            for name in side_tables
        }
        with self.commits.writing(VERSION, replaced, num_buckets) as folder:
            self.write_to(folder, df, notes, num_buckets)

    def _fold_crowded_keys(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate skewed keys so that no single task receives all rows for a hot key."""
        skewed_keys = find_skewed_keys(
            sample_rows(df.select(*self.layout.key)), self.layout.key
        )
        if not skewed_keys.hashes:
            return df
        merged_df = self.layout.fold(df.filter(skewed_keys.holds_row())).select(
            *self.schema.names
        )
        return df.filter(~skewed_keys.holds_row()).union(merged_df)

    def _by_bucket(self, df: DataFrame, size: int) -> tuple[DataFrame, int]:
        """Repartition ``df`` (about ``size`` bytes) by key and return it with the bucket count.

        The merge and the bucketed write share one shuffle. A bucket may be too large to sort in one
        task, so each is split into the same number of partitions: partition n holds part of bucket
        ``n % num_buckets``.
        """
        num_buckets = self._bucket_count(size)
        num_partitions = num_buckets * math.ceil(
            tasks_for(self.spark, size) / num_buckets
        )
        return df.repartition(num_partitions, *self._lookup), num_buckets

    def _bucket_count(self, size: int) -> int:
        """Choose a bucket count for efficient reads, with at least one per core if size permits."""
        cores = self.spark.sparkContext.defaultParallelism
        min_buckets = min(cores, 2 + size // MIN_BUCKET_BYTES)
        return min(MAX_BUCKETS, max(size // BUCKET_BYTES, min_buckets))

    def _scan(self, commits: Sequence[Commit], subdir: str = ROWS) -> DataFrame:
        reader = self.spark.read.schema(
            self.schema if subdir == ROWS else self.layout.notes[subdir]
        )
        paths = [(self.commits.folder(commit) / subdir).path for commit in commits]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _scan_bucket(self, version: Commit, key: Sequence[Column]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.layout.schema}, {_BUCKET_COLUMN} int")
        df = reader.parquet((self.commits.folder(version) / ROWS).path)
        return df.filter(col(_BUCKET_COLUMN) == _bucket_id(key, version.buckets)).drop(
            _BUCKET_COLUMN
        )

    def _folded(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if self.layout.fold is None or len(commits) < 2:
            return df
        return self.layout.fold(df).select(*self.schema.names)


def _size_tier(commit: Commit) -> int:
    return math.ceil(
        math.log(max(1, commit.size / SMALL_COMMIT_BYTES), MAX_SMALL_COMMITS)
    )


def _cluster_by_first_column(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", df.columns[0]).sortWithinPartitions(df.columns[0])


def _bucket_id(key: Sequence[Column | str], num_buckets: int) -> Column:
    return pmod(F.hash(*key), lit(num_buckets))


class Namespace:
    """A directory containing tables and the checkpoints of the jobs that write them."""

    def __init__(self, spark: SparkSession, path: str):
        """Open the namespace, creating it if it does not exist."""
        self.root = Location(spark, path)
        self.root.make_folder()

    def table(self, name: str, layout: Layout) -> Table:
        """Open a table, creating it if it does not exist."""
        return Table(self.root / name, layout)

    def table_names(self) -> list[str]:
        """List the table names in this namespace."""
        return [
            name
            for name in self.root.names()
            if (self.root / name / _DEFINITION_FILE).exists()
        ]

    def definition(self, name: str) -> dict:
        """Return the ``columns``, ``key`` and ``families`` that a table was created with."""
        return json.loads((self.root / name / _DEFINITION_FILE).read_text())

    def unused_paths(self) -> list[str]:
        """List the paths reported by :meth:`CommitLog.unused` across all tables."""
        return [
            path
            for name in self.root.names()
            for path in CommitLog(self.root / name).unused()
        ]

    def checkpoint(self, consumer: str) -> str:
        """Return the checkpoint location for a streaming consumer."""
        return (self.root / "_checkpoints" / consumer).path
