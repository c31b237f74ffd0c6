"""A file-backed database for demos and tests that does not require a server."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.parquet import ParquetWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tickdock.functions.workers import pickle_module_by_value
from tickdock.operators.execution import tasks_for
from tickdock.stores.databases import Database, RejectionReasons, RowValues
from tickdock.stores.locations import Location
from tickdock.stores.task_files import TaskFolder

# The class is serialized to the executors, along with everything its methods reference.
pickle_module_by_value(__name__)
pickle_module_by_value(Location.__module__)
pickle_module_by_value(tasks_for.__module__)


@dataclass(frozen=True)
class FolderDatabase(Database):
    """A Parquet-backed table of string ``columns`` that emulates a key-value store.

    The last write for each ``key`` wins, and missing key columns are filled with random UUIDs.
    Rows with a non-key value longer than ``max_length`` code points are rejected.
    """

    uri: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    max_length: int | None = None

    @property
    def _schema(self) -> pa.Schema:
        return pa.schema(
            {**dict.fromkeys(self.columns, pa.string()), "arrival": pa.int64()}
        )

    @contextmanager
    def connect(self) -> Iterator[ParquetWriter]:
        with TaskFolder(self.uri).new_file(f"{uuid.uuid4().hex}.parquet") as file:
            with ParquetWriter(file, self._schema) as writer:
                yield writer

    def create(self) -> None:
        with self.connect():
            pass

    def _is_too_long(self, row: RowValues) -> bool:
        lengths = (len(row[name] or "") for name in row if name not in self.key)
        return self.max_length is not None and max(lengths) > self.max_length

    def write(self, client: ParquetWriter, chunk: list[RowValues]) -> RejectionReasons:
        rejections = {
            i: "too long" for i, row in enumerate(chunk) if self._is_too_long(row)
        }
        accepted_rows = [
            {name: str(uuid.uuid4()) for name in self.key if name not in row}
            | {**row, "arrival": time.time_ns()}
            for i, row in enumerate(chunk)
            if i not in rejections
        ]
        client.write_table(pa.Table.from_pylist(accepted_rows, self._schema))
        return rejections

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key, scaling the partition count to the table size."""
        folder = Location(spark, unquote(self.uri))
        raw_df = spark.read.schema(from_arrow_schema(self._schema)).parquet(folder.path)
        df = raw_df.repartition(tasks_for(spark, folder.size()), *self.key)
        value_cols = [name for name in self.columns if name not in self.key]
        latest_df = df.groupBy(*self.key).agg(
            max_by(struct(*value_cols), "arrival").alias("last")
        )
        return latest_df.select(*self.key, "last.*")
