"""User-defined Python sinks that process one record at a time."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickdock.functions.workers import pickle_module_by_value
from tickdock.stores.task_files import TaskFolder

pickle_module_by_value(__name__)


class RecordSink(Protocol):
    """Receives the records of one partition of a batch, on an executor.

    After a task failure or restart, a partition is redelivered with the same batch and partition
    IDs. For exactly-once output, a sink must overwrite the earlier attempt or upsert records by
    source position.
    """

    def open(self, batch_id: int, partition_id: int) -> None:
        """Initialize the sink for a partition, for example by opening a connection."""

    def write(self, record: dict[str, Any]) -> None:
        """Write one record. An exception fails the run."""

    def close(self, error: BaseException | None) -> None:
        """Release resources from :meth:`open`. ``error`` is the task's exception, if it failed."""


def deliver(
    records: DataFrame,
    sink_factory: Callable[[], RecordSink],
    batch_id: int,
    is_retry: bool,
) -> None:
    """Write each partition to its own sink instance.

    Empty partitions open a sink only if ``is_retry`` is set, to overwrite their earlier output.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (head := list(itertools.islice(rows, 1))) or is_retry:
            sink = sink_factory()
            sink.open(batch_id, TaskContext.get().partitionId())
            try:
                for row in itertools.chain(head, rows):
                    sink.write(row)
            except BaseException as error:
                sink.close(error)
                raise
            sink.close(None)
        yield from ()

    records.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


class ParquetFolderSink:
    """A :class:`RecordSink` that writes one Parquet file, which stays hidden until it is closed."""

    ROWS_PER_GROUP = 65_536

    def __init__(self, folder_uri: str, schema: pa.Schema):
        self.folder_uri = folder_uri
        self.schema = schema

    def open(self, batch_id: int, partition_id: int) -> None:
        file_name = f"batch-{batch_id:09d}-part-{partition_id:05d}.parquet"
        self._opened = ExitStack()
        file = self._opened.enter_context(
            TaskFolder(self.folder_uri).new_file(file_name)
        )
        self._writer = self._opened.enter_context(
            pyarrow.parquet.ParquetWriter(file, self.schema)
        )
        self._rows: list[dict[str, Any]] = []

    def write(self, record: dict[str, Any]) -> None:
        self._rows.append(record)
        if len(self._rows) == self.ROWS_PER_GROUP:
            self._flush()

    def close(self, error: BaseException | None) -> None:
        if error is None:
            self._flush()
            self._opened.close()
        else:
            self._opened.__exit__(type(error), error, error.__traceback__)

    def _flush(self) -> None:
        self._writer.write_table(pa.Table.from_pylist(self._rows, self.schema))
        self._rows = []
