"""Write text files with caller-specified names. All file I/O runs on the executors."""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from tickdock.functions.workers import pickle_module_by_value
from tickdock.stores.task_files import TaskFolder

pickle_module_by_value(__name__)


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches wherever ``file_name`` changes."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _write_batches(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(folder_uri)
    for file_name, chunks in groupby(
        _split_batches_by_file(batches), lambda chunk: chunk["file_name"][0].as_py()
    ):
        with folder.new_file(file_name) as file:
            for index, chunk in enumerate(chunks):
                content = b"\n".join(
                    [*chunk["line"].cast(pa.large_binary()).to_pylist(), b""]
                )
                # Readers strip a leading BOM, so write an extra one if the data starts with a BOM.
                if index == 0 and content.startswith(codecs.BOM_UTF8):
                    file.write(codecs.BOM_UTF8)
                file.write(content)
                yield chunk


def write_text_files(lines: DataFrame, folder_uri: str, *passed_on: str) -> DataFrame:
    """Lazily write each ``line`` to its ``file_name`` and return the ``passed_on`` columns.

    Files are written when the returned DataFrame is evaluated. A file's lines must be contiguous
    and ordered within one partition, so the caller must limit the size of each file. A retried
    task overwrites its files.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk.select(passed_on) for chunk in _write_batches(batches, folder_uri)
        )

    return lines.mapInArrow(write_partition, lines.select(*passed_on).schema)


def move_files(file_names: DataFrame, source_uri: str, target_uri: str) -> None:
    """Move the files listed in a single-column DataFrame. Rerunning resumes an interrupted move."""

    def move_partition(rows: Iterator[Row]) -> None:
        source = TaskFolder(source_uri)
        target = TaskFolder(target_uri)
        for (file_name,) in rows:
            source.move(file_name, target)

    file_names.repartition(
        file_names.sparkSession.sparkContext.defaultParallelism
    ).foreachPartition(move_partition)
