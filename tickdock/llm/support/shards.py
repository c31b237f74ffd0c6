"""Split rows into shards that tasks can stream, deterministically across retries."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

MAX_TASKS = 2**15

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 2**21


def compute_shard_count(df: DataFrame, rows_per_shard: int) -> int:
    """Return the number of shards needed for ``df``, which is at least one."""
    return max(1, -(-df.count() // rows_per_shard))


def repartition_into_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Prepend a ``shard`` column and colocate each shard's rows in a deterministic order.

    The shard and sort order come from a hash of the whole row. This mixes the sources, spreads out
    duplicate texts with different ids, and gives the same result when a task is retried.

    Shards are assigned to partitions round-robin. Hash partitioning would give some partitions
    several shards and leave others empty.
    """
    row_hash = xxhash64(*df.columns)
    num_partitions = min(num_shards, MAX_TASKS)
    return (
        df.select(pmod(row_hash, lit(num_shards)).alias("shard"), "*")
        .repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", row_hash)
    )


def partitions_as_shards(df: DataFrame) -> DataFrame:
    """Like :func:`repartition_into_shards`, but use each partition as a shard, with no shuffle."""
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    return sorted_df.select(spark_partition_id().alias("shard"), "*")


def iter_shards(rows: Iterable[dict]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Iterate over the shards within a task, yielding each shard id and its row iterator."""
    return itertools.groupby(rows, itemgetter("shard"))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(sys.getsizeof, row))
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through a generator, materializing only a few Python rows at a time."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _MAX_BATCH_ROWS)
            for row in batch.slice(start, _MAX_BATCH_ROWS).to_pylist()
        )
        for output_rows in _batch_rows(func(input_rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=schema
            )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
