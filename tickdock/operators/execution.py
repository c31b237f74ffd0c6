"""Helpers that tune query execution without changing the results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

# Target Parquet bytes per sort task. The data is about ten times larger in memory.
TASK_BYTES = 16 * 2**20
MIN_TASK_BYTES = 512 * 2**10

# Unless this is on, a small cached batch keeps every shuffle partition and writes a file for each.
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into the filter once per reference, so a
    message would be parsed several times. Catalyst does not push these filters below a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, values.alias("_once")).select(
        *other_cols, inline(array("_once"))
    )


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Block column pruning and predicate pushdown into the plan that produces ``rows``.

    Two branches reuse a shuffle only if their optimized plans below it are identical. With a
    barrier on each, the input is scanned and parsed once instead of once per branch.
    """
    return rows.select(inline(array(struct("*"))))


def ensure_parallelism(scan: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition a scan that would leave at least half of the cluster's cores idle.

    Large inputs are returned unchanged. Repartitioning by ``key_cols`` co-locates duplicates, so a
    later ``distinct`` needs no additional shuffle.
    """
    if (
        2 * scan.rdd.getNumPartitions()
        > scan.sparkSession.sparkContext.defaultParallelism
    ):
        return scan
    return scan.repartition(*key_cols)


def tasks_for(spark: SparkSession, size: int) -> int:
    """Return the number of tasks for ``size`` bytes of Parquet, limiting the bytes per task."""
    min_tasks = min(spark.sparkContext.defaultParallelism, 2 + size // MIN_TASK_BYTES)
    return max(1 + size // TASK_BYTES, min_tasks)


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame, partitions: int = 0) -> Iterator[DataFrame]:
    """Cache ``rows`` for the writes inside the ``with`` block. Lost partitions are recomputed.

    The columns are cached as one struct so that Spark skips per-column compression, which costs
    about as much as parsing a message and is not worthwhile for rows that are read twice. PySpark
    still compresses each serialized block as a whole, which is cheap and keeps a cached partition
    close to the size of its source file split or shuffle partition.

    If ``partitions`` exceeds the number of cores, it is used as the shuffle partition count.
    """
    spark = rows.sparkSession
    settings = {_COALESCE_CACHED: "true"}
    if partitions > spark.sparkContext.defaultParallelism:
        settings = {_COALESCE_CACHED: "false", _SHUFFLE_PARTITIONS: str(partitions)}
    with _override_spark_conf(spark, settings):
        packed = rows.select(struct("*").alias("row")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    try:
        yield packed.select("row.*")
    finally:
        packed.unpersist()
