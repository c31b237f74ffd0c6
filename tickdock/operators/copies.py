"""Deduplicate records that were delivered more than once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickdock.operators.execution import cached
from tickdock.operators.joins import fits_broadcast
from tickdock.sources.positions import Position


@contextmanager
def copy_remover(
    batch: DataFrame, position: Position
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that deduplicates DataFrames derived from a cached batch.

    Duplicates are usually rare, so they are detected by source position alone and only those rows
    are shuffled. Falls back to a full ``distinct`` if their keys are too large to broadcast.
    """
    keys = list(position.columns)
    with cached(
        batch.groupBy(keys).count().filter(col("count") > 1).select(keys)
    ) as duplicate_keys:

        def deduplicate(df: DataFrame) -> DataFrame:
            unique_df = df.join(broadcast(duplicate_keys), keys, "left_anti")
            return unique_df.union(
                df.join(broadcast(duplicate_keys), keys, "left_semi").distinct()
            )

        yield (
            deduplicate if fits_broadcast(duplicate_keys) else lambda df: df.distinct()
        )
