"""Last-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def ordered_struct(order: Sequence[str], columns: Sequence[str]) -> Column:
    """Build a struct that sorts by ``order``: those columns, then ``columns``, without repeats."""
    return struct(*dict.fromkeys([*order, *columns]))


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with ``aggs`` computed over all the key's rows.

    Uses an aggregation instead of a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    latest_rows = df.groupBy(*keys).agg(
        F.max(ordered_struct(order, value_cols)).alias("_latest"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return latest_rows.select(*keys, "_latest.*", *aggs)
