"""Ordered window calculations for keys that are too large for one task.

A window partitioned by symbol sends the busiest symbol to a single task. This module instead splits
each key into *blocks* of consecutive rows. One window runs within each block and a second runs over
one summary row per block. The combined result is identical to that of a single window.

A block is any expression that is non-decreasing in the sort order: a time bucket
(:func:`time_block`), a counter range (:func:`counter_block`) or a sampled range
(:func:`equi_depth_slices`). A key whose block is null is not split, so small keys can skip the
summary step.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tickdock.functions.numbers import floor_to
from tickdock.functions.times import MINUTE, SECOND
from tickdock.operators.execution import add_optimizer_barrier
from tickdock.operators.joins import SAMPLE_FRACTION

COUNTER_BLOCK_BITS = 16
# Longest first. Each divides the previous one, so no block crosses a minute boundary.
PERIODS = (MINUTE, 10 * SECOND, SECOND, SECOND // 10, SECOND // 100)
INSTANTS_PER_PERIOD = 250_000
ROWS_PER_SLICE = 100_000
MIN_SLICES = 32
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 16

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningValue:
    """A window calculation that can be evaluated block by block.

    Attributes:
        value: The input expression.
        scan: The window function, applied both to rows within a block and to block summaries.
        summarize: The aggregate that summarizes a block, given the value and the sort key.
        combine: Merges the cross-block result with the result from the row's own block.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(column: Column, start: int = 0) -> RunningValue:
    """Return the running sum of the preceding rows, plus ``start``."""
    return RunningValue(
        column,
        scan=lambda value, window: F.sum(value).over(_preceding_frame(window)),
        summarize=lambda value, order: F.sum(value),
        combine=lambda carry, local: coalesce(carry, lit(0))
        + coalesce(local, lit(0))
        + start,
    )


def row_number() -> RunningValue:
    """Return the 1-based row number within each key as a 64-bit integer."""
    return sum_before(lit(1), start=1)


def max_before(column: Column) -> RunningValue:
    """Return the running maximum of the preceding rows."""
    return RunningValue(
        column,
        scan=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summarize=lambda value, order: F.max(value),
        combine=greatest,
    )


def last_before(column: Column) -> RunningValue:
    """Return the last non-null value among the preceding rows."""
    return RunningValue(
        column,
        scan=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda value, order: max_by(value, when(value.isNotNull(), order)),
        combine=lambda carry, local: coalesce(local, carry),
    )


def forward_fill(column: Column) -> RunningValue:
    """Return the current row's value, falling back to :func:`last_before` if it is null."""
    return replace(
        last_before(column), combine=lambda carry, local: coalesce(column, local, carry)
    )


def next_value(column: Column) -> RunningValue:
    """Return the next row's value, which must not be null. Wrap nullable values in a struct."""
    return RunningValue(
        column,
        scan=lambda value, window: lead(value).over(window),
        summarize=min_by,
        combine=lambda carry, local: coalesce(local, carry),
    )


def _repartition_by_block(
    df: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Repartition by key and block. The row and summary branches both reuse this shuffle."""
    return df.withColumn(_BLOCK, block).repartition(*keys, _BLOCK)


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    **outputs: RunningValue,
) -> DataFrame:
    """Add running values, partitioned by ``keys`` and sorted by ascending ``order``.

    The keys must not be null, and ``order`` must be unique within a key. Pass None for ``block``
    only if no key is large. All columns of ``df`` are shuffled, so select the needed ones first.
    """
    specs = outputs.items()
    if block is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: out.combine(lit(None), out.scan(out.value, key_window))
                for name, out in specs
            }
        )
    partitioned = _repartition_by_block(df, keys, block)
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    summaries = (
        add_optimizer_barrier(partitioned)
        .filter(col(_BLOCK).isNotNull())
        .groupBy(*keys, _BLOCK)
        .agg(*(out.summarize(out.value, sort_key).alias(name) for name, out in specs))
    )
    summary_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_cols = [
        out.scan(col(name), summary_window).alias(f"_far_{name}") for name, out in specs
    ]
    carry_df = summaries.select(*keys, _BLOCK, *carry_cols)

    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    local_df = partitioned.withColumns(
        {name: out.scan(out.value, block_window) for name, out in specs}
    )
    combined = [
        out.combine(col(f"_far_{name}"), col(name)).alias(name) for name, out in specs
    ]
    return add_optimizer_barrier(
        local_df.join(carry_df, [*keys, _BLOCK], "left").select(*df.columns, *combined)
    )


def with_recent_values(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    count: int,
) -> DataFrame:
    """Add ``recent``, an array of the values of up to ``count`` preceding rows, oldest first."""

    def take_last(values: Column) -> Column:
        return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)

    partitioned = _repartition_by_block(df, keys, block)
    block_window = Window.partitionBy(*keys, _BLOCK)
    tails = (
        add_optimizer_barrier(partitioned)
        .withColumn("_from_end", F.row_number().over(block_window.orderBy(desc(order))))
        .filter(col("_from_end") <= count)
        .groupBy(*keys, _BLOCK)
        .agg(sort_array(collect_list(struct(order, value)))[value].alias("_tail"))
    )
    # Blocks are never empty, so at most ``count`` preceding blocks are needed.
    summary_window = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(-count, -1)
    carry_df = tails.select(
        *keys, _BLOCK, flatten(collect_list("_tail").over(summary_window)).alias("_far")
    )
    local_values = collect_list(value).over(
        block_window.orderBy(order).rowsBetween(-count, -1)
    )
    return add_optimizer_barrier(
        partitioned.withColumn("_near", local_values)
        .join(
            carry_df.withColumn("_far", take_last(col("_far"))), [*keys, _BLOCK], "left"
        )
        .select(*df.columns, take_last(concat("_far", "_near")).alias("recent"))
    )


def counter_block(counter: Column) -> Column:
    """Bucket a counter into fixed ranges. A unique counter gives at most 65,536 rows per block."""
    return shiftright(counter, COUNTER_BLOCK_BITS)


def choose_period_length(sample: DataFrame) -> int:
    """Return the longest of the ``PERIODS`` whose busiest time bucket fits in one task.

    ``sample`` must come from :func:`sample_rows` and have a timestamp ``at``. Rows with the same
    timestamp cannot be split across blocks, so they are counted once.
    """
    timestamps = (
        sample.select("at").distinct().withColumn("length", explode(lit(list(PERIODS))))
    )
    oversized_buckets = (
        timestamps.groupBy("length", col("at") - pmod("at", "length"))
        .count()
        .filter(col("count") > INSTANTS_PER_PERIOD * SAMPLE_FRACTION)
    )
    min_oversized_length = oversized_buckets.agg(F.min("length")).first()[0]
    if min_oversized_length is None:
        return PERIODS[0]
    return next(
        (length for length in PERIODS if length < min_oversized_length), PERIODS[-1]
    )


def time_block(sample: DataFrame) -> Column:
    """Return the start of each row's time bucket: one minute, or shorter for dense data."""
    return floor_to(col("at"), choose_period_length(sample))


def equi_depth_slices(df: DataFrame, order: Sequence[str]) -> Column:
    """Split the sort order into ranges with roughly equal row counts, regardless of skew.

    Use this when no fixed width bounds the block size, as with tied timestamps. ``df`` is counted
    and sampled, so pass the cheapest DataFrame with the ``order`` columns, which must be integers
    or strings. The sample has a bounded size and affects only the partitioning.
    """
    row_count = df.count()
    num_slices = min(MAX_SLICES, max(MIN_SLICES, row_count // ROWS_PER_SLICE))
    sort_keys = df.select(*order)
    sample = sorted(
        sort_keys.sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / (row_count or 1)), 1
        ).collect()
    )
    bounds = [row.asDict() for row in sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]]
    if not bounds:
        return lit(0)

    bounds_array = from_json(lit(json.dumps(bounds)), ArrayType(sort_keys.schema))
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def bisect(index: Column, stride: Column) -> Column:
        at_or_above_bound = get(bounds_array, index + stride - 1) <= struct(*order)
        return when(at_or_above_bound, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), bisect)


def as_of_join(
    query_times: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    block: Column | None,
    answer: RunningValue,
) -> DataFrame:
    """Compute ``answer`` for each distinct key and query time from the events at or before it.

    Both sides have the keys and a timestamp ``at``; events also have a numeric ``rank`` that breaks
    timestamp ties. The result has the keys, ``at`` and ``answer``. The two sides are unioned into
    one timeline, so the work is linear in the number of query times and events per key.
    """
    queries = (
        query_times.select(*keys, "at")
        .dropna()
        .distinct()
        .withColumn("_asked", lit(True))
    )
    timeline = events.withColumn("_asked", lit(False)).unionByName(
        queries, allowMissingColumns=True
    )
    result = with_running_values(
        timeline, keys, ["at", "_asked", "rank"], block, answer=answer
    )
    return result.filter("_asked").select(*keys, "at", "answer")
