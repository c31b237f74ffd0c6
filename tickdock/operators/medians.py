"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log1p, signum

from tickdock.operators.joins import join_lookup
from tickdock.session import materialize

# Bins per unit on a natural log scale. Each pass splits the median bin 4,096 ways.
_RESOLUTIONS = (2.0**8, 2.0**20, 2.0**32, 2.0**44)
MAX_SORTED_ROWS = 1_000_000


def _log_bin(resolution: float) -> Column:
    value = col("value")
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def _select_median_rows(
    counts: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return each group's one or two median rows, with the cumulative weight below them."""
    group_window = Window.partitionBy(*keys)
    preceding = group_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    preceding_weight = coalesce(F.sum("weight").over(preceding), lit(0))
    ranked = counts.withColumns(
        {
            "total": coalesce("total", F.sum("weight").over(group_window)),
            "below": F.min("below").over(group_window) + preceding_weight,
        }
    )
    below, total = col("below"), col("total")
    return ranked.filter((2 * below <= total) & (2 * (below + col("weight")) >= total))


def compute_exact_medians(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's exact ``median`` of ``value``, using ``weight`` as its frequency.

    Spark's built-in exact median collects a whole group in one task. Instead, a histogram locates
    the median bins, finer histograms refine them while they are large, and only the remaining rows
    are sorted. ``df`` is scanned once per pass, so it should be materialized.
    """
    candidates = df.withColumns({"below": lit(0), "total": lit(None).cast("bigint")})
    weight = F.sum("weight").alias("weight")
    for resolution in _RESOLUTIONS:
        binned = candidates.withColumn("bin", _log_bin(resolution))
        histogram = binned.groupBy(*keys, "bin", "below", "total").agg(
            weight, count("*").alias("rows")
        )
        median_bins = materialize(
            _select_median_rows(histogram, keys, "bin"), "median-bins"
        )
        candidates = join_lookup(
            binned.drop("below", "total"),
            median_bins.select(*keys, "bin", "below", "total"),
            [*keys, "bin"],
            "inner",
            spread_by=["value"],
        )
        if median_bins.filter(col("rows") > MAX_SORTED_ROWS).isEmpty():
            break
    median_rows = _select_median_rows(
        candidates.groupBy(*keys, "value", "below", "total").agg(weight), keys, "value"
    )
    return median_rows.groupBy(*keys).agg(
        ((F.min("value") + F.max("value")) / 2).alias("median")
    )
