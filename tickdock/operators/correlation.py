"""Pairwise Pearson correlation of time series over their shared timestamps.

A self-join on time would produce one row per pair of series per timestamp. Instead, the
series-by-time matrix is split into bounded tiles, each covering one hash bucket of series
(``shelf``) and one time range (``stretch``). Each task computes pairwise moments from two tiles in
the same time range, and Spark merges the moments across time ranges.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tickdock.functions.numbers import floor_div
from tickdock.functions.workers import pickle_module_by_value
from tickdock.session import materialize

pickle_module_by_value(__name__)

SERIES_PER_TILE = 128
TIMES_PER_TILE = 8192

_MOMENTS_SCHEMA = """
    name_a string, name_b string, times bigint, products double,
    mean_a double, squares_a double, low_a double, high_a double,
    mean_b double, squares_b double, low_b double, high_b double"""


def _compute_column_moments(a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Return per-column central moments for two matrices with the same NaN mask."""
    counts = np.count_nonzero(~np.isnan(a), axis=0)
    moments = {"times": counts}
    for side, values in (("a", a), ("b", b)):
        mean = np.nansum(values, axis=0) / counts
        moments[f"mean_{side}"] = mean
        moments[f"squares_{side}"] = np.nansum((values - mean) ** 2, axis=0)
        moments[f"low_{side}"] = np.nanmin(values, axis=0)
        moments[f"high_{side}"] = np.nanmax(values, axis=0)
    moments["products"] = np.nansum(
        (a - moments["mean_a"]) * (b - moments["mean_b"]), axis=0
    )
    return moments


def _compute_tile_moments(key: tuple, strips: pd.DataFrame) -> pd.DataFrame:
    """Return the moments for each pair of series across two buckets, or within a single bucket."""
    lower_bucket, upper_bucket, _ = key
    strips = strips.sort_values("name")
    names = strips["name"].to_numpy()
    buckets = strips["shelf"].to_numpy()
    matrix = np.full(
        (max(slots.max() for slots in strips["slots"]) + 1, len(names)), np.nan
    )
    for series_idx, (slots, values) in enumerate(
        zip(strips["slots"], strips["values"])
    ):
        matrix[slots, series_idx] = values

    results = []
    for series_idx, slots in enumerate(strips["slots"]):
        aligned = matrix[slots]
        pair_mask = (np.arange(len(names)) > series_idx) & ~np.isnan(aligned).all(
            axis=0
        )
        if lower_bucket != upper_bucket:
            pair_mask &= buckets != buckets[series_idx]
        values_b = aligned[:, pair_mask]
        values_a = np.where(np.isnan(values_b), np.nan, aligned[:, [series_idx]])
        pairs = {
            "name_a": names[[series_idx]].repeat(pair_mask.sum()),
            "name_b": names[pair_mask],
        }
        results.append(pairs | _compute_column_moments(values_a, values_b))
    return pd.DataFrame(
        {name: np.concatenate([part[name] for part in results]) for name in results[0]}
    )


def _chunk_series(series: DataFrame, chunk_size: int) -> DataFrame:
    """Group points into one row per series and time range, with at most ``chunk_size`` per row."""
    point = struct(pmod("time", lit(chunk_size)).alias("slot"), "value")
    return (
        series.groupBy("name", floor_div(col("time"), chunk_size).alias("stretch"))
        .agg(collect_list(point).alias("points"))
        .selectExpr("name", "stretch", "points.slot AS slots", "points.value AS values")
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge per-tile moments into a correlation per pair, re-centring on the pair's overall means."""
    pair_window = Window.partitionBy("name_a", "name_b")
    count = col("times")

    def compute_shift(mean_col: str) -> Column:
        return col(mean_col) - F.sum(count * col(mean_col)).over(pair_window) / F.sum(
            count
        ).over(pair_window)

    def sum_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(col(moment) + count * col(f"shift_{left}") * col(f"shift_{right}"))

    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    denominator = sqrt(sum_moment("squares_a", "a", "a")) * sqrt(
        sum_moment("squares_b", "b", "b")
    )
    correlation = when(
        has_variance, try_divide(sum_moment("products", "a", "b"), denominator)
    )
    return (
        moments.withColumns(
            {"shift_a": compute_shift("mean_a"), "shift_b": compute_shift("mean_b")}
        )
        .groupBy("name_a", "name_b")
        .agg(F.sum(count).alias("times"), correlation.alias("correlation"))
    )


def compute_correlations(
    series: DataFrame,
    series_per_tile: int = SERIES_PER_TILE,
    times_per_tile: int = TIMES_PER_TILE,
) -> DataFrame:
    """Compute pairwise correlations from rows of ``name``, integer ``time`` and ``value``.

    Each result row has a pair with ``name_a`` < ``name_b``, its number of shared timestamps
    (``times``) and its ``correlation``, which is null if either series is constant over them.
    """
    chunks = materialize(_chunk_series(series, times_per_tile), "series-strips")
    num_buckets = max(
        1, math.ceil(chunks.select("name").distinct().count() / series_per_tile)
    )
    tile_pairs = (
        chunks.withColumn("shelf", pmod(F.hash("name"), lit(num_buckets)))
        .withColumn("other", explode(sequence(lit(0), lit(num_buckets - 1))))
        .withColumns(
            {"lower": least("shelf", "other"), "upper": greatest("shelf", "other")}
        )
        .groupBy("lower", "upper", "stretch")
    )
    return _merge_moments(
        tile_pairs.applyInPandas(_compute_tile_moments, _MOMENTS_SCHEMA)
    )
