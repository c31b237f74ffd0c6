"""Merge overlapping or nearby time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickdock.functions.numbers import floor_to
from tickdock.functions.times import DAY


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, **aggs: Column
) -> DataFrame:
    """Merge each key's spans (``since``, ``until``) that are at most ``gap`` microseconds apart.

    ``aggs`` must support re-aggregating their own results, as sum and max do. Spans are merged
    within each day first, so the final per-key pass handles only the already merged spans.
    """

    def merge(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy("since", "until")
        prev_max_end = F.max("until").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_span = coalesce(col("since") - prev_max_end > gap, lit(True))
        return (
            df.withColumn("_opens", is_new_span)
            .withColumn("since", F.max(when(col("_opens"), col("since"))).over(window))
            .groupBy(*group_cols, "since")
            .agg(
                F.max("until").alias("until"),
                *(agg.alias(name) for name, agg in aggs.items()),
            )
        )

    daily_spans = merge(
        spans.withColumn("_day", floor_to(col("since"), DAY)), [*keys, "_day"]
    )
    return merge(daily_spans, keys)
