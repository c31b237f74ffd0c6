"""Read-after-write verification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from tickdock.stores.tables import Table


def _checksum(columns: Sequence[str]) -> list[Column]:
    return [count(lit(1)).alias("rows"), bit_xor(xxhash64(*columns)).alias("digest")]


def append_and_verify(
    table: Table, df: DataFrame, columns: Sequence[str]
) -> DataFrame | None:
    """Append already deduplicated rows, read them back, and return any mismatches, or None.

    A checksum observed during the write is compared with one computed from the written files,
    which avoids shuffling the rows. A row-level diff runs only if the checksums differ. Its
    ``problem`` column marks each row as ``missing`` from the files or ``unexpected`` in them.
    """
    observation = Observation()
    actual_df = table.append(df.observe(observation, *_checksum(columns))).select(
        *columns
    )
    if actual_df.agg(*_checksum(columns)).first().asDict() == observation.get:
        return None
    expected_df = df.select(*columns)
    missing_df = expected_df.exceptAll(actual_df).withColumn("problem", lit("missing"))
    unexpected_df = actual_df.exceptAll(expected_df).withColumn(
        "problem", lit("unexpected")
    )
    mismatches_df = missing_df.unionByName(unexpected_df)
    return None if mismatches_df.isEmpty() else mismatches_df
