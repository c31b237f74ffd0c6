"""Joins that handle skewed keys.

Adaptive query execution splits a skewed partition only when both sides of a join come directly
from a shuffle, which an aggregated side does not. These joins therefore salt skewed keys
explicitly. Sampling affects only the partitioning; every row is always joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

BROADCAST_BYTES = 32 * 2**20
SAMPLE_FRACTION = 0.01
SKEW_THRESHOLD_ROWS = 10_000
MAX_SKEWED_KEYS = 1024
MAX_SALTS = 1024


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of a table's most frequent keys, and the number of salt buckets per key."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a skewed key."""
        return xxhash64(*self.keys).isin(*self.hashes) if self.hashes else lit(False)

    def blocks(self, block: Column) -> Column | None:
        """Return ``block`` for skewed keys and null for the rest, or None if no key is skewed."""
        return when(self.holds_row(), block) if self.hashes else None


def sample_rows(df: DataFrame) -> DataFrame:
    """Return the sample that :func:`find_skewed_keys` expects."""
    return df.sample(SAMPLE_FRACTION, seed=1)


def find_skewed_keys(sample: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Detect skewed keys from a sample. Any other key has few rows, or under 0.1% of the total."""
    threshold = max(1, int(SKEW_THRESHOLD_ROWS * SAMPLE_FRACTION))
    counts = sample.groupBy(xxhash64(*keys).alias("hash")).agg(count("*").alias("seen"))
    frequent = counts.filter(col("seen") >= threshold).orderBy(desc("seen"))
    top_keys = frequent.take(MAX_SKEWED_KEYS)
    num_salts = min(MAX_SALTS, 8 * top_keys[0].seen // threshold) if top_keys else 1
    return SkewedKeys(tuple(keys), tuple(row.hash for row in top_keys), num_salts)


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join on ``keys``, salting the keys that are skewed in ``df``.

    ``spread_by`` names columns that vary within a key. The salt is their hash, so partitioning is
    deterministic across task retries. ``how`` must be inner or any left join type.
    """
    skewed_keys = find_skewed_keys(sample_rows(df.select(*keys)), keys)
    if not skewed_keys.hashes:
        return df.join(other, list(keys), how)
    num_salts = when(skewed_keys.holds_row(), skewed_keys.salts).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, measured as JSON, is small enough to broadcast."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys`` if they can be broadcast; otherwise return it unchanged."""
    distinct_keys = keys.distinct()
    if fits_broadcast(distinct_keys):
        return df.join(broadcast(distinct_keys), keys.columns, "left_semi")
    return df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Broadcast join a lookup table, falling back to :func:`salted_join` if it is too large.

    Measuring ``lookup`` takes an extra scan, so it should be materialized or cached.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by)
