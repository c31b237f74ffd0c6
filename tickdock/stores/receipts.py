"""Exactly-once processing of records that may be redelivered or arrive arbitrarily late.

Each batch commits *receipts* alongside its output rows: a bitmap with one bit per processed source
position, packed into 64-bit words. Later batches check their positions against this bitmap, which
handles duplicate records, batch retries and full replays. This requires no watermark or per-record
state entries, and never scans the table's data rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    unix_micros,
)

from tickdock.functions.numbers import floor_div
from tickdock.functions.times import HOUR
from tickdock.sources.positions import Position
from tickdock.stores.tables import Table

RECEIPTS = "receipts"
MAX_LISTED_HOURS = 1000
MAX_BROADCAST_WORDS = 500_000


def receipt_notes(position: Position) -> dict[str, str]:
    """Return the ``Layout.notes`` mapping that declares the receipts side table."""
    return {RECEIPTS: f"hour bigint, {position.lane_schema}, word bigint, bits bigint"}


def _bitmap_address(position: Position) -> dict[str, Column]:
    # Duplicates have the same timestamp, so pruning by hour cannot miss any.
    return {
        "hour": floor_div(unix_micros("log_time"), HOUR),
        "word": shiftright(position.counter, 6),
    }


def _bit_mask(position: Position) -> Column:
    bit_index = col(position.counter).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def build_receipts(records: DataFrame, position: Position) -> DataFrame:
    """Build the receipt bitmap for the given records."""
    bits_df = records.withColumns(
        {**_bitmap_address(position), "bits": _bit_mask(position)}
    )
    return merge_receipts(bits_df, position)


def merge_receipts(receipts: DataFrame, position: Position) -> DataFrame:
    """Merge receipts into one row per bitmap word using bitwise OR."""
    return receipts.groupBy(*position.lane, "hour", "word").agg(
        bit_or("bits").alias("bits")
    )


def filter_to_batch_hours(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to the batch's ``hour`` values, allowing predicate pushdown.

    A batch with more than ``MAX_LISTED_HOURS`` hours is treated as a backfill and skips the filter.
    """
    hours = [
        row.hour
        for row in batch_df.select("hour").distinct().take(MAX_LISTED_HOURS + 1)
    ]
    return (
        stored_df
        if len(hours) > MAX_LISTED_HOURS
        else stored_df.filter(col("hour").isin(hours))
    )


def _compare_receipts(
    table: Table, records: DataFrame, position: Position
) -> DataFrame:
    """Return the receipts for ``records``, with a ``seen`` mask of the bits already committed."""
    join_keys = [*position.lane, "hour", "word"]
    stored_df = filter_to_batch_hours(
        records.withColumns(_bitmap_address(position)), table.read_note(RECEIPTS)
    )
    seen_bits = coalesce(bit_or("held"), lit(0)).bitwiseAND(col("bits"))
    return (
        build_receipts(records, position)
        .join(stored_df.withColumnRenamed("bits", "held"), join_keys, "left")
        .groupBy(*join_keys, "bits")
        .agg(seen_bits.alias("seen"))
    )


def unseen(table: Table, records: DataFrame, position: Position) -> DataFrame | None:
    """Return the ``records`` with no receipt in the table, or None if all were already processed.

    Batches usually have few duplicates, so a broadcast join removes them without shuffling records.
    """
    if table.is_new():
        return records
    comparison_df = _compare_receipts(table, records, position)
    has_duplicates = col("seen") != 0
    has_new_records, duplicate_word_count = comparison_df.agg(
        bool_or(col("seen") != col("bits")), count_if(has_duplicates)
    ).first()
    if not has_new_records:
        return None
    if not duplicate_word_count:
        return records
    duplicates_df = comparison_df.filter(has_duplicates).drop("bits")
    if duplicate_word_count <= MAX_BROADCAST_WORDS:
        duplicates_df = broadcast(duplicates_df)
    return (
        records.withColumns(_bitmap_address(position))
        .join(duplicates_df, [*position.lane, "hour", "word"], "left")
        .filter(coalesce("seen", lit(0)).bitwiseAND(_bit_mask(position)) == 0)
        .select(*records.columns)
    )


def append_idempotent(
    table: Table,
    records: DataFrame,
    position: Position,
    to_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``to_rows`` to the unprocessed records and commit the result with their receipts.

    Duplicates within ``records`` must be removed by the caller or by ``to_rows``. The positions are
    read more than once, so cache ``records`` if it is expensive to compute.
    """
    new_df = unseen(table, records, position)
    if new_df is not None:
        table.append(to_rows(new_df), receipts=build_receipts(records, position))
