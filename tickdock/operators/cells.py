"""Wide-column operators: each row has a key and named cells that are updated independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from tickdock.operators.latest import ordered_struct
from tickdock.sources.positions import Position
from tickdock.vocabulary import COLUMN_FAMILY, LABEL_FIELDS, PAYLOAD_FIELDS


def cell_name(field: str) -> str:
    """Return the ``family:qualifier`` cell name for an ingested field."""
    return f"{COLUMN_FAMILY}:{field}"


def _make_cell(field: str, value: Column, *extra_cols: Column) -> Column:
    return struct(
        lit(cell_name(field)).alias("cell_name"), value.alias("cell_value"), *extra_cols
    )


def _explode_non_null_cells(df: DataFrame, cells: list[Column]) -> DataFrame:
    return df.select("row_key", inline(array(*cells))).filter(
        col("cell_value").isNotNull()
    )


def rows_to_cells(keyed_df: DataFrame) -> DataFrame:
    """Unpivot rows of the keyed table into one cell per non-null payload column."""
    return _explode_non_null_cells(
        keyed_df, [_make_cell(field, col(field)) for field in PAYLOAD_FIELDS]
    )


def get_latest_cells(messages: DataFrame, position: Position) -> DataFrame:
    """Return the latest value of each cell, with the origin columns of the message that wrote it.

    Nulls do not overwrite cells, so a label may come from an older message than the rest of its
    row. Rows are exploded into cells after aggregation, so the shuffle moves one row per key.
    """

    def version_struct(*fields: str) -> Column:
        return ordered_struct(position.order, [*position.origin, *fields])

    non_null_fields = [field for field in PAYLOAD_FIELDS if field not in LABEL_FIELDS]
    latest_labels = (
        F.max(when(col(label).isNotNull(), version_struct(label))).alias(label)
        for label in LABEL_FIELDS
    )
    latest_writes = messages.groupBy("row_key").agg(
        F.max(version_struct(*non_null_fields)).alias("last"), *latest_labels
    )
    cells = []
    for field in PAYLOAD_FIELDS:
        struct_name = field if field in LABEL_FIELDS else "last"
        origin_cols = [col(f"{struct_name}.{name}") for name in position.origin]
        cells.append(_make_cell(field, col(f"{struct_name}.{field}"), *origin_cols))
    return _explode_non_null_cells(latest_writes, cells)


def explode_cell_writes(puts: DataFrame) -> DataFrame:
    """Explode puts into one row per cell write, dropping entries with a null name or value."""
    entries = puts.select(
        "row_key", "put_id", "put_at", posexplode("cells").alias("entry_no", "cell")
    )
    return entries.select("row_key", "put_id", "put_at", "entry_no", "cell.*").dropna(
        subset=["cell_name", "cell_value"]
    )


def cell_versions(puts: DataFrame) -> DataFrame:
    """Return each cell's value at every ``put_at``, resolving ties by last-write-wins."""
    return (
        explode_cell_writes(puts)
        .groupBy("row_key", "cell_name", "put_at")
        .agg(max_by("cell_value", struct("put_id", "entry_no")).alias("cell_value"))
    )


def with_put_fields(puts: DataFrame) -> DataFrame:
    """Return each put with its valid ``writes`` and a column for each payload field's last value."""

    def is_valid_write(cell: Column) -> Column:
        return cell.cell_name.isNotNull() & cell.cell_value.isNotNull()

    def get_last_value(field: str) -> Column:
        field_writes = F.filter(
            "writes", lambda cell: cell.cell_name == cell_name(field)
        )
        return try_element_at(field_writes, lit(-1)).cell_value.alias(field)

    writes_df = puts.select(
        "row_key", "put_id", "put_at", F.filter("cells", is_valid_write).alias("writes")
    )
    return writes_df.select("*", *map(get_last_value, PAYLOAD_FIELDS))


def get_current_fields(puts: DataFrame) -> DataFrame:
    """Return one row per key in ``puts``, with the current value of each payload field.

    ``last_put_at`` is the time of the row's latest write to any cell, or null if there is none.
    Puts are not exploded into cells, so at most one row per put is shuffled.
    """

    def get_current_value(field: str) -> Column:
        sort_key = when(col(field).isNotNull(), struct("put_at", "put_id"))
        return max_by(field, sort_key).alias(field)

    last_put_at = F.max(when(size("writes") > 0, col("put_at"))).alias("last_put_at")
    return (
        with_put_fields(puts)
        .groupBy("row_key")
        .agg(*map(get_current_value, PAYLOAD_FIELDS), last_put_at)
    )
