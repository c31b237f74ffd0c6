"""Table layouts shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from tickdock.operators.latest import latest
from tickdock.sources.positions import (
    FRAME_POSITION,
    LOG_POSITION,
    RETRY_POSITION,
    Position,
)
from tickdock.sources.records import log_schema
from tickdock.stores.receipts import receipt_notes
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.vocabulary import COLUMN_FAMILY, KEYED_COLUMNS

KEYED_SCHEMA = ", ".join(f"{name} string" for name in KEYED_COLUMNS)
CELL_COLUMNS = ("row_key", "cell_name", "cell_value")
PUT_ORDER = ("put_at", "put_id")


def keyed_layout(
    position: Position = LOG_POSITION, key: Sequence[str] = ("row_key",)
) -> Layout:
    """Return a layout with eight string columns that keeps the latest record for each key.

    Each row stores its source position, so a replay cannot overwrite a newer value with an older
    one. Imported rows have no position, so any source record takes precedence over them.
    """
    return Layout(
        f"{KEYED_SCHEMA}, {position.origin_schema}",
        key,
        fold=lambda df: latest(df, key, position.order),
    )


def wide_layout(position: Position = LOG_POSITION) -> Layout:
    """Return a layout that keeps the latest row per cell, by put order and then source position."""
    key = ("row_key", "cell_name")
    return Layout(
        f"""row_key string, cell_name string, cell_value string, {position.origin_schema},
        put_at timestamp, put_id bigint""",
        key,
        fold=lambda df: latest(df, key, [*PUT_ORDER, *position.order]),
        lookup=("row_key",),
        families=(COLUMN_FAMILY,),
    )


def document_layout(
    position: Position = LOG_POSITION, message_col: str = "message"
) -> Layout:
    """Return an append-only layout for raw messages with primary key ``id``."""
    return Layout(
        f"id string, {message_col} string, {position.origin_schema}",
        key=("id",),
        notes=receipt_notes(position),
    )


def dead_letter_layout(position: Position = LOG_POSITION) -> Layout:
    """Return a layout for deduplicated rejected records, with the reason and raw payload."""
    return Layout(
        f"{position.origin_schema}, reason string, msg_value binary",
        key=position.columns,
        fold=lambda df: df.distinct(),
    )


def log_layout(position: Position, *extra_columns: str) -> Layout:
    """Return a layout for records that :class:`~tickdock.sources.records.ParquetLog` can replay."""
    schema = ", ".join([log_schema(position), *extra_columns])
    return Layout(schema, notes=receipt_notes(position))


def open_keyed_table(namespace: Namespace, name: str) -> Table:
    """Open an existing keyed or wide-column table with the layout its listener created it with."""
    definition = namespace.definition(name)
    columns = set(definition["columns"])
    candidates = (RETRY_POSITION, LOG_POSITION, FRAME_POSITION)
    position = next(
        candidate for candidate in candidates if columns.issuperset(candidate.columns)
    )
    if definition["families"]:
        return namespace.table(name, wide_layout(position))
    return namespace.table(name, keyed_layout(position, definition["key"]))
