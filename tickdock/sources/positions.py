"""Record identity and ordering for each source type.

A *record* is a row with the columns of its :class:`Position`, a ``log_time`` and the message
bytes in ``msg_value``. Rows with the same position are duplicates. Results depend only on
positions, never on arrival order or batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Position:
    """The columns that identify a record.

    Attributes:
        schema: The column names and types, as a DDL string.
        counter: The increasing sequence column; the others identify its source partition (*lane*).
        order: Columns that sort all records from earliest to latest.
    """

    schema: str
    counter: str
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the identifying columns."""
        return tuple(field.split()[0] for field in self.schema.split(","))

    @property
    def lane(self) -> tuple[str, ...]:
        """The source partition columns that scope the counter."""
        return tuple(name for name in self.columns if name != self.counter)

    @property
    def lane_schema(self) -> str:
        """The DDL schema of :attr:`lane`."""
        return ",".join(
            field for field in self.schema.split(",") if field.split()[0] in self.lane
        )

    @property
    def origin(self) -> tuple[str, ...]:
        """The provenance columns that link a landed row to its source record."""
        return (*self.columns, "log_time")

    @property
    def origin_schema(self) -> str:
        """The DDL schema of :attr:`origin`."""
        return f"{self.schema}, log_time timestamp"


# Sort by offset first: unlike producer timestamps, it preserves the order within each partition.
LOG_POSITION = Position(
    schema="topic string, partition_no int, log_offset bigint",
    counter="log_offset",
    order=("log_offset", "partition_no", "topic"),
)
RETRY_POSITION = Position(
    schema=f"{LOG_POSITION.schema}, item_no int",
    counter="log_offset",
    order=(*LOG_POSITION.order, "item_no"),
)
FRAME_POSITION = Position(
    schema="session_id bigint, frame_no bigint",
    counter="frame_no",
    order=("log_time", "session_id", "frame_no"),
)
LINE_POSITION = Position(
    schema="file_path string, line_no bigint",
    counter="line_no",
    order=("file_path", "line_no"),
)
