"""UTC time arithmetic that is independent of the session time zone.

Timestamps are represented as epoch microseconds, which also keeps aggregation buffers and sort
keys fixed-width.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from tickdock.functions.numbers import floor_div, floor_to

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MAX_MICROS = 2**63 - 1

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EXCHANGE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{7}Z\z"


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def parse_exchange_micros(text: Column) -> Column:
    """Parse an exchange timestamp into epoch microseconds.

    Returns null unless it is a valid time formatted exactly like ``2024-03-01T12:00:00.1234567Z``.
    """
    return when(
        text.rlike(_EXCHANGE_TIME_PATTERN), unix_micros(text.try_cast("timestamp"))
    )


def exchange_tick(text: Column, micros: Column) -> Column:
    """Convert a valid exchange timestamp to 100 ns ticks, preserving the string's sort order."""
    return micros * 10 + substring(text, 27, 1).try_cast("bigint")


def utc_day(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, DAY).cast("int"))


def period_start(micros: Column, period_micros: int) -> Column:
    """Truncate epoch microseconds to the start of their UTC period and return a timestamp."""
    return timestamp_micros(floor_to(micros, period_micros))
