"""Test row builders for each dataset. Times are given in seconds after ``START``."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickdock.sources.datasets import SCHEMAS
from tickdock.sources.records import ParquetLog, RecordedFeed
from tickdock.vocabulary import QUOTE_TOPIC

START = datetime(2024, 3, 1, tzinfo=UTC)
HEARTBEAT_TEXT = '{"type": "heartbeat"}'
DAY_SECONDS = 86_400


def moment(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def format_exchange_time(seconds: float, seventh_digit: int = 0) -> str:
    return f"{moment(seconds):%Y-%m-%dT%H:%M:%S.%f}{seventh_digit}Z"


def quote(seconds: float = 0, **overrides: object) -> str:
    """Return a quote message as a JSON string."""
    message = {
        "time_exchange": format_exchange_time(seconds),
        "ask_price": 2.0,
        "ask_size": 1,
        "bid_price": 1.0,
        "bid_size": 1,
        "symbol_id": "A",
        "sequence": 1,
        "type": "quote",
    }
    return json.dumps(message | overrides)


def make_record(
    offset: int,
    value: str | bytes | None,
    partition: int = 0,
    topic: str = QUOTE_TOPIC,
    seconds: float = 0,
    key: bytes | None = None,
) -> tuple:
    """Return a topic log row."""
    encoded = value.encode() if isinstance(value, str) else value
    return (topic, partition, offset, moment(seconds), key, encoded)


def make_frame(
    session_id: int, frame_number: int, payload: str | None, seconds: float = 0
) -> tuple:
    """Return a recorded feed row."""
    return (session_id, frame_number, moment(seconds), payload)


def make_stored_quote(
    seconds: float,
    symbol: str = "A",
    bid: object = 1.0,
    ask: object = 2.0,
    sizes: tuple = (1, 1),
) -> tuple:
    """Return a keyed table row. ``sizes`` is ``(bid_size, ask_size)``."""
    string_values = map(str, (ask, sizes[1], bid, sizes[0]))
    return (format_exchange_time(seconds), *string_values, symbol, "1", "quote")


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a dataset name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_rows(path: Path | str, dataset: str, rows: Iterable[tuple]) -> None:
    pyarrow.parquet.write_table(_to_arrow_table(dataset, rows), path)


class Inbox:
    """An input directory of log or feed files, and the ``source`` that reads it."""

    def __init__(self, folder: Path, dataset: str):
        folder.mkdir()
        self.folder = folder
        self.dataset = dataset
        self.source = (ParquetLog if dataset == "topic_log" else RecordedFeed)(
            str(folder)
        )

    def deliver(self, *rows: tuple) -> None:
        """Add one Parquet file atomically, so a running stream never reads a partial file."""
        file_name = f"{len(list(self.folder.iterdir())):04d}.parquet"
        write_rows(self.folder / f"_{file_name}", self.dataset, rows)
        (self.folder / f"_{file_name}").rename(self.folder / file_name)
