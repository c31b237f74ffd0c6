"""Streaming aggregations that accept arbitrarily late records.

A watermark would drop late records, and without one the state would grow unbounded. Instead, each
batch is reduced to partial aggregates and committed to a table whose ``fold`` function merges them.
The cost of a batch depends only on its size, and the state is stored in Parquet files.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickdock.sources.records import RecordSource
from tickdock.stores.receipts import append_idempotent, receipt_notes
from tickdock.stores.tables import Layout
from tickdock.streaming.jobs import SingleWriteJob, StreamJob


class MinMaxSummary(SingleWriteJob):
    """A min/max aggregation, which is unaffected by duplicate records.

    Subclasses define ``layout`` and implement :meth:`prepare` to return one partial aggregate per
    record.
    """

    layout: Layout

    def __init__(self, spark: SparkSession, source: RecordSource, target: str):
        super().__init__(spark, source, target)
        self.table = self.open_table(self.name, self.layout)

    def write(self, batch: DataFrame) -> None:
        self.table.upsert(batch)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the summary of all records read so far."""


class CountingSummary(StreamJob):
    """A count or sum aggregation that uses receipts to include each record exactly once.

    Subclasses define ``layout``, return deduplicated records from :meth:`prepare` and aggregate
    them in :meth:`summarize`.
    """

    layout: Layout

    def __init__(self, spark: SparkSession, source: RecordSource, target: str):
        super().__init__(spark, source, target)
        layout = replace(self.layout, notes=receipt_notes(self.position))
        self.table = self.open_table(self.name, layout)

    def write(self, batch: DataFrame) -> None:
        append_idempotent(self.table, batch, self.position, self.summarize)

    @abstractmethod
    def summarize(self, new_records: DataFrame) -> DataFrame:
        """Reduce a batch's new records to one partial aggregate per key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the summary of all records read so far."""
