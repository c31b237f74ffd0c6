"""Streaming jobs: read a source from its earliest record and write each batch idempotently."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickdock.operators.execution import cached, ensure_parallelism
from tickdock.operators.messages import message_text
from tickdock.sources.records import RecordSource
from tickdock.stores.layouts import dead_letter_layout
from tickdock.stores.receipts import (
    RECEIPTS,
    merge_receipts,
    receipt_notes,
    build_receipts,
)
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.streaming.console import print_lines

_LOG = logging.getLogger(__name__)


def trigger_for(interval: str | None) -> dict[str, object]:
    """Return trigger options: ``processingTime`` if an interval is given, else ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


class StreamJob(ABC):
    """Base class for jobs that consume one source and write to tables in the ``target`` folder.

    Spark's checkpoint tracks the read position, and a batch may be redelivered after a failure.
    Every :meth:`write` must therefore be idempotent, which also makes a full replay safe.
    """

    name: str

    def __init__(self, spark: SparkSession, source: RecordSource, target: str):
        self.spark = spark
        self.source = source
        self.position = source.position
        self.store = Namespace(spark, target)
        self.tables: list[Table] = []
        self.reads: Table | None = None
        self._printing = False
        self._compacting = False

    def prepare(self, records: DataFrame) -> DataFrame:
        """Transform a batch for :meth:`write`. The result is computed once for all writes."""
        return records

    @abstractmethod
    def write(self, batch: DataFrame) -> None:
        """Write one prepared batch."""

    def open_table(self, name: str, layout: Layout) -> Table:
        """Open one of the job's tables, creating it if it does not exist."""
        self.tables.append(self.store.table(name, layout))
        return self.tables[-1]

    def open_dead_letters(self) -> Table:
        """Open the dead-letter table for records that this job rejects."""
        return self.open_table(
            f"{self.name}_dead_letters", dead_letter_layout(self.position)
        )

    def track_reads(self) -> Self:
        """Enable read auditing by storing a receipt for every prepared record in :attr:`reads`."""
        layout = Layout(
            receipt_notes(self.position)[RECEIPTS],
            key=(*self.position.lane, "hour", "word"),
            fold=lambda receipts: merge_receipts(receipts, self.position),
        )
        self.reads = self.open_table(f"{self.name}_reads", layout)
        return self

    def print_messages(self) -> Self:
        """Enable printing of every delivered message before its batch is written."""
        self._printing = True
        return self

    def keep_compact(self) -> Self:
        """Enable auto-compaction of keyed tables between batches once enough changes accumulate."""
        self._compacting = True
        return self

    def process(self, records: DataFrame) -> None:
        """Prepare and write one batch of records."""
        with cached(
            self.prepare(ensure_parallelism(records, self.position.columns))
        ) as batch:
            self.write(batch)
            if self.reads:
                self.reads.append(build_receipts(batch, self.position))

    def start(
        self, interval: str | None = None, consumer: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query in the background, resuming from its checkpoint.

        Args:
            interval: A trigger interval such as ``"10 seconds"``, to run indefinitely. If omitted,
                the job processes the available new records and then stops.
            consumer: The name of the checkpoint that stores the read position. A new name replays
                the source from its earliest record into the same tables.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            records = self.source.records_of(batch)
            if self._printing:
                print_lines(records.select(message_text()))
            self.process(records)
            for table in self.tables if self._compacting else ():
                table.compact_if_due()
            _LOG.info(
                "%s: batch %d took %.1f s",
                self.name,
                batch_id,
                time.monotonic() - start_time,
            )

        checkpoint = self.store.checkpoint(consumer or self.name)
        return (
            self.source.stream(self.spark)
            .writeStream.foreachBatch(process_batch)
            .queryName(checkpoint)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_for(interval))
            .start()
        )

    def run(self, interval: str | None = None, consumer: str | None = None) -> Self:
        """Call :meth:`start` and block until the query terminates."""
        self.start(interval, consumer).awaitTermination()
        return self

    def backfill(self) -> Self:
        """Process the whole source as one batch, without reading or updating the checkpoint."""
        self.process(self.source.scan(self.spark))
        return self

    def compact(self) -> Self:
        """Compact each of the job's tables into a single version."""
        for table in self.tables:
            table.compact()
        return self


class SingleWriteJob(StreamJob):
    """A job that evaluates each batch once, so it skips caching unless reads are tracked."""

    def process(self, records: DataFrame) -> None:
        if self.reads:
            super().process(records)
        else:
            self.write(self.prepare(ensure_parallelism(records, self.position.columns)))


class JobsFailedError(RuntimeError):
    """Raised when one or more concurrent jobs fail. ``failures`` maps job names to exceptions."""

    def __init__(self, failures: Mapping[str, Exception]):
        super().__init__(f"Failed: {', '.join(failures)}")
        self.failures = dict(failures)


def run_concurrently(jobs: Sequence[StreamJob], interval: str | None = None) -> None:
    """Start all jobs and wait for them. Failures are logged immediately and raised at the end."""
    active_queries = {job.name: job.start(interval) for job in jobs}
    failures = {}
    while active_queries:
        for name, query in list(active_queries.items()):
            try:
                if query.awaitTermination(timeout=1):
                    del active_queries[name]
            except StreamingQueryException as error:
                _LOG.error("%s failed, and the other jobs go on: %s", name, error)
                failures[name] = error
                del active_queries[name]
    if failures:
        raise JobsFailedError(failures) from next(iter(failures.values()))
