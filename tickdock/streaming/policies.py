"""Message-parsing listeners and their policies for handling bad records."""

from __future__ import annotations

import logging
from abc import abstractmethod
from enum import StrEnum
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, when
from pyspark.sql.streaming import StreamingQuery

from tickdock.operators.joins import join_lookup
from tickdock.operators.messages import project_messages
from tickdock.sources.positions import Position
from tickdock.sources.records import RecordSource
from tickdock.stores.tables import Layout
from tickdock.streaming.jobs import SingleWriteJob, StreamJob
from tickdock.vocabulary import KEYED_COLUMNS

_LOG = logging.getLogger(__name__)


class BadRecordPolicy(StrEnum):
    """How to handle a record that cannot be ingested. Storage errors always fail the job."""

    QUARANTINE = "quarantine"
    SKIP = "skip"
    FAIL = "fail"


class IngestionHaltedError(RuntimeError):
    """Raised on a bad record under the ``fail`` policy. ``halt`` holds its position and reason."""

    def __init__(self, halt: Row):
        details = ", ".join(f"{name}={value}" for name, value in halt.asDict().items())
        super().__init__(f"Landing halted at a bad record: {details}")
        self.halt = halt


def find_first_bad_records(
    validated_records: DataFrame, position: Position
) -> DataFrame:
    """Return the first record with a non-null ``reason`` in each source partition.

    Its offset is returned as ``halted_at`` and its reason as ``halt_reason``.
    """
    return (
        validated_records.filter(col("reason").isNotNull())
        .groupBy(*position.lane)
        .agg(
            F.min(position.counter).alias("halted_at"),
            min_by("reason", position.counter).alias("halt_reason"),
        )
    )


def with_halts(records: DataFrame, halts: DataFrame, position: Position) -> DataFrame:
    """Left-join records to stored :func:`find_first_bad_records` results by source partition."""
    return join_lookup(
        records, halts, position.lane, "left", spread_by=[position.counter]
    )


def is_before_halt(position: Position) -> Column:
    """Return whether a :func:`with_halts` record precedes its source partition's halt offset.

    Always true for partitions that have not halted.
    """
    return coalesce(col(position.counter) < col("halted_at"), lit(True))


class HaltTracker(SingleWriteJob):
    """Tracks a listener's first bad record and last ingested offset per source partition.

    When run as a job, it only validates new records. A listener runs it before ingesting a backlog,
    so the ingested records do not depend on file order or batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, source: RecordSource, target: str, listener_name: str
    ):
        super().__init__(spark, source, target)
        self.name = f"{listener_name}_halts"
        layout = Layout(
            f"""{self.position.lane_schema},
            halted_at bigint, halt_reason string, last_landed bigint""",
            key=self.position.lane,
            fold=lambda df: df.groupBy(*self.position.lane).agg(
                F.min("halted_at").alias("halted_at"),
                min_by("halt_reason", "halted_at").alias("halt_reason"),
                F.max("last_landed").alias("last_landed"),
            ),
        )
        self.table = self.open_table(self.name, layout)

    def prepare(self, records: DataFrame) -> DataFrame:
        return project_messages(records, fields=())

    def write(self, batch: DataFrame) -> None:
        self.table.append(
            self.table.padded(find_first_bad_records(batch, self.position))
        )

    def read(self) -> DataFrame:
        """Return the halted source partitions.

        ``overrun`` is true if later offsets were ingested before the bad record arrived.
        """
        is_overrun = coalesce(col("last_landed") > col("halted_at"), lit(False))
        halted_partitions = self.table.read().filter(col("halted_at").isNotNull())
        return halted_partitions.withColumn("overrun", is_overrun).drop("last_landed")

    def first(self) -> Row | None:
        """Return the first halted source partition, if any, prioritizing those with ``overrun``."""
        return self.read().orderBy(desc("overrun"), *self.position.lane).first()

    def mark(self, records: DataFrame) -> DataFrame:
        """Apply :func:`with_halts` using the halts recorded so far."""
        return with_halts(records, self.read().drop("overrun"), self.position)

    def passing(self, records: DataFrame) -> DataFrame:
        """Filter out records at or after their source partition's recorded halt offset."""
        return (
            self.mark(records)
            .filter(is_before_halt(self.position))
            .select(*records.columns)
        )

    def note_landed(self, records: DataFrame) -> None:
        """Record the highest ingested offset of each source partition."""
        max_offset = F.max(self.position.counter).alias("last_landed")
        self.table.append(
            self.table.padded(records.groupBy(*self.position.lane).agg(max_offset))
        )


class MessageListener(StreamJob):
    """A job that ingests parsed messages as eight string columns, applying a bad record policy.

    ``quarantine`` writes bad records to :attr:`dead_letters`, and ``skip`` drops them.

    ``fail`` ingests each source partition up to its first bad record, tracked in :attr:`halts`,
    while the other partitions continue. Every batch logs the halt, and a run that has caught up
    raises :class:`IngestionHaltedError`. This policy uses a separate checkpoint, so rerunning the
    job under another policy ingests the blocked records.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        on_bad: BadRecordPolicy | str = BadRecordPolicy.QUARANTINE,
    ):
        super().__init__(spark, source, target)
        self.on_bad = BadRecordPolicy(on_bad)
        self.dead_letters = self.open_dead_letters()
        is_fail_policy = self.on_bad is BadRecordPolicy.FAIL
        self.halts = (
            HaltTracker(spark, source, target, self.name) if is_fail_policy else None
        )

    @abstractmethod
    def land(self, messages: DataFrame) -> None:
        """Write the accepted messages of one batch. The input may contain duplicates."""

    def prepare(self, records: DataFrame) -> DataFrame:
        rejected_payload = when(col("reason").isNotNull(), col("msg_value")).alias(
            "msg_value"
        )
        return project_messages(
            self.halts.passing(records) if self.halts else records
        ).select(
            *self.position.origin,
            *KEYED_COLUMNS,
            "has_time",
            "reason",
            rejected_payload,
        )

    def write(self, batch: DataFrame) -> None:
        if self.halts:
            self._land_until_halts(batch)
            return
        self.land(batch.filter(col("reason").isNull()))
        if self.on_bad is BadRecordPolicy.QUARANTINE:
            self.dead_letters.upsert(batch.filter(col("reason").isNotNull()))

    def _land_until_halts(self, batch: DataFrame) -> None:
        if not batch.filter(col("reason").isNotNull()).isEmpty():
            self.halts.write(batch)
            batch = self.halts.passing(batch)
        self.halts.note_landed(batch)
        self.land(batch)
        if halt := self.halts.first():
            _LOG.error("%s: %s", self.name, IngestionHaltedError(halt))

    def _raise_if_halted(self) -> Self:
        if self.halts and (halt := self.halts.first()):
            raise IngestionHaltedError(halt)
        return self

    def start(
        self, interval: str | None = None, consumer: str | None = None
    ) -> StreamingQuery:
        if not self.halts:
            return super().start(interval, consumer)
        self.halts.run()
        return super().start(interval, f"{consumer or self.name}_strict")

    def run(self, interval: str | None = None, consumer: str | None = None) -> Self:
        return super().run(interval, consumer)._raise_if_halted()

    def backfill(self) -> Self:
        return super().backfill()._raise_if_halted()
