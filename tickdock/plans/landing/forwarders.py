"""Listeners that write to external stores, which do not track positions and may reject rows."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, lower, struct, substring

from tickdock.operators.cells import get_latest_cells
from tickdock.operators.copies import copy_remover
from tickdock.operators.execution import cached
from tickdock.operators.latest import latest
from tickdock.operators.messages import NO_VALUE, message_text
from tickdock.plans.landing.documents import ID_PREFIX, position_id
from tickdock.plans.landing.files import TextFileListener
from tickdock.sources.positions import Position
from tickdock.sources.records import RecordSource
from tickdock.stores.connectors import ExternalStore
from tickdock.stores.layouts import CELL_COLUMNS
from tickdock.stores.receipts import (
    append_idempotent,
    filter_to_batch_hours,
    receipt_notes,
)
from tickdock.stores.tables import Layout, Table
from tickdock.streaming.console import print_lines
from tickdock.streaming.jobs import StreamJob
from tickdock.streaming.policies import MessageListener
from tickdock.vocabulary import KEYED_COLUMNS, PAYLOAD_FIELDS

REFUSED = "refused"
WRITES_PER_TASK = 500_000

_HOUR_PREFIX_LENGTH = len("2024-03-01T12")


class _Forwarder(StreamJob):
    """Base forwarder. Rejected rows are dead-lettered; a lost connection fails the batch."""

    dead_letters: Table

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        external: ExternalStore,
        **settings: object,
    ):
        super().__init__(spark, source, target, **settings)
        self.external = external
        external.create()


class _UpsertForwarder(_Forwarder, MessageListener):
    """Upsert a row only if no later record has written its key, regardless of batch order.

    The store is last-write-wins by arrival order, so the latest position per key is tracked here.
    It is committed before the external write; a replayed batch has equal positions and is resent.
    Keys are prefixed with their hour, so a batch reads only the positions for its own hours.

    The task count scales with the batch size to keep the size of each task bounded.
    """

    columns: tuple[str, ...]
    key: tuple[str, ...]
    writes_per_message = 1

    def __init__(self, *args: object, **settings: object):
        super().__init__(*args, **settings)
        key, position = ("hour", *self.key), self.position
        layout = Layout(
            ", ".join([*(f"{name} string" for name in key), position.origin_schema]),
            key,
            fold=lambda df: latest(df, key, position.order),
            sort_by="hour",
        )
        self.winners = self.open_table(f"{self.name}_positions", layout)

    @abstractmethod
    def last_writes(self, messages: DataFrame) -> DataFrame:
        """Return the batch's latest write per key, with the source record's origin columns."""

    def land(self, messages: DataFrame) -> None:
        hour = substring("row_key", 1, _HOUR_PREFIX_LENGTH)
        num_tasks = 1 + messages.count() * self.writes_per_message // WRITES_PER_TASK
        with cached(
            self.last_writes(messages).withColumn("hour", hour), num_tasks
        ) as writes:
            upserts_df = (
                writes if self.winners.is_new() else self._not_superseded(writes)
            )
            self.winners.append(writes)
            self.external.offer(upserts_df, self.columns, self._keep_refused)

    def _not_superseded(self, writes: DataFrame) -> DataFrame:
        position = struct(*self.position.order)
        latest_df = filter_to_batch_hours(writes, self.winners.read()).select(
            *self.key, position.alias("winner")
        )
        joined_df = writes.join(latest_df, list(self.key), "left")
        return joined_df.filter(
            col("winner").isNull() | (position >= col("winner"))
        ).drop("winner")

    def _keep_refused(self, df: DataFrame) -> None:
        rejected_df = df.withColumn("reason", lit(REFUSED))
        self.dead_letters.upsert(self.dead_letters.padded(rejected_df))


class KeyedForwarder(_UpsertForwarder):
    """Upsert the eight string columns into an external table whose primary key is ``row_key``."""

    name = "keyed_store"
    columns = KEYED_COLUMNS
    key = ("row_key",)

    def last_writes(self, messages: DataFrame) -> DataFrame:
        keyed_df = messages.select(*KEYED_COLUMNS, *self.position.origin)
        return latest(keyed_df, self.key, self.position.order)


class CellForwarder(_UpsertForwarder):
    """Upsert cells into an external table keyed by ``row_key`` and ``cell_name``."""

    name = "wide_store"
    columns = CELL_COLUMNS
    key = ("row_key", "cell_name")
    writes_per_message = len(PAYLOAD_FIELDS)

    def last_writes(self, messages: DataFrame) -> DataFrame:
        return get_latest_cells(messages, self.position)


class DocumentIdStrategy(StrEnum):
    """How document IDs are generated: from the position (plain or hex-encoded) or by the store."""

    POSITION = "position"
    PREFIXED = "prefixed"
    STORE = "store"


@dataclass(frozen=True)
class DocumentFormat:
    """The ``field`` that holds a document's text, and the strategy used to generate its ID."""

    field: str = "message"
    ids: DocumentIdStrategy = DocumentIdStrategy.POSITION

    def columns(self, text: Column, position: Position) -> dict[str, Column]:
        """Return the column expressions that convert a record into a document."""
        if self.ids == DocumentIdStrategy.STORE:
            return {self.field: text}
        document_id = position_id(position)
        if self.ids == DocumentIdStrategy.PREFIXED:
            document_id = concat(lit(ID_PREFIX), lower(F.hex(document_id)))
        return {"id": document_id, self.field: text}


class DocumentForwarder(_Forwarder):
    """Send each record's raw text once to an external table whose primary key is ``id``.

    Null-valued and rejected records go to :attr:`dead_letters`. After a restart, the incomplete
    batch is resent, which creates duplicate documents only if the store generates the IDs.
    With ``echo``, every message sent is also printed.
    """

    name = "document_store"
    key = ("id",)

    def __init__(
        self,
        *args: object,
        shape: DocumentFormat = DocumentFormat(),
        echo: bool = False,
        **settings: object,
    ):
        super().__init__(*args, **settings)
        self.shape = shape
        self.echo = echo
        self.dead_letters = self.open_dead_letters()
        layout = Layout("records bigint", notes=receipt_notes(self.position))
        self.offers = self.open_table(f"{self.name}_offers", layout)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(*self.position.origin, message_text().alias("line"))

    def write(self, batch: DataFrame) -> None:
        append_idempotent(self.offers, batch, self.position, self._offer)

    def _offer(self, new_df: DataFrame) -> DataFrame:
        def write_dead_letters(df: DataFrame) -> None:
            payload = col(self.shape.field).cast("binary")
            rejected_df = df.withColumns({"reason": lit(REFUSED), "msg_value": payload})
            null_df = new_df.filter(col("line").isNull()).withColumn(
                "reason", lit(NO_VALUE)
            )
            self.dead_letters.upsert(
                rejected_df.unionByName(null_df, allowMissingColumns=True)
            )

        doc_cols = self.shape.columns(col("line"), self.position)
        with copy_remover(new_df, self.position) as deduplicate:
            messages = deduplicate(new_df.filter(col("line").isNotNull()))
            if self.echo:
                print_lines(messages.select("line"))
            documents = messages.withColumns(doc_cols).select(
                *self.position.origin, *doc_cols
            )
            self.external.offer(documents, list(doc_cols), write_dead_letters)
        return new_df.agg(count("*").alias("records"))


class DocumentAndFileForwarder(DocumentForwarder, TextFileListener):
    """Fan out a single read of the source to rolling files and an external document store.

    Every message is written to the files, even if the store rejects it. Each sink tracks its own
    committed records.
    """

    def write(self, batch: DataFrame) -> None:
        TextFileListener.write(self, batch.filter(col("line").isNotNull()))
        DocumentForwarder.write(self, batch)
