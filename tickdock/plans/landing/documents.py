"""Store every message unparsed as a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    lpad,
)

from tickdock.operators.messages import NO_VALUE, message_text
from tickdock.session import scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import Position
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.layouts import document_layout
from tickdock.stores.receipts import append_idempotent
from tickdock.streaming.jobs import StreamJob
from tickdock.vocabulary import QUOTE_TOPIC

ID_PREFIX = "msg_"


def position_id(position: Position) -> Column:
    """Build a string ID from a record's position. Unlike a random ID, it is stable on replay."""
    return concat_ws("/", *position.columns)


class DocumentListener(StreamJob):
    """Append one document per record with a non-null value, whether or not it is valid JSON.

    Records with a null value go to :attr:`dead_letters`. With ``echo``, new messages are also
    written as raw text to the ``echo`` directory for monitoring; a failed batch may appear twice.
    """

    name = "documents"
    field = "message"

    def __init__(
        self, spark: SparkSession, source: RecordSource, target: str, echo: bool = False
    ):
        super().__init__(spark, source, target)
        self.echo_folder = (self.store.root / "echo").path if echo else None
        self.table = self.open_table(
            self.name, document_layout(self.position, self.field)
        )
        self.dead_letters = self.open_dead_letters()

    def document_id(self) -> Column:
        """Return the unique document ID for a record."""
        return position_id(self.position)

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.select(
            *self.position.origin, message_text().alias(self.field)
        ).distinct()

    def write(self, batch: DataFrame) -> None:
        has_value = col(self.field).isNotNull()
        append_idempotent(
            self.table, batch.filter(has_value), self.position, self._echo_and_wrap
        )
        error_cols = {"reason": lit(NO_VALUE), "msg_value": lit(None).cast("binary")}
        self.dead_letters.append(
            batch.filter(~has_value).withColumns(error_cols).hint("rebalance")
        )

    def _echo_and_wrap(self, new_df: DataFrame) -> DataFrame:
        if self.echo_folder:
            new_df.select(self.field).write.mode("append").text(self.echo_folder)
        return new_df.withColumn("id", self.document_id())


class PrefixedIdListener(DocumentListener):
    """Append documents with ``msg_<hex>`` IDs to a table that may contain legacy documents.

    The record's position is hex-encoded rather than hashed, so two records never share an ID. IDs
    are zero-padded to be longer than any prefixed legacy ID, so they cannot collide with those.
    """

    name = "prefixed_documents"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        existing: DataFrame | None = None,
    ):
        super().__init__(spark, source, target)
        if existing is not None:
            self.table.start_from(existing)
        is_legacy = col(self.position.counter).isNull() & col("id").startswith(
            ID_PREFIX
        )
        max_id_length = (
            self.table.read().filter(is_legacy).agg(F.max(length("id"))).first()[0]
        )
        self._least_digits = (max_id_length or 0) + 1 - len(ID_PREFIX)

    def document_id(self) -> Column:
        hex_id = lower(F.hex(position_id(self.position)))
        padded_id = lpad(hex_id, greatest(length(hex_id), lit(self._least_digits)), "0")
        return concat(lit(ID_PREFIX), padded_id)


def land_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic into a new document table with echo on, and return the documents."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    listener = DocumentListener(
        spark, source, scratch_folder(spark, "documents"), echo=True
    ).run()
    return listener.table.read().select("partition_no", "log_offset", "id", "message")


def land_documents_prefixed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic into a copy of the stored documents; return each with its origin."""
    listener = PrefixedIdListener(
        spark,
        recorded_log(data_dir, QUOTE_TOPIC),
        scratch_folder(spark, "prefixed-documents"),
        existing=read_dataset(spark, data_dir, "stored_docs"),
    )
    origin = coalesce(
        concat(lit("log:"), "partition_no", lit("/"), "log_offset"),
        concat(lit("stored:"), "id"),
    )
    return listener.run().table.read().select(origin.alias("origin"), "id", "message")
