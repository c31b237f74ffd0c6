"""Archive the log to rolling text files, and optionally to a document table as well."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tickdock.operators.copies import copy_remover
from tickdock.operators.messages import message_text
from tickdock.plans.landing.documents import position_id
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.layouts import document_layout
from tickdock.stores.receipts import append_idempotent
from tickdock.stores.rolling import RollingFiles, RollingPolicy
from tickdock.streaming.jobs import StreamJob
from tickdock.vocabulary import QUOTE_TOPIC


class TextFileListener(StreamJob):
    """Write each non-null record value to rolling files as newline-terminated text.

    A long-running job keeps its current file open across batches. On startup, the job first
    finalizes any files left open by the previous run.
    """

    name = "files"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        policy: RollingPolicy = RollingPolicy(),
    ):
        super().__init__(spark, source, target)
        self.files = RollingFiles(self.store, self.position, policy)
        self._endless = False

    def prepare(self, records: DataFrame) -> DataFrame:
        non_null_df = records.filter(col("msg_value").isNotNull())
        return non_null_df.select(*self.position.origin, message_text().alias("line"))

    def write(self, batch: DataFrame) -> None:
        self.files.write(batch, keep_open=self._endless)

    def start(
        self, interval: str | None = None, consumer: str | None = None
    ) -> StreamingQuery:
        self.files.close()
        self._endless = interval is not None
        return super().start(interval, consumer)

    def run(self, interval: str | None = None, consumer: str | None = None) -> Self:
        query = self.start(interval, consumer)
        # An idle source triggers no batches, so check the idle timeout outside the query.
        while not query.awaitTermination(self.files.policy.max_idle_seconds):
            self.files.close_if_idle()
        self.files.close()
        return self

    def compact(self) -> Self:
        self.files.compact_listing()
        return super().compact()


class FilesAndDocumentsListener(TextFileListener):
    """Fan out a single read of the source to text files and a document table.

    Each sink tracks its own committed records. If the job stops between the two writes, the batch
    is replayed and written only to the sink that missed it.
    """

    name = "files_and_documents"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        policy: RollingPolicy = RollingPolicy(),
    ):
        super().__init__(spark, source, target, policy)
        self.documents = self.open_table(
            "value_documents", document_layout(self.position, "value")
        )

    def write(self, batch: DataFrame) -> None:
        super().write(batch)
        documents = batch.withColumns(
            {"id": position_id(self.position), "value": col("line")}
        )
        with copy_remover(batch, self.position) as deduplicate:
            append_idempotent(
                self.documents, documents.drop("line"), self.position, deduplicate
            )


def roll_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic into rolling files, and list each file's size and close reason."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    listener = TextFileListener(
        spark, source, scratch_folder(spark, "text-files")
    ).run()
    return listener.files.listing.read()


def land_files_and_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic to files and documents, and count each message body per sink."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    listener = FilesAndDocumentsListener(
        spark, source, scratch_folder(spark, "fan-out")
    ).run()
    documents = listener.documents.read().select(lit("document"), "value")
    lines = listener.files.read_lines().select(lit("file"), "line")
    bodies = documents.union(lines).toDF("target", "body")
    return bodies.groupBy("target", "body").agg(count("*").alias("copies"))
