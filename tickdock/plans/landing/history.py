"""Store every ingested message in an append-only history table, with no overwrites by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.layouts import KEYED_SCHEMA
from tickdock.stores.receipts import append_idempotent, receipt_notes
from tickdock.stores.tables import Layout
from tickdock.streaming.policies import MessageListener, BadRecordPolicy
from tickdock.vocabulary import PRICE_TOPIC, QUOTE_TOPIC


class HistoryListener(MessageListener):
    """Append each valid record exactly once, with its position and the eight string columns."""

    name = "history"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        on_bad: BadRecordPolicy | str = BadRecordPolicy.SKIP,
    ):
        super().__init__(spark, source, target, on_bad)
        schema = f"{self.position.origin_schema}, {KEYED_SCHEMA}"
        self.table = self.open_table(
            self.name, Layout(schema, notes=receipt_notes(self.position))
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return super().prepare(records).distinct()

    def land(self, messages: DataFrame) -> None:
        append_idempotent(self.table, messages, self.position)


def project_message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote and price topics into a new history table, and return the table."""
    source = recorded_log(data_dir, QUOTE_TOPIC, PRICE_TOPIC)
    listener = HistoryListener(spark, source, scratch_folder(spark, "history")).run()
    return listener.table.read().drop("log_time")
