"""Ingest messages into a keyed table of eight string columns, with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickdock.operators.latest import latest
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.layouts import keyed_layout
from tickdock.stores.receipts import append_idempotent, receipt_notes
from tickdock.stores.tables import Layout
from tickdock.streaming.policies import MessageListener, BadRecordPolicy
from tickdock.vocabulary import KEYED_COLUMNS, QUOTE, QUOTE_TOPIC


class KeyedListener(MessageListener):
    """Upsert each batch into the keyed table, with one shuffle and without reading the table.

    With the default key, quotes for different symbols with the same exchange timestamp overwrite
    each other; add ``symbol_id`` to ``key`` to prevent this. All messages without a timestamp also
    share one row; set ``drop_control`` to keep only quotes that have a symbol and a timestamp.
    """

    name = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        on_bad: BadRecordPolicy | str = BadRecordPolicy.QUARANTINE,
        key: Sequence[str] = ("row_key",),
        drop_control: bool = False,
    ):
        super().__init__(spark, source, target, on_bad)
        self.key = tuple(key)
        self.drop_control = drop_control
        self.table = self.open_table(self.name, self.layout())

    def layout(self) -> Layout:
        """Return the layout of the listener's table."""
        return keyed_layout(self.position, self.key)

    def is_wanted(self) -> Column:
        """Return the predicate that selects which valid messages are written to the table."""
        if not self.drop_control:
            return lit(True)
        return (col("type") == QUOTE) & (col("symbol_id") != "") & col("has_time")

    def land(self, messages: DataFrame) -> None:
        self.table.upsert(messages.filter(self.is_wanted()))


class CountingKeyedListener(KeyedListener):
    """A keyed listener that also stores the record count per key in the ``writes`` column."""

    name = "keyed_counted"

    def layout(self) -> Layout:
        return Layout(
            f"{keyed_layout(self.position).schema}, writes bigint",
            self.key,
            fold=lambda df: latest(
                df, self.key, self.position.order, writes=F.sum("writes")
            ),
            notes=receipt_notes(self.position),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return super().prepare(records).distinct()

    def land(self, messages: DataFrame) -> None:
        writes = messages.filter(self.is_wanted()).withColumn("writes", lit(1))
        keyed_df = writes.select(*self.table.schema.names)
        append_idempotent(
            self.table, keyed_df, self.position, to_rows=self.table.layout.fold
        )


def land_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic into a new keyed table, and return the table."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    listener = KeyedListener(spark, source, scratch_folder(spark, "keyed")).run()
    return listener.table.read().select(*KEYED_COLUMNS)


def keyed_upsert_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes from all topics by symbol and timestamp, so that symbols never collide."""
    listener = CountingKeyedListener(
        spark,
        recorded_log(data_dir),
        scratch_folder(spark, "keyed-by-symbol"),
        on_bad=BadRecordPolicy.SKIP,
        key=("symbol_id", "row_key"),
        drop_control=True,
    )
    return listener.run().table.read().select(*KEYED_COLUMNS, "writes")
