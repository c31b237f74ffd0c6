"""Quarantine invalid records, and recover valid messages wrapped in a JSON array or string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, transform, when

from tickdock.functions import json_tokens as tokens
from tickdock.functions.strict_json import array_elements, parse_value_token
from tickdock.operators.execution import cached
from tickdock.operators.latest import latest
from tickdock.operators.messages import landed_messages, message_text, project_messages
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.session import scratch_folder
from tickdock.sources.positions import LOG_POSITION, RETRY_POSITION
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.layouts import dead_letter_layout, log_layout
from tickdock.stores.receipts import append_idempotent
from tickdock.stores.tables import Namespace, Table
from tickdock.streaming.jobs import SingleWriteJob
from tickdock.vocabulary import KEYED_COLUMNS, LABEL_FIELDS, QUOTE_TOPIC

_OPENS_ARRAY_OR_STRING = r'\A[ \t\r\n]*+["\[]'


class DeadLetterListener(SingleWriteJob):
    """Store every invalid record with its position, rejection reason and raw bytes."""

    name = "dead_letters"

    def __init__(self, spark: SparkSession, source: RecordSource, target: str):
        super().__init__(spark, source, target)
        self.table = self.open_table(self.name, dead_letter_layout(self.position))

    def write(self, batch: DataFrame) -> None:
        self.table.upsert(
            project_messages(batch, fields=()).filter(col("reason").isNotNull())
        )


def unwrap_messages(records: DataFrame) -> DataFrame:
    """Extract the valid messages that are wrapped in a JSON array or a JSON string.

    Only one level is unwrapped and nothing is repaired. ``item_no`` is the message's 1-based index
    in its array. The records may come from the log or from a dead-letter table.
    """
    wrapped_df = records.filter(
        col("msg_value").cast("string").rlike(_OPENS_ARRAY_OR_STRING)
    )
    deduped_df = wrapped_df.select(
        *LOG_POSITION.origin, message_text().alias("text")
    ).distinct()
    text = col("text")
    elements = transform(
        array_elements(text), lambda item: when(tokens.is_object(item), item)
    )
    items = posexplode(
        coalesce(elements, array(tokens.as_string(parse_value_token(text))))
    )
    candidates_df = deduped_df.select(
        *LOG_POSITION.origin, items.alias("place", "item")
    ).select(
        *LOG_POSITION.origin,
        (col("place") + 1).alias("item_no"),
        lit(None).cast("binary").alias("msg_key"),
        col("item").cast("binary").alias("msg_value"),
    )
    return landed_messages(candidates_df, fields=())


def redrive(records: DataFrame, target: str) -> Table:
    """Write each recoverable message once to the ``retry`` log, which any listener can consume."""
    layout = log_layout(
        RETRY_POSITION, "row_key string", "symbol_id string", "type string"
    )
    retry_table = Namespace(records.sparkSession, target).table("retry", layout)
    with cached(unwrap_messages(records)) as recovered_df:
        append_idempotent(retry_table, recovered_df, RETRY_POSITION)
    return retry_table


def upsert_recovered_messages(retry_table: Table, keyed_table: Table) -> None:
    """Upsert recovered messages using the positions of their source records.

    The result is the same as if they had never been wrapped: none overwrites a later write.
    """
    messages = landed_messages(
        retry_table.read().select(*RETRY_POSITION.origin, "msg_value")
    )
    keyed_df = messages.select(*KEYED_COLUMNS, *RETRY_POSITION.origin)
    keyed_table.append(latest(keyed_df, keyed_table.layout.key, RETRY_POSITION.order))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log into a new dead-letter table, and return it with decoded messages."""
    target = scratch_folder(spark, "dead-letters")
    rejected_df = (
        DeadLetterListener(spark, recorded_log(data_dir), target).run().table.read()
    )
    return rejected_df.select(
        *LOG_POSITION.origin, "reason", message_text().alias("message")
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and return the log's messages that were wrapped in a JSON array or string."""
    retry_table = redrive(
        recorded_log(data_dir).scan(spark), scratch_folder(spark, "redrive")
    )
    return retry_table.read().select(*RETRY_POSITION.columns, "row_key", *LABEL_FIELDS)


def land_recovered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote topic, redrive its dead letters into the same keyed table, and return it."""
    target = scratch_folder(spark, "recovered")
    listener = KeyedListener(spark, recorded_log(data_dir, QUOTE_TOPIC), target).run()
    upsert_recovered_messages(
        redrive(listener.dead_letters.read(), target), listener.table
    )
    return listener.table.read().select(*KEYED_COLUMNS, "partition_no", "log_offset")
