"""Insert documents with client-assigned ids, and remove duplicates caused by replays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from tickdock.functions import json_tokens as tokens
from tickdock.operators.joins import salted_join
from tickdock.operators.messages import decode_messages, member
from tickdock.session import scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.stores.tables import Layout, Namespace, Table
from tickdock.vocabulary import KEY_FIELD

_DOCUMENTS_LAYOUT = Layout("id string, message string, inserted_by bigint", key=("id",))
_REJECTED_INSERTS_LAYOUT = Layout(
    "insert_id bigint, id string, outcome string, stored_message string, message string",
    key=("insert_id",),
)
_DEDUPLICATED_LAYOUT = Layout("id string, message string, copies bigint", key=("id",))
_REMOVED_IDS_LAYOUT = Layout("removed_id string, kept_id string", key=("removed_id",))


class DocumentStore:
    """A first-write-wins document table keyed by id, with a table of rejected inserts."""

    def __init__(
        self, spark: SparkSession, target: str, existing: DataFrame | None = None
    ):
        namespace = Namespace(spark, target)
        self.table = namespace.table("inserted_documents", _DOCUMENTS_LAYOUT)
        self.refused = namespace.table("refused_inserts", _REJECTED_INSERTS_LAYOUT)
        if existing is not None:
            self.table.start_from(existing)

    def insert_if_absent(self, inserts: DataFrame) -> DataFrame:
        """Apply inserts in ``insert_id`` order and return the ``outcome`` of each.

        The outcome is ``inserted``, ``bad_id``, ``repeat`` (the id already has the same message) or
        ``conflict``. Each document records the insert that created it, so reruns report the same
        outcomes.
        """
        has_id = coalesce(col("id") != "", lit(False))
        first_inserts = (
            inserts.filter(has_id)
            .groupBy("id")
            .agg(
                min_by("message", "insert_id").alias("message"),
                F.min("insert_id").alias("inserted_by"),
            )
        )
        self.table.insert_absent(first_inserts)

        stored = self.table.read().withColumnRenamed("message", "stored_message")
        same_message = col("message") == col("stored_message")
        outcome = (
            when(~has_id, "bad_id")
            .when(same_message & (col("inserted_by") == col("insert_id")), "inserted")
            .when(same_message, "repeat")
            .otherwise("conflict")
        )
        joined = salted_join(
            inserts, stored.filter(has_id), ["id"], "left", spread_by=["insert_id"]
        )
        outcomes = joined.withColumn("outcome", outcome)
        self.refused.insert_absent(outcomes.filter(col("outcome") != "inserted"))
        return outcomes.select("insert_id", "id", "outcome", "stored_message")


@dataclass(frozen=True)
class DeduplicationResult:
    """The ``cleaned`` documents, and a mapping from each ``removed`` id to the retained id."""

    cleaned: Table
    removed: Table


def deduplicate_documents(documents: DataFrame, target: str) -> DeduplicationResult:
    """Deduplicate documents that have an exchange time by exact message, keeping the smallest id.

    All other documents are retained, since identical heartbeats or malformed messages are not
    necessarily replays.
    """
    has_exchange_time = tokens.as_string(member(KEY_FIELD)) != ""
    exempt_id = when(has_exchange_time, None).otherwise(col("id")).alias("own_group")
    deduplicated = (
        decode_messages(documents, [KEY_FIELD], column="message")
        .groupBy("message", exempt_id)
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    namespace = Namespace(documents.sparkSession, target)
    cleaned = namespace.table("cleaned_documents", _DEDUPLICATED_LAYOUT)
    removed = namespace.table("removed_documents", _REMOVED_IDS_LAYOUT)
    cleaned.replace(deduplicated)

    retained = (
        cleaned.read().filter(col("copies") > 1).withColumnRenamed("id", "kept_id")
    )
    candidates = documents.dropna(subset=["message"]).withColumnRenamed(
        "id", "removed_id"
    )
    duplicates = salted_join(
        candidates, retained, ["message"], "inner", spread_by=["removed_id"]
    )
    removed.replace(duplicates.filter(col("removed_id") != col("kept_id")))
    return DeduplicationResult(cleaned, removed)


def document_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending inserts to a copy of the stored documents and return each insert's outcome."""
    existing = read_dataset(spark, data_dir, "stored_docs")
    store = DocumentStore(spark, scratch_folder(spark, "inserts"), existing)
    return store.insert_if_absent(read_dataset(spark, data_dir, "doc_inserts"))


def document_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents without the duplicates caused by replays."""
    documents = read_dataset(spark, data_dir, "stored_docs")
    return deduplicate_documents(
        documents, scratch_folder(spark, "clean-up")
    ).cleaned.read()
