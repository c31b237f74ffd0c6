"""Mirror one topic into another, so consumers of the target topic receive records from both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickdock.operators.joins import join_lookup
from tickdock.operators.messages import message_text
from tickdock.operators.ordered import counter_block, with_running_values, row_number
from tickdock.session import materialize, scratch_folder
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log
from tickdock.stores.layouts import log_layout
from tickdock.stores.receipts import append_idempotent
from tickdock.stores.tables import Namespace, Table
from tickdock.vocabulary import PRICE_TOPIC, QUOTE_TOPIC


def mirror_topic(
    log: DataFrame, source_topic: str, target_topic: str, target_dir: str
) -> Table:
    """Copy each ``source_topic`` record, byte for byte, to the same partition of ``target_topic``.

    Copies are appended to the ``mirrored`` table with consecutive offsets, starting after the
    target partition's highest offset in ``log`` or from an earlier run. The append is idempotent:
    records that were already mirrored are skipped.
    """
    layout = log_layout(LOG_POSITION, "source_offset bigint")
    mirror_table = Namespace(log.sparkSession, target_dir).table("mirrored", layout)

    def assign_target_offsets(new_records: DataFrame) -> DataFrame:
        existing_records = log.unionByName(mirror_table.read().select(*log.columns))
        max_offsets = existing_records.filter(col("topic") == target_topic).groupBy(
            "partition_no"
        )
        max_offsets = materialize(
            max_offsets.agg(F.max("log_offset").alias("end")), "partition-ends"
        )
        joined = join_lookup(
            new_records, max_offsets, ["partition_no"], "left", ["log_offset"]
        ).distinct()
        block = counter_block(col("log_offset"))
        numbered = with_running_values(
            joined, ["partition_no"], ["log_offset"], block, place=row_number()
        )
        return numbered.withColumns(
            {
                "topic": lit(target_topic),
                "source_offset": col("log_offset"),
                "log_offset": coalesce("end", lit(-1)) + col("place"),
            }
        )

    append_idempotent(
        mirror_table,
        log.filter(col("topic") == source_topic),
        LOG_POSITION,
        assign_target_offsets,
    )
    return mirror_table


def log_mirror_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the price topic, which has no consumers, to the quote topic and return the copies."""
    log = recorded_log(data_dir).scan(spark)
    mirrored_records = mirror_topic(
        log, PRICE_TOPIC, QUOTE_TOPIC, scratch_folder(spark, "mirror")
    ).read()
    return mirrored_records.select(
        "partition_no",
        "source_offset",
        col("log_offset").alias("new_offset"),
        "log_time",
        message_text().alias("message"),
    )
