"""Analyze last-write-wins overwrites in the log: version history per key and lost quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, struct, when

from tickdock.operators.execution import add_optimizer_barrier
from tickdock.operators.joins import find_skewed_keys, sample_rows
from tickdock.operators.latest import latest
from tickdock.operators.messages import landed_messages
from tickdock.operators.ordered import (
    counter_block,
    with_running_values,
    next_value,
    row_number,
)
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log
from tickdock.vocabulary import QUOTE, QUOTE_TOPIC


def build_version_history(log: DataFrame) -> DataFrame:
    """Number the writes to each key in one topic, and add the log position of the next write.

    Nearly every key is written once, so only skewed keys are split into blocks.
    """
    writes = landed_messages(log, fields=()).select(
        "partition_no", "log_offset", "row_key", "symbol_id"
    )
    skewed_keys = find_skewed_keys(
        landed_messages(sample_rows(log), fields=()), ["row_key"]
    )
    versions = with_running_values(
        writes.distinct(),
        ["row_key"],
        ["log_offset", "partition_no"],
        skewed_keys.blocks(counter_block(col("log_offset"))),
        version_no=row_number(),
        successor=next_value(struct("partition_no", "log_offset")),
    )
    return versions.select(
        *writes.columns,
        "version_no",
        col("successor.partition_no").alias("next_partition_no"),
        col("successor.log_offset").alias("next_log_offset"),
    )


def _count_writes_by_key_and_symbol(log: DataFrame) -> DataFrame:
    """Return the record count and latest log position for each key and quote symbol."""
    symbol = when(col("type") == QUOTE, nullif("symbol_id", lit(""))).alias("symbol_id")
    return (
        landed_messages(log, fields=())
        .select(*LOG_POSITION.columns, "row_key", symbol)
        .distinct()
        .groupBy("row_key", "symbol_id")
        .agg(
            count("*").alias("records"),
            F.max(struct(*LOG_POSITION.order)).alias("last"),
        )
    )


def count_overwrite_losses(log: DataFrame) -> DataFrame:
    """Count each symbol's quotes as kept, overwritten by the same symbol or overwritten by another.

    The symbol that last wrote a key keeps one quote there and overwrote its own earlier ones. Its
    quotes on all remaining keys were lost to others. This avoids joining the latest writes back to
    the records.
    """
    write_counts = add_optimizer_barrier(_count_writes_by_key_and_symbol(log))
    quote_counts = write_counts.groupBy("symbol_id").agg(
        F.sum("records").alias("quotes")
    )
    last_writer_counts = (
        latest(write_counts, ["row_key"], ["last"])
        .groupBy("symbol_id")
        .agg(count("*").alias("kept"), F.sum("records").alias("on_held_keys"))
    )
    lost_to_other = col("quotes") - col("on_held_keys")
    return (
        quote_counts.dropna()
        .join(last_writer_counts, "symbol_id", "left")
        .fillna(0)
        .select(
            "symbol_id",
            "quotes",
            "kept",
            (col("on_held_keys") - col("kept")).alias("lost_to_same"),
            lost_to_other.alias("lost_to_other"),
            (lost_to_other / col("quotes")).alias("loss_share"),
        )
    )


def keyed_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every write to each key in the quote topic, with the write that replaced it."""
    return build_version_history(recorded_log(data_dir, QUOTE_TOPIC).read(spark))


def keyed_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many quotes each symbol loses because the row key does not include the symbol."""
    return count_overwrite_losses(recorded_log(data_dir, QUOTE_TOPIC).read(spark))
