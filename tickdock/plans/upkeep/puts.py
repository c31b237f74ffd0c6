"""Put arbitrary cells into a listener's wide-column table, and verify them by reading them back.

Puts take precedence over landed messages, so corrections survive a log replay. Among puts, the
latest ``put_at`` wins, with ties broken by the highest ``put_id``, regardless of write order.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, timestamp_micros, when

from tickdock.operators.cells import explode_cell_writes
from tickdock.operators.latest import latest
from tickdock.plans.landing.wide import MISMATCH_LAYOUT, WideColumnListener
from tickdock.session import scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.sources.records import recorded_log
from tickdock.stores.layouts import CELL_COLUMNS, PUT_ORDER, wide_layout
from tickdock.stores.tables import Namespace
from tickdock.vocabulary import QUOTE_TOPIC

_LOG = logging.getLogger(__name__)

_CELL_KEY = ["row_key", "cell_name"]


class CellStore:
    """The wide-column ``table`` in a target folder, and its read-back ``mismatches``."""

    def __init__(self, spark: SparkSession, target: str):
        namespace = Namespace(spark, target)
        self.table = namespace.table(WideColumnListener.name, wide_layout())
        self.mismatches = namespace.table(
            f"{WideColumnListener.name}_mismatches", MISMATCH_LAYOUT
        )

    def put(self, puts: DataFrame) -> DataFrame:
        """Write the entries that have a name and a value, leaving all other cells unchanged.

        Returns the cells that failed read-back verification, marked ``missing`` or ``different``.
        A cell superseded by a later put is not a mismatch.
        """
        cells = latest(explode_cell_writes(puts), _CELL_KEY, [*PUT_ORDER, "entry_no"])
        written = self.table.append(self.table.padded(cells))

        version = struct(*PUT_ORDER)
        stored = self.table.get_all(written).select(
            *_CELL_KEY, col("cell_value").alias("read"), version.alias("read_version")
        )
        is_superseded = col("read_version") > version
        mismatch_type = when(col("read").isNull(), "missing").when(
            ~is_superseded & (col("read") != col("cell_value")), "different"
        )
        compared = cells.join(stored, _CELL_KEY, "left").withColumn(
            "problem", mismatch_type
        )
        mismatches = self.mismatches.append(compared.filter(col("problem").isNotNull()))
        if count := mismatches.count():
            _LOG.error("%d cells did not read back as put", count)
        return mismatches

    def put_row(self, row_key: str, cells: Mapping[str, str]) -> DataFrame:
        """Put cells into one row with the current timestamp, then read back the full row."""
        now_ns = time.time_ns()
        entries = (
            struct(lit(name).alias("cell_name"), lit(value).alias("cell_value"))
            for name, value in cells.items()
        )
        put = self.table.spark.range(1).select(
            lit(now_ns).alias("put_id"),
            lit(row_key).alias("row_key"),
            timestamp_micros(lit(now_ns // 1000)).alias("put_at"),
            array(*entries).alias("cells"),
        )
        if cells:
            self.put(put)
        return self.table.get(row_key).select(*CELL_COLUMNS)


def wide_put_and_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the quote topic as cells, apply the stored puts to that table, and return its cells."""
    target = scratch_folder(spark, "wide-puts")
    WideColumnListener(spark, recorded_log(data_dir, QUOTE_TOPIC), target).run()
    store = CellStore(spark, target)
    store.put(read_dataset(spark, data_dir, "cell_puts"))
    origin = when(col("put_id").isNull(), "log").otherwise("put")
    return store.table.read().select(*CELL_COLUMNS, origin.alias("origin"))
