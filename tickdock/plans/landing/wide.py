"""Ingest messages as cells of a wide-column table, with read-after-write verification."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickdock.operators.cells import get_latest_cells
from tickdock.session import scratch_folder
from tickdock.sources.records import RecordSource, recorded_log
from tickdock.stores.layouts import CELL_COLUMNS, wide_layout
from tickdock.stores.read_back import append_and_verify
from tickdock.stores.tables import Layout
from tickdock.streaming.policies import MessageListener, BadRecordPolicy
from tickdock.vocabulary import QUOTE_TOPIC

_LOG = logging.getLogger(__name__)

MISMATCH_LAYOUT = Layout(
    "row_key string, cell_name string, cell_value string, problem string"
)


class WideColumnListener(MessageListener):
    """Write each batch to the cell table. Cells that fail verification go to :attr:`mismatches`."""

    name = "wide"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        target: str,
        on_bad: BadRecordPolicy | str = BadRecordPolicy.QUARANTINE,
    ):
        super().__init__(spark, source, target, on_bad)
        self.table = self.open_table(self.name, wide_layout(self.position))
        self.mismatches = self.open_table(f"{self.name}_mismatches", MISMATCH_LAYOUT)

    def land(self, messages: DataFrame) -> None:
        cells = self.table.padded(get_latest_cells(messages, self.position))
        failed_df = append_and_verify(self.table, cells, CELL_COLUMNS)
        if failed_df is not None:
            _LOG.error(
                "%d cells did not read back as put",
                self.mismatches.append(failed_df).count(),
            )


def land_wide_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic into a new wide-column table, and return its cells."""
    source = recorded_log(data_dir, QUOTE_TOPIC)
    listener = WideColumnListener(spark, source, scratch_folder(spark, "wide")).run()
    return listener.table.read().select(*CELL_COLUMNS)
