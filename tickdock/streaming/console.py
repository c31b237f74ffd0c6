"""Console output for streaming jobs."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from tickdock.functions.workers import pickle_module_by_value

pickle_module_by_value(__name__)


def _print_rows(rows: Iterator[Row]) -> None:
    for (line,) in rows:
        # Write each line in a single call so concurrent tasks don't interleave within a line.
        sys.stderr.buffer.write(f"{line}\n".encode())
        sys.stderr.buffer.flush()


def print_lines(lines: DataFrame) -> None:
    """Print the non-null values of a single-column DataFrame from the executors.

    Output goes to stderr: the terminal in local mode, or each executor's log on a cluster.
    """
    lines.dropna().foreachPartition(_print_rows)
