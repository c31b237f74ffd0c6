"""Access external stores through the Spark connectors installed in a deployment."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

RejectedRowsHandler = Callable[[DataFrame], None]


class ExternalStore(Protocol):
    """A table stored outside the folders managed by this library."""

    def create(self) -> None:
        """Initialize the table. Called once before the first batch."""

    def offer(
        self, df: DataFrame, columns: Sequence[str], on_rejected: RejectedRowsHandler
    ) -> None:
        """Write the given columns of all rows, or raise an error.

        ``on_rejected`` receives the rejected rows with all their columns. It must evaluate them
        exactly once, since that evaluation may be what triggers the write.
        """


@dataclass(frozen=True)
class Connector:
    """A Spark data source ``format`` and the options that identify one table."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self) -> None:
        """Do nothing: a connector creates its table on write, or expects it to exist."""

    def append(self, df: DataFrame) -> None:
        """Append rows to the store. A keyed store treats this as an upsert by primary key."""
        df.write.format(self.format).options(**self.options).mode("append").save()

    def offer(
        self, df: DataFrame, columns: Sequence[str], on_rejected: RejectedRowsHandler
    ) -> None:
        """Write the given columns. A connector accepts all rows or fails, so none are rejected."""
        self.append(df.select(*columns))
        on_rejected(df.limit(0))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table from the store."""
        return spark.read.format(self.format).options(**self.options).load()


def kafka_connector(servers: str, **options: str) -> Connector:
    """Return a connector that writes the output of :func:`kafka_messages` to a Kafka cluster."""
    return Connector("kafka", {"kafka.bootstrap.servers": servers, **options})


def kafka_messages(records: DataFrame) -> DataFrame:
    """Map log records to the schema expected by Spark's Kafka sink."""
    return records.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )
