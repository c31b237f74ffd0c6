"""Ingestion service: stream a live topic to external stores configured by environment variables.

Each store has its own listener and checkpoint, so a failing store does not block the others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import MISSING, dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    split,
    struct,
    substr,
    to_json,
    unhex,
)

from tickdock.plans.landing.documents import ID_PREFIX
from tickdock.plans.landing.forwarders import (
    CellForwarder,
    DocumentAndFileForwarder,
    DocumentForwarder,
    DocumentIdStrategy,
    DocumentFormat,
    KeyedForwarder,
)
from tickdock.session import scratch_folder
from tickdock.sources.records import KafkaLog, ParquetLog, RecordSource, recorded_log
from tickdock.stores.connectors import Connector, ExternalStore
from tickdock.stores.databases import CassandraTable, Database, HBaseTable, RethinkTable
from tickdock.stores.folder_database import FolderDatabase
from tickdock.stores.locations import Location
from tickdock.streaming.jobs import StreamJob, run_concurrently
from tickdock.vocabulary import QUOTE_TOPIC

# Maximum text length, in code points, accepted by the built-in job's document store.
MAX_DOCUMENT_LENGTH = 1000

Environment = Mapping[str, str]

_FORWARDERS = {
    cls.name: cls for cls in (KeyedForwarder, CellForwarder, DocumentForwarder)
}

# Database class and environment variable prefix for each store.
_DATABASES = {
    KeyedForwarder.name: (CassandraTable, "CASSANDRA"),
    CellForwarder.name: (HBaseTable, "HBASE"),
    DocumentForwarder.name: (RethinkTable, "RETHINKDB"),
}


def _require_env(env: Environment, name: str) -> str:
    if not env.get(name):
        raise ValueError(f"The environment variable {name} is not set.")
    return env[name]


def _database_from_env(
    env: Environment, database_cls: type[Database], prefix: str
) -> Database:
    """Build a database from ``<prefix>_<FIELD>`` variables. Fields with defaults are integers."""
    kwargs = {}
    for field in fields(database_cls):
        name = f"{prefix}_{field.name.upper()}"
        if field.default is MISSING:
            kwargs[field.name] = _require_env(env, name)
        else:
            kwargs[field.name] = int(env.get(name, field.default))
    return database_cls(**kwargs)


def _store(env: Environment, name: str) -> ExternalStore | None:
    if connector_format := env.get(f"{name.upper()}_FORMAT"):
        return Connector(
            connector_format, json.loads(env.get(f"{name.upper()}_OPTIONS", "{}"))
        )
    database_cls, prefix = _DATABASES[name]
    return (
        _database_from_env(env, database_cls, prefix)
        if env.get(f"{prefix}_HOST")
        else None
    )


def _get_env_flag(env: Environment, name: str) -> bool:
    return env.get(name, "").lower() in ("1", "true", "yes")


@dataclass(frozen=True)
class ServiceSettings:
    """Service configuration: the source, the state directory and the external stores by name.

    ``shape`` sets the document format. With ``files``, the document listener also writes every
    message to rolling files in the target directory. With ``echo``, one listener prints them all.
    """

    source: RecordSource
    target: str
    every: str
    stores: Mapping[str, ExternalStore]
    shape: DocumentFormat = DocumentFormat()
    files: bool = False
    echo: bool = False

    @classmethod
    def from_environment(cls, env: Environment = os.environ) -> ServiceSettings:
        """Load settings from the environment variables listed in ``docs/operations.md``."""
        topics = tuple(_require_env(env, "KAFKA_TOPIC").split(","))
        if env.get("LOG_DIR"):
            source = ParquetLog(env["LOG_DIR"], topics)
        else:
            servers = _require_env(env, "KAFKA_BROKER")
            source = KafkaLog(servers, topics, group=env.get("KAFKA_GROUP"))
        stores = {name: store for name in _FORWARDERS if (store := _store(env, name))}
        if not stores:
            raise ValueError(
                "No store is set up; set a database's host or a <KIND>_STORE_FORMAT."
            )
        if _get_env_flag(env, "ROLLING_FILES") and DocumentForwarder.name not in stores:
            raise ValueError(
                "ROLLING_FILES needs a document store; else run `land files`."
            )
        id_strategy = DocumentIdStrategy(env.get("DOCUMENT_IDS", DocumentFormat.ids))
        return cls(
            source,
            _require_env(env, "SINK_DIR"),
            env.get("POLL_INTERVAL", "5 seconds"),
            stores,
            DocumentFormat(
                env.get("DOCUMENT_FIELD", DocumentFormat.field), id_strategy
            ),
            files=_get_env_flag(env, "ROLLING_FILES"),
            echo=_get_env_flag(env, "ECHO"),
        )

    def _listener(self, spark: SparkSession, name: str, echo: bool) -> StreamJob:
        args = spark, self.source, self.target, self.stores[name]
        if name == DocumentForwarder.name:
            forwarder_cls = (
                DocumentAndFileForwarder if self.files else DocumentForwarder
            )
            return forwarder_cls(*args, shape=self.shape, echo=echo)
        listener = _FORWARDERS[name](*args)
        return listener.print_messages() if echo else listener

    def listeners(self, spark: SparkSession) -> list[StreamJob]:
        """Return one listener per store, creating the store's table if it does not exist."""
        *_, last = self.stores
        return [
            self._listener(spark, name, self.echo and name == last)
            for name in self.stores
        ]


def serve(spark: SparkSession, settings: ServiceSettings) -> None:
    """Run the listeners indefinitely."""
    run_concurrently(settings.listeners(spark), settings.every)


def serve_until_caught_up(spark: SparkSession, settings: ServiceSettings) -> None:
    """Start the long-running listeners, and stop them once all available data is processed."""
    queries = [listener.start(settings.every) for listener in settings.listeners(spark)]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def land_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service on the recorded quote topic until it has caught up, and read its stores.

    Each store is a :class:`FolderDatabase`. Each row is returned as its key and its JSON content.
    """
    target = Location(spark, scratch_folder(spark, "service"))
    columns_by_forwarder = {
        KeyedForwarder: KeyedForwarder.columns,
        CellForwarder: CellForwarder.columns,
        DocumentForwarder: ("id", DocumentFormat.field),
    }
    stores = {
        cls.name: FolderDatabase((target / cls.name).uri(), columns, cls.key)
        for cls, columns in columns_by_forwarder.items()
    }
    source = recorded_log(data_dir, QUOTE_TOPIC)
    serve_until_caught_up(
        spark, ServiceSettings(source, target.path, "100 milliseconds", stores)
    )

    def read_store(name: str) -> DataFrame:
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        output_cols = lit(name), concat_ws(" ", *stores[name].key), row_json
        return (
            stores[name]
            .read(spark)
            .select(*output_cols)
            .toDF("store", "key", "content")
        )

    return reduce(DataFrame.union, map(read_store, stores))


def land_external_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the quote topic to files and a length-limited store; return each record's outcome.

    The store is a :class:`FolderDatabase`. A record is either ``stored`` or dead-lettered with the
    reason ``refused`` or ``no_value``.
    """
    target = Location(spark, scratch_folder(spark, "external"))
    store_uri = (target / "store").uri()
    store = FolderDatabase(
        store_uri, ("id", "message"), ("id",), max_length=MAX_DOCUMENT_LENGTH
    )
    source = recorded_log(data_dir, QUOTE_TOPIC)
    doc_format = DocumentFormat(ids=DocumentIdStrategy.PREFIXED)
    listener = DocumentAndFileForwarder(
        spark, source, target.path, store, shape=doc_format
    ).run()

    id_parts = split(unhex(substr("id", lit(len(ID_PREFIX) + 1))).cast("string"), "/")
    position_cols = id_parts[1].cast("int"), id_parts[2].cast("bigint")
    stored_df = store.read(spark).select(*position_cols, lit("stored"), "message")
    failed_df = listener.dead_letters.read().withColumn(
        "text", col("msg_value").cast("string")
    )
    outcomes_df = stored_df.union(
        failed_df.select("partition_no", "log_offset", "reason", "text")
    )
    return outcomes_df.toDF("partition_no", "log_offset", "outcome", "message")
