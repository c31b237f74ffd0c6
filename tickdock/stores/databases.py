"""Sinks for external databases, written through their native Python clients.

The table is created once at job startup. Each task then opens one connection and writes its rows in
chunks. Client libraries are imported lazily, so they are only required when their database is used,
in which case they must also be installed on the executors.
"""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from tickdock.functions.workers import pickle_module_by_value
from tickdock.stores.connectors import RejectedRowsHandler
from tickdock.vocabulary import COLUMN_FAMILY, KEYED_COLUMNS

pickle_module_by_value(__name__)

ROWS_PER_CHUNK = 500

RowValues = dict[str, Any]
# The database's error message for each rejected row, keyed by the row's index in the chunk.
RejectionReasons = dict[int, str]

_LOG = logging.getLogger(__name__)

# Errors caused by the table or cluster rather than the row. These rows must be retried.
_OUTAGE_PATTERN = re.compile(
    "cannot perform write|not available|lost contact|unconfigured table|does not exist|disk",
    re.IGNORECASE,
)


class Database(ABC):
    """A table in an external database. Writes must be idempotent."""

    @abstractmethod
    def connect(self) -> AbstractContextManager[Any]:
        """Return a context manager that opens and closes a client connection."""

    @abstractmethod
    def create(self) -> None:
        """Create the table and its namespace if they do not exist."""

    @abstractmethod
    def write(self, client: Any, chunk: list[RowValues]) -> RejectionReasons:
        """Write a chunk and return the reasons for rejected rows. Raise on any other failure."""

    def for_writing(self, client: Any) -> Any:
        """Prepare the client passed to :meth:`write`. Called once per connection."""
        return client

    def offer(
        self, df: DataFrame, columns: Sequence[str], on_rejected: RejectedRowsHandler
    ) -> None:
        """Write the given columns in parallel and pass rejected rows to ``on_rejected``."""
        on_rejected(
            df.mapInArrow(lambda batches: self.send(batches, columns), df.schema)
        )

    def send(
        self, batches: Iterable[pa.RecordBatch], columns: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Write one partition and yield its rejected rows. Empty partitions open no connection."""
        chunks = (
            batch.slice(start, ROWS_PER_CHUNK)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_CHUNK)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        with self.connect() as connection:
            client = self.for_writing(connection)
            for chunk in chain([first_chunk], chunks):
                if rejections := self.write(client, chunk.select(columns).to_pylist()):
                    _LOG.warning("%s refused rows: %s", self, {*rejections.values()})
                    yield chunk.take(list(rejections))


@dataclass(frozen=True)
class CassandraTable(Database):
    """Cassandra keyed table. Requires ``cassandra-driver``; ``host`` may be comma-separated."""

    host: str
    keyspace: str
    table: str
    port: int = 9042
    replicas: int = 1

    @contextmanager
    def connect(self) -> Iterator[Any]:
        from cassandra.cluster import Cluster

        with Cluster(self.host.split(","), port=self.port) as cluster:
            yield cluster.connect()

    def create(self) -> None:
        replication = {"class": "SimpleStrategy", "replication_factor": self.replicas}
        columns = ", ".join(
            [*(f"{name} text" for name in KEYED_COLUMNS), "PRIMARY KEY (row_key)"]
        )
        with self.connect() as client:
            client.execute(
                f"CREATE KEYSPACE IF NOT EXISTS {self.keyspace} WITH replication = {replication}"
            )
            client.execute(
                f"CREATE TABLE IF NOT EXISTS {self.keyspace}.{self.table} ({columns})"
            )

    def for_writing(self, client: Any) -> tuple[Any, Any]:
        columns = ", ".join(KEYED_COLUMNS)
        placeholders = ", ".join("?" * len(KEYED_COLUMNS))
        upsert_cql = f"INSERT INTO {self.keyspace}.{self.table} ({columns}) VALUES ({placeholders})"
        return client, client.prepare(upsert_cql)

    def write(
        self, client: tuple[Any, Any], chunk: list[RowValues]
    ) -> RejectionReasons:
        from cassandra import InvalidRequest
        from cassandra.concurrent import execute_concurrent_with_args

        values = [[row[name] for name in KEYED_COLUMNS] for row in chunk]
        results = execute_concurrent_with_args(
            *client, values, raise_on_first_error=False
        )
        errors = {
            i: result for i, (success, result) in enumerate(results) if not success
        }
        for error in errors.values():
            if not isinstance(error, InvalidRequest) or _OUTAGE_PATTERN.search(
                str(error)
            ):
                raise error
        return {i: str(error) for i, error in errors.items()}


@dataclass(frozen=True)
class HBaseTable(Database):
    """HBase wide-column table. Requires ``happybase``. Each chunk is read back to verify it."""

    host: str
    table: str
    port: int = 9090

    def connect(self) -> AbstractContextManager[Any]:
        from happybase import Connection

        return closing(Connection(self.host, self.port))

    def create(self) -> None:
        with self.connect() as client:
            if self.table.encode() not in client.tables():
                client.create_table(self.table, {COLUMN_FAMILY: {}})

    def write(self, client: Any, chunk: list[RowValues]) -> RejectionReasons:
        puts: dict[bytes, dict[bytes, bytes]] = {}
        for row_key, cell_name, cell_value in map(dict.values, chunk):
            puts.setdefault(row_key.encode(), {})[
                cell_name.encode()
            ] = cell_value.encode()
        table = client.table(self.table)
        with table.batch() as batch:
            for key, cells in puts.items():
                batch.put(key, cells)

        stored_rows = dict(table.rows(list(puts)))
        for key, cells in puts.items():
            if not cells.items() <= stored_rows.get(key, {}).items():
                _LOG.error("Row %r of %s did not read back as put", key, self.table)
        return {}


@dataclass(frozen=True)
class RethinkTable(Database):
    """RethinkDB document table with primary key ``id``. Requires ``rethinkdb``."""

    host: str
    db: str
    table: str
    port: int = 28015

    def connect(self) -> AbstractContextManager[Any]:
        from rethinkdb import r

        return closing(r.connect(self.host, self.port))

    def create(self) -> None:
        from rethinkdb import r

        database = r.db(self.db)
        with self.connect() as client:
            r.branch(r.db_list().contains(self.db), None, r.db_create(self.db)).run(
                client
            )
            table_exists = database.table_list().contains(self.table)
            r.branch(table_exists, None, database.table_create(self.table)).run(client)

    def write(self, client: Any, chunk: list[RowValues]) -> RejectionReasons:
        from rethinkdb import r

        # A single query returns one result per document. Replacing on conflict is safe because
        # documents with the same id are identical.
        table = r.db(self.db).table(self.table)
        results = r.expr([table.insert(doc, conflict="replace") for doc in chunk]).run(
            client
        )
        errors = {
            i: result["first_error"]
            for i, result in enumerate(results)
            if result["errors"]
        }
        if outage := next(filter(_OUTAGE_PATTERN.search, errors.values()), None):
            raise OSError(f"{self.table} cannot be written: {outage}")
        return errors
