"""Tests for database client calls. The clients are mocked, so no server is required."""

import sys
from unittest.mock import MagicMock

import pyarrow as pa
import pytest

from tickdock.stores.databases import CassandraTable, Database, HBaseTable, RethinkTable
from tickdock.stores.layouts import CELL_COLUMNS
from tickdock.vocabulary import KEYED_COLUMNS


@pytest.fixture
def client(monkeypatch):
    """Patch all database client modules with one shared mock."""
    module = MagicMock()
    names = (
        "cassandra",
        "cassandra.cluster",
        "cassandra.concurrent",
        "happybase",
        "rethinkdb",
    )
    for name in names:
        monkeypatch.setitem(sys.modules, name, module)
    return module


def _send_and_get_rejected(table, rows):
    """Send rows as a single Spark task would and return the rejected rows."""
    batch = pa.RecordBatch.from_pylist(rows)
    return [
        row
        for rejected in table.send([batch], batch.schema.names)
        for row in rejected.to_pylist()
    ]


def test_each_non_empty_partition_connects_once_and_writes_in_chunks(spark, tmp_path):
    class RecordingDatabase(Database):
        def connect(self):
            return (tmp_path / "journal").open("x")

        def create(self):
            pass

        def write(self, client, chunk):
            print(len(chunk), file=client)
            return {7: "unlucky"}

    df = spark.range(0, 2400, numPartitions=2).filter("id < 1200")
    rejected_rows = []
    RecordingDatabase().offer(
        df, ["id"], lambda rejected_df: rejected_rows.extend(rejected_df.collect())
    )
    assert [row.id for row in rejected_rows] == [7, 507, 1007]
    assert (tmp_path / "journal").read_text().split() == ["500", "500", "200"]


def test_cassandra_writes_all_eight_columns_keyed_by_row_key(client):
    table = CassandraTable("one,two", "market", "quotes")
    values = ["key", *"abcdef", None]
    table.create()
    assert _send_and_get_rejected(table, [dict(zip(KEYED_COLUMNS, values))] * 501) == []

    client.Cluster.assert_called_with(["one", "two"], port=9042)
    session, statement, rows = client.execute_concurrent_with_args.call_args.args
    assert session.execute.call_args.args[0].endswith(
        "type text, PRIMARY KEY (row_key))"
    )
    assert session.prepare.call_args.args[0].startswith(
        "INSERT INTO market.quotes (row_key, ask_"
    )
    assert (statement, rows) == (session.prepare.return_value, [values])
    session.prepare.assert_called_once()


def test_cassandra_rejects_invalid_rows_but_raises_on_timeout(client):
    client.InvalidRequest = ValueError
    table = CassandraTable("h", "k", "t")
    rows = [dict.fromkeys(KEYED_COLUMNS, n) for n in "ab"]
    client.execute_concurrent_with_args.return_value = [
        (True, []),
        (False, ValueError("long key")),
    ]
    assert _send_and_get_rejected(table, rows) == rows[1:]
    client.execute_concurrent_with_args.return_value = [
        (True, []),
        (False, TimeoutError()),
    ]
    with pytest.raises(TimeoutError):
        _send_and_get_rejected(table, rows)


@pytest.mark.parametrize("existing", [[], [b"quotes"]])
def test_hbase_table_is_created_only_if_absent(client, existing):
    connection = client.Connection.return_value
    connection.tables.return_value = existing
    HBaseTable("host", "quotes").create()
    created = [call.args for call in connection.create_table.call_args_list]
    assert created == ([] if existing else [("quotes", {"cf1": {}})])
    connection.close.assert_called_once()


def test_hbase_groups_cells_by_row_and_verifies_puts(client, caplog):
    table = client.Connection.return_value.table.return_value
    table.rows.return_value = [
        (b"kept", {b"cf1:a": b"1", b"cf1:b": b"", b"cf1:older": b"0"})
    ]
    cells = [("kept", "cf1:a", "1"), ("lost", "cf1:a", "2"), ("kept", "cf1:b", "")]
    _send_and_get_rejected(
        HBaseTable("host", "quotes"), [dict(zip(CELL_COLUMNS, cell)) for cell in cells]
    )

    batch = table.batch.return_value.__enter__.return_value
    batch.put.assert_any_call(b"kept", {b"cf1:a": b"1", b"cf1:b": b""})
    assert caplog.messages == ["Row b'lost' of quotes did not read back as put"]


def test_rethinkdb_rejects_invalid_documents_but_raises_on_table_failure(client):
    table = RethinkTable("host", "market", "messages")
    documents = [{"id": f"t/0/{offset}", "message": "text"} for offset in (1, 2)]
    run = client.r.expr.return_value.run
    run.return_value = [
        {"errors": 0},
        {"errors": 1, "first_error": "Primary key too long"},
    ]
    assert _send_and_get_rejected(table, documents) == documents[1:]
    insert = client.r.db.return_value.table.return_value.insert
    insert.assert_called_with(documents[1], conflict="replace")

    run.return_value = [{"errors": 0}, {"errors": 1, "first_error": "disk full"}]
    with pytest.raises(OSError, match="disk full"):
        _send_and_get_rejected(table, documents)
