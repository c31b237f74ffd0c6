"""Tests for the streaming service, using local directories as the broker and external stores."""

import json
import re
import subprocess
import sys
from dataclasses import replace

import pyarrow.parquet
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.support.builders import format_exchange_time, quote, make_record
from tests.support.comparing import assert_rows_equal, run_sql, collect_sorted_tuples
from tickdock.operators import execution
from tickdock.plans.landing import forwarders
from tickdock.plans.landing.forwarders import (
    CellForwarder,
    DocumentAndFileForwarder,
    DocumentIdStrategy,
    DocumentFormat,
    KeyedForwarder,
)
from tickdock.plans.landing.live import ServiceSettings, land_live_topic
from tickdock.plans.statements import sql_statements
from tickdock.sources.records import KafkaLog
from tickdock.stores.connectors import Connector
from tickdock.stores.databases import HBaseTable, RethinkTable
from tickdock.stores.folder_database import FolderDatabase

ENVIRONMENT = {
    "KAFKA_BROKER": "broker:9092",
    "KAFKA_TOPIC": "crypto-topic,crypto_price",
    "SINK_DIR": "/shared/sink",
    "KEYED_STORE_FORMAT": "some.connector",
    "KEYED_STORE_OPTIONS": '{"table": "quotes"}',
}


def test_loads_settings_from_environment():
    assert ServiceSettings.from_environment(ENVIRONMENT) == ServiceSettings(
        KafkaLog("broker:9092", ("crypto-topic", "crypto_price")),
        target="/shared/sink",
        every="5 seconds",
        stores={"keyed_store": Connector("some.connector", {"table": "quotes"})},
    )


def test_configures_databases_from_connection_settings():
    database_env = {
        "HBASE_HOST": "cells",
        "HBASE_TABLE": "quotes",
        "RETHINKDB_HOST": "documents",
        "RETHINKDB_PORT": "1234",
        "RETHINKDB_DB": "market",
        "RETHINKDB_TABLE": "messages",
    }
    stores = ServiceSettings.from_environment(ENVIRONMENT | database_env).stores
    assert stores["wide_store"] == HBaseTable("cells", "quotes")
    assert stores["document_store"] == RethinkTable(
        "documents", "market", "messages", port=1234
    )
    with pytest.raises(ValueError, match="CASSANDRA_KEYSPACE"):
        ServiceSettings.from_environment(
            ENVIRONMENT | {"KEYED_STORE_FORMAT": "", "CASSANDRA_HOST": "rows"}
        )


@pytest.mark.parametrize(
    "name", ["KAFKA_BROKER", "KAFKA_TOPIC", "SINK_DIR", "KEYED_STORE_FORMAT"]
)
def test_error_message_names_missing_setting(name):
    with pytest.raises(ValueError, match=name.removeprefix("KEYED")):
        ServiceSettings.from_environment(ENVIRONMENT | {name: ""})


def test_running_listener_forwards_new_records(spark, log, target):
    store = Connector("json", {"path": f"{target}/store"})
    settings = ServiceSettings(
        log.source, target, "50 milliseconds", {"keyed_store": store}
    )
    [listener] = settings.listeners(spark)
    query = listener.start(settings.every)
    try:
        for second in (1, 2):
            log.deliver(
                make_record(second, quote(second)),
                make_record(10 + second, json.dumps([second])),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        store.read(spark).select("row_key"),
        [(format_exchange_time(1),), (format_exchange_time(2),)],
    )
    assert listener.dead_letters.read().count() == 2


def test_external_stores_match_internal_tables(spark, awkward_data):
    stored_rows = land_live_topic(spark, awkward_data).collect()
    jobs = {
        "keyed": "land_keyed_table",
        "wide": "land_wide_column",
        "document": "land_documents",
    }
    for store, job in jobs.items():
        expected = run_sql(sql_statements()[job], awkward_data)
        columns = ["message"] if store == "document" else expected.column_names
        rows = [
            json.loads(row.content)
            for row in stored_rows
            if row.store == f"{store}_store"
        ]
        assert_rows_equal(
            expected.select(columns), [tuple(map(row.get, columns)) for row in rows]
        )


def test_consumer_group_document_format_rolling_files_and_echo_are_configurable(
    spark, target
):
    overrides = {
        "SINK_DIR": target,
        "KAFKA_GROUP": "listeners",
        "DOCUMENT_STORE_FORMAT": "json",
        "DOCUMENT_FIELD": "value",
        "DOCUMENT_IDS": "store",
        "ROLLING_FILES": "1",
        "ECHO": "true",
    }
    _, forwarder = ServiceSettings.from_environment(ENVIRONMENT | overrides).listeners(
        spark
    )
    assert forwarder.source.connector_options()["kafka.group.id"] == "listeners"
    assert isinstance(forwarder, DocumentAndFileForwarder) and forwarder.echo
    assert forwarder.shape == DocumentFormat("value", DocumentIdStrategy.STORE)


@pytest.mark.parametrize("kind", [KeyedForwarder, CellForwarder])
def test_older_offset_never_overwrites_newer_offset(spark, log, target, tmp_path, kind):
    log.deliver(make_record(7, quote(sequence="oldest", symbol_id="oldest")))
    log.deliver(make_record(9, quote(sequence="newest", symbol_id=None)))
    log.deliver(make_record(8, quote(sequence="older", symbol_id="older"), partition=1))
    store = FolderDatabase((tmp_path / "db").as_uri(), kind.columns, kind.key)
    snapshots = []

    class RecordingForwarder(kind):
        def land(self, messages):
            super().land(messages)
            values = {value for row in store.read(spark).collect() for value in row}
            snapshots.append(values & {"oldest", "older", "newest"})

    RecordingForwarder(
        spark, replace(log.source, batch_bytes=1), target, store
    ).run().run(consumer="replay")
    expected = {"newest"} if kind is KeyedForwarder else {"newest", "older"}
    assert snapshots[2:] == [expected] * 4


@pytest.mark.parametrize(
    ("kind", "writes"), [(KeyedForwarder, 400), (CellForwarder, 2800)]
)
def test_large_batch_write_is_split_across_tasks(
    spark, log, target, tmp_path, monkeypatch, kind, writes
):
    monkeypatch.setattr(forwarders, "WRITES_PER_TASK", writes // 10, raising=False)
    log.deliver(*(make_record(offset, quote(offset)) for offset in range(400)))
    store = FolderDatabase((tmp_path / "db").as_uri(), kind.columns, kind.key)
    kind(spark, log.source, target, store).run()
    row_counts = [
        pyarrow.parquet.read_metadata(file).num_rows
        for file in tmp_path.glob("db/*.parquet")
    ]
    assert sum(row_counts) == store.read(spark).count() == writes
    assert max(row_counts) <= writes // 5


def test_large_folder_database_read_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(execution, "TASK_BYTES", 1000, raising=False)
    store = FolderDatabase((tmp_path / "db").as_uri(), ("id", "value"), ("id",))
    with store.connect() as client:
        for value in ("old", "new"):
            store.write(
                client, [{"id": str(number), "value": value} for number in range(400)]
            )
    stored_df = store.read(spark)
    assert_rows_equal(stored_df, [(str(number), "new") for number in range(400)])
    partition_sizes = (
        stored_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in collect_sorted_tuples(partition_sizes)) <= 80


def test_folder_database_unpickles_on_executors_without_tickdock(tmp_path):
    pickled = cloudpickle.dumps(
        FolderDatabase((tmp_path / "db").as_uri(), ("id", "value"), ("id",))
    )
    script = "import pickle, sys; sys.modules['tickdock'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


@pytest.mark.parametrize("ids", [DocumentIdStrategy.PREFIXED, DocumentIdStrategy.STORE])
def test_rejected_write_is_dead_lettered_but_connection_error_fails_run(
    spark, log, target, tmp_path, monkeypatch, ids
):
    outage_flag, printed = tmp_path / "outage", []

    class FlakyDatabase(FolderDatabase):
        def write(self, client, chunk):
            if outage_flag.exists():
                raise ConnectionError("the store is down")
            return super().write(client, chunk)

    monkeypatch.setattr(
        forwarders, "print_lines", lambda df: printed.append(collect_sorted_tuples(df))
    )
    store = FlakyDatabase(
        (tmp_path / "db").as_uri(), ("id", "value"), ("id",), max_length=3
    )
    document_format = DocumentFormat("value", ids)
    listener = DocumentAndFileForwarder(
        spark, log.source, target, store, shape=document_format, echo=True
    )
    log.deliver(
        make_record(0, "é🙂é"),
        make_record(1, "long"),
        make_record(2, None),
        *[make_record(3, "")] * 2,
    )
    outage_flag.touch()
    with pytest.raises(StreamingQueryException, match="the store is down"):
        listener.run()
    assert listener.dead_letters.is_new()

    outage_flag.unlink()
    listener.run().run(consumer="replay")
    assert_rows_equal(store.read(spark).select("value"), [("é🙂é",), ("",)])
    has_prefixed_id = [
        bool(re.fullmatch("msg_[0-9a-f]+", id_))
        for id_, _ in collect_sorted_tuples(store.read(spark))
    ]
    assert has_prefixed_id == [ids is DocumentIdStrategy.PREFIXED] * 2
    dead_letters_df = listener.dead_letters.read().select(
        "log_offset", "reason", "msg_value"
    )
    assert_rows_equal(dead_letters_df, [(1, "refused", b"long"), (2, "no_value", None)])
    assert (
        collect_sorted_tuples(listener.files.read_lines())
        == printed[-1]
        == [("",), ("long",), ("é🙂é",)]
    )
