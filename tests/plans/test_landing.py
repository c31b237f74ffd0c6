"""Test listener write semantics, error handling and recovery. Malformed messages are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    HEARTBEAT_TEXT,
    format_exchange_time,
    quote,
    make_record,
    make_df,
)
from tests.support.comparing import assert_rows_equal
from tests.support.failures import fail_once
from tickdock.plans.landing.documents import DocumentListener, PrefixedIdListener
from tickdock.plans.landing.files import FilesAndDocumentsListener, roll_text_files
from tickdock.plans.landing.keyed import KeyedListener
from tickdock.plans.landing.quarantine import upsert_recovered_messages, redrive
from tickdock.plans.landing.wide import WideColumnListener
from tickdock.sources.records import recorded_log
from tickdock.stores.rolling import RollingPolicy
from tickdock.streaming.jobs import JobsFailedError, run_concurrently
from tickdock.streaming.policies import IngestionHaltedError
from tickdock.vocabulary import QUOTE_TOPIC


def test_upsert_keeps_highest_offset_regardless_of_timestamp_and_arrival_order(
    spark, log, target
):
    listener = KeyedListener(spark, log.source, target)
    log.deliver(make_record(9, quote(symbol_id="newer"), seconds=0))
    listener.run()
    log.deliver(make_record(8, quote(symbol_id="older"), partition=1, seconds=60))
    assert_rows_equal(
        listener.run().table.get(format_exchange_time(0)).select("symbol_id"),
        [("newer",)],
    )


def test_resumed_listener_reads_only_new_input(spark, log, target):
    log.deliver(make_record(0, quote(0)), make_record(1, quote(1)))
    KeyedListener(spark, log.source, target).run()
    log.deliver(make_record(2, quote(2)))
    resumed_query = KeyedListener(spark, log.source, target).start()
    resumed_query.awaitTermination()
    assert [progress.numInputRows for progress in resumed_query.recentProgress] == [1]


@pytest.mark.parametrize(
    ("policy", "refused"), [("quarantine", [(1, "malformed", b"{\xff")]), ("skip", [])]
)
def test_lenient_policies_continue_after_bad_record(
    spark, log, target, policy, refused
):
    log.deliver(
        make_record(0, quote(0)), make_record(1, b"{\xff"), make_record(2, quote(2))
    )
    listener = KeyedListener(spark, log.source, target, on_bad=policy).run()
    assert_rows_equal(listener.table.read().select("log_offset"), [(0,), (2,)])
    assert_rows_equal(
        listener.dead_letters.read().select("log_offset", "reason", "msg_value"),
        refused,
    )


def test_fail_policy_halts_one_partition_without_data_loss(spark, log, target):
    log.deliver(
        make_record(0, quote(0)),
        make_record(1, "[]"),
        make_record(2, quote(2)),
        make_record(5, quote(5), 1),
    )
    strict_listener = KeyedListener(spark, log.source, target, on_bad="fail")
    with pytest.raises(
        IngestionHaltedError, match="halted_at=1, halt_reason=not_object"
    ):
        strict_listener.run()
    assert_rows_equal(strict_listener.table.read().select("log_offset"), [(0,), (5,)])

    lenient_listener = KeyedListener(spark, log.source, target).run()
    assert_rows_equal(
        lenient_listener.table.read().select("log_offset"), [(0,), (2,), (5,)]
    )


@pytest.mark.parametrize("batch_bytes", [None, 1])
def test_fail_policy_output_is_independent_of_batch_size(
    spark, log, target, batch_bytes
):
    for row in (
        make_record(0, quote(0)),
        make_record(5, quote(5)),
        make_record(1, "[]"),
        make_record(7, quote(7), 1),
    ):
        log.deliver(row)
    listener = KeyedListener(
        spark, replace(log.source, batch_bytes=batch_bytes), target, "fail"
    )
    with pytest.raises(IngestionHaltedError, match="halted_at=1, .* overrun=False"):
        listener.run()
    assert_rows_equal(
        listener.table.read().select("partition_no", "log_offset"), [(0, 0), (1, 7)]
    )


def test_long_running_job_continues_on_healthy_partitions_and_reports_overrun(
    spark, log, target
):
    listener = KeyedListener(spark, log.source, target, on_bad="fail").keep_compact()
    query = listener.start("50 milliseconds")
    try:
        log.deliver(make_record(5, quote(5)))
        query.processAllAvailable()
        log.deliver(
            make_record(1, "[]"),
            make_record(6, quote(6)),
            make_record(7, quote(7), partition=1),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(listener.table.read().select("log_offset"), [(5,), (7,)])
    assert_rows_equal(listener.halts.read(), [(QUOTE_TOPIC, 0, 1, "not_object", True)])
    assert [bool(commit.buckets) for commit in listener.table.commits.live()] == [True]


def test_batch_is_recomputed_when_cache_is_cleared_between_writes(spark, log, target):
    class CacheClearingListener(KeyedListener):
        def land(self, messages):
            super().land(messages)
            spark.catalog.clearCache()

    log.deliver(make_record(0, quote()), make_record(1, "{bad"))
    listener = CacheClearingListener(spark, log.source, target).run()
    assert (listener.table.read().count(), listener.dead_letters.read().count()) == (
        1,
        1,
    )


def test_null_does_not_overwrite_cell_from_earlier_batch(spark, log, target):
    listener = WideColumnListener(spark, log.source, target)
    log.deliver(make_record(0, quote(symbol_id="kept", sequence=1)))
    listener.run()
    log.deliver(make_record(1, quote(symbol_id=None, sequence=None)))
    row = listener.run().table.get(format_exchange_time(0))
    cells = dict(row.select("cell_name", "cell_value").collect())
    assert (cells["cf1:symbol_id"], cells["cf1:sequence"]) == ("kept", "None")
    assert listener.store.definition("wide")["families"] == ["cf1"]
    assert listener.mismatches.is_new()


def test_documents_are_echoed_and_null_values_are_dead_lettered(spark, log, target):
    log.deliver(
        make_record(0, " {bad "), make_record(1, None), make_record(2, " {bad ")
    )
    listener = DocumentListener(spark, log.source, target, echo=True).run()
    assert_rows_equal(spark.read.text(listener.echo_folder), [(" {bad ",)] * 2)
    assert_rows_equal(
        listener.dead_letters.read().select("log_offset", "reason"), [(1, "no_value")]
    )
    assert listener.table.read().select("id").distinct().count() == 2


def test_small_batch_writes_one_file_despite_many_shuffle_partitions(
    spark, log, target, settings
):
    settings({"spark.sql.shuffle.partitions": "500"})
    log.deliver(*(make_record(offset, quote(offset)) for offset in range(100)))
    assert (
        len(DocumentListener(spark, log.source, target).run().table.read().inputFiles())
        == 1
    )


def test_generated_id_does_not_collide_with_existing_document(spark, log, target):
    log.deliver(make_record(0, "new"))
    existing_id = (
        PrefixedIdListener(spark, log.source, f"{target}/first")
        .run()
        .table.read()
        .first()
        .id
    )
    existing_docs = make_df(spark, "stored_docs", [(existing_id, "old")])
    for consumer in ("first", "replay"):
        listener = PrefixedIdListener(
            spark, log.source, f"{target}/second", existing_docs
        )
        listener.run(consumer=consumer)
    documents = listener.table.read().collect()
    assert sorted(document.message for document in documents) == ["new", "old"]
    assert len({document.id for document in documents}) == 2


def test_both_sinks_recover_from_failure_between_writes(
    spark, log, target, monkeypatch
):
    log.deliver(make_record(0, "a"), make_record(1, "b\r\nc"))
    failing_listener = FilesAndDocumentsListener(spark, log.source, target)
    fail_once(monkeypatch, failing_listener.documents, "append")
    with pytest.raises(StreamingQueryException):
        failing_listener.run()
    assert failing_listener.documents.is_new()

    resumed_listener = FilesAndDocumentsListener(spark, log.source, target).run()
    assert_rows_equal(
        resumed_listener.documents.read().select("value"), [("a",), ("b\r\nc",)]
    )
    [file] = Path(target).glob("sink.log/*/part-*")
    assert file.read_bytes() == b"a\nb\r\nc\n"


def test_rolled_files_contain_all_records_and_respect_max_age(spark, awkward_data):
    files = roll_text_files(spark, awkward_data).collect()
    records = (
        recorded_log(awkward_data, QUOTE_TOPIC).scan(spark).dropna(subset="msg_value")
    )
    payloads = [row.msg_value + b"\n" for row in records.distinct().collect()]
    assert sum(file.lines for file in files) == sum(
        len(payload.splitlines()) for payload in payloads
    )
    ages = [(file.last_time - file.first_time).total_seconds() for file in files]
    assert max(ages) <= RollingPolicy.max_age_seconds


def test_listener_failure_does_not_affect_other_listeners(
    spark, log, target, monkeypatch
):
    log.deliver(make_record(0, HEARTBEAT_TEXT))
    keyed_listener = KeyedListener(spark, log.source, target)
    document_listener = DocumentListener(spark, log.source, target)
    fail_once(monkeypatch, keyed_listener, "write")
    with pytest.raises(JobsFailedError) as exc_info:
        run_concurrently([keyed_listener, document_listener])
    assert list(exc_info.value.failures) == ["keyed"]
    assert (
        keyed_listener.table.read().count(),
        document_listener.table.read().count(),
    ) == (0, 1)

    run_concurrently([keyed_listener, document_listener])
    assert (
        keyed_listener.table.read().count(),
        document_listener.table.read().count(),
    ) == (1, 1)


def test_redrive_is_idempotent_and_does_not_overwrite_newer_rows(spark, log, target):
    batch = f"[{quote(0, sequence='wrapped')}, 5, {quote(1, sequence='wrapped')}]"
    log.deliver(make_record(0, batch), make_record(1, quote(1, sequence="later")))
    listener = KeyedListener(spark, log.source, target).run()
    for _ in range(2):
        retry_table = redrive(listener.dead_letters.read(), target)
    assert [
        json.loads(row.msg_value)
        for row in retry_table.read().sort("item_no").collect()
    ] == [
        json.loads(batch)[0],
        json.loads(batch)[2],
    ]
    upsert_recovered_messages(retry_table, listener.table)
    assert_rows_equal(
        listener.table.read().select("sequence"), [("wrapped",), ("later",)]
    )
