"""Tests for CustomListener with a user-defined function and sink."""

import json
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import make_record
from tests.support.comparing import assert_rows_equal
from tests.support.failures import fail_once
from tickdock.plans.landing.custom import CustomListener
from tickdock.streaming.sinks import ParquetFolderSink


def _make_recording_sink(sink_dir: Path):
    """Return a sink class that records its calls and fails while the file ``broken`` exists."""

    class RecordingSink:
        def open(self, batch_id, partition_id):
            self.records = []

        def write(self, record):
            if (sink_dir / "broken").exists():
                raise ConnectionError("the store is down")
            self.records.append(record)

        def close(self, error):
            with (sink_dir / "journal").open("a") as journal:
                print(
                    json.dumps({"failed": bool(error), "records": self.records}),
                    file=journal,
                )

    return RecordingSink


def _read_sink_calls(sink_dir: Path) -> list[dict]:
    return [
        json.loads(line) for line in (sink_dir / "journal").read_text().splitlines()
    ]


def _read_stored_records(sink_dir: Path) -> list[tuple]:
    records = (
        record for call in _read_sink_calls(sink_dir) for record in call["records"]
    )
    return sorted((record["log_offset"], record["mapped"]) for record in records)


@pytest.fixture
def listener(spark, log, target, tmp_path):
    return CustomListener(
        spark,
        log.source,
        target,
        function=lambda text: text.split(),
        result_type="array<string>",
        make_sink=_make_recording_sink(tmp_path),
    )


def test_sink_writes_are_batched_and_deduplicated(listener, log, tmp_path):
    records = [make_record(offset, "a b") for offset in range(20)]
    log.deliver(*records[:15], *records[:15], make_record(99, None))
    listener.run()
    log.deliver(*records[10:])
    listener.run()
    assert _read_stored_records(tmp_path) == [
        (offset, ["a", "b"]) for offset in range(20)
    ]
    assert len(_read_sink_calls(tmp_path)) <= 4


def test_sink_error_fails_run_and_batch_is_replayed_on_restart(listener, log, tmp_path):
    log.deliver(make_record(0, "a"))
    (tmp_path / "broken").touch()
    with pytest.raises(StreamingQueryException, match="the store is down"):
        listener.run()
    assert _read_sink_calls(tmp_path) == [{"failed": True, "records": []}]

    (tmp_path / "broken").unlink()
    listener.run()
    assert _read_stored_records(tmp_path) == [(0, ["a"])]


def test_failure_between_sink_write_and_commit_creates_no_duplicates(
    spark, log, target, tmp_path, monkeypatch
):
    sink_dir = tmp_path / "sink"
    make_sink = partial(
        ParquetFolderSink, sink_dir.as_uri(), pa.schema({"log_offset": "int64"})
    )
    listener = CustomListener(
        spark, log.source, target, lambda text: text, "string", make_sink
    )
    for start in (0, 5):
        log.deliver(*(make_record(offset, "a") for offset in range(start, start + 5)))
    fail_once(monkeypatch, listener.deliveries, "append")
    with pytest.raises(StreamingQueryException, match="interrupted"):
        listener.run()
    assert spark.read.parquet(str(sink_dir)).count() == 10

    log.deliver(make_record(9, "a"), make_record(10, "a"))
    listener.run(consumer="with other batches").run()
    assert_rows_equal(spark.read.parquet(str(sink_dir)), zip(range(11)))
