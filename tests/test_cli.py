"""CLI tests, mostly run in-process. The malformed messages are synthetic test data."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.support.builders import (
    format_exchange_time,
    make_frame,
    quote,
    make_record,
    write_rows,
)
from tickdock.cli.main import main
from tickdock.vocabulary import PRICE_TOPIC


@pytest.fixture
def tickdock(spark, target, monkeypatch, capsys):
    """Run a command against the test's target directory, check its exit code and return stdout."""
    monkeypatch.setenv("SINK_DIR", target)
    for name in ("KAFKA_BROKER", "KAFKA_TOPIC"):
        monkeypatch.delenv(name, raising=False)

    def run(command: str, exit_code: int = 0) -> str:
        assert main(command.split()) == exit_code
        return capsys.readouterr().out

    return run


def test_ingests_redrives_and_reads_row(tickdock, log):
    log.deliver(
        make_record(0, quote(0, sequence="other topic")),
        make_record(0, f"[{quote(0, sequence='wrapped')}]", topic=PRICE_TOPIC),
    )
    source_args = f"--log {log.folder} --topic {PRICE_TOPIC}"
    tickdock(f"land keyed {source_args} --key symbol_id row_key --compact")
    assert tickdock("store list").split() == ["keyed", "keyed_dead_letters"]
    assert len(tickdock("store unused").split()) == 2
    assert tickdock("store redrive keyed_dead_letters --land").startswith("1 message")
    assert "wrapped" in tickdock(f"store get keyed A {format_exchange_time(0)}")


def test_halted_ingestion_exits_nonzero_and_prints_report(tickdock, log, caplog):
    log.deliver(make_record(0, quote()), make_record(41, "{bad"))
    assert "malformed" in tickdock(f"land strict --log {log.folder}", exit_code=1)
    assert "halted_at=41" in caplog.text


def test_archive_supports_backfill_and_compaction(tickdock, log, target):
    log.deliver(make_record(0, quote(0)), make_record(1, quote(1), seconds=3600))
    tickdock(f"land files --log {log.folder} --max-idle-seconds 10")
    assert tickdock(f"store backfill {target}/sink.log") == "2 rows added\n"
    [compacted_file] = Path(
        tickdock(f"store compact-archive {target}/sink.log").strip()
    ).glob("*/from-*")
    assert compacted_file.read_text().splitlines() == [quote(0), quote(1)]


def test_chain_uses_subscription_from_options(tickdock, feed, tmp_path):
    feed.deliver(
        make_frame(1, 1, quote(symbol_id="ETHER")),
        make_frame(1, 2, quote(symbol_id="OTHER")),
    )
    write_rows(
        tmp_path / "symbols", "market_symbols", [("ETHER", "north", "ETH", "USD", None)]
    )
    tickdock(f"chain --feed {feed.folder} --symbols {tmp_path}/symbols --pairs ETH/USD")
    assert "ETHER" in tickdock(f"store get keyed {format_exchange_time(0)}")


def test_publisher_prints_all_terminated_sessions(tickdock, feed):
    feed.deliver(
        make_frame(1, 1, "{}"),
        *(make_frame(session_id, 2, None) for session_id in range(50)),
    )
    assert tickdock(f"publish stop-on-bad --feed {feed.folder}").count("no_value") == 50


def test_console_sink_prints_every_message(log, target):
    log.deliver(*(make_record(offset, f"message {offset} é") for offset in range(1000)))
    command = f"-m tickdock land print --log {log.folder} --topic crypto-topic --target {target}"
    output = subprocess.check_output(
        [sys.executable, *command.split()],
        cwd=Path(__file__).parents[1],
        stderr=subprocess.STDOUT,
    )
    lines = [
        line for line in output.decode().splitlines() if line.startswith("Received: ")
    ]
    assert sorted(lines) == sorted(
        f"Received: message {offset} é" for offset in range(1000)
    )


def test_put_upserts_cells_and_prints_row(tickdock):
    tickdock("store put key cf1:a=1 cf1:b=2")
    lines = tickdock("store put key cf1:b=x=y").splitlines()
    assert sorted(lines[1:]) == ["key\tcf1:a\t1", "key\tcf1:b\tx=y"]


def test_ingested_quotes_support_type_casting_training_and_export(
    spark, tickdock, log, tmp_path
):
    log.deliver(
        *(
            make_record(minute, quote(60 * minute, ask_price=2 + minute))
            for minute in range(4)
        )
    )
    write_rows(tmp_path / "symbols", "market_symbols", [])
    tickdock(f"land keyed --log {log.folder}")
    assert (
        tickdock(f"derive typed-quotes --symbols {tmp_path}/symbols")
        == "4 quotes, 0 refused\n"
    )

    model_dir = tickdock("fit spread --cutoff 2024-03-01T00:03").strip()
    assert spark.read.parquet(f"{model_dir}/scores").count() == 1

    tickdock(f"store export keyed {tmp_path}/data/keyed_store.parquet")
    assert "2024-03-01" in tickdock(f"run top_movers --data {tmp_path}/data")


def test_monitor_prints_summary(tickdock, log):
    log.deliver(make_record(0, quote(symbol_id="WATCHED")))
    assert "WATCHED" in tickdock(f"monitor latest-quotes --log {log.folder}")


def test_builtin_job_writes_result(spark, tickdock, sample_data, target):
    tickdock(f"run log_partition_extents --data {sample_data} --out {target}")
    assert "first_offset" in spark.read.parquet(target).columns


@pytest.mark.parametrize("command", ["land keyed", "relay", "serve", "derive cells"])
def test_missing_input_is_usage_error(tickdock, command):
    with pytest.raises(SystemExit, match="2"):
        tickdock(command)
