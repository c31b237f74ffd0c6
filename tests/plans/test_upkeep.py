"""Tests for maintenance job reruns and side outputs. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from tests.support.builders import (
    format_exchange_time,
    moment,
    quote,
    make_record,
    make_df,
    make_stored_quote,
)
from tests.support.comparing import assert_rows_equal, collect_sorted_tuples
from tests.support.failures import fail_once
from tests.support.plans import explain_string
from tickdock.operators.cells import rows_to_cells
from tickdock.plans.landing.wide import WideColumnListener
from tickdock.plans.market.typed import build_typed_quotes
from tickdock.plans.upkeep import archive
from tickdock.plans.upkeep.documents import DocumentStore, deduplicate_documents
from tickdock.plans.upkeep.keyed import merge_log, migrate_to_cells, read_row, read_rows
from tickdock.plans.upkeep.puts import CellStore
from tickdock.plans.upkeep.rebuild import rebuild_history
from tickdock.plans.upkeep.wide import compact_versions, get_current_rows
from tickdock.sources.datasets import read_dataset
from tickdock.stores.tables import Table

ARCHIVED = [
    ("sink.log/2024-03-01--01/a", 1, "fourth"),
    ("sink.log/2024-03-01--00/b", 1, ""),
    ("sink.log/2024-03-01--00/a", 10, "second"),
    ("sink.log/2024-03-01--00/a", 9, "first"),
    ("sink.log/2024-03-01--01/b.inprogress", 1, "unfinished"),
    ("sink.log/2024-03-02--00/a", 1, "next day"),
]


def test_interrupted_merge_can_be_rerun(spark, log, target, monkeypatch):
    existing_df = make_df(
        spark,
        "keyed_store",
        [make_stored_quote(0, "stored"), make_stored_quote(1, "stored")],
    )
    log.deliver(
        make_record(0, quote(1, symbol_id=None)),
        make_record(1, quote(2, symbol_id="logged")),
    )
    fail_once(monkeypatch, Table, "compact_with")
    with pytest.raises(InterruptedError):
        merge_log(spark, existing_df, log.source, target)

    merged_table = merge_log(spark, existing_df, log.source, target)
    assert_rows_equal(
        merged_table.read().select("symbol_id"), [("stored",), (None,), ("logged",)]
    )
    assert len(merged_table.commits.live()) == 1


def test_point_lookup_pushes_down_key_filter(spark, sample_data):
    result_df = read_row(
        read_dataset(spark, sample_data, "keyed_store"), "default_row_key"
    )
    assert "EqualTo(row_key,default_row_key)" in explain_string(result_df, "formatted")
    assert result_df.count() == 1


def test_small_lookup_batch_does_not_shuffle_table(spark, sample_data, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = ["default_row_key", "unknown", None]
    requests_df = make_df(
        spark, "read_requests", [(n, key, None, None) for n, key in enumerate(keys)]
    )
    result_df = read_rows(read_dataset(spark, sample_data, "keyed_store"), requests_df)
    scan_stage_plan = (
        explain_string(result_df).partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "BroadcastHashJoin" in scan_stage_plan and "LeftSemi" in scan_stage_plan
    assert_rows_equal(
        result_df.select("request_id", "found"), [(0, True), (1, False), (2, False)]
    )


def test_puts_override_only_matching_ingested_cells_and_survive_replay(
    spark, log, target
):
    key = format_exchange_time(0)
    log.deliver(make_record(0, quote(0)))
    listener = WideColumnListener(spark, log.source, target).run()
    newer = (
        1,
        key,
        moment(-5),
        [("cf1:type", "x"), ("cf1:type", "put"), ("cf1:sequence", None)],
    )
    older = (2, key, moment(-9), [("cf1:type", "older"), ("other:note", "")])
    store = CellStore(spark, target)
    for put in (newer, older, newer):
        assert store.put(make_df(spark, "cell_puts", [put])).isEmpty()
    listener.run(consumer="replay").compact()
    row = dict(store.put_row(key, {"cf1:bid_size": "7"}).drop("row_key").collect())
    expected = {
        "cf1:type": "put",
        "cf1:sequence": "1",
        "other:note": "",
        "cf1:bid_size": "7",
    }
    assert len(row) == 8 and expected.items() <= row.items()


def test_put_reports_missing_and_mismatched_cells(spark, target, monkeypatch):
    store = CellStore(spark, target)
    original_append = store.table.append
    monkeypatch.setattr(
        store.table,
        "append",
        lambda df: original_append(df.filter("cell_name != 'a'").replace("2", "x")),
    )
    puts_df = make_df(
        spark, "cell_puts", [(1, "key", moment(0), list(zip("abc", "123")))]
    )
    assert_rows_equal(
        store.put(puts_df),
        [("key", "a", "1", "missing"), ("key", "b", "2", "different")],
    )


def test_rebuild_history_merges_equivalent_quotes_and_tracks_sources(spark, target):
    fields = {"symbol_id": "A", "type": "quote", "bid_price": "1", "ask_price": "2e0"}
    cells = [(f"cf1:{name}", value) for name, value in fields.items()]
    puts = [
        (1, format_exchange_time(0), moment(0), cells),
        (2, format_exchange_time(1), moment(1), cells[1:]),
    ]
    sources = [
        make_df(
            spark,
            "topic_log",
            [make_record(0, quote(0)), make_record(1, quote(0, ask_price=2))],
        ),
        make_df(
            spark,
            "stored_docs",
            [("a", quote(1)), ("b", None), ("c", quote(bid_price="1"))],
        ),
        make_df(
            spark,
            "sink_lines",
            [("f.inprogress", 1, quote(1)), ("f", 1, quote(2)[:-1])],
        ),
        make_df(
            spark, "keyed_store", [make_stored_quote(0), make_stored_quote(1, bid=" 1")]
        ),
        make_df(spark, "cell_puts", puts),
    ]
    for _ in range(2):
        history = rebuild_history(*sources, target)
    assert_rows_equal(
        history.read(),
        [
            ("A", format_exchange_time(0), 1.0, 2.0, True, False, False, True, True),
            ("A", format_exchange_time(1), 1.0, 2.0, False, True, True, False, False),
        ],
    )


def test_migrate_to_cells_is_idempotent(spark, target):
    keyed_df = make_df(spark, "keyed_store", [("key", "", "None", *[None] * 5)])
    for _ in range(2):
        cells_df = (
            migrate_to_cells(keyed_df, target).read().select("cell_name", "cell_value")
        )
        assert_rows_equal(cells_df, [("cf1:ask_price", ""), ("cf1:ask_size", "None")])


def test_rows_to_cells_round_trip(spark, awkward_data):
    keyed_df = read_dataset(spark, awkward_data, "keyed_store")
    puts_df = rows_to_cells(keyed_df).selectExpr(
        "0 AS put_id",
        "row_key",
        "now() AS put_at",
        "array(struct(cell_name, cell_value)) AS cells",
    )
    assert_rows_equal(
        get_current_rows(puts_df).select(keyed_df.columns),
        collect_sorted_tuples(keyed_df),
    )


def test_compact_versions_preserves_current_values(spark, awkward_data, target):
    puts_df = read_dataset(spark, awkward_data, "cell_puts")
    compacted_df = compact_versions(puts_df, target, keep=1).read()
    compacted_puts_df = compacted_df.selectExpr(
        "0 AS put_id", "*", "array(struct(cell_name, cell_value)) AS cells"
    )
    assert_rows_equal(
        get_current_rows(compacted_puts_df),
        collect_sorted_tuples(get_current_rows(puts_df)),
    )


def test_insert_if_absent_is_idempotent(spark, target):
    existing_df = make_df(spark, "stored_docs", [("old", None)])
    inserts = [
        (1, "old", "x"),
        (2, "new", "x"),
        (3, "new", "x"),
        (4, "new", "y"),
        (5, "", "x"),
    ]
    rejections = [(1, "conflict"), (3, "repeat"), (4, "conflict"), (5, "bad_id")]
    for _ in range(2):
        store = DocumentStore(spark, target, existing_df)
        outcomes_df = store.insert_if_absent(make_df(spark, "doc_inserts", inserts))
        assert_rows_equal(
            outcomes_df.select("insert_id", "outcome"), [*rejections, (2, "inserted")]
        )
    assert_rows_equal(
        store.table.read().select("id", "message"), [("old", None), ("new", "x")]
    )
    assert_rows_equal(store.refused.read().select("insert_id", "outcome"), rejections)


def test_removed_duplicates_reference_retained_document(spark, target):
    documents = [
        ("b", quote()),
        ("B", quote()),
        ("c", quote()),
        ("d", "{}"),
        ("e", "{}"),
    ]
    result = deduplicate_documents(make_df(spark, "stored_docs", documents), target)
    assert_rows_equal(result.removed.read(), [("b", "B"), ("c", "B")])


def test_backfill_from_folder_inserts_missing_keys_once(spark, tmp_path, target):
    hour_dir = tmp_path / "sink.log" / "2024-03-01--00"
    hour_dir.mkdir(parents=True)
    lines = [quote(0, symbol_id="filed"), quote(1), "{bad", quote(1, symbol_id="last")]
    (hour_dir / "part-0").write_text("\n".join(lines))
    (hour_dir / "part-1.inprogress").write_text(quote(2))
    existing_df = make_df(spark, "keyed_store", [make_stored_quote(0, "stored")])

    for expected_keys in ([(format_exchange_time(1),)], []):
        backfill = archive.backfill_from_folder(
            spark, str(hour_dir.parent), target, existing_df
        )
        assert_rows_equal(backfill.added.select("row_key"), expected_keys)
    assert_rows_equal(
        backfill.table.read().select("symbol_id"), [("stored",), ("last",)]
    )
    dead_letters_df = backfill.dead_letters.read().select(
        "file_path", "line_no", "reason"
    )
    assert_rows_equal(
        dead_letters_df, [("sink.log/2024-03-01--00/part-0", 3, "malformed")]
    )


def test_compacted_file_names_sort_in_line_order(spark, target):
    for _ in range(2):
        lines_df = make_df(spark, "sink_lines", ARCHIVED)
        result = archive.compact_archive(lines_df, target, lines_per_file=3)
    files = sorted(Path(result.folder).glob("*/from-*"))
    assert [(file.parent.name, file.read_text()) for file in files] == [
        ("day-2024-03-01", "first\nsecond\n\n"),
        ("day-2024-03-01", "fourth\n"),
        ("day-2024-03-02", "next day\n"),
    ]
    assert_rows_equal(
        result.unfinished.read(), [("sink.log/2024-03-01--01/b.inprogress", 1)]
    )


def test_compaction_with_missing_line_is_not_committed(spark, target, monkeypatch):
    original_write = archive.write_text_files

    def write_with_missing_line(lines_df, *args):
        return original_write(lines_df.filter("line != 'second'"), *args)

    monkeypatch.setattr(archive, "write_text_files", write_with_missing_line)
    with pytest.raises(OSError, match="day-2024-03-01 is short of 1"):
        archive.compact_archive(make_df(spark, "sink_lines", ARCHIVED), target)
    assert not Path(target, "daily_archive", "_commits").exists()


def test_invalid_quotes_are_quarantined_with_reason(spark, target):
    rows = [
        make_stored_quote(0),
        make_stored_quote(1, symbol=""),
        make_stored_quote(2, bid="None"),
    ]
    keyed_df = make_df(spark, "keyed_store", [*rows, ("no time", *rows[0][1:])])
    for _ in range(2):
        result = build_typed_quotes(
            keyed_df, make_df(spark, "market_symbols", []), target
        )
    assert result.quotes.read().count() == 1
    assert_rows_equal(
        result.refused.read().select("reason"),
        zip(["no_symbol", "bad_price", "bad_time"]),
    )
