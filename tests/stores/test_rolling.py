from pathlib import Path

import pytest

from tests.support.builders import moment, make_df
from tests.support.failures import fail_once
from tickdock.sources.positions import LOG_POSITION
from tickdock.stores import rolling, tables
from tickdock.stores.rolling import RollingFiles, RollingPolicy
from tickdock.stores.tables import Namespace

POLICY = RollingPolicy(max_bytes=100, max_age_seconds=50, max_idle_seconds=30)


@pytest.fixture
def opened(spark, target):
    return lambda: RollingFiles(Namespace(spark, target), LOG_POSITION, POLICY)


@pytest.fixture
def lines(spark):
    """Return a DataFrame factory that takes {seconds: text} and derives offsets from the seconds."""

    def make_lines(texts):
        rows = [
            ("t", 0, int(seconds * 1000), moment(seconds), text)
            for seconds, text in texts.items()
        ]
        return make_df(spark, f"{LOG_POSITION.origin_schema}, line string", rows)

    return make_lines


def _closed_files(sink):
    """Verify the manifest against the disk and return each file's content and close reason."""
    root = Path(sink.folder.parent.path)
    manifest = sink.listing.read().sort("file_path").collect()
    paths = [root / entry.file_path for entry in manifest]
    assert paths == sorted(Path(sink.folder.path).glob("*/part-*"))
    assert [path.stat().st_size for path in paths] == [
        entry.bytes for entry in manifest
    ]
    assert [len(path.read_bytes().splitlines()) for path in paths] == [
        e.lines for e in manifest
    ]
    return [(path.read_text(), entry.closed_by) for path, entry in zip(paths, manifest)]


def test_files_roll_on_size_age_inactivity_and_hour_boundary(opened, lines):
    sink, long_line = opened(), "x" * 99
    texts = {0: long_line, 1: "a", 30: "b", 55: "c", 3590: "d", 3600: "e"}
    sink.write(lines(texts), keep_open=False)
    assert _closed_files(sink) == [
        (f"{long_line}\n", "size"),
        ("a\nb\n", "age"),
        ("c\n", "idle"),
        ("d\n", "hour"),
        ("e\n", "stop"),
    ]
    assert sink.folder.names() == ["2024-03-01--00", "2024-03-01--01"]


def test_subsecond_burst_is_split_across_files(opened, lines):
    sink = opened()
    sink.write(lines({n / 1000: f"{n:03d}" for n in range(200)}), keep_open=False)
    contents = [text for text, _ in _closed_files(sink)]
    assert max(map(len, contents)) < 2 * POLICY.max_bytes
    assert sorted("".join(contents).split()) == [f"{n:03d}" for n in range(200)]


def test_open_file_spans_batches_and_is_finalized_after_crash(
    opened, lines, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SMALL_COMMITS", 2)
    sink = opened()
    for texts in ({0: "a"}, {0: "a", 1: "b"}, {2: "c"}):
        sink.write(lines(texts), keep_open=True)
    assert _closed_files(sink) == []

    restarted_sink = opened()
    restarted_sink.close()
    restarted_sink.close()
    assert _closed_files(restarted_sink) == [("a\nb\nc\n", "stop")]


def test_staged_files_are_published_after_restart(opened, lines, monkeypatch):
    fail_once(monkeypatch, rolling, "move_files")
    with pytest.raises(InterruptedError):
        opened().write(lines({0: "a"}), keep_open=False)
    restarted_sink = opened()
    restarted_sink.write(lines({0: "a"}), keep_open=False)
    assert _closed_files(restarted_sink) == [("a\n", "stop")]


def test_move_interrupted_after_copy_does_not_block_restart(opened, lines, monkeypatch):
    sink = opened()
    fail_once(monkeypatch, rolling, "move_files")
    with pytest.raises(InterruptedError):
        sink.write(lines({0: "a"}), keep_open=False)
    (sink.folder / "2024-03-01--00/part-0000-1-0").write_text("a\n")
    opened().close()
    assert _closed_files(sink) == [("a\n", "stop")]


def test_preserves_byte_order_mark_at_start_of_file(opened, lines):
    sink = opened()
    sink.write(lines({0: "\ufeffa", 1: "\ufeffb"}), keep_open=False)
    assert sorted(row.line for row in sink.read_lines().collect()) == [
        "\ufeffa",
        "\ufeffb",
    ]


def test_late_batch_leaves_active_file_open(opened, lines):
    sink = opened()
    for texts in ({1000: "a"}, {100: "late"}, {1001: "b\r\nc"}):
        sink.write(lines(texts), keep_open=True)
    sink.close()
    assert _closed_files(sink) == [("late\n", "idle"), ("a\nb\nc\n", "stop")]


def test_write_and_deduplication_share_one_shuffle(opened, lines, written_plans):
    sink, batch_df = opened(), lines({0: "a", 1: "b"})
    sink.write(batch_df.union(batch_df), keep_open=False)
    assert _closed_files(sink) == [("a\nb\n", "stop")]
    [plan] = (plan for plan in written_plans if "MapInArrow" in plan)
    assert plan.partition("MapInArrow")[2].count("Exchange hashpartitioning") == 1
