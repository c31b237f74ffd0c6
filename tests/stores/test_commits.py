import pytest

from tickdock.stores.commits import CHANGE, VERSION, CommitLog
from tickdock.stores.locations import Location


@pytest.fixture
def commits(spark, target):
    return CommitLog(Location(spark, target))


def _write(commits, text, kind=CHANGE, replaces=()):
    with commits.writing(kind, replaces) as folder:
        (folder / "file").write_text(text)


def _read_live_contents(commits):
    reader = CommitLog(commits.root)
    return [(reader.folder(commit) / "file").read_text() for commit in reader.live()]


def test_new_reader_sees_all_commits(commits):
    for number in range(9):
        assert _read_live_contents(commits) == [str(i) for i in range(number)]
        _write(commits, str(number))


def test_interrupted_write_is_invisible_and_listed_as_unused(commits):
    with pytest.raises(InterruptedError), commits.writing(CHANGE) as folder:
        (folder / "file").write_text("half")
        raise InterruptedError
    _write(commits, "whole")
    assert _read_live_contents(commits) == ["whole"]
    assert commits.unused() == [folder.path]


def test_version_supersedes_commits_but_retains_files_for_active_readers(commits):
    for text in ("a", "b", "c"):
        _write(commits, text)
    replaced = commits.live()[:2]
    _write(commits, "ab", VERSION, replaced)
    assert _read_live_contents(commits) == ["ab", "c"]
    assert commits.unused() == [commits.folder(commit).path for commit in replaced]


def test_concurrent_write_conflict_rejects_later_commit(commits):
    with pytest.raises(FileExistsError), commits.writing(CHANGE) as folder:
        (folder / "file").write_text("slow")
        _write(CommitLog(commits.root), "fast")
    assert _read_live_contents(commits) == ["fast"]


def test_commit_cannot_be_replaced_twice(commits):
    _write(commits, "a")
    snapshot = commits.live()
    _write(commits, "first", VERSION, snapshot)
    with pytest.raises(FileExistsError):
        _write(commits, "second", VERSION, snapshot)
