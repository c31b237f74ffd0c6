"""Atomic commits for Spark writes.

Each write goes to a new folder and becomes visible only when a numbered manifest (a *listing*)
references it. The latest manifest lists all folders in the current snapshot. Nothing is overwritten
or deleted, so readers get snapshot isolation and never see an interrupted write.

Only one writer is supported at a time. If two overlap, the last to finish fails without committing.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from tickdock.stores.locations import Location

CHANGE = "change"
VERSION = "version"

_FOLDER_NAME = re.compile(rf"\d+-(?:{CHANGE}|{VERSION})-[0-9a-f]+")


@dataclass(frozen=True)
class Commit:
    """A completed write: folder ``name``, ``size`` in bytes and count of hash ``buckets``, or 0."""

    name: str
    size: int
    buckets: int


class CommitLog:
    """The log of commits under a root folder."""

    def __init__(self, root: Location):
        self.root = root
        self.listings = root / "_commits"
        self._known_count = 0

    def count(self) -> int:
        """Return the total number of commits.

        Long-running jobs create many commits, so this uses exponential search to find the latest
        instead of listing the folder.
        """
        count, step = self._known_count, 1
        while step:
            if self._listing(count + step).exists():
                count, step = count + step, step * 2
            else:
                step //= 2
        self._known_count = count
        return count

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot, with the most recent change last."""
        return self._listed_in(self.count())

    def folder(self, commit: Commit) -> Location:
        """Return the folder containing a commit's files."""
        return self.root / commit.name

    @contextmanager
    def writing(
        self, kind: str, replaces: Sequence[Commit] = (), num_buckets: int = 0
    ) -> Iterator[Location]:
        """Yield a new folder, and commit it if the block exits without an error.

        A ``change`` appends to the snapshot. A ``version`` supersedes the commits in ``replaces``.
        """
        count = self.count()
        live_commits = self._listed_in(count)
        if not set(replaces) <= set(live_commits):
            raise FileExistsError(f"Another writer has changed {self.root.path}")
        folder = self.root / f"{count + 1:09d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield folder

        new_commit = Commit(folder.name, folder.size(), num_buckets)
        retained = [commit for commit in live_commits if commit not in replaces]
        manifest = (
            [*retained, new_commit] if kind == CHANGE else [new_commit, *retained]
        )
        self._listing(count + 1).write_text(
            json.dumps([asdict(commit) for commit in manifest])
        )

    def unused(self) -> list[str]:
        """List the folders that were superseded or never committed.

        A retention job may delete them when no writer is active and older readers have finished.
        """
        live_names = {commit.name for commit in self.live()}
        folders = filter(_FOLDER_NAME.fullmatch, self.root.names())
        return [(self.root / name).path for name in folders if name not in live_names]

    def added_by(self, commit_no: int) -> Commit | None:
        """Return the change added by manifest ``commit_no``, or None if it added a version."""
        last_commit = self._listed_in(commit_no)[-1]
        return (
            last_commit
            if last_commit.name.startswith(f"{commit_no:09d}-{CHANGE}-")
            else None
        )

    def _listing(self, commit_no: int) -> Location:
        return self.listings / f"{commit_no:09d}.json"

    def _listed_in(self, commit_no: int) -> list[Commit]:
        entries = json.loads(self._listing(commit_no).read_text()) if commit_no else []
        return [Commit(**entry) for entry in entries]
