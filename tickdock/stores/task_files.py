"""Files that tasks read, write and move themselves, on any file system that Arrow can open."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType

from tickdock.functions.workers import pickle_module_by_value

pickle_module_by_value(__name__)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve an escaped address as Hadoop spells it."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '%/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    files, path = _resolve_uri(uri)
    return files.open_input_file(path)


class TaskFolder:
    """A shared folder as a task sees it. Names may lead through subfolders."""

    def __init__(self, uri: str):
        self._files, self._path = _resolve_uri(uri)

    def _prepared(self, name: str) -> str:
        path = f"{self._path}/{name}"
        self._files.create_dir(path.rpartition("/")[0])
        return path

    @contextmanager
    def new_file(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file that appears whole or not at all, in place of an earlier attempt's.

        What a lost task leaves behind has a leading underscore, so readers pass over it.
        """
        draft = self._prepared(f"_{uuid.uuid4().hex}")
        with self._files.open_output_stream(
            draft, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        self._files.move(draft, self._prepared(name))

    def move(self, name: str, target: TaskFolder) -> None:
        """Move a file to the same name in another folder, unless an earlier attempt has done so."""
        source = f"{self._path}/{name}"
        final = target._prepared(name)
        here, there = (info.type for info in self._files.get_file_info([source, final]))
        if here == FileType.File or there == FileType.NotFound:
            self._files.move(source, final)
