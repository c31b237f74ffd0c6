"""File and directory operations on any file system configured in Spark."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path with the Hadoop FileSystem operations the stores need. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self.path.rpartition("/")[0])

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._hadoop_path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file. Fails if it already exists."""
        self._files.create(self._hadoop_path, False).close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move this file to ``target``, which must be a new path in an existing directory."""
        if target.exists():
            raise FileExistsError(f"{target.path} exists already")
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Cannot move {self.path} to {target.path}")
