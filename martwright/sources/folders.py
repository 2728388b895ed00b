"""Utilities for small metadata files on the cluster's configured file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWrite(RuntimeError):
    """Raised when another writer has already created the same entry."""


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> str:
        """Create the folder and return its path, resolved through any mount table."""
        self._files.mkdirs(self._root)
        return self._files.resolvePath(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._root, name))

    def stamp(self) -> list[int]:
        """Return the size and modification time of the file or folder at this path."""
        status = self._files.getFileStatus(self._root)
        return [status.getLen(), status.getModificationTime()]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._root, f".{uuid.uuid4().hex}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self._root, name)
        ):
            raise ConcurrentWrite(f"{self.path}/{name} already exists")


class TemporaryFolder(Folder):
    """A new folder under ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of folder that is ever deleted.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


class Journal:
    """An append-only log of immutable JSON entries in a folder, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen: tuple[int, dict[str, Any] | None] = (0, None)

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest sequence number and entry, or ``(0, None)`` if the log is empty."""
        number = self._seen[0]
        if number == 0 or self._folder.has(self._file_name(number + 1)):
            entry_files = [
                name for name in self._folder.names() if name.endswith(".json")
            ]
            if entry_files:
                entry = json.loads(self._folder.read_text(entry_files[-1]))
                self._seen = int(entry_files[-1].removesuffix(".json")), entry
        return self._seen

    def append(self, entry: dict[str, Any]) -> None:
        self.add(self.latest()[0] + 1, entry)

    def add(self, number: int, entry: dict[str, Any]) -> None:
        """Write entry ``number``, or raise :class:`ConcurrentWrite` if it already exists."""
        text = json.dumps(entry, indent=1)
        self._folder.add_text(self._file_name(number), text)
        self._seen = number, json.loads(text)

    @staticmethod
    def _file_name(number: int) -> str:
        return f"{number:012d}.json"
