"""File operations not provided by Spark's readers and writers.

These use the Hadoop FileSystem API, so they support any storage that Spark can read.
This module only deletes files inside temporary folders that it created.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from erstwhile.errors import StoreError


def unique_name(prefix: str) -> str:
    """Generate a file name with a random suffix to avoid collisions between runs."""
    return f"{prefix}{uuid.uuid4().hex[:16]}"


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a temporary folder under the root and delete it recursively on exit."""
        folder = f"{self.root}/{unique_name('scratch-')}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def total_size(self, file_uris: Iterable[str]) -> int:
        """Return the total size in bytes of the files at ``file_uris``."""
        paths = (self._path(self._jvm.java.net.URI(uri)) for uri in file_uris)
        return sum(self._fs.getFileStatus(path).getLen() for path in paths)

    def read_text(self, path: str) -> str:
        return self.read(path).decode()

    def read(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/{unique_name('_draft-')}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise StoreError(f"cannot create {target}: another writer got there first")
