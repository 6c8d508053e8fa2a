"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Container
from contextlib import closing

from pyspark.sql import SparkSession

from pressmark.errors import PressmarkError


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._system.makeQualified(root).toString()

    def _path(self, relative_path: str):
        return self._path_class(f"{self.uri}/{relative_path}")

    def exists(self, relative_path: str) -> bool:
        return self._system.exists(self._path(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        path = self._path(relative_path)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def is_file(self) -> bool:
        return self._system.isFile(self._path(""))

    def count_data_files(self) -> int:
        """Count the folder's direct children, excluding those Spark ignores (names starting with ``_`` or ``.``)."""
        return len(self._system.globStatus(self._path("[^_.]*")) or ())

    def is_smaller(self, relative_path: str, size: int) -> bool:
        """Return whether a file or flat folder is under ``size`` bytes. Listing stops once the limit is reached."""
        entries = self._system.listStatusIterator(self._path(relative_path))
        while size > 0 and entries.hasNext():
            entry = entries.next()
            size -= size if entry.isDirectory() else entry.getLen()
        return size > 0

    def size(self, relative_path: str = "") -> int:
        """Return a file's size in bytes, or 0 if it does not exist."""
        return (
            self._system.getFileStatus(self._path(relative_path)).getLen()
            if self.exists(relative_path)
            else 0
        )

    def create(self, relative_path: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(relative_path), False)) as stream:
            stream.write(text.encode())

    def read(self, relative_path: str) -> str:
        with closing(self._system.open(self._path(relative_path))) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target`` on the same file system. Fails rather than overwriting an existing target."""
        if self._system.getUri() != target._system.getUri():
            raise PressmarkError(
                f"{self.uri} and {target.uri} must be on one file system"
            )
        self._system.mkdirs(target._path("").getParent())
        if target.exists("") or not self._system.rename(
            self._path(""), target._path("")
        ):
            raise PressmarkError(f"{self.uri} could not be renamed to {target.uri}")


class TemporaryFolder(Folder):
    """A randomly named folder under ``parent``, created immediately and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/intermediate-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path(""))
        self._system.deleteOnExit(self._path(""))

    def remove(self, entry_names: Container[str] | None = None) -> None:
        """Delete the folder, or only the entries in ``entry_names``, to free space before the application exits."""
        for name in (
            [""]
            if entry_names is None
            else [name for name in self.names() if name in entry_names]
        ):
            self._system.delete(self._path(name), True)
            self._system.cancelDeleteOnExit(self._path(name))
