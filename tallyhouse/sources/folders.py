"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store.

This module only handles paths and small marker files. Table data goes through Spark's own readers
and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tallyhouse.errors import WarehouseError


class Folder:
    """A folder identified by a path or URI. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def full_uri(self) -> str:
        """The fully qualified URI. A catalog would resolve a relative path against its own root."""
        return self._files.makeQualified(self._at("")).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return self._files.getFileStatus(self._at(name)).isDirectory()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder, or ``[]`` if missing."""
        entries = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise WarehouseError(
                f"cannot move {self.path(name)} to {self.path(new_name)}"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"_{uuid.uuid4().hex}.tmp"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))


class TemporaryFolder(Folder):
    """A newly created, uniquely named folder. This is the only kind of folder ever deleted.

    It is deleted on application exit unless removed earlier.
    """

    def __init__(self, spark: SparkSession, parent_uri: str, prefix: str):
        super().__init__(spark, f"{parent_uri.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._at(""))
        self._files.delete(self._at(""), True)
