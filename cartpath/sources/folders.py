"""Helpers for folders and small files on any file system that Spark is configured to access."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_MADE_BY_THIS_RUN: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _as_lines(self, java_array: Any) -> list[str]:
        """Fetch a JVM array as strings in one call, avoiding a Py4J round trip per element."""
        wrapped = self.spark._jvm.scala.Predef.genericWrapArray(java_array)
        return wrapped.mkString("\n").splitlines()

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, which resolves identically on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(path.rsplit("/", 1)[1] for path in self._as_lines(paths))

    def holds_files_of(self, rows: DataFrame) -> bool:
        """Return whether any input file of ``rows`` is at or under this path."""
        base_path = self._file_system.makeQualified(self._hadoop_path).toUri().getPath()
        paths = (
            unquote(urlsplit(file).path)
            for file in self._as_lines(rows._jdf.inputFiles())
        )
        return any(PurePosixPath(path).is_relative_to(base_path) for path in paths)

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.claim()
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create a folder and delete it when the context exits. It must not already exist."""
        self.make_temporary_folder()
        try:
            yield
        finally:
            self._file_system.cancelDeleteOnExit(self._hadoop_path)
            self.remove_if_own()

    def claim(self) -> None:
        """Register this path as owned by the current run, unless it already exists."""
        if not self.exists():
            _MADE_BY_THIS_RUN.add(self.path)

    def remove_if_own(self) -> None:
        """Delete this folder only if the current run owns it or its parent."""
        if not _MADE_BY_THIS_RUN.isdisjoint((self.path, self.path.rpartition("/")[0])):
            self._file_system.delete((self / SUCCESS_MARKER)._hadoop_path, False)
            self._file_system.delete(self._hadoop_path, True)
            _MADE_BY_THIS_RUN.discard(self.path)

    def is_complete(self) -> bool:
        """Return whether Spark has finished writing this folder."""
        return (self / SUCCESS_MARKER).exists()

    def publish_as(self, target: "Location") -> None:
        """Rename a completed file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a small JSON document, serializing decimals and timestamps as strings."""
        self.write_bytes(json.dumps(value, indent=2, default=str).encode())

    def read_json(self) -> Any:
        """Read a small JSON document."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
