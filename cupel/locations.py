"""File system operations for sources and sinks, on any Hadoop-compatible path."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path. Use `location / "name"` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching `pattern`, or an empty list if this directory does not exist."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        if not statuses:
            return []
        # Format the paths as "{path,path}" in the JVM so a large listing takes a single Py4J call.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(f",{self.qualified().rstrip('/')}/")[1:]
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file."""
        self._file_system.createNewFile(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def pending(self) -> Iterator[Location]:
        """Yield a unique staging subdirectory that Spark readers ignore. Anything left in it is deleted on exit."""
        staging_dir = self / f"_pending-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    def write_once(self, name: str, write_fn: Callable[[Location], None]) -> Location:
        """Populate the subdirectory `name` using `write_fn`, unless it already exists.

        The directory is committed with a single rename, so readers never see partial output. It is never overwritten.
        """
        target = self / name
        if not target.exists():
            with self.pending() as staging_dir:
                write_fn(staging_dir)
                staging_dir.move_to(target)
        return target

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
