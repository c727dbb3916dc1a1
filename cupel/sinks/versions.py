"""Versioned Parquet tables that batch jobs overwrite in full or by partition.

Each run writes a new `version=N` folder and commits it with a single rename. Readers never see a partial write, a
failed run leaves the last good version in place, and a job can read the same table that it overwrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.locations import Location
from cupel.sinks.tables import EmptyTableError


class VersionedTable:
    """A table that is always read at its latest version."""

    def __init__(
        self,
        location: Location,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.location = location
        self._partition_by = partition_by
        self._sort_by = sort_by

    def versions(self) -> list[int]:
        """List the written versions in ascending order."""
        return [int(name.partition("=")[2]) for name in self.location.glob("version=*")]

    def replace(self, df: DataFrame, emptied: Sequence[str] = ()) -> DataFrame:
        """Write a new version and return the table read back from storage.

        The partition folders in `emptied` are created in the new version even if `df` has no rows for them.
        """

        def write_version(folder: Location) -> None:
            self._write(df, folder)
            for partition in emptied:
                (folder / partition).make_folder()

        self.location.write_once(
            f"version={max(self.versions(), default=0) + 1:06d}", write_version
        )
        return self.read(df.schema).select(df.columns)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If `schema` is given, a table with no files returns an empty DataFrame."""
        folders = self._current_folders()
        reader = self.location.spark.read
        if not (folders or schema):
            raise EmptyTableError(f"nothing has been written to {self.location.path}")
        reader = reader.schema(schema) if schema else reader
        return (
            (reader.option("basePath", self.location.path) if folders else reader)
            .parquet(*folders)
            .drop("version")
        )

    def _current_folders(self) -> list[str]:
        return [
            (self.location / name).path for name in self.location.glob("version=*")[-1:]
        ]

    def _write(self, df: DataFrame, folder: Location) -> None:
        if self._partition_by is None:
            df.write.parquet(folder.path)
            return
        # Rebalancing writes a small partition as one file and splits a skewed partition across many tasks.
        sorted_df = df.hint("rebalance", self._partition_by).sortWithinPartitions(
            self._partition_by, *self._sort_by
        )
        sorted_df.write.partitionBy(self._partition_by).parquet(folder.path)


class PartitionedTable(VersionedTable):
    """A table with dynamic partition overwrite: a new version replaces only the partitions it has rows for."""

    def partitions(self) -> list[str]:
        """List the folder names of the partitions that currently contain rows."""
        return [
            partition
            for partition, folder in self._latest().items()
            if (self.location / folder).glob("part-*")
        ]

    def superseded(self) -> list[str]:
        """List the folders replaced by later versions. Deletion is left to storage lifecycle rules."""
        return [
            (self.location / name).path
            for name in sorted(set(self._folders()) - set(self._latest().values()))
        ]

    def _folders(self) -> list[str]:
        return self.location.glob(f"version=*/{self._partition_by}=*")

    def _latest(self) -> dict[str, str]:
        return {name.partition("/")[2]: name for name in self._folders()}

    def _current_folders(self) -> list[str]:
        return [(self.location / name).path for name in self._latest().values()]
