"""Append-only Parquet tables with one folder per batch.

Batch folders are immutable. Retrying a batch is therefore idempotent, and the retry can still read each table as it
was `before` that batch. Write cost scales with batch size, not table size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, timestamp_micros
from pyspark.sql.types import StructType

from cupel.functions.times import epoch_micros
from cupel.locations import Location

# Parquet keeps statistics per row group and per page. Keeping both small lets a filter skip most of a sorted file.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": 2**17,
    "parquet.page.row.count.limit": 2**11,
}


class EmptyTableError(LookupError):
    """Raised when a table has never been written to, so its schema is unknown."""


class AppendTable:
    """An append-only table that stores each batch in a folder named `<prefix>-<batch>`."""

    def __init__(self, location: Location, prefix: str = "batch") -> None:
        self.location = location
        self._prefix = prefix
        self._schema: StructType | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless an earlier attempt already wrote it."""
        writer = df.write.options(**DATA_SKIPPING_OPTIONS)
        self.location.write_once(
            self._folder(batch_id), lambda folder: writer.parquet(folder.path)
        )
        self._schema = df.schema

    def batches(self, before: int | None = None) -> list[int]:
        """List the IDs of the written batches in ascending order."""
        batch_ids = (
            int(name.rpartition("-")[2])
            for name in self.location.glob(f"{self._prefix}-*")
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(
        self,
        batch_ids: Sequence[int] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        reader = self.location.spark.read
        if known_schema := schema or self._schema:
            reader = reader.schema(known_schema)
        elif not batch_ids:
            raise EmptyTableError(f"nothing has been written to {self.location.path}")
        return reader.parquet(
            *((self.location / self._folder(batch_id)).path for batch_id in batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._prefix}-{batch_id:010d}"


class ExpiringTable(AppendTable):
    """A table whose rows can be expired based on the timestamp column named by `clock`.

    Each expiry is recorded as an empty marker file, `<last batch>.<cutoff in microseconds>`, which readers apply as a
    filter. No data is rewritten, and a stream over the table sees no new files.
    """

    def __init__(self, location: Location, clock: str = "appended_at") -> None:
        super().__init__(location)
        self._clock = col(clock)
        self._expiries = location / "_expiries"

    def expire(self, cutoff: datetime, before: int | None = None) -> None:
        """Expire rows older than `cutoff` in the existing batches, optionally only those `before` a given batch."""
        for last_batch_id in self.batches(before)[-1:]:
            (self._expiries / f"{last_batch_id}.{epoch_micros(cutoff)}").touch()

    def read(
        self,
        batch_ids: Sequence[int] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the unexpired rows. If `batch_ids` is given, read those batches in full, including expired rows."""
        if batch_ids is not None or not (groups := self._batches_by_cutoff()):
            return super().read(batch_ids, schema)
        retained_dfs = (
            self.read(group, schema).filter(self._is_kept(cutoff))
            for cutoff, group in groups.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), retained_dfs
        )

    def expired_folders(self) -> list[str]:
        """List the folders in which every row has expired. Deletion is left to storage lifecycle rules."""
        expired = []
        for cutoff, group in self._batches_by_cutoff().items():
            if cutoff is not None:
                retained_df = self.read(group).filter(self._is_kept(cutoff))
                live_ids = {
                    row[0]
                    for row in retained_df.select(
                        batch_number_from_path("_metadata.file_path")
                    )
                    .distinct()
                    .collect()
                }
                expired += [
                    (self.location / self._folder(batch_id)).path
                    for batch_id in group
                    if batch_id not in live_ids
                ]
        return expired

    def _is_kept(self, cutoff: int | None) -> Column:
        return (
            lit(True)
            if cutoff is None
            else self._clock >= timestamp_micros(lit(cutoff))
        )

    def _batches_by_cutoff(self) -> dict[int | None, list[int]]:
        markers = [
            tuple(map(int, name.split("."))) for name in self._expiries.glob("[0-9]*")
        ]
        groups = defaultdict(list)
        for batch_id in self.batches():
            groups[
                max(
                    (cutoff for last_id, cutoff in markers if batch_id <= last_id),
                    default=None,
                )
            ].append(batch_id)
        return groups


def batch_number_from_path(path_column: str) -> Column:
    """Extract the batch ID from the parent folder name of each file path in a column."""
    return regexp_extract(path_column, r"-(\d+)/[^/]+$", 1).cast("bigint")
