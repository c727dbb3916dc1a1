"""Keyed tables that support per-batch lookups and upserts without shuffling the stored data.

Each batch writes only its changed rows. Once these changes reach a count or size threshold, they are compacted into a
snapshot bucketed by key hash, together with any earlier snapshots of similar size (size-tiered compaction). A table
therefore has a few snapshots of decreasing size, each row is rewritten only a logarithmic number of times, and a
lookup shuffles only the batch's key hashes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from cupel.functions.times import WEEK_MS, epoch_micros
from cupel.locations import Location
from cupel.operators.dedup import last_per_key
from cupel.operators.joins import join_null_safe
from cupel.operators.skew import key_hash
from cupel.rules import TableSpec
from cupel.session import materialize
from cupel.sinks.buckets import read_bucketed, write_bucketed
from cupel.sinks.journal import SEED_BATCH
from cupel.sinks.tables import AppendTable, EmptyTableError

# Compaction is triggered when uncompacted changes reach this many bytes or this many folders.
MAX_UNCOMPACTED_BYTES_SETTING = "spark.cupel.table.looseBytes"
_DEFAULT_MAX_UNCOMPACTED_BYTES = 64 * 2**20
MAX_UNCOMPACTED_FOLDERS = 8

_BUCKET_BYTES = 128 * 2**20


class TableSegment(NamedTuple):
    """A folder holding the latest row for each key changed in batches `first` to `last`. Snapshots are bucketed."""

    folder: str
    last: int
    first: int
    buckets: int = 0

    @classmethod
    def named(cls, folder: str) -> TableSegment:
        """Parse a folder name of the form `changes-<batch>` or `snapshot-<last>-<first>-<buckets>`."""
        last, *remaining = map(int, folder.split("-")[1:])
        return cls(folder, last, *(remaining or [last]))


class KeyedTable:
    """A table with primary key `keys`. Lookups use `lookup_keys`, which defaults to the full primary key.

    Files are sorted by the expressions in `layout`. Columns prefixed with an underscore are change metadata rather
    than table data: `changed_in` returns them and `read` does not.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        lookup_keys: Sequence[str] | None = None,
        layout: Mapping[str, Column] | None = None,
    ) -> None:
        self.location = location
        self.keys = tuple(keys)
        self._hash = key_hash(lookup_keys or keys).alias("_hash")
        self._layout = dict(layout or {})
        self._changes = AppendTable(location, "changes")
        self._schema: StructType | None = None

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from existing rows. Must be called before the first batch."""
        self.upsert(df, SEED_BATCH)

    def upsert(
        self, df: DataFrame, batch_id: int, delete_if: str | None = None
    ) -> None:
        """Upsert rows, which must be unique by key. Rows whose `delete_if` column is true delete their key instead."""
        df = (
            df.withColumnRenamed(delete_if, "_deleted")
            if delete_if
            else df.withColumn("_deleted", lit(False))
        )
        df = df.withColumn("_batch", lit(batch_id))
        self._changes.append(
            df.sortWithinPartitions(*self._layout.values()) if self._layout else df,
            batch_id,
        )
        self._remember(df.schema)

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows that a batch inserted or updated."""
        return _drop_tombstones(self._changes.read([batch_id]))

    def is_written(self, before: int | None = None) -> bool:
        """Return whether a seed or a batch has been written."""
        return bool(self.parts(before))

    def parts(self, before: int | None = None) -> list[TableSegment]:
        """Return the minimal set of segments that covers the table, oldest first."""
        selected = []
        upper_bound = math.inf if before is None else before
        for segment in sorted(
            self._all_parts(),
            key=lambda segment: (-segment.last, segment.first, -segment.buckets),
        ):
            if segment.last < upper_bound:
                selected.append(segment)
                upper_bound = segment.first
        return selected[::-1]

    def superseded(self) -> list[str]:
        """List the folders replaced by snapshots and no longer needed, even to retry the last batch."""
        segments = self._all_parts()
        last_batch_id = max((segment.last for segment in segments), default=SEED_BATCH)
        needed = {
            *self.parts(before=last_batch_id),
            *(segment for segment in segments if segment.last == last_batch_id),
        }
        return [
            (self.location / segment.folder).path
            for segment in segments
            if segment not in needed
        ]

    def read(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Read the current rows. `where` is pushed down to every segment scan, so it may use only immutable columns."""
        segments = self.parts(before)
        scans = self._scans(segments)
        return self._overlay(
            scans if where is None else [scan.filter(where) for scan in scans],
            len(segments),
        )

    def read_near(
        self, lookup_df: DataFrame, before: int, keep: Column | None = None
    ) -> DataFrame:
        """Return a superset of the current rows that match `lookup_df` on the lookup keys.

        Compaction runs first if it is due, and may drop rows that do not satisfy `keep`.
        """
        segments = self._tidy_parts(before, keep)
        return self._overlay(self._scans(segments, lookup_df), len(segments))

    def compact(self) -> None:
        """Compact all segments into one snapshot. Safe to run concurrently with a writer."""
        if segments := self.parts():
            self._fold(segments, is_whole=True)

    def _all_parts(self) -> list[TableSegment]:
        return [
            TableSegment.named(folder)
            for folder in self.location.glob("{changes,snapshot}-*")
        ]

    def _remember(self, schema: StructType) -> None:
        fields = (
            field
            for field in schema
            if not field.name.startswith("_") or field.name in ("_batch", "_deleted")
        )
        self._schema = StructType(list(fields))

    def _scan(self, segments: Sequence[TableSegment]) -> DataFrame:
        paths = [(self.location / segment.folder).path for segment in segments]
        if self._schema is None:
            if not paths:
                raise EmptyTableError(
                    f"nothing has been written to {self.location.path}"
                )
            self._remember(self.location.spark.read.parquet(paths[-1]).schema)
        return self.location.spark.read.schema(self._schema).parquet(*paths)

    def _scans(
        self, segments: Sequence[TableSegment], lookup_df: DataFrame | None = None
    ) -> list[DataFrame]:
        """Scan the segments, the oldest separately. If `lookup_df` is given, filter snapshots to its key hashes."""
        snapshots = [
            segment for segment in segments if segment.buckets and lookup_df is not None
        ]
        if snapshots:
            hashes = materialize(lookup_df.select(self._hash).distinct())
            scans = [self._partners_in(snapshot, hashes) for snapshot in snapshots]
        else:
            scans = [self._scan(segments[:1])]
        return (
            [*scans, self._scan(remaining)]
            if (remaining := segments[len(scans) :])
            else scans
        )

    def _partners_in(self, snapshot: TableSegment, hashes: DataFrame) -> DataFrame:
        """Semi-join a snapshot with co-partitioned key hashes, so the snapshot is neither shuffled nor sorted."""
        schema = self._scan([snapshot]).select("*", self._hash).schema
        snapshot_df = read_bucketed(
            self.location / snapshot.folder, schema, "_hash", snapshot.buckets
        )
        partitioned_hashes = hashes.repartition(snapshot.buckets, "_hash").hint(
            "shuffle_hash"
        )
        return snapshot_df.join(partitioned_hashes, "_hash", "left_semi").drop("_hash")

    def _overlay(self, scans: Sequence[DataFrame], num_segments: int) -> DataFrame:
        """Merge scans into the current rows. The oldest, largest segment is only anti-joined, never aggregated."""
        base, *deltas = scans
        if not deltas:
            return _drop_tombstones(base)
        changes = reduce(DataFrame.unionByName, deltas)
        latest = (
            last_per_key(changes, self.keys, "_batch") if num_segments > 2 else changes
        )
        return _drop_tombstones(
            join_null_safe(
                base, changes.select(*self.keys), self.keys, "left_anti"
            ).unionByName(latest)
        )

    def _size(self, segments: Sequence[TableSegment]) -> int:
        return sum((self.location / segment.folder).size() for segment in segments)

    def _tidy_parts(
        self, before: int, keep: Column | None = None
    ) -> list[TableSegment]:
        segments = self.parts(before)
        start_index = sum(1 for segment in segments if segment.buckets)
        uncompacted = segments[start_index:]
        total_bytes = self._size(segments[start_index:])
        limit = int(
            self.location.spark.conf.get(
                MAX_UNCOMPACTED_BYTES_SETTING, str(_DEFAULT_MAX_UNCOMPACTED_BYTES)
            )
        )
        if not uncompacted or (
            len(uncompacted) < MAX_UNCOMPACTED_FOLDERS and total_bytes < limit
        ):
            return segments
        while (
            start_index
            and (previous_bytes := self._size([segments[start_index - 1]]))
            < 2 * total_bytes
        ):
            start_index = start_index - 1
            total_bytes = total_bytes + previous_bytes
        self._fold(segments[start_index:], is_whole=start_index == 0, keep=keep)
        return self.parts(before)

    def _fold(
        self,
        segments: Sequence[TableSegment],
        is_whole: bool,
        keep: Column | None = None,
    ) -> None:
        """Compact consecutive segments into a snapshot. Tombstones are kept while an older segment may hold the key."""
        num_buckets = max(
            math.ceil(self._size(segments) / _BUCKET_BYTES),
            self.location.spark.sparkContext.defaultParallelism,
        )
        changes = (
            self._scan(segments)
            .select("*", self._hash)
            .repartition(num_buckets, "_hash")
        )
        df = (
            last_per_key(changes, ["_hash", *self.keys], "_batch")
            if len(segments) > 1
            else changes
        )
        df = df.filter("NOT _deleted") if is_whole else df
        df = (
            (df if keep is None else df.filter(keep))
            .select(changes.columns)
            .withColumns(self._layout)
        )
        self.location.write_once(
            f"snapshot-{segments[-1].last:010d}-{segments[0].first:010d}-{num_buckets}",
            lambda folder: write_bucketed(
                df, folder, "_hash", num_buckets, list(self._layout)
            ),
        )


class SeenKeys(KeyedTable):
    """Deduplication state: the keys seen in earlier batches, retained even after their source records are gone."""

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Mark the keys in `df` as seen. Rows must be unique by key."""
        self.upsert(df.select(*self.keys), batch_id)

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows whose keys were not added by an earlier batch. Once snapshots exist, `df` is read twice."""
        if not (segments := self._tidy_parts(before)):
            return df
        seen = reduce(DataFrame.unionByName, self._scans(segments, df))
        return join_null_safe(df, seen.select(*self.keys), self.keys, "left_anti")


class StoredEvents(KeyedTable):
    """An event table keyed by `event_id`.

    Files are sorted by week, company and event time, so Parquet statistics allow data skipping by company and time.
    """

    def __init__(self, location: Location) -> None:
        event_time = col("timestamp_ms")
        layout = {
            "_week": floor(event_time / WEEK_MS),
            "company_id": col("company_id"),
            "timestamp_ms": event_time,
        }
        super().__init__(location, ["event_id"], layout=layout)

    def rows_for(
        self, records: DataFrame, before: int, table_spec: TableSpec
    ) -> DataFrame:
        """Return a superset of the stored rows matching the records' event IDs, or no rows if the table is empty."""
        if self.is_written(before):
            return self.read_near(records, before)
        return records.sparkSession.createDataFrame([], table_spec.schema).limit(0)

    def select(
        self,
        company_id: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return the current events, optionally filtered by company and by event time in [`start`, `end`)."""
        predicate = lit(True) if company_id is None else col("company_id") == company_id
        if start:
            predicate &= col("timestamp_ms") >= epoch_micros(start) // 1000
        if end:
            predicate &= col("timestamp_ms") < epoch_micros(end) // 1000
        return self.read(where=predicate)


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _deleted").drop("_deleted", "_batch")
