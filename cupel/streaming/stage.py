"""Base classes for incremental stages: output root, checkpointing, and batch and streaming execution."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, substring_index, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cupel.locations import Location
from cupel.operators.dedup import first_per_key
from cupel.session import cached, run_concurrently, materialize, configure_session
from cupel.sinks.journal import SEED_TOKEN, Journal
from cupel.sinks.keyed import SeenKeys
from cupel.sinks.tables import AppendTable, batch_number_from_path
from cupel.sources.files import FILE_IDENTITY_COLUMNS, list_files, read_json_lines

logger = logging.getLogger(__name__)


class Stage(ABC):
    """Applies input batches, in order, to the outputs under one root directory.

    Writes are not atomic across outputs. Instead, batches are idempotent: each output is written once per batch,
    and `apply` reads only what earlier batches wrote. Retrying an interrupted batch computes the same rows and
    writes the missing outputs. Concurrent writers to the same root are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = Location(spark, root)
        self._journal = Journal(self.root / "_journal")

    @property
    def name(self) -> str:
        """The namespace that separates this stage's checkpoint and loads from other stages on the same root."""
        return type(self).__name__

    @abstractmethod
    def apply(self, df: DataFrame, batch_number: int) -> None:
        """Write one batch to every output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream, resuming from the checkpoint; see `start_query`."""

        def apply_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self._once(f"stream-{query_id}-{micro_batch_id}", partial(self.apply, df))

        return start_query(
            stream_df.writeStream.foreachBatch(apply_micro_batch),
            self._checkpoint.path,
            trigger_interval,
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all currently available data in a stream, blocking until the query terminates."""
        self.start(stream_df).awaitTermination()

    def load(self, df: DataFrame, load_id: str | None = None) -> int:
        """Apply a bounded DataFrame as one batch and return the batch number.

        `load_id` is the idempotency key and defaults to a checksum of the rows. Rerunning a failed load completes
        it; rerunning a successful load is a no-op.
        """
        return self._once(
            f"{self.name}-{load_id or compute_checksum(df)}", partial(self.apply, df)
        )

    def load_folder(
        self,
        input_dir: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> int:
        """Like `load`, but reads lines from the new files in a directory. Previously loaded files are not reopened."""
        loaded_files = SeenKeys(
            self.root / f"_opened_files/{self.name}", FILE_IDENTITY_COLUMNS
        )
        new_files_df = materialize(
            loaded_files.unseen(
                list_files(self.spark, input_dir), self._journal.finished_before()
            )
        )

        def write_batch(batch_number: int) -> None:
            self.apply(
                transform(read_json_lines(self.spark, input_dir, new_files_df)),
                batch_number,
            )
            loaded_files.add(new_files_df, batch_number)

        return self._once(
            f"{self.name}-files-{compute_checksum(new_files_df)}", write_batch
        )

    def first_unread(self, topic: AppendTable) -> int:
        """Return the first batch of a file-based topic that is not fully committed in this stage's checkpoint."""
        topic_batches = topic.batches()
        commits = (self._checkpoint / "commits").glob("[0-9]*")
        if not (topic_batches and commits):
            return 0
        source_log_df = self.spark.read.json(
            (self._checkpoint / "sources/0").path, "path string, batchId bigint"
        )
        committed_df = source_log_df.filter(col("batchId") <= max(map(int, commits)))
        join_condition = substring_index("file_path", "/", -2) == substring_index(
            "path", "/", -2
        )
        unread_df = list_files(self.spark, topic.location.path).join(
            committed_df, join_condition, "left_anti"
        )
        return unread_df.agg(
            least(
                F.min(batch_number_from_path("file_path")), lit(topic_batches[-1] + 1)
            )
        ).first()[0]

    @property
    def _checkpoint(self) -> Location:
        return self.root / f"_checkpoints/{self.name}"

    def _seed(self, *write_fns: Callable[[], None]) -> None:
        """Run the writes that seed the outputs from existing rows, unless seeding has already completed."""
        self._once(
            SEED_TOKEN, lambda _batch_number: run_concurrently(self.spark, *write_fns)
        )

    def _once(self, token: str, write_batch: Callable[[int], object]) -> int:
        with self._journal.batch(token) as batch:
            if not batch.is_done:
                write_batch(batch.number)
                logger.info(
                    "%s wrote batch %d (%s) to %s",
                    self.name,
                    batch.number,
                    token,
                    self.root.path,
                )
        return batch.number


class DeduplicatingStage(Stage):
    """A stage that deduplicates by event ID, keeping the first record to arrive. Seen IDs never expire.

    Seen IDs are stored in a table rather than streaming state: `dropDuplicates` does not guarantee which duplicate
    in a batch it keeps, and a columnar table of IDs is far cheaper to retain indefinitely.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.admitted = AppendTable(self.root / "admitted_events")
        self.seen_ids = SeenKeys(self.root / "seen_ids", ["event_id"])

    @abstractmethod
    def decode(self, records_df: DataFrame) -> DataFrame:
        """Decode the records eligible for deduplication into `seq`, `event_id` and the columns `fold` needs."""

    @abstractmethod
    def fold(self, events_df: DataFrame, batch_number: int) -> None:
        """Update the outputs with previously unseen events."""

    def apply(self, df: DataFrame, batch_number: int) -> None:
        self.admit(self.decode(df), batch_number)

    def admit(self, events_df: DataFrame, batch_number: int) -> None:
        """Deduplicate decoded events and pass the first record for each new ID to `fold`."""
        deduplicated_df = first_per_key(events_df)
        with (
            cached(deduplicated_df)
            if self.admitted.batches(before=batch_number)
            else nullcontext()
        ):
            self.admitted.append(
                self.seen_ids.unseen(deduplicated_df, batch_number), batch_number
            )
        new_df = self.admitted.read([batch_number])
        run_concurrently(
            self.spark,
            lambda: self.fold(new_df, batch_number),
            lambda: self.seen_ids.add(new_df, batch_number),
        )


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every `trigger_interval` or, if unset, processes the available data and stops."""
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_path).start()


def compute_checksum(df: DataFrame) -> str:
    """Return a checksum of the rows that is independent of row order and partitioning."""
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(20,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
