"""Stages that ingest captured requests and backfill files into the bronze layer.

Stages that share a root publish to the same bronze topic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.functions import documents
from cupel.operators import requests
from cupel.operators.envelopes import ingest_envelope_lines
from cupel.operators.validation import filter_accepted, filter_rejected
from cupel.rules import COLLECT_ROUTE, EVENTS_ROUTE, RAW_ARCHIVE, STAMPS, StampKeys
from cupel.session import cached, run_concurrently
from cupel.sinks.json_files import DayArchive
from cupel.sinks.keyed import SeenKeys
from cupel.sinks.tables import AppendTable
from cupel.sinks.topics import FolderTopic
from cupel.streaming.stage import Stage

BRONZE_TOPIC = "bronze_topic"


class RequestIngestion(Stage):
    """Publishes events from captured requests to the bronze topic, writes receipts and quarantines rejects.

    Each request is ingested once, even if captured or loaded repeatedly. If `route` is set, other requests are left
    to another job. Otherwise, both routes are ingested and requests to unknown paths are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        route: str | None = None,
        stamps: StampKeys = STAMPS,
    ) -> None:
        super().__init__(spark, root)
        self._route = route
        self._stamps = stamps
        self.topic = FolderTopic(self.root / BRONZE_TOPIC)
        self.receipts = AppendTable(self.root / "receipts")
        self.rejects = AppendTable(self.root / "rejected_requests")
        self._ingested = SeenKeys(self.root / "ingested_requests", ["request_id"])

    @property
    def name(self) -> str:
        return super().name + (self._route or "").replace("/", "-")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        parsed_df = self._outcomes(self._ingested.unseen(df, batch_id))
        with cached(
            parsed_df.withColumnRenamed("received_at", "appended_at")
        ) as outcomes_df:
            receipts_df = outcomes_df.select(
                "request_id",
                "element_no",
                "event_id",
                when(isnull("error_type"), "accepted")
                .otherwise("rejected")
                .alias("status"),
                unix_millis("appended_at").alias("timestamp"),
            )
            run_concurrently(
                self.spark,
                lambda: self.deliver(
                    filter_accepted(outcomes_df).drop("raw_text"), batch_id
                ),
                lambda: self.rejects.append(
                    filter_rejected(outcomes_df).drop("event_id", "document"), batch_id
                ),
                lambda: self._ingested.add(
                    outcomes_df.filter(zeroifnull("element_no") == 0), batch_id
                ),
            )
            self.receipts.append(receipts_df, batch_id)

    def deliver(self, events_df: DataFrame, batch_id: int) -> None:
        """Write accepted events to the sink. Receipts are written only after this succeeds."""
        self.topic.publish(events_df, batch_id)

    def _outcomes(self, requests_df: DataFrame) -> DataFrame:
        route_handlers = {
            COLLECT_ROUTE: lambda: requests.ingest_batches(requests_df, self._stamps),
            EVENTS_ROUTE: lambda: requests.ingest_flat_requests(requests_df),
        }
        if self._route:
            return route_handlers[self._route]()
        route_dfs = (handler() for handler in route_handlers.values())
        return reduce(
            DataFrame.unionByName,
            route_dfs,
            requests.reject_unknown_routes(requests_df),
        )


class ArchiveIngestion(RequestIngestion):
    """Ingests batch requests into the raw archive, partitioned by day received, instead of the topic."""

    def __init__(
        self, spark: SparkSession, root: str, stamps: StampKeys = STAMPS
    ) -> None:
        super().__init__(spark, root, COLLECT_ROUTE, stamps)
        self.archive = DayArchive(self.root, RAW_ARCHIVE)
        # Keep these separate from topic ingestion so that already published requests are still archived.
        self.receipts = AppendTable(self.root / "archive_receipts")
        self.rejects = AppendTable(self.root / "archive_rejects")
        self._ingested = SeenKeys(self.root / "archived_requests", ["request_id"])

    def deliver(self, events_df: DataFrame, batch_id: int) -> None:
        lineage_fields = {name: col(name) for name in ("request_id", "element_no")}
        self.archive.append(
            events_df.withColumn(
                "document", documents.with_members(col("document"), lineage_fields)
            ),
            batch_id,
        )


class EnvelopeBackfill(Stage):
    """Publishes envelopes from JSON Lines files to the bronze topic, skipping only the invalid lines.

    Lines are deduplicated by file name, line number and content hash. Replaying a file is idempotent, while new
    content under a reused file name is still published.
    """

    def __init__(
        self, spark: SparkSession, root: str, stamps: StampKeys = STAMPS
    ) -> None:
        super().__init__(spark, root)
        self._stamps = stamps
        self.topic = FolderTopic(self.root / BRONZE_TOPIC)
        self.rejects = AppendTable(self.root / "skipped_lines")
        self._handled = SeenKeys(
            self.root / "handled_lines", ["file_name", "line_no", "line_hash"]
        )
        self._counts = AppendTable(self.root / "line_counts")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        new_lines_df = self._handled.unseen(
            df.withColumn("line_hash", xxhash64("line_text")), batch_id
        )
        parsed_df = ingest_envelope_lines(new_lines_df, self._stamps)
        with cached(
            parsed_df.withColumnsRenamed(
                {"seq": "line_seq", "loaded_at": "appended_at"}
            )
        ) as outcomes_df:
            counts_df = outcomes_df.groupBy("file_name").agg(
                count_if(isnull("error_type")).alias("accepted_lines"),
                count("error_type").alias("skipped_lines"),
            )
            events_df = (
                filter_accepted(outcomes_df)
                .drop("raw_text")
                .sortWithinPartitions("file_name", "line_no")
            )
            run_concurrently(
                self.spark,
                lambda: self.topic.publish(events_df, batch_id),
                lambda: self.rejects.append(
                    filter_rejected(outcomes_df).drop("event_id", "document"), batch_id
                ),
                lambda: self._handled.add(outcomes_df, batch_id),
                lambda: self._counts.append(counts_df, batch_id),
            )

    def line_counts(self) -> DataFrame:
        """Return the cumulative counts of accepted and skipped lines per file name."""
        totals = (
            F.sum(name).alias(name) for name in ("accepted_lines", "skipped_lines")
        )
        return self._counts.read().groupBy("file_name").agg(*totals)


class TopicMirror(Stage):
    """Copies records from another topic to the bronze topic unchanged."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.topic = FolderTopic(self.root / BRONZE_TOPIC)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.topic.append(df, batch_id)
