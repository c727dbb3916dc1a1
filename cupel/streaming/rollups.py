"""Stages that incrementally maintain a single rollup without storing the underlying events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, isnotnull

from cupel.functions import documents, times
from cupel.operators import rollups
from cupel.operators.decoding import decode_events_with_id
from cupel.operators.dedup import last_per_key
from cupel.operators.enrichment import build_business_rows
from cupel.operators.validation import (
    filter_accepted,
    decode_for_table,
    validate_events,
)
from cupel.rules import BUSINESS_EVENTS, GOLD_EVENTS, TableSpec
from cupel.sinks.journal import SEED_BATCH
from cupel.sinks.rollups import RollupTable
from cupel.sinks.topics import FolderTopic
from cupel.streaming.stage import DeduplicatingStage

_BASE_EVENT_COLUMNS = (
    "seq",
    "appended_at",
    "event_id",
    "event_type",
    "company_id",
    "timestamp_ms",
)
_SCORED_EVENT_COLUMNS = (*_BASE_EVENT_COLUMNS, "data_quality_score", "business_context")


class RollupStage(DeduplicatingStage):
    """Aggregates new events into `rollup`, ignoring duplicates and updates of previously seen IDs.

    If `summarizes` specifies a source table, the rollup can be seeded from that table's rows.
    """

    rollup: rollups.Rollup
    summarizes: TableSpec | None = None

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = RollupTable(self.root, self.rollup)

    def seed(self, existing_df: DataFrame) -> None:
        """Initialize the rollup from an existing event table and mark its IDs as seen."""
        self._seed(
            lambda: self.seen_ids.add(existing_df, SEED_BATCH),
            lambda: self.table.seed(rollups.with_arrival_seq(existing_df)),
        )

    def fold(self, events_df: DataFrame, batch_id: int) -> None:
        self.table.fold(events_df, batch_id)


class CompanyTypeActivityStage(RollupStage):
    """Counts the valid raw events per company and type."""

    rollup = rollups.COMPANY_TYPE_ACTIVITY

    def decode(self, records_df: DataFrame) -> DataFrame:
        return filter_accepted(
            validate_events(records_df, ["company_id", "timestamp_ms"])
        ).select(*_BASE_EVENT_COLUMNS)


class HourlySummaryStage(RollupStage):
    """Maintains the hourly summary of the silver events that the gold table accepts."""

    rollup = rollups.HOURLY_SUMMARY
    summarizes = GOLD_EVENTS

    def decode(self, records_df: DataFrame) -> DataFrame:
        return filter_accepted(decode_for_table(records_df, GOLD_EVENTS)).select(
            *_SCORED_EVENT_COLUMNS, "processed_at"
        )


class CompanyAnalyticsStage(RollupStage):
    """Maintains the per-company rollup of the raw events that the direct load accepts."""

    rollup = rollups.COMPANY_ANALYTICS
    summarizes = BUSINESS_EVENTS

    def decode(self, records_df: DataFrame) -> DataFrame:
        return filter_accepted(build_business_rows(records_df)).select(
            *_SCORED_EVENT_COLUMNS
        )


class EventTypeSummaryStage(RollupStage):
    """Maintains the per-type rollup of the raw events that the direct load accepts."""

    rollup = rollups.EVENT_TYPE_SUMMARY
    summarizes = BUSINESS_EVENTS

    def decode(self, records_df: DataFrame) -> DataFrame:
        return filter_accepted(build_business_rows(records_df)).select(
            *_BASE_EVENT_COLUMNS, "data_quality_score"
        )


class AnalyticsFeed(RollupStage):
    """Counts silver events per type and event-time hour, and publishes every changed count to a topic.

    There is no watermark, so late events update their original hour and future timestamps do not close any window.
    """

    rollup = rollups.EVENT_HOUR_COUNTS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.topic = FolderTopic(self.root / "analytics_topic")

    def decode(self, records_df: DataFrame) -> DataFrame:
        return decode_events_with_id(
            records_df, "event_type", "company_id", "timestamp_ms"
        )

    def fold(self, events_df: DataFrame, batch_id: int) -> None:
        hourly_df = events_df.withColumn(
            "event_hour",
            times.utc_hour(times.epoch_ms_to_timestamp(col("timestamp_ms"))),
        )
        super().fold(hourly_df.filter(isnotnull("event_hour")), batch_id)
        changed_df = self.table.changed_in(batch_id)
        messages_df = changed_df.withColumns(
            {
                "count_key": documents.object_text(*self.rollup.keys),
                "document": documents.object_text(*changed_df.columns),
                "appended_at": col("last_appended_at"),
            }
        )
        self.topic.publish(messages_df, batch_id, key="count_key")

    def last_published(self) -> DataFrame:
        """Return the latest decoded message for each key, as a consumer of the topic would see it."""
        latest_df = last_per_key(
            self.topic.read().select("record_key", "seq", "payload"), ["record_key"]
        )
        message = from_json(col("payload").cast("string"), self.table.read().schema)
        return latest_df.select(inline(array(message)))
