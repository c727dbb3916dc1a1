"""Rebuild summary tables from their sources. Each job overwrites its output and returns the table it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from cupel.functions.times import epoch_ms_to_timestamp, utc_hour
from cupel.locations import Location
from cupel.operators import rollups
from cupel.operators.dedup import first_per_key
from cupel.operators.enrichment import apply_silver_rules
from cupel.operators.validation import filter_accepted
from cupel.rules import SILVER_RULES, SilverRules
from cupel.sinks.versions import VersionedTable


def backfill_hourly_summary(
    raw: DataFrame, output: str, rules: SilverRules = SILVER_RULES
) -> DataFrame:
    """Validate and score a raw topic with the silver rules, then deduplicate and aggregate by arrival hour."""
    summary_cols = (
        "company_id",
        "event_type",
        "business_context",
        "timestamp_ms",
        "processed_at",
        "data_quality_score",
    )
    valid_df = filter_accepted(apply_silver_rules(raw, rules)).select(
        "seq", "event_id", *summary_cols
    )
    return _replace(rollups.HOURLY_SUMMARY.rebuild(first_per_key(valid_df)), output)


def rebuild_hourly_summary(gold: DataFrame, output: str) -> DataFrame:
    """Recompute the hourly summary from the gold table."""
    return _replace(
        rollups.HOURLY_SUMMARY.rebuild(rollups.with_arrival_seq(gold)), output
    )


def rebuild_event_time_summary(gold: DataFrame, output: str) -> DataFrame:
    """Aggregate the gold table by event-time hour, including a count of events processed in a different hour."""
    event_hour, processing_hour = (
        utc_hour(epoch_ms_to_timestamp(col(c)))
        for c in ("timestamp_ms", "processed_at")
    )
    moved_count = count_if(~event_hour.eqNullSafe(processing_hour)).alias(
        "moved_events"
    )
    totals_df = rollups.hourly_totals(
        rollups.with_arrival_seq(gold), moved_count, clock_ms="timestamp_ms"
    )
    return _replace(rollups.HOURLY_SUMMARY.report(totals_df, "moved_events"), output)


def rebuild_company_analytics(business_events: DataFrame, output: str) -> DataFrame:
    """Recompute the per-company rollup from the stored business events."""
    return _replace(
        rollups.COMPANY_ANALYTICS.rebuild(rollups.with_arrival_seq(business_events)),
        output,
    )


def rebuild_event_type_summary(business_events: DataFrame, output: str) -> DataFrame:
    """Recompute the per-type rollup from the stored business events, using their current event types."""
    return _replace(
        rollups.EVENT_TYPE_SUMMARY.rebuild(rollups.with_arrival_seq(business_events)),
        output,
    )


def _replace(df: DataFrame, output: str) -> DataFrame:
    return VersionedTable(Location(df.sparkSession, output)).replace(df)
