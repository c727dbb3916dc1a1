"""Plans that trace records across layers and audit the quality of incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics import data_quality, linkage, lookups, operations
from cupel.jobs.schema_audit import audit_records
from cupel.operators.schema_checks import compute_daily_schema_match_rates
from cupel.plans.wiring import stream_table
from cupel.session import new_scratch_path
from cupel.sources.files import lines_as_records
from cupel.sources.registry import latest_schema
from cupel.sources.tables import read_table
from cupel.streaming.gold import GoldStage
from cupel.streaming.silver import SilverStage


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw topic's throughput and error rate per hour."""
    return operations.hourly_throughput(read_table(spark, data_dir, "raw_log"))


def bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw record counts per day and partition: rejected, duplicate or passed to silver."""
    return operations.reconcile(
        read_table(spark, data_dir, "raw_log"),
        read_table(spark, data_dir, "gold_events"),
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw topic partition for missing or duplicate offsets and incorrectly keyed records."""
    return operations.partition_health(read_table(spark, data_dir, "raw_log"))


def gold_write_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly backlog of validated events waiting for the gold writer, to reveal writer outages."""
    return operations.write_backlog(read_table(spark, data_dir, "gold_events"))


def event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event status for each lookup: processed, rejected, only accepted or never seen."""
    return lookups.event_statuses(
        read_table(spark, data_dir, "event_lookups"),
        read_table(spark, data_dir, "gold_events"),
        read_table(spark, data_dir, "dead_letter_log"),
        read_table(spark, data_dir, "raw_log"),
    )


def trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic through silver into a copy of gold, then trace each lookup across the resulting layers."""
    silver = SilverStage(spark, new_scratch_path(spark, "silver"))
    gold = GoldStage(spark, new_scratch_path(spark, "gold"), keep_summary=False)
    gold.seed(read_table(spark, data_dir, "gold_events"))
    stream_table(data_dir, "raw_log", silver.drain, silver.root)
    gold.drain(silver.topic.stream())
    return lookups.event_traces(
        read_table(spark, data_dir, "event_lookups"),
        read_table(spark, data_dir, "raw_log"),
        silver.dead_letters.read(),
        silver.topic.read(),
        gold.events.read(),
        read_table(spark, data_dir, "archive_objects"),
    )


def archive_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw archive's objects with their sizes and timestamps, plus the total."""
    return lookups.list_objects(read_table(spark, data_dir, "archive_objects"))


def archive_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the archived event for each lookup."""
    return lookups.fetch_events(
        read_table(spark, data_dir, "event_lookups"),
        read_table(spark, data_dir, "archive_objects"),
    )


def archive_fragment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first archived object whose path contains each lookup's search string."""
    return lookups.search_paths(
        read_table(spark, data_dir, "event_lookups"),
        read_table(spark, data_dir, "archive_objects"),
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by cause to identify the most significant producer errors."""
    return data_quality.dead_letter_causes(
        read_table(spark, data_dir, "dead_letter_log")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between records with the same event ID, which keep-first deduplication would hide."""
    return data_quality.conflicting_copies(read_table(spark, data_dir, "raw_log"))


def duplicate_delivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw records that represent the same business event, even if retries changed some of their IDs."""
    return linkage.repeated_deliveries(read_table(spark, data_dir, "raw_log"))


def rule_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the silver and direct rule profiles on the same raw records."""
    return data_quality.compare_profiles(read_table(spark, data_dir, "raw_log"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's quality score by the optional fields missing from its events."""
    return data_quality.field_gaps(read_table(spark, data_dir, "gold_events"))


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's metadata keys, including their coverage and most frequent values."""
    return data_quality.metadata_keys(read_table(spark, data_dir, "gold_events"))


def rollup_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the insert-only event type rollup and the table when event files change event types."""
    records = lines_as_records(read_table(spark, data_dir, "event_lines"))
    return data_quality.type_rollup_drift(
        records, read_table(spark, data_dir, "business_events")
    )


def validate_against_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw record against the latest registered event schema in both lenient and strict modes."""
    schema = latest_schema(read_table(spark, data_dir, "schema_versions"))
    return audit_records(
        read_table(spark, data_dir, "raw_log"),
        schema,
        new_scratch_path(spark, "verdicts"),
    ).verdicts


def schema_version_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily match rate of raw records against each registered schema."""
    return compute_daily_schema_match_rates(
        read_table(spark, data_dir, "raw_log"),
        read_table(spark, data_dir, "schema_versions"),
    )


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed keys and value types, when each first appeared, and whether the latest schema declares them."""
    schema = latest_schema(read_table(spark, data_dir, "schema_versions"))
    return data_quality.schema_drift(read_table(spark, data_dir, "raw_log"), schema)
