"""Plans that run a maintenance job and return its report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cupel.analytics.dashboards import monthly_company_totals
from cupel.functions.times import utc_day
from cupel.jobs import gold_upkeep, rebuilds
from cupel.jobs.compaction import compact_archive
from cupel.jobs.erasure import erase_companies
from cupel.jobs.retention import expire_records
from cupel.jobs.strict_scan import scan_strictly
from cupel.locations import Location
from cupel.operators.dedup import last_per_key
from cupel.plans.wiring import HOURLY_COLUMNS, stream_table
from cupel.rules import RETENTION_DAYS
from cupel.session import new_scratch_path
from cupel.sources.tables import read_table, table_path
from cupel.streaming.ingestion import TopicMirror
from cupel.streaming.layers import MedallionPipeline

RETENTION_AS_OF = datetime(2025, 4, 7, 12, tzinfo=UTC)
LIVE_RETENTION_AS_OF = datetime(2025, 5, 2, 12, tzinfo=UTC)
DEPARTED_COMPANIES = ("co_v4t8r1",)


def bronze_to_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid event counts and completeness per company, event type and hour from the raw topic."""
    raw = read_table(spark, data_dir, "raw_log")
    return rebuilds.backfill_hourly_summary(
        raw, new_scratch_path(spark, "hourly-summary")
    ).select(*HOURLY_COLUMNS)


def hourly_summary_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly summary by event time, so late-arriving events are counted in the correct hour."""
    gold = read_table(spark, data_dir, "gold_events")
    return rebuilds.rebuild_event_time_summary(
        gold, new_scratch_path(spark, "hourly-summary")
    )


def company_analytics_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-company rollup from the stored business events."""
    events = read_table(spark, data_dir, "business_events")
    return rebuilds.rebuild_company_analytics(
        events, new_scratch_path(spark, "company-analytics")
    )


def event_type_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event type rollup from the stored business events."""
    events = read_table(spark, data_dir, "business_events")
    return rebuilds.rebuild_event_type_summary(
        events, new_scratch_path(spark, "event-type-summary")
    )


def gold_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the gold table by insertion month, and report totals per month and company from the result."""
    gold = read_table(spark, data_dir, "gold_events")
    return monthly_company_totals(
        gold_upkeep.partition_by_month(gold, new_scratch_path(spark, "gold-by-month"))
    )


def rescore_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the gold table rescored with the current rules, and return the changed rows."""
    return gold_upkeep.rescore(
        read_table(spark, data_dir, "gold_events"),
        new_scratch_path(spark, "gold-rescored"),
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw archive into a few files per day, and return a report covering every object."""
    return compact_archive(
        read_table(spark, data_dir, "archive_objects"),
        new_scratch_path(spark, "compacted"),
    )


def retention_expire(
    spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_AS_OF
) -> DataFrame:
    """Copy the topics without records past their retention period, and report what was dropped."""
    topic_names = ("raw_log", "silver_log", "dead_letter_log")
    topics = {name: Location(spark, table_path(data_dir, name)) for name in topic_names}
    return expire_records(topics, new_scratch_path(spark, "retained"), as_of)


def expire_live_topics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LIVE_RETENTION_AS_OF,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
) -> DataFrame:
    """Run the full pipeline on the raw topic, applying retention to its topics as it runs, and count retained rows."""
    pipeline = MedallionPipeline(
        spark, new_scratch_path(spark, "layers"), intake=TopicMirror, analytics=True
    )

    def drain_and_expire(raw: DataFrame) -> None:
        pipeline.drain(raw)
        pipeline.expire(as_of, retention_days)

    stream_table(data_dir, "raw_log", drain_and_expire, pipeline.root, min_batches=2)
    timestamps = {
        "bronze": pipeline.bronze.topic.read().select("appended_at"),
        "silver": pipeline.silver.topic.read().select("appended_at"),
        "dead_letter": pipeline.silver.dead_letters.read().select("created_at"),
        "analytics": last_per_key(
            pipeline.analytics.topic.read(), ["record_key"]
        ).select("appended_at"),
        "gold": pipeline.gold.events.read().select("created_at"),
    }
    days = (
        df.select(lit(name).alias("layer"), utc_day(df[0]).alias("log_day"))
        for name, df in timestamps.items()
    )
    return (
        reduce(DataFrame.union, days)
        .groupBy("layer", "log_day")
        .agg(count("*").alias("kept_records"))
    )


def erase_company_data(
    spark: SparkSession, data_dir: str, company_ids: Sequence[str] = DEPARTED_COMPANIES
) -> DataFrame:
    """Write the event tables, rollups and archive without the given companies' events, and report what was erased."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("gold_events", "business_events", "archive_objects")
    )
    return erase_companies(*tables, company_ids, new_scratch_path(spark, "erased"))


def jsonl_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the event files with no invalid lines, and return a per-file report."""
    return scan_strictly(
        read_table(spark, data_dir, "event_lines"),
        new_scratch_path(spark, "strict-scan"),
    )
