"""Plans for the direct load, which writes events straight to the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions import documents
from cupel.plans.wiring import load_table, stream_table
from cupel.session import new_scratch_path
from cupel.sources.files import lines_as_records, read_json_lines
from cupel.sources.objects import objects_as_records
from cupel.sources.tables import read_table
from cupel.streaming.direct import (
    PROCESSED_EVENT_SCHEMA,
    ArchiveOnlyLoad,
    DirectLoad,
    ExportOnlyLoad,
)
from cupel.streaming.ingestion import ArchiveIngestion


def direct_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event files into a copy of the business tables, and return the event table."""
    stage = _create_seeded_load(spark, data_dir)
    load_table(data_dir, "event_lines", stage, lines_as_records)
    return stage.events.read()


def direct_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into a copy of the business tables, and return the event table."""
    stage = _create_seeded_load(spark, data_dir)
    stream_table(data_dir, "raw_log", stage.drain, stage.root)
    return stage.events.read()


def direct_load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw archive into a copy of the business tables, and return the upserted rows."""
    stage = _create_seeded_load(spark, data_dir)
    batch = load_table(data_dir, "archive_objects", stage, objects_as_records)
    return stage.events.changed_in(batch).select(
        "event_id",
        col("_inserted").alias("inserted"),
        "event_type",
        "company_id",
        "user_id",
        "timestamp_ms",
        "business_context",
        "data_quality_score",
        "created_at",
        "updated_at",
    )


def requests_to_business_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive batch requests, load the archived files into empty business tables, and return the company rollup."""
    ingestion = ArchiveIngestion(spark, new_scratch_path(spark, "raw-archive"))
    stage = DirectLoad(
        spark,
        new_scratch_path(spark, "business"),
        read_table(spark, data_dir, "schema_versions"),
    )
    load_table(data_dir, "api_requests", ingestion)
    stage.load(
        lines_as_records(read_json_lines(spark, ingestion.archive.location.path))
    )
    return stage.companies.read()


def enriched_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive enriched events by day, and read back the latest record per day and event ID."""
    stage = ArchiveOnlyLoad(spark, new_scratch_path(spark, "enriched-archive"))
    load_table(data_dir, "event_lines", stage, lines_as_records)
    columns = (
        "event_id",
        "object_key",
        "event_type",
        "processed_at",
        "rules_version",
        "partition_key",
        "data_quality_score",
        "business_context",
    )
    archived = stage.archive.current("source_seq", *columns)
    return archived.select(col("source_seq").cast("bigint").alias("seq"), *columns)


def processed_events_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every event accepted by the direct load as JSON Lines, and read back the exported events."""
    stage = ExportOnlyLoad(spark, new_scratch_path(spark, "export"))
    load_table(data_dir, "event_lines", stage, lines_as_records)
    return stage.export.read(PROCESSED_EVENT_SCHEMA).select(
        col("source_seq").cast("bigint").alias("seq"),
        "event_id",
        "event_type",
        "company_id",
        "user_id",
        col("timestamp").cast("bigint").alias("timestamp_ms"),
        "message_id",
        documents.as_text(col("original_event"), "data", "id").alias("data_id"),
        "processed_at",
        "partition_key",
        "data_quality_score",
        "business_context",
    )


def _create_seeded_load(spark: SparkSession, data_dir: str) -> DirectLoad:
    stage = DirectLoad(
        spark,
        new_scratch_path(spark, "business"),
        read_table(spark, data_dir, "schema_versions"),
    )
    stage.seed(read_table(spark, data_dir, "business_events"))
    return stage
