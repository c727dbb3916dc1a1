"""Plans that process events through the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cupel.analytics import operations
from cupel.locations import Location
from cupel.operators import upserts
from cupel.operators.validation import filter_accepted, dead_letters, decode_for_table
from cupel.plans.wiring import HOURLY_COLUMNS, load_table, stream_table
from cupel.rules import GOLD_EVENTS
from cupel.session import materialize, new_scratch_path
from cupel.sinks.versions import VersionedTable
from cupel.sources.tables import read_table
from cupel.streaming.gold import GapFill, GoldStage
from cupel.streaming.layers import MedallionPipeline, RecoveryDrill
from cupel.streaming.redrive import REPAIR_COLUMNS, DeadLetterRedrive
from cupel.streaming.silver import SILVER_COLUMNS, SilverStage, start_dead_letters

_DEAD_LETTER_SCHEMA = "seq bigint, event_id string, raw_event binary, error_type string, error_message string, created_at timestamp"

_SELECTIVE_READS = {
    "company": {"company_id": "co_w6n3z5"},
    "period": {
        "start": datetime(2025, 3, 23, tzinfo=UTC),
        "end": datetime(2025, 3, 25, tzinfo=UTC),
    },
    "company_period": {
        "company_id": "co_k7m2q9",
        "start": datetime(2025, 3, 20, tzinfo=UTC),
        "end": datetime(2025, 3, 27, tzinfo=UTC),
    },
}


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into the silver layer, and return the silver events."""
    stage = SilverStage(spark, new_scratch_path(spark, "silver"))
    stream_table(data_dir, "raw_log", stage.drain, stage.root)
    return stage.topic.read().select("seq", *SILVER_COLUMNS)


def bronze_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rejected raw records into a dead-letter table, and return that table."""
    root = Location(spark, new_scratch_path(spark, "dead-letters"))
    table = (root / "dead_letters").path
    checkpoint = (root / "_checkpoints").path
    stream_table(
        data_dir,
        "raw_log",
        lambda raw: start_dead_letters(raw, table, checkpoint).awaitTermination(),
        root,
    )
    return spark.read.schema(_DEAD_LETTER_SCHEMA).parquet(table)


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair recoverable dead letters, republish those missing from gold, and return the redriven records."""
    stage = DeadLetterRedrive(
        spark,
        new_scratch_path(spark, "bronze"),
        read_table(spark, data_dir, "gold_events"),
    )
    load_table(data_dir, "dead_letter_log", stage)
    return stage.redriven.read().select("event_id", "seq", *REPAIR_COLUMNS)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the silver topic into a copy of the gold table, and return that table."""
    stage = GoldStage(spark, new_scratch_path(spark, "gold"))
    stage.seed(read_table(spark, data_dir, "gold_events"))
    stream_table(data_dir, "silver_log", stage.drain, stage.root)
    return stage.events.read()


def requests_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream captured requests through bronze, silver and gold, and return the gold hourly summary."""
    pipeline = MedallionPipeline(spark, new_scratch_path(spark, "layers"))
    stream_table(
        data_dir, "api_requests", pipeline.drain, pipeline.root, order="received_at"
    )
    return pipeline.gold.summary.read().select(*HOURLY_COLUMNS)


def bronze_to_gold_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic to gold with a mid-batch restart in each stage, and return each record's destination."""
    drill = RecoveryDrill(spark, new_scratch_path(spark, "drill"))
    stream_table(data_dir, "raw_log", drill.drain, drill.root, min_batches=2)
    return drill.destinations()


def live_gold_selective_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the silver topic into a copy of gold, then query the live table by company, by time range and by both."""
    stage = GoldStage(spark, new_scratch_path(spark, "gold"), keep_summary=False)
    stage.seed(read_table(spark, data_dir, "gold_events"))
    stream_table(data_dir, "silver_log", stage.drain, stage.root, min_batches=2)
    columns = (
        "event_id",
        "event_type",
        "company_id",
        "user_id",
        "timestamp_ms",
        *GOLD_EVENTS.refreshed,
    )
    results = (
        stage.events.select(**filters).select(
            lit(name).alias("read_name"), *columns, "created_at", "updated_at"
        )
        for name, filters in _SELECTIVE_READS.items()
    )
    return reduce(DataFrame.union, results)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing events from the silver topic into a copy of gold, and return it with inserted rows flagged."""
    stage = GapFill(spark, new_scratch_path(spark, "gold"), keep_summary=False)
    stage.seed(read_table(spark, data_dir, "gold_events"))
    batch = load_table(data_dir, "silver_log", stage)
    existing = stage.events.read(before=batch).withColumn("inserted", lit(False))
    inserted = stage.events.changed_in(batch).withColumnRenamed("_inserted", "inserted")
    return existing.union(inserted.select(existing.columns)).select(
        "event_id",
        "inserted",
        "event_type",
        "company_id",
        "user_id",
        "timestamp_ms",
        "processed_at",
        "data_quality_score",
        "business_context",
        "created_at",
    )


def gold_constraint_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine silver records that the gold table would reject, and return them with the violating columns."""
    rejects = dead_letters(
        decode_for_table(read_table(spark, data_dir, "silver_log"), GOLD_EVENTS)
    )
    quarantined = VersionedTable(
        Location(spark, new_scratch_path(spark, "gold-rejects"))
    ).replace(rejects)
    return quarantined.select(
        "seq",
        "event_id",
        "error_type",
        coalesce("error_detail", lit("")).alias("violations"),
    )


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each accepted silver record as an insert, update or no-op against the gold table."""
    validated = decode_for_table(read_table(spark, data_dir, "silver_log"), GOLD_EVENTS)
    records = materialize(
        filter_accepted(validated).select("seq", "event_id", *GOLD_EVENTS.refreshed)
    )
    return upserts.change_feed(
        records, read_table(spark, data_dir, "gold_events"), GOLD_EVENTS
    ).select(
        "seq",
        "event_id",
        "change_kind",
        col("before.data_quality_score").alias("old_score"),
        col("after.data_quality_score").alias("new_score"),
        col("before.business_context").alias("old_context"),
        col("after.business_context").alias("new_context"),
    )


def gold_sink_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gold table's size and business contexts after the silver load, with the applied record count."""
    return operations.load_statistics(
        read_table(spark, data_dir, "silver_log"),
        read_table(spark, data_dir, "gold_events"),
    )
