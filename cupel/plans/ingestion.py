"""Plans that ingest requests and backfill files into the bronze layer, or report why they were rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, json_object_keys, size

from cupel.analytics import operations
from cupel.functions import documents
from cupel.operators import envelopes, requests
from cupel.operators.decoding import decode_events
from cupel.operators.joins import join_skewed
from cupel.plans.wiring import load_table
from cupel.rules import COLLECT_ROUTE, EVENTS_ROUTE
from cupel.session import new_scratch_path
from cupel.sources.tables import read_table
from cupel.streaming.ingestion import (
    ArchiveIngestion,
    EnvelopeBackfill,
    RequestIngestion,
)

_COLLECTED_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "company_id",
    "timestamp_ms",
    "source_timestamp",
    "target_subscription",
    "message_id",
    "platform",
    "tracked_device",
    "ip_address",
    "user_agent",
)

_ARCHIVED_EVENT_SCHEMA = """
    request_id bigint, element_no int, event_id string, event_type string, company_id string, timestamp bigint,
    original_event variant
"""


def collect_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish batch request envelopes to the bronze topic, and return the events decoded from it."""
    ingestion = RequestIngestion(
        spark, new_scratch_path(spark, "bronze"), COLLECT_ROUTE
    )
    load_table(data_dir, "api_requests", ingestion)
    published = decode_events(ingestion.topic.read(), _COLLECTED_COLUMNS)
    return published.select("request_id", "element_no", *_COLLECTED_COLUMNS)


def collect_to_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive batch request envelopes by day, and read back the archived events."""
    ingestion = ArchiveIngestion(spark, new_scratch_path(spark, "raw-archive"))
    load_table(data_dir, "api_requests", ingestion)
    envelope = col("original_event")
    return ingestion.archive.read(_ARCHIVED_EVENT_SCHEMA).select(
        "request_id",
        "element_no",
        "event_id",
        "folder",
        "object_key",
        "event_type",
        "company_id",
        col("timestamp").alias("timestamp_ms"),
        documents.as_text(envelope, "data", "id").alias("data_id"),
        documents.as_number(
            documents.get_member(envelope, "data", "amount"), "double"
        ).alias("amount"),
    )


def flat_requests_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish single-event requests that match the request schema, and return the events decoded from the topic."""
    ingestion = RequestIngestion(spark, new_scratch_path(spark, "bronze"), EVENTS_ROUTE)
    load_table(data_dir, "api_requests", ingestion)
    event_columns = (
        "event_id",
        "event_type",
        "user_id",
        "company_id",
        "timestamp_ms",
        "metadata",
    )
    client_columns = ("ip_address", "user_agent", "session_id")
    published = decode_events(ingestion.topic.read(), (*event_columns, *client_columns))
    metadata_size = size(json_object_keys("metadata")).alias("metadata_size")
    return published.select(
        "request_id", *event_columns, metadata_size, *client_columns
    )


def replay_envelope_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bronze topic from envelope files, and return the published events with per-file event counts."""
    backfill = EnvelopeBackfill(spark, new_scratch_path(spark, "bronze"))
    load_table(data_dir, "envelope_lines", backfill)
    with_line_counts = join_skewed(
        backfill.topic.read(), backfill.line_counts(), ["file_name"], spread_by=["seq"]
    )
    columns = (
        "event_id",
        "event_type",
        "company_id",
        "user_id",
        "message_id",
        "source_timestamp",
        "timestamp_ms",
    )
    return decode_events(with_line_counts, columns).select(
        col("line_seq").alias("seq"),
        "file_name",
        "line_no",
        *columns,
        col("accepted_lines").alias("file_events"),
    )


def collect_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a receipt for each batch request with the accepted elements, their IDs and the rejected count."""
    return requests.build_batch_receipts(read_table(spark, data_dir, "api_requests"))


def flat_request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for each rejected single-event request."""
    validated = requests.validate_flat_requests(
        read_table(spark, data_dir, "api_requests")
    )
    return validated.select(
        "request_id", inline("violations").alias("field_name", "problem")
    )


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all envelope schema violations for each line of the backfill files."""
    lines = envelopes.parse_envelope_lines(
        read_table(spark, data_dir, "envelope_lines")
    )
    violations = inline(envelopes.envelope_violations()).alias("field_path", "problem")
    return lines.select("seq", violations, "file_name", "line_no")


def dedup_client_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client retries, keeping the first envelope per message even though each would get a new event ID."""
    return operations.distinct_messages(read_table(spark, data_dir, "api_requests"))


def dispatch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dispatch-to-ingestion latency per day and platform."""
    return operations.dispatch_lags(read_table(spark, data_dir, "api_requests"))
