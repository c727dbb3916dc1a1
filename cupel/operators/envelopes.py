"""Parse and validate message envelopes: `{"data": {...}, "headers": {"type": ..., <stamps>}}`.

These expressions operate on a variant column named `envelope`.
"""

from __future__ import annotations

from dataclasses import asdict, astuple
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, unix_millis, when

from cupel.functions import documents
from cupel.functions.text import first_matching_label, stable_id
from cupel.operators.decoding import with_column_computed_once
from cupel.operators.models import (
    check_optional_field,
    required,
    build_violations_array,
)
from cupel.operators.validation import INVALID_ENVELOPE, MALFORMED_JSON
from cupel.rules import STAMPS, UNKNOWN_COMPANY, UNKNOWN_TYPE, StampKeys


def is_readable(envelope: Column, stamps: StampKeys = STAMPS) -> Column:
    """Check that the envelope is a JSON object and that its headers and stamps, if present, are also objects."""
    paths = [("headers",), *(("headers", stamp) for stamp in astuple(stamps))]
    checks = (
        documents.is_object(envelope, *path)
        | documents.get_member(envelope, *path).isNull()
        for path in paths
    )
    return reduce(and_, checks, documents.is_object(envelope))


def flag_invalid_envelopes(df: DataFrame, stamps: StampKeys = STAMPS) -> DataFrame:
    """Set `error_type` on rows whose envelope is malformed JSON or has an invalid structure."""
    envelope = col("envelope")
    error_type = first_matching_label(
        [
            (MALFORMED_JSON, envelope.isNull()),
            (INVALID_ENVELOPE, ~is_readable(envelope, stamps)),
        ]
    )
    return df.withColumns(
        {"error_type": error_type, "error_detail": lit(None).cast("string")}
    )


def parse_envelope_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into an `envelope` column, which is null if the line is not valid JSON."""
    return with_column_computed_once(
        lines, "envelope", documents.parse_value(documents.utf8_text(col("line_text")))
    )


def envelope_fields(*names: str, stamps: StampKeys = STAMPS) -> list[Column]:
    """Extract the named event columns from an envelope. Defaults apply to missing keys, not to explicit nulls."""
    header_paths = {
        "event_type": ("type",),
        "target_subscription": ("targetSubscription",),
        "user_id": (stamps.context, "userId"),
        "company_id": (stamps.context, "accountId"),
        "platform": (stamps.context, "requestPlatform"),
        "source_timestamp": (stamps.time, "dispatchedAt"),
        "message_id": (stamps.message, "id"),
        "tracked_device": (stamps.device, "trackedDevice"),
    }
    defaults = {"event_type": UNKNOWN_TYPE, "company_id": UNKNOWN_COMPANY}
    envelope = col("envelope")

    def extract_field(name: str) -> Column:
        if name == "source_timestamp":
            return documents.as_integer(
                documents.get_member(envelope, "headers", *header_paths[name])
            )
        return documents.as_text(
            envelope, "headers", *header_paths[name], if_absent=defaults.get(name)
        )

    return [extract_field(name).alias(name) for name in names]


def bronze_document(
    timestamp_col: str,
    ip_address: Column,
    user_agent: Column,
    stamps: StampKeys = STAMPS,
) -> Column:
    """Serialize a bronze event as JSON with flattened headers, ingestion metadata and the original envelope."""
    return documents.document_text(
        "event_id",
        *envelope_fields("event_type", "user_id", "company_id", stamps=stamps),
        unix_millis(timestamp_col).alias("timestamp"),
        *envelope_fields(
            "source_timestamp",
            "target_subscription",
            "message_id",
            "platform",
            "tracked_device",
            stamps=stamps,
        ),
        ip_address.alias("ip_address"),
        user_agent.alias("user_agent"),
        lit(None).alias("session_id"),
        col("envelope").alias("original_event"),
    )


def ingest_envelope_lines(lines: DataFrame, stamps: StampKeys = STAMPS) -> DataFrame:
    """Assign each line an `event_id`, plus a bronze `document` if valid or `error_type` and `raw_text` if not."""
    lineage_cols = [
        name
        for name in ("seq", "file_name", "line_no", "line_hash")
        if name in lines.columns
    ]
    validated_df = flag_invalid_envelopes(
        parse_envelope_lines(lines), stamps
    ).withColumn("event_id", stable_id(*lineage_cols))
    is_valid = isnull("error_type")
    return validated_df.select(
        *lineage_cols,
        "loaded_at",
        "event_id",
        "error_type",
        "error_detail",
        when(
            is_valid, bronze_document("loaded_at", lit(None), lit(None), stamps)
        ).alias("document"),
        when(~is_valid, col("line_text")).alias("raw_text"),
    )


def envelope_violations(stamps: StampKeys = STAMPS) -> Column:
    """Return all of an envelope's schema violations as (`field`, `problem`) structs.

    This check is stricter than ingestion, which only requires an envelope to pass `is_readable`.
    """
    envelope = col("envelope")
    has_body, has_data, has_headers = (
        documents.is_object(envelope, *keys) for keys in ((), ("data",), ("headers",))
    )

    def get_field(*keys: str) -> Column:
        return documents.get_member(envelope, *keys)

    field_errors = {
        "envelope": when(~has_body, "malformed"),
        "data": when(
            has_body & ~has_data, required(get_field("data"), documents.is_object)
        ),
        "headers": when(
            has_body & ~has_headers, required(get_field("headers"), documents.is_object)
        ),
        "data.id": when(
            has_data, required(get_field("data", "id"), documents.is_string)
        ),
        "data.amount": check_optional_field(
            get_field("data", "amount"),
            lambda value: documents.json_type(value) == "number",
        ),
    }
    for key in ("type", "targetSubscription"):
        field_errors[f"headers.{key}"] = when(
            has_headers, required(get_field("headers", key), documents.is_string)
        )
    for name, key in asdict(stamps).items():
        field_errors[f"{name}_stamp"] = check_optional_field(
            get_field("headers", key), documents.is_object
        )
    return build_violations_array(field_errors)
