"""Compact an archive of one object per event into a few large files per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    octet_length,
    struct,
    when,
)

from cupel.functions.text import non_empty
from cupel.functions.times import utc_day
from cupel.locations import Location
from cupel.operators.decoding import decode_events, is_object
from cupel.operators.dedup import last_per_key
from cupel.session import cached, run_concurrently, materialize
from cupel.sinks.versions import VersionedTable
from cupel.sources.objects import filter_raw_event_objects


def compact_archive(objects: DataFrame, output: str) -> DataFrame:
    """Deduplicate to the latest object per event, quarantine invalid objects, and return a daily report.

    The source is not modified. Retained objects are written to `<output>/events` with their names and full text,
    and the names of invalid objects to `<output>/quarantine`.
    """
    root = Location(objects.sparkSession, output)
    with cached(_annotate_objects(filter_raw_event_objects(objects))) as annotated_df:
        valid_df = annotated_df.filter(isnull("fault")).drop("fault")
        latest_df = last_per_key(valid_df, order=struct("last_modified", "object_name"))
        invalid_df = annotated_df.filter(isnotnull("fault")).select(
            "object_name", "last_modified", "fault"
        )
        compacted_df, _, source_counts_df = run_concurrently(
            root.spark,
            lambda: VersionedTable(
                root / "events", "archive_day", ["event_id"]
            ).replace(latest_df),
            lambda: VersionedTable(root / "quarantine").replace(invalid_df),
            lambda: materialize(_count_source(annotated_df)),
        )
    return _build_report(source_counts_df, compacted_df)


def _annotate_objects(objects: DataFrame) -> DataFrame:
    """Add each object's archive day, event ID and company ID, plus the rejection reason (`fault`) if it is invalid."""
    reject_reason = (
        when(~is_object(), "not a JSON object")
        .when(non_empty("event_id"), None)
        .otherwise("no event id")
    )
    return decode_events(
        objects, ["event_id", "company_id"], payload="object_text"
    ).select(
        utc_day("last_modified").alias("archive_day"),
        "event_id",
        "company_id",
        "object_name",
        "last_modified",
        "object_text",
        reject_reason.alias("fault"),
    )


def _count_source(annotated_df: DataFrame) -> DataFrame:
    return annotated_df.groupBy("archive_day").agg(
        count("*").alias("objects"),
        F.sum(octet_length("object_text")).alias("source_bytes"),
        count("fault").alias("unusable"),
    )


def _build_report(source_counts_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    retained_counts_df = compacted_df.groupBy("archive_day").agg(
        count("*").alias("kept_events"), count_distinct("company_id").alias("companies")
    )
    superseded = (col("objects") - col("unusable") - col("kept_events")).alias(
        "superseded"
    )
    return (
        source_counts_df.join(retained_counts_df, "archive_day", "left")
        .fillna(0)
        .select(
            "archive_day",
            "objects",
            "source_bytes",
            "kept_events",
            "companies",
            superseded,
            "unusable",
        )
    )
