"""Data quality reports that profile incoming events and summarize rule violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from cupel.functions import documents, scores
from cupel.functions.aggregates import sum_if
from cupel.functions.text import all_matching_labels, first_matching_label
from cupel.operators.decoding import decode_events, with_column_computed_once
from cupel.operators.enrichment import build_business_rows
from cupel.operators.joins import join_skewed
from cupel.operators.validation import filter_accepted, check_rules, validate_events
from cupel.rules import DIRECT_RULES, SILVER_RULES, DirectRules, SilverRules
from cupel.session import materialize
from cupel.sources.registry import RecordSchema

# JSON keys compared across duplicates of an event, mapped to their column names.
_COMPARED_FIELDS = {
    "event_type": "event_type",
    "company_id": "company_id",
    "user_id": "user_id",
    "timestamp": "timestamp_ms",
    "ip_address": "ip_address",
    "user_agent": "user_agent",
    "session_id": "session_id",
}


def field_gaps(gold: DataFrame) -> DataFrame:
    """Report each company's missing count per optional field, complete event count and most often missing field."""
    missing_flags = scores.missing_field_flags(scores.stored_metadata_is_blank())
    count_cols = {field: f"no_{field}" for field in missing_flags}
    flagged = gold.select(
        "company_id",
        *(flag.alias(count_cols[field]) for field, flag in missing_flags.items()),
    )
    counts = flagged.groupBy("company_id").agg(
        count("*").alias("event_count"),
        *(count_if(column).alias(column) for column in count_cols.values()),
        count_if(~greatest(*count_cols.values())).alias("complete_events"),
    )
    max_missing = greatest(*count_cols.values())
    top_field = first_matching_label(
        (field, col(column) == max_missing) for field, column in count_cols.items()
    )
    return counts.withColumn("weakest_field", when(max_missing > 0, top_field))


def metadata_keys(gold: DataFrame) -> DataFrame:
    """Profile top-level metadata keys per event type: coverage, and the distinct count and mode of string values."""
    members = documents.parse_members(col("metadata"))
    entries = gold.select("event_type", explode(members).alias("metadata_key", "value"))
    text = when(documents.is_string(col("value")), documents.as_text(col("value")))
    value_counts = entries.groupBy(
        "event_type", "metadata_key", text.alias("text")
    ).agg(count("*").alias("events"))
    key_stats = value_counts.groupBy("event_type", "metadata_key").agg(
        F.sum("events").alias("event_count"),
        count("text").alias("distinct_values"),
        F.min(when(isnotnull("text"), struct(-col("events"), "text")))["text"].alias(
            "top_value"
        ),
    )
    type_counts = gold.groupBy("event_type").agg(count("*").alias("type_events"))
    return join_skewed(
        materialize(key_stats), type_counts, ["event_type"], spread_by=["metadata_key"]
    ).select(
        "event_type",
        "metadata_key",
        "event_count",
        (col("event_count") / col("type_events")).alias("coverage"),
        "distinct_values",
        "top_value",
    )


def schema_drift(raw: DataFrame, schema: RecordSchema) -> DataFrame:
    """Report frequency, first and last seen times, and presence in the schema per top-level key and JSON type."""
    parsed = with_column_computed_once(
        raw, "members", documents.parse_members(documents.utf8_text(col("payload")))
    )
    # An empty object yields one row with a null key, so every object has exactly one row with position 0 or null.
    entries = parsed.filter(isnotnull("members")).select(
        "appended_at",
        posexplode_outer("members").alias("position", "field_name", "value"),
    )
    field_stats = materialize(
        entries.groupBy(
            "field_name", documents.json_type(col("value")).alias("json_kind")
        ).agg(
            count("*").alias("records"),
            count_if(zeroifnull("position") == 0).alias("objects"),
            F.min("appended_at").alias("first_seen_at"),
            F.max("appended_at").alias("last_seen_at"),
        )
    )
    return field_stats.filter(isnotnull("field_name")).select(
        "field_name",
        "json_kind",
        "records",
        (col("records") / field_stats.agg(F.sum("objects")).scalar()).alias("share"),
        "first_seen_at",
        "last_seen_at",
        col("field_name")
        .isin([field.name for field in schema.fields])
        .alias("is_declared"),
    )


def dead_letter_causes(
    dead_letters: DataFrame, rules: SilverRules = SILVER_RULES
) -> DataFrame:
    """Group dead letters by their first validation error under the current rules, or "valid_now" if they pass."""
    cause = coalesce("error_type", lit("valid_now")).alias("error_type")
    return (
        validate_events(dead_letters, ["company_id"], rules)
        .groupBy(cause, col("error_detail").alias("detail"))
        .agg(
            count("*").alias("records"),
            count_distinct("company_id").alias("companies"),
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
            F.min("seq").alias("example_seq"),
        )
    )


def conflicting_copies(raw: DataFrame, rules: SilverRules = SILVER_RULES) -> DataFrame:
    """Return event ids with multiple valid records, and the fields that differ between those duplicates."""
    columns = _COMPARED_FIELDS.values()
    valid = filter_accepted(validate_events(raw, columns, rules)).filter(
        isnotnull("event_id")
    )
    variants = valid.groupBy("event_id", *columns).agg(
        count("*").alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )

    def differs(column: str) -> Column:
        return (F.min(column) != F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    per_event = variants.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        all_matching_labels(
            (key, differs(column)) for key, column in _COMPARED_FIELDS.items()
        ).alias("differing_fields"),
        count("*").alias("variants"),
    )
    return per_event.filter(col("copies") > 1)


def compare_profiles(
    raw: DataFrame,
    silver: SilverRules = SILVER_RULES,
    direct: DirectRules = DIRECT_RULES,
) -> DataFrame:
    """Count records per pair of context labels from the two rule profiles, labelling invalid records "rejected"."""

    def label(context: Column) -> Column:
        return when(isnull("error_type"), context).otherwise("rejected")

    events = decode_events(
        raw,
        ["event_type", "company_id"],
        keys=(*silver.required_keys, *direct.required_keys),
    )
    labelled = check_rules(events, silver).withColumn(
        "silver_context", label(scores.context_by_prefix(silver))
    )
    labelled = check_rules(labelled, direct).withColumn(
        "direct_context", label(scores.context_by_substring(direct))
    )
    label_cols = ("silver_context", "direct_context")
    partial_counts = labelled.groupBy(*label_cols, "event_type", "company_id").agg(
        count("*").alias("records")
    )
    return partial_counts.groupBy(*label_cols).agg(
        F.sum("records").alias("records"),
        count_distinct("event_type").alias("event_types"),
        count_distinct("company_id").alias("companies"),
    )


def type_rollup_drift(records: DataFrame, business_events: DataFrame) -> DataFrame:
    """Compare per-type counts in the insert-only rollup and the table after upserts from `records` change types."""
    loaded = (
        filter_accepted(build_business_rows(records))
        .groupBy("event_id")
        .agg(
            min_by("event_type", "seq").alias("first_loaded"),
            max_by("event_type", "seq").alias("last_loaded"),
        )
    )
    transitions = (
        business_events.join(loaded, "event_id", "full")
        .groupBy(
            coalesce("event_type", "first_loaded").alias("first_type"),
            coalesce("last_loaded", "event_type").alias("current_type"),
        )
        .agg(count("*").alias("ids"))
    )
    exploded = transitions.withColumn(
        "event_type", explode(array_distinct(array("first_type", "current_type")))
    )
    is_first, is_current = (
        col("event_type") == col(name) for name in ("first_type", "current_type")
    )
    conditions = {
        "rollup_count": is_first,
        "table_count": is_current,
        "moved_out": ~is_current,
        "moved_in": ~is_first,
    }
    return exploded.groupBy("event_type").agg(
        *(sum_if(cond, "ids").alias(name) for name, cond in conditions.items())
    )
