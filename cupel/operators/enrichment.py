"""Validate and enrich topic records using the silver or direct rule profile.

Processing time comes from each record's `appended_at` rather than the wall clock, so replays are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_millis, when

from cupel.functions import documents, scores
from cupel.operators.decoding import has_key
from cupel.operators.validation import check_constraints, validate_events
from cupel.rules import (
    BUSINESS_EVENTS,
    DIRECT_RULES,
    OPTIONAL_FIELDS,
    SILVER_RULES,
    UNKNOWN_COMPANY,
    DirectRules,
    SilverRules,
)

SILVER_ENRICHMENT_COLUMNS = (
    "processed_at",
    "data_quality_score",
    "partition_key",
    "business_context",
)
DIRECT_ENRICHMENT_COLUMNS = (*SILVER_ENRICHMENT_COLUMNS, "rules_version")


def apply_silver_rules(
    records: DataFrame, rules: SilverRules = SILVER_RULES
) -> DataFrame:
    """Validate raw records and add processing time, completeness score, company-type key and prefix-based context."""
    validated_df = validate_events(
        records, ("company_id", "timestamp_ms", "metadata", *OPTIONAL_FIELDS), rules
    )
    return validated_df.withColumns(
        {
            "processed_at": unix_millis("appended_at"),
            "data_quality_score": scores.completeness_score(
                documents.is_blank(col("metadata")), rules
            ),
            "partition_key": scores.company_type_key(),
            "business_context": scores.context_by_prefix(rules),
        }
    )


def apply_direct_rules(
    records: DataFrame, rules: DirectRules = DIRECT_RULES
) -> DataFrame:
    """Validate records and add direct-load columns, including identity score, company key and substring context."""
    validated_df = validate_events(
        records, ("company_id", "user_id", "timestamp_ms", "metadata"), rules
    )
    return validated_df.withColumns(
        {
            "processed_at": unix_millis("appended_at"),
            "data_quality_score": scores.identity_score(rules),
            "partition_key": when(has_key("company_id"), col("company_id")).otherwise(
                UNKNOWN_COMPANY
            ),
            "business_context": scores.context_by_substring(rules),
            "rules_version": lit(rules.version),
        }
    )


def build_business_rows(
    records: DataFrame, rules: DirectRules = DIRECT_RULES
) -> DataFrame:
    """Apply the direct rules, then check the business event table's constraints."""
    return check_constraints(apply_direct_rules(records, rules), BUSINESS_EVENTS)


def silver_document() -> Column:
    """Serialize a silver event as JSON with all input fields, including undeclared ones, and the silver columns."""
    return documents.with_members(
        col("json_text"), {name: col(name) for name in SILVER_ENRICHMENT_COLUMNS}
    )


def direct_document() -> Column:
    """Serialize a direct-load event as one JSON line with all input fields, enrichment columns and `source_seq`."""
    enrichment_cols = {name: col(name) for name in DIRECT_ENRICHMENT_COLUMNS}
    return documents.with_members(
        col("json_text"), {**enrichment_cols, "source_seq": col("seq")}
    )
