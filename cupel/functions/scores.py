"""Column expressions that derive quality scores and business contexts from decoded events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from cupel.functions import documents
from cupel.functions.text import first_matching_label, non_empty
from cupel.rules import (
    DIRECT_RULES,
    OPTIONAL_FIELDS,
    OTHER_CONTEXT,
    SCORE_TYPE,
    SILVER_RULES,
    DirectRules,
    SilverRules,
)

SCORE_SUM_TYPE = "decimal(20,2)"


def stored_metadata_is_blank() -> Column:
    """Check whether the stored `metadata` string is null, invalid JSON or a blank value, regardless of formatting."""
    text = col("metadata")
    # An object is blank if and only if it has no keys, so the common case avoids parsing a variant.
    return when(
        documents.parse_object(text, {}).isNotNull(), ~text.contains('"')
    ).otherwise(documents.is_blank(documents.json_text(documents.parse_value(text))))


def missing_field_flags(metadata_is_blank: Column) -> dict[str, Column]:
    """Return a flag per optional field that is true if the field is missing. Empty strings count as present."""
    return {
        **{field: isnull(field) for field in OPTIONAL_FIELDS},
        "metadata": metadata_is_blank,
    }


def completeness_score(
    metadata_is_blank: Column, rules: SilverRules = SILVER_RULES
) -> Column:
    """Return 1.00 minus a penalty for each missing field, floored at 0."""
    missing_count = sum(
        flag.cast("int") for flag in missing_field_flags(metadata_is_blank).values()
    )
    return greatest(1 - missing_count * rules.gap_penalty, lit(0)).cast(SCORE_TYPE)


def identity_score(rules: DirectRules = DIRECT_RULES) -> Column:
    """Return the base score plus a bonus for each non-empty identifying field, capped at 1."""
    bonus = sum(
        when(non_empty(field), amount).otherwise(0) for field, amount in rules.bonuses
    )
    return least(lit(rules.base_score) + bonus, lit(1)).cast(SCORE_TYPE)


def context_by_prefix(rules: SilverRules = SILVER_RULES) -> Column:
    """Derive the business context from the prefix of `event_type`."""
    event_type = col("event_type")
    cases = (
        (context, event_type.startswith(prefix))
        for prefix, context in rules.context_by_prefix
    )
    return first_matching_label(cases, OTHER_CONTEXT)


def context_by_substring(rules: DirectRules = DIRECT_RULES) -> Column:
    """Derive the business context from the first matching substring rule, for event types that are class names."""
    event_type = col("event_type")
    cases = (
        (context, event_type.contains(substring))
        for substring, context in rules.context_by_substring
    )
    return first_matching_label(cases, OTHER_CONTEXT)


def context_or_other() -> Column:
    """Return `business_context` with nulls replaced by "other", for reports that include unlabelled events."""
    return coalesce("business_context", lit(OTHER_CONTEXT)).alias("business_context")


def company_type_key() -> Column:
    """Build the silver layer's partition key, which is null for events without a company."""
    return concat("company_id", lit("_"), "event_type")


def score_sum(score: Column | str = "data_quality_score") -> Column:
    """Return the exact sum of a group's scores, or 0 if it has none. Unlike a mean, it can be updated incrementally."""
    return coalesce(F.sum(score), lit(0)).cast(SCORE_SUM_TYPE)


def mean_score(total: Column | str, count: Column | str) -> Column:
    """Divide a score total by a count, rounding half-up once. Returns null if the count is 0."""
    return try_divide(total, count).cast(SCORE_TYPE)
