"""Record validation and dead-letter routing.

Checks set `error_type` and `error_detail` without dropping rows, so each record is returned by exactly one of
`filter_accepted` and `dead_letters`. Only the first failure is reported.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    when,
)

from cupel.functions import documents
from cupel.functions.text import all_matching_labels, first_matching_label
from cupel.operators.decoding import (
    decode_events,
    has_key,
    is_object,
    with_column_computed_once,
)
from cupel.rules import (
    SCORE_TYPE,
    SILVER_RULES,
    DirectRules,
    TableSpec,
    Field,
    SilverRules,
)

MALFORMED_JSON = "malformed_json"
MISSING_REQUIRED = "missing_required"
INVALID_EVENT_TYPE = "invalid_event_type"
INVALID_ENVELOPE = "invalid_envelope"
SCHEMA_VIOLATION = "schema_violation"
CONSTRAINT_VIOLATION = "constraint_violation"
UNKNOWN_ROUTE = "unknown_route"

_ERROR_MESSAGES = {
    MALFORMED_JSON: "not exactly one JSON value in UTF-8",
    MISSING_REQUIRED: "required keys are absent",
    INVALID_EVENT_TYPE: "the event type is not accepted",
    INVALID_ENVELOPE: "not an envelope whose headers and stamps are objects",
    SCHEMA_VIOLATION: "fields break the request model",
    CONSTRAINT_VIOLATION: "columns break the limits of the table",
    UNKNOWN_ROUTE: "no ingestion route has this path",
}


def validate_events(
    records: DataFrame,
    columns: Iterable[str] = (),
    rules: SilverRules | DirectRules = SILVER_RULES,
) -> DataFrame:
    """Decode `event_id`, `event_type` and `columns`, and validate each record against a rule profile."""
    return check_rules(
        decode_events(
            records, ("event_id", "event_type", *columns), keys=rules.required_keys
        ),
        rules,
    )


def check_rules(events: DataFrame, rules: SilverRules | DirectRules) -> DataFrame:
    """Check that decoded records are valid JSON and have the profile's required keys and an allowed event type.

    Required keys are only checked for presence: null values pass and are left to the target table's constraints.
    `error_detail` holds the missing keys or the rejected event type.
    """
    missing_keys = all_matching_labels(
        (key, ~has_key(key)) for key in rules.required_keys
    )
    invalid_type = isnull("event_type")
    if rules.event_types is not None:
        invalid_type |= ~col("event_type").isin(*rules.event_types)
    first_error = first_matching_label(
        [
            (MALFORMED_JSON, _is_malformed()),
            (MISSING_REQUIRED, missing_keys != ""),
            (INVALID_EVENT_TYPE, invalid_type),
        ]
    )
    error_type = col("error_type")
    detail = when(error_type == MISSING_REQUIRED, missing_keys).when(
        error_type == INVALID_EVENT_TYPE, col("event_type")
    )
    return events.withColumn("error_type", first_error).withColumn(
        "error_detail", detail
    )


def decode_for_table(records: DataFrame, table: TableSpec) -> DataFrame:
    """Decode records that already contain all of a table's columns, and validate them against its constraints."""
    events = decode_events(records, table.columns)
    flagged = events.withColumns(
        {"error_type": when(_is_malformed(), MALFORMED_JSON), "error_detail": lit(None)}
    )
    return check_constraints(flagged, table)


def check_constraints(events: DataFrame, table: TableSpec) -> DataFrame:
    """Flag otherwise valid events that violate the table's not-null, length or range constraints.

    `error_detail` lists the violating columns in alphabetical order.
    """
    fields = sorted(table.fields, key=lambda field: field.name)
    violations = nullif(
        all_matching_labels(
            (field.name, _violates_constraints(field)) for field in fields
        ),
        lit(""),
    )
    with_error_detail = events.withColumns(
        {
            "error_detail": when(isnull("error_type"), violations).otherwise(
                col("error_detail")
            ),
            "data_quality_score": col("data_quality_score").try_cast(SCORE_TYPE),
        }
    )
    first_error = coalesce(
        "error_type", when(isnotnull("error_detail"), CONSTRAINT_VIOLATION)
    )
    return with_column_computed_once(with_error_detail, "error_type", first_error)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed every check."""
    return validated.filter(isnull("error_type")).drop("error_type", "error_detail")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed a check, with a human-readable `error_message`."""
    error_type = col("error_type")
    description = first_matching_label(
        (text, error_type == name) for name, text in _ERROR_MESSAGES.items()
    )
    message = concat_ws(": ", description, "error_detail")
    return validated.filter(error_type.isNotNull()).withColumn("error_message", message)


def dead_letters(validated: DataFrame) -> DataFrame:
    """Convert rejected topic records to dead-letter rows, preserving the raw payload bytes."""
    return filter_rejected(validated).select(
        "seq",
        "event_id",
        col("payload").cast("binary").alias("raw_event"),
        "error_type",
        "error_detail",
        "error_message",
        col("appended_at").alias("created_at"),
    )


def select_routing_columns(validated: DataFrame, *columns: Column | str) -> DataFrame:
    """Prune validated topic records to the columns `dead_letters` needs, plus `columns`, before caching.

    The payload is kept only for rejected records.
    """
    payload = when(isnotnull("error_type"), col("payload")).alias("payload")
    return validated.select(
        "seq", "appended_at", "error_type", "error_detail", payload, *columns
    )


def count_validation_outcomes(validated: DataFrame) -> DataFrame:
    """Return a single row with the total, accepted and rejected record counts."""
    return validated.agg(
        count("*").alias("consumed_records"),
        count_if(isnull("error_type")).alias("accepted_records"),
        count("error_type").alias("refused_records"),
    )


def _is_malformed() -> Column:
    return ~is_object() & documents.parse_value(col("json_text")).isNull()


def _violates_constraints(field: Field) -> Column:
    value = col(field.name)
    is_invalid = value.isNull() if field.required else lit(False)
    if field.max_length is not None:
        is_invalid |= length(value) > field.max_length
    if field.data_type == SCORE_TYPE:
        is_invalid |= value.isNotNull() & value.try_cast(SCORE_TYPE).isNull()
    return is_invalid
