"""Validate topic records against schemas from the schema registry."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    every,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from cupel.functions import documents
from cupel.functions.aggregates import sum_if
from cupel.functions.text import all_matching_labels
from cupel.functions.times import utc_day
from cupel.operators.decoding import with_column_computed_once
from cupel.operators.joins import join_skewed
from cupel.session import materialize
from cupel.sources.registry import RecordSchema

# Maps each JSON type declaration supported by lenient validation to the value types it accepts.
_ACCEPTED_KINDS = {
    '"string"': ["string"],
    '"long"': ["integer"],
    '["null","string"]': ["null", "string"],
}


def check_against_schema(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """List each record's missing fields, mistyped fields, and fields that fail only strict validation.

    Lenient validation covers strings, longs and nullable strings. Strict validation adds enums, string maps and
    logical types.
    """
    parsed_df, values = _with_parsed_values(
        records, (field.name for field in schema.fields)
    )
    missing, mistyped = _lenient_violations(schema, values)
    strict_errors = all_matching_labels(
        (
            field.name,
            values[field.name].isNotNull()
            & ~_matches_type_strict(values[field.name], field.declared),
        )
        for field in schema.fields
    )
    violations_df = parsed_df.select(
        "seq",
        missing.alias("missing_fields"),
        mistyped.alias("mistyped_fields"),
        strict_errors.alias("strict_fields"),
    )
    is_valid = (col("missing_fields") == "") & (col("mistyped_fields") == "")
    return violations_df.withColumns(
        {
            "is_valid": is_valid,
            "is_strictly_valid": is_valid & (col("strict_fields") == ""),
        }
    )


def compute_daily_schema_match_rates(
    records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the daily fraction of records that pass lenient validation for each parseable registry schema.

    Records are aggregated by shape (their keys and value types). Shapes are then joined to the schema fields on
    field name, so the registry can be of any size.
    """
    schemas = materialize(_declared_fields(registry))
    shapes = materialize(_count_daily_shapes(records))
    shape_fields = shapes.select("log_day", "shape_id", "records", inline("shape"))
    matched_fields = join_skewed(
        shape_fields,
        schemas.select("schema_id", "required", inline("fields")),
        ["key"],
        ["shape_id"],
    )
    allowed_types = create_map(
        *(lit(part) for entry in _ACCEPTED_KINDS.items() for part in entry)
    )[col("declared")]
    has_required_fields = count_if("is_required") == col("required")
    shape_results = matched_fields.groupBy(
        "schema_id", "required", "log_day", "shape_id", "records"
    ).agg(
        (
            has_required_fields
            & every(allowed_types.isNull() | array_contains(allowed_types, col("kind")))
        ).alias("fits")
    )
    match_counts = shape_results.groupBy("schema_id", "log_day").agg(
        F.sum("records").alias("met"), sum_if(col("fits"), "records").alias("fitting")
    )

    daily_totals = shapes.groupBy("log_day").agg(
        F.sum("records").alias("records"),
        sum_if(isnotnull("shape"), "records").alias("objects"),
    )
    totals_array = daily_totals.agg(
        collect_list(struct(*daily_totals.columns))
    ).scalar()
    schema_days = (
        schemas.drop("fields")
        .withColumn("days", totals_array)
        .select("*", inline("days"))
        .drop("days")
    )
    # An object that shares no keys with a schema is valid only if the schema has no required fields.
    unmatched_valid_count = when(
        col("required") == 0, col("objects") - zeroifnull("met")
    ).otherwise(0)
    valid_count = (zeroifnull("fitting") + unmatched_valid_count).alias(
        "fitting_records"
    )
    daily_matches = schema_days.join(
        match_counts, ["schema_id", "log_day"], "left"
    ).select(
        "schema_id", "log_day", "subject", "schema_version", "records", valid_count
    )
    return daily_matches.withColumn("fit_rate", col("fitting_records") / col("records"))


def _declared_fields(registry: DataFrame) -> DataFrame:
    """Return the parseable schemas with their named `fields` and `required` field count."""

    def parse_field(field: Column) -> Column:
        return struct(
            documents.as_text(field, "name").alias("key"),
            documents.json_text(documents.get_member(field, "type")).alias("declared"),
            documents.get_member(field, "default").isNull().alias("is_required"),
        )

    raw_fields = documents.elements(
        documents.get_member(documents.parse_value(col("schema_text")), "fields")
    )
    named_fields = F.filter(
        raw_fields,
        lambda field: documents.is_string(documents.get_member(field, "name")),
    )
    schemas = with_column_computed_once(
        registry, "fields", transform(named_fields, parse_field)
    ).filter(isnotnull("fields"))
    required_count = size(F.filter("fields", lambda field: field["is_required"])).alias(
        "required"
    )
    return schemas.select(
        "schema_id", "subject", "schema_version", "fields", required_count
    )


def _count_daily_shapes(records: DataFrame) -> DataFrame:
    """Count records by day and `shape`. The shape is null for payloads that are not JSON objects."""

    def infer_field_schema(entry: Column) -> Column:
        value_type = when(documents.is_integer(entry["value"]), "integer").otherwise(
            documents.json_type(entry["value"])
        )
        return struct(entry["key"].alias("key"), value_type.alias("kind"))

    entries = map_entries(documents.parse_members(documents.utf8_text(col("payload"))))
    shapes = records.select(
        utc_day("appended_at").alias("log_day"),
        transform(entries, infer_field_schema).alias("shape"),
    )
    shape_counts = shapes.groupBy("log_day", "shape").agg(count("*").alias("records"))
    return shape_counts.withColumn("shape_id", monotonically_increasing_id())


def _with_parsed_values(
    records: DataFrame, field_names: Iterable[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Parse the named payload fields into a `values` struct and return the DataFrame with a name-to-column mapping."""
    field_types = dict.fromkeys(field_names, "variant")
    # Spark resolves names case-insensitively, so reference the fields by position.
    fields_ddl = "".join(f"v{index} variant, " for index in range(len(field_types)))
    parsed_payload = documents.parse_object(
        documents.utf8_text(col("payload")), field_types
    )
    parsed_df = with_column_computed_once(
        records, "values", parsed_payload.cast(f"struct<{fields_ddl}spare boolean>")
    )
    return parsed_df, {
        name: col(f"values.v{index}") for index, name in enumerate(field_types)
    }


def _lenient_violations(
    schema: RecordSchema, values: dict[str, Column]
) -> tuple[Column, Column]:
    missing = all_matching_labels(
        (field.name, values[field.name].isNull())
        for field in schema.fields
        if not field.has_default
    )
    mistyped = all_matching_labels(
        (
            field.name,
            values[field.name].isNotNull()
            & ~_matches_type_lenient(values[field.name], field.declared),
        )
        for field in schema.fields
    )
    return missing, mistyped


def _matches_type_lenient(value: Column, declared_type: object) -> Column:
    match declared_type:
        case "string":
            return documents.is_string(value)
        case "long":
            return documents.is_integer(value)
        case ["null", "string"]:
            return is_variant_null(value) | documents.is_string(value)
    return lit(True)


def _matches_type_strict(value: Column, declared_type: object) -> Column:
    match declared_type:
        case {"type": "enum", "symbols": [*symbols]}:
            allowed_values = [symbol for symbol in symbols if isinstance(symbol, str)]
            return documents.is_string(value) & documents.as_text(value).isin(
                allowed_values
            )
        case {"type": "map", "values": "string"}:
            return documents.is_string_map(value)
        case {"type": "long", "logicalType": _}:
            return documents.is_integer(value)
    return lit(True)
