"""Convert captured ingestion requests into bronze events, rejected records and receipts.

Ingestion assigns each event an ID and timestamp. The ID is derived from the request ID and element index, so
reruns produce the same ID, while a client retry is a new request and gets a new ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    parse_json,
    posexplode,
    size,
    transform,
    unix_millis,
    when,
)

from cupel.functions import documents
from cupel.functions.text import first_matching_label, stable_id
from cupel.operators import models
from cupel.operators.decoding import with_column_computed_once
from cupel.operators.envelopes import (
    flag_invalid_envelopes,
    bronze_document,
    is_readable,
)
from cupel.operators.validation import MALFORMED_JSON, SCHEMA_VIOLATION, UNKNOWN_ROUTE
from cupel.rules import COLLECT_ROUTE, EVENTS_ROUTE, OPTIONAL_FIELDS, STAMPS, StampKeys

_REQUIRED_FIELDS = ("event_type", "company_id")


def get_route_requests(requests: DataFrame, route: str) -> DataFrame:
    """Return the requests for `route`, deduplicated by `request_id` in case one was captured twice."""
    return requests.filter(col("route") == route).dropDuplicates(["request_id"])


def explode_batch_requests(
    requests: DataFrame, stamps: StampKeys = STAMPS
) -> DataFrame:
    """Explode batch requests into validated envelopes with a zero-based `element_no`.

    An object is treated as a single-element batch. A body that is neither an object nor an array produces one rejected
    row with a null `element_no`, and an empty array produces no rows. Each element is validated independently.
    """
    envelopes = coalesce("elements", array("body_value"))
    exploded_df = _with_elements(get_route_requests(requests, COLLECT_ROUTE)).select(
        "request_id",
        "received_at",
        "peer_ip",
        "user_agent",
        isnotnull("elements").alias("is_batch"),
        when(isnull("elements"), col("body")).alias("body"),
        posexplode(envelopes).alias("element_no", "envelope"),
    )
    indexed_df = exploded_df.withColumn(
        "element_no", when(col("is_batch"), col("element_no"))
    ).drop("is_batch")
    return flag_invalid_envelopes(indexed_df, stamps)


def build_batch_receipts(requests: DataFrame, stamps: StampKeys = STAMPS) -> DataFrame:
    """Build one receipt per batch request with the accepted indices, their event IDs and the rejected count."""
    elements = coalesce("elements", array())
    accepted_indices = transform(
        elements, lambda envelope, index: when(is_readable(envelope, stamps), index)
    )
    batches_df = with_column_computed_once(
        _with_elements(get_route_requests(requests, COLLECT_ROUTE)),
        "accepted_elements",
        array_compact(accepted_indices),
    )
    return batches_df.select(
        "request_id",
        when(isnull("elements"), "rejected").otherwise("accepted").alias("status"),
        size("accepted_elements").alias("total_processed"),
        (size(elements) - size("accepted_elements")).alias("total_rejected"),
        "accepted_elements",
        transform("accepted_elements", _event_id).alias("event_ids"),
        unix_millis("received_at").alias("timestamp_ms"),
    )


def validate_flat_requests(requests: DataFrame) -> DataFrame:
    """Parse single-event request bodies into `fields` and add their schema `violations`.

    Types are not coerced, so a number is invalid in a string field. Keys outside the schema are ignored.
    """
    body_text = documents.utf8_text(col("body"))
    field_types = dict.fromkeys(
        (*_REQUIRED_FIELDS, *OPTIONAL_FIELDS, "metadata"), "variant"
    )
    parsed_df = with_column_computed_once(
        get_route_requests(requests, EVENTS_ROUTE),
        "fields",
        documents.parse_object(body_text, field_types),
    )
    fields = col("fields")
    field_errors = {
        **{
            name: models.required(fields[name], documents.is_string)
            for name in _REQUIRED_FIELDS
        },
        **{
            name: models.check_optional_field(fields[name], documents.is_string)
            for name in OPTIONAL_FIELDS
        },
        "metadata": models.check_optional_field(
            fields["metadata"], documents.is_string_map
        ),
    }
    body_errors = {
        "body": when(
            documents.parse_value(body_text).isNull(), MALFORMED_JSON
        ).otherwise(models.WRONG_TYPE)
    }
    violations = when(
        fields.isNotNull(), models.build_violations_array(field_errors)
    ).otherwise(models.build_violations_array(body_errors))
    return with_column_computed_once(parsed_df, "violations", violations)


def ingest_batches(requests: DataFrame, stamps: StampKeys = STAMPS) -> DataFrame:
    """Return the ingestion result for each element of the batch requests; see `_outcomes`."""
    document = bronze_document("received_at", col("peer_ip"), col("user_agent"), stamps)
    raw_text = coalesce("body", documents.json_text(col("envelope")))
    return _outcomes(explode_batch_requests(requests, stamps), document, raw_text)


def ingest_flat_requests(requests: DataFrame) -> DataFrame:
    """Return the ingestion result for each single-event request; see `_outcomes`.

    A missing or empty `ip_address` falls back to `peer_ip`. The user agent has no such fallback.
    """

    def get_text_field(name: str) -> Column:
        return documents.as_text(col("fields")[name]).alias(name)

    metadata = col("fields.metadata")
    document = documents.document_text(
        "event_id",
        *map(get_text_field, ("event_type", "user_id", "company_id")),
        unix_millis("received_at").alias("timestamp"),
        when(documents.is_unset(metadata), parse_json(lit("{}")))
        .otherwise(metadata)
        .alias("metadata"),
        coalesce(nullif(get_text_field("ip_address"), lit("")), "peer_ip").alias(
            "ip_address"
        ),
        *map(get_text_field, ("user_agent", "session_id")),
    )
    is_malformed = array_contains("violations.problem", MALFORMED_JSON)
    error_messages = transform(
        "violations", lambda entry: concat_ws(" ", entry["field"], entry["problem"])
    )
    validated_df = validate_flat_requests(requests).withColumns(
        {
            "element_no": lit(0),
            "error_type": first_matching_label(
                [
                    (MALFORMED_JSON, is_malformed),
                    (SCHEMA_VIOLATION, size("violations") > 0),
                ]
            ),
            "error_detail": when(
                size("violations") > 0, array_join(error_messages, ", ")
            ),
        }
    )
    return _outcomes(validated_df, document, col("body"))


def reject_unknown_routes(requests: DataFrame) -> DataFrame:
    """Return a rejected record for each request whose path is not an ingestion route; see `_outcomes`."""
    unmatched_df = requests.filter(
        ~col("route").isin(COLLECT_ROUTE, EVENTS_ROUTE)
    ).dropDuplicates(["request_id"])
    rejected_df = unmatched_df.withColumns(
        {
            "element_no": lit(None).cast("int"),
            "error_type": lit(UNKNOWN_ROUTE),
            "error_detail": col("route"),
        }
    )
    return _outcomes(rejected_df, lit(None).cast("string"), col("body"))


def _outcomes(validated_df: DataFrame, document: Column, raw_text: Column) -> DataFrame:
    """Return `event_id` and the bronze `document` for valid rows, and `error_type` and `raw_text` for rejected rows."""
    is_valid = isnull("error_type")
    return validated_df.withColumn(
        "event_id", when(is_valid, _event_id(col("element_no")))
    ).select(
        "request_id",
        "element_no",
        "received_at",
        "event_id",
        "error_type",
        "error_detail",
        when(is_valid, document).alias("document"),
        when(~is_valid, raw_text).alias("raw_text"),
    )


def _with_elements(requests: DataFrame) -> DataFrame:
    """Add the parsed `body_value` and an `elements` array, which is null unless the body is an object or an array."""
    parsed_df = with_column_computed_once(
        requests, "body_value", documents.parse_value(documents.utf8_text(col("body")))
    )
    body = col("body_value")
    elements = when(documents.is_object(body), array(body)).otherwise(
        documents.elements(body)
    )
    return with_column_computed_once(parsed_df, "elements", elements)


def _event_id(element_no: Column) -> Column:
    return stable_id("request_id", element_no.alias("element_no"))
