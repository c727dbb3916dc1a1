"""Decode JSON payloads into typed event columns, parsing each payload once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    isnotnull,
    json_object_keys,
    lit,
)

from cupel.functions import documents

# Decode scores to a wider type than they are stored as, so the table's limit checks can reject out-of-range values.
_WIDE_SCORE_TYPE = "decimal(18,2)"
_OVERSIZED_SCORE = 10**15


class _FieldDecoder(NamedTuple):
    key: str
    convert: Callable[[Column], Column]


def _parse_score(value: Column) -> Column:
    return documents.as_number(value, _WIDE_SCORE_TYPE, if_too_large=_OVERSIZED_SCORE)


# Event columns that need custom decoding. All others are read as strings from the JSON key of the same name.
_FIELD_DECODERS = {
    "timestamp_ms": _FieldDecoder("timestamp", documents.as_integer),
    "source_timestamp": _FieldDecoder("source_timestamp", documents.as_integer),
    "processed_at": _FieldDecoder("processed_at", documents.as_integer),
    "data_quality_score": _FieldDecoder("data_quality_score", _parse_score),
    "metadata": _FieldDecoder(
        "metadata", lambda value: coalesce(documents.json_text(value), lit("{}"))
    ),
    "data_id": _FieldDecoder(
        "original_event", lambda envelope: documents.as_text(envelope, "data", "id")
    ),
}


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, which would parse a
    payload once per predicate. Generator output is never inlined.
    """
    return df.withColumn(name, explode(array(value)))


def decode_events(
    records: DataFrame,
    columns: Iterable[str],
    payload: str = "payload",
    keys: Iterable[str] = (),
) -> DataFrame:
    """Add the requested event columns, decoded from the JSON in `payload`. No records are dropped.

    Also adds two helper columns for `is_object` and `has_key`: `json_text` is the payload as a string, and `fields`
    holds its raw fields. `keys` lists any additional keys that will be checked with `has_key`.
    """
    columns = tuple(columns)
    field_types = dict.fromkeys(
        (*keys, *(name for name in columns if name not in _FIELD_DECODERS)), "string"
    )
    field_types.update(
        {
            _FIELD_DECODERS[name].key: "variant"
            for name in columns
            if name in _FIELD_DECODERS
        }
    )
    text_df = records.withColumn("json_text", documents.utf8_text(col(payload)))
    parsed_df = with_column_computed_once(
        text_df, "fields", documents.parse_object(col("json_text"), field_types)
    )
    return parsed_df.withColumns({name: _decode_field(name) for name in columns})


def decode_events_with_id(records: DataFrame, *columns: str) -> DataFrame:
    """Decode the records that have a non-null `event_id`, without further validation.

    Returns `seq`, `appended_at`, `event_id` and the requested columns.
    """
    events = decode_events(records, ("event_id", *columns))
    return events.filter(isnotnull("event_id")).select(
        "seq", "appended_at", "event_id", *columns
    )


def is_object() -> Column:
    """Check whether a decoded record's payload is a JSON object."""
    return isnotnull("fields")


def has_key(key: str) -> Column:
    """Check whether a decoded record is a JSON object containing `key`, even if its value is null."""
    key_present = array_contains(json_object_keys("json_text"), key)
    # The JSON is reparsed only for the few records where the value is null or missing.
    return isnotnull(col("fields")[key]) | (is_object() & key_present)


def _decode_field(name: str) -> Column:
    if name not in _FIELD_DECODERS:
        return col("fields")[name]
    key, convert = _FIELD_DECODERS[name]
    return convert(col("fields")[key])
