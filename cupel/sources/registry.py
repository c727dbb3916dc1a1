"""Read Avro record schemas from an extract of the schema registry.

The registry is treated as configuration: schemas are loaded once at job startup and compiled to column expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from cupel.rules import EVENT_SUBJECT


class SchemaError(LookupError):
    """Raised when a required schema is missing or cannot be parsed."""


@dataclass(frozen=True)
class SchemaField:
    """A field of a record schema. `declared` is its Avro type as parsed JSON."""

    name: str
    declared: object
    has_default: bool


@dataclass(frozen=True)
class RecordSchema:
    """One registered version of a record schema."""

    schema_id: int
    subject: str
    version: int
    fields: tuple[SchemaField, ...]


def require_subject(registry: DataFrame, subject: str = EVENT_SUBJECT) -> Row:
    """Return the registry row for a subject's latest version. Raise if there is none, so the job fails at startup."""
    latest = (
        registry.filter(col("subject") == subject)
        .orderBy(desc("schema_version"), desc("schema_id"))
        .first()
    )
    if latest is None:
        raise SchemaError(f"no schema is registered under {subject!r}")
    return latest


def latest_schema(registry: DataFrame, subject: str = EVENT_SUBJECT) -> RecordSchema:
    """Return a subject's latest schema. If it cannot be parsed, raise rather than fall back to an older version."""
    schema = _parse_registry_entry(require_subject(registry, subject))
    if schema is None:
        raise SchemaError(
            f"the latest schema under {subject!r} is not a record definition"
        )
    return schema


def _parse_registry_entry(entry: Row) -> RecordSchema | None:
    try:
        definition = json.loads(entry.schema_text)
    except ValueError:
        return None
    if not isinstance(definition, dict) or not isinstance(
        definition.get("fields"), list
    ):
        return None
    fields = tuple(
        SchemaField(field["name"], field.get("type"), "default" in field)
        for field in definition["fields"]
        if isinstance(field, dict) and isinstance(field.get("name"), str)
    )
    return RecordSchema(entry.schema_id, entry.subject, entry.schema_version, fields)
