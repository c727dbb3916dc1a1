"""Helpers for field-level schema validation of JSON values."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct, when

from cupel.functions import documents

MISSING = "missing"
WRONG_TYPE = "wrong_type"


def required(value: Column, is_valid_type: Callable[[Column], Column]) -> Column:
    """Validate a required field, returning `MISSING`, `WRONG_TYPE`, or null if it is valid."""
    return when(value.isNull(), MISSING).when(~is_valid_type(value), WRONG_TYPE)


def check_optional_field(
    value: Column, is_valid_type: Callable[[Column], Column]
) -> Column:
    """Validate a field that may be missing or null, returning `WRONG_TYPE`, or null if it is valid."""
    return when(~(is_valid_type(value) | documents.is_unset(value)), WRONG_TYPE)


def build_violations_array(field_errors: Mapping[str, Column]) -> Column:
    """Build an array of (`field`, `problem`) structs for the fields that failed validation."""
    entries = (
        struct(lit(field).alias("field"), error.alias("problem"))
        for field, error in field_errors.items()
    )
    return F.filter(array(*entries), lambda entry: entry["problem"].isNotNull())
