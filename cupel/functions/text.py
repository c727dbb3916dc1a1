"""Column expressions for strings and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)


def non_empty(text: Column | str) -> Column:
    """Check whether a string is non-empty. Null input returns null, so a filter drops both empty and null values."""
    return (col(text) if isinstance(text, str) else text) != ""


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    return coalesce(
        *(when(condition, label) for label, condition in cases), lit(default)
    )


def all_matching_labels(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or an empty string if none matches."""
    return concat_ws(",", *(when(condition, label) for label, condition in cases))


def stable_id(*source_cols: Column | str) -> Column:
    """Hash the columns that identify a row's source into a UUID-formatted ID that is deterministic across reruns."""
    digest = sha1(to_json(struct(*source_cols)))
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
