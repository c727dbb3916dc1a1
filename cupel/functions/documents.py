"""Strict JSON parsing and serialization, built on Spark's native JSON and variant expressions.

Spark's parsers are permissive: they ignore text after the first value, coerce between types, and treat a missing
key as null. The business rules need to distinguish all of these cases. In the variants used here, SQL null means
"missing" and a variant null means the JSON literal `null`.

Spark also reformats numbers: `2.0` becomes `2`, and `1e400` the string `"Infinity"`. Numbers that would not round-trip
are therefore parsed as tagged strings. Access parsed values only through this module, which restores those numbers.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    expr,
    forall,
    from_json,
    get,
    is_variant_null,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

# The input is parsed as the first element of an array that ends with this marker. The marker is the second
# element only if the input was exactly one value. It is random so that no payload can spoof it.
_MARKER = f"end_{secrets.token_hex(8)}"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Maps each type that a parsed variant can have to its JSON type.
_KINDS = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Values treated as blank: null, empty, zero and false.
_BLANK_VALUE_PATTERN = r'\A(null|""|\{}|\[]|-?0(\.0+)?([eE].+)?|false)\z'

_NUMBER_TAG = f"n{secrets.token_hex(8)}_"

# Numbers with an exponent or a trailing zero, and those too large, too small or too long to round-trip.
_LOSSY_NUMBER_PATTERN = r"-?(?=\d)(?:[\d.]++[eE]|\d++\.\d*0(?!\d)|\d{8,}+\.|0\.000|(?=\d++\.)[\d.]{17}|\d{39})"
_LOSSY_NUMBER_PRECHECK_PATTERN = rf"[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}"

# From the end of the previous match: any punctuation, strings and lossless numbers, then a well-formed number.
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER_PATTERN})[\d-][\d.eE+-]*+)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)


def utf8_text(raw: Column) -> Column:
    """Cast a binary or string column to string, returning null for invalid UTF-8."""
    return try_validate_utf8(raw.cast("string"))


def parse_value(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON value."""
    return _parse(
        text, "variant", f'"{_MARKER}"', lambda last: last.cast("string") == _MARKER
    )


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse the given fields of `text` into a struct, returning null unless it is exactly one JSON object.

    `fields` maps each key to "string" (a string's content, or another value's JSON text) or to "variant". All
    other keys are skipped without being decoded, which makes this several times cheaper than `parse_value`.
    The struct has one extra trailing field, which is always null.
    """
    fields_ddl = "".join(
        f"`{key.replace('`', '``')}` {data_type}, " for key, data_type in fields.items()
    )
    string_keys = [key for key, data_type in fields.items() if data_type == "string"]

    def untag(parsed: Column) -> Column:
        return reduce(
            lambda acc, key: acc.withField(f"`{key}`", _untag_numbers(parsed[key])),
            string_keys,
            parsed,
        )

    data_type = f"struct<{fields_ddl}{_MARKER} boolean>"
    return _parse(
        text,
        data_type,
        f'{{"{_MARKER}":true}}',
        lambda last: last[_MARKER],
        untag if string_keys else None,
    )


def parse_members(text: Column) -> Column:
    """Parse `text` into a map of keys to variants, returning null unless it is exactly one JSON object."""
    return members(parse_value(text))


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value."""
    return parse_object(text, {}).isNotNull() | parse_value(text).isNotNull()


def get_member(value: Column, *keys: str) -> Column:
    """Return the variant at the given key path, or null if any key is missing."""
    return try_variant_get(value, _build_json_path(keys), "variant")


def members(value: Column) -> Column:
    """Return a JSON object's keys and values as a map, or null for other types."""
    return try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column) -> Column:
    """Return a JSON array's elements, or null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def as_text(value: Column, *keys: str, if_absent: str | None = None) -> Column:
    """Return a string's content or another value's JSON text. `if_absent` does not replace an explicit null."""
    text = _untag_numbers(try_variant_get(value, _build_json_path(keys), "string"))
    if if_absent is None:
        return text
    return coalesce(text, when(get_member(value, *keys).isNull(), if_absent))


def as_integer(value: Column) -> Column:
    """Return a 64-bit integer literal as bigint, or null for anything else, including quoted digits and `1.0`."""
    return when(is_integer(value), try_variant_get(value, "$", "bigint"))


def as_number(value: Column, data_type: str, if_too_large: int | None = None) -> Column:
    """Cast a JSON number to `data_type`, rounding half-up. Returns `if_too_large` on overflow, null for other types."""
    number = try_variant_get(try_parse_json(as_text(value)), "$", data_type)
    return when(
        json_type(value) == "number",
        coalesce(number, lit(if_too_large).cast(data_type)),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, object or array), or SQL null for a missing value."""
    type_name = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    map_args = ", ".join(
        f"'{spark_type}', '{json_type_name}'"
        for spark_type, json_type_name in _KINDS.items()
    )
    return when(_is_tagged(value), "number").otherwise(
        expr(f"map({map_args})")[type_name]
    )


def is_integer(value: Column) -> Column:
    """Check whether the value is an integer literal that fits in 64 bits."""
    return schema_of_variant(value).eqNullSafe("BIGINT")


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return schema_of_variant(value).eqNullSafe("STRING") & ~_is_tagged(value)


def is_unset(value: Column) -> Column:
    """Check whether the value is missing or null."""
    return value.isNull() | is_variant_null(value)


def is_object(value: Column, *keys: str) -> Column:
    """Check whether the value at the key path is an object. Unlike `json_type`, this does not traverse its content."""
    return try_variant_get(value, _build_json_path(keys), "struct<>").isNotNull()


def is_string_map(value: Column) -> Column:
    """Check whether the value is an object whose values are all strings."""
    return forall(map_values(members(value)), is_string).eqNullSafe(True)


def is_blank(text: Column) -> Column:
    """Check whether the output of `json_text` is missing, null, empty, zero or false."""
    return text.isNull() | text.rlike(_BLANK_VALUE_PATTERN)


def json_text(value: Column) -> Column:
    """Serialize a parsed value to JSON, preserving the original number formatting."""
    return _untag_numbers(to_json(value))


def document_text(*fields: Column | str) -> Column:
    """Serialize columns like `object_text`, restoring the tagged numbers in any parsed values."""
    return _untag_numbers(object_text(*fields))


def object_text(*fields: Column | str) -> Column:
    """Serialize columns to a JSON object. Nulls are written because consumers distinguish them from missing keys."""
    return to_json(struct(*fields), _WRITE_OPTIONS)


def with_members(text: Column, updates: Mapping[str, Column]) -> Column:
    """Add or overwrite keys in a serialized JSON object and return it on one line, preserving all other members.

    The original text is reused where possible. An object is parsed and reserialized only if it already contains
    one of the keys, to avoid duplicate keys.
    """
    may_conflict = reduce(or_, (text.contains(f'"{key}"') for key in updates))
    has_conflict = may_conflict & arrays_overlap(
        json_object_keys(text), lit(list(updates))
    )
    other_entries = F.filter(
        map_entries(parse_members(text)), lambda entry: ~entry["key"].isin(*updates)
    )
    reserialized = concat(
        lit("{"), array_join(transform(other_entries, _member_text), ",")
    )
    suffix = substr(
        object_text(*(value.alias(key) for key, value in updates.items())), lit(2)
    )
    return _let(
        when(has_conflict, reserialized).otherwise(
            _let(_to_single_line(text), _strip_closing_brace)
        ),
        lambda prefix: concat(
            prefix, when(prefix.contains(":"), ",").otherwise(""), suffix
        ),
    )


def _to_single_line(text: Column) -> Column:
    """Remove line breaks. This is safe because in valid JSON they can only be whitespace."""
    single_line = replace(replace(text, lit("\n"), lit("")), lit("\r"), lit(""))
    return when(text.contains("\n") | text.contains("\r"), single_line).otherwise(text)


def _strip_closing_brace(text: Column) -> Column:
    """Return an object's text before its closing brace. Slicing bytes avoids a character-by-character scan."""
    brace_pos = octet_length(text) - octet_length(substring_index(text, "}", -1))
    return substring(text.cast("binary"), 1, brace_pos - 1).cast("string")


def _parse(
    text: Column,
    data_type: str,
    marker: str,
    is_marker: Callable[[Column], Column],
    untag: Callable[[Column], Column] | None = None,
) -> Column:
    def tag_numbers(wrapped: Column) -> Column:
        tagged = regexp_replace(
            wrapped, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
        )
        return when(wrapped.rlike(_LOSSY_NUMBER_PRECHECK_PATTERN), tagged).otherwise(
            wrapped
        )

    def parse_tagged(tagged: Column) -> Column:
        def unwrap(wrapper: Column) -> Column:
            value = get(wrapper[_MARKER], 0)
            last = get(wrapper[_MARKER], 1)
            if untag:
                value = when(tagged.contains(_NUMBER_TAG), untag(value)).otherwise(
                    value
                )
            return when(isnull(wrapper["damaged"]) & is_marker(last), value)

        return _let(
            from_json(
                tagged, f"{_MARKER} array<{data_type}>, damaged string", _STRICT_OPTIONS
            ),
            unwrap,
        )

    return _let(
        _let(concat(lit(f'{{"{_MARKER}":['), text, lit(f",{marker}]}}")), tag_numbers),
        parse_tagged,
    )


def _is_tagged(value: Column) -> Column:
    return try_variant_get(value, "$", "string").startswith(_NUMBER_TAG)


def _untag_numbers(text: Column) -> Column:
    """Restore a single tagged number, or every tagged number in a serialized object or array."""
    return regexp_replace(text, f'^{_NUMBER_TAG}|"{_NUMBER_TAG}([^"]++)"', "$1")


def _member_text(entry: Column) -> Column:
    return concat(
        to_json(entry["key"].cast("variant")), lit(":"), json_text(entry["value"])
    )


def _build_json_path(keys: tuple[str, ...]) -> str:
    return "$" + "".join(f"['{key}']" for key in keys)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return get(transform(array(value), func), 0)
