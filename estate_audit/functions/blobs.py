"""Parsing of the ``raw_data`` blobs that hold a collector's full output for a device."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    contains,
    expr,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_like,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    transform_values,
    try_element_at,
    when,
)

from estate_audit.functions.columns import ColumnOrName, max_per_key, let, reusable
from estate_audit.functions.json_text import (
    BARE_MARKER,
    ESCAPE_MARKER,
    TEXT_MARKER,
    escape_markers,
    mark_bare_values,
    parse_complete_json,
)
from estate_audit.functions.numbers import parse_truncated_int
from estate_audit.functions.text import is_white_space

# Strings that start with a bracket are prefixed with TEXT_MARKER so they aren't mistaken for
# nested values.
_QUOTE_BEFORE_BRACKET = r"""["'](?=[{\[]|\\u00[57][bB])"""

# Outside strings, strict JSON has no single quotes and no T, F or N (True, False, None).
_JSON_STRING = r'''"(?:[^"\\]++|\\[^'])*+"'''
_NO_LITERAL_SYNTAX = rf"""\A(?:[^"'TFN]++|{_JSON_STRING})*+\z"""
# With allowSingleQuotes, the parser would also accept escaped single quotes in JSON strings.
_VALID_ESCAPES = rf"""\A(?:[^"']++|{_JSON_STRING}|'(?:[^'\\]++|\\.)*+')*+\z"""


@reusable
def parse_blob(raw: ColumnOrName) -> Column:
    """Parse a blob's top-level entries into a string map; null if the blob is not an object.

    Accepts JSON and Python-style literals with single quotes, True, False and None. Numbers keep
    their original formatting and booleans become 'true' or 'false'. Nulls and nested values map to
    null. For duplicate keys, the last value is kept.
    """
    has_valid_escapes = ~contains(raw, lit("\\'")) | regexp_like(
        raw, lit(_VALID_ESCAPES)
    )
    escaped = regexp_replace(
        escape_markers(raw), _QUOTE_BEFORE_BRACKET, f"$0{TEXT_MARKER}"
    )
    marked = mark_bare_values(
        when(has_valid_escapes, escaped), ("True", "False", "None")
    )
    members = let(
        parse_complete_json(marked, "map<string, string>", single_quotes=True),
        _normalize_map_keys,
    )
    return transform_values(members, lambda _key, value: _entry_text(value))


@reusable
def blob_format(raw: ColumnOrName, blob: ColumnOrName) -> Column:
    """Classify a blob as 'json', 'literal', 'blank' or 'unreadable' from its text and entries."""
    is_parsed = isnotnull(blob)
    return (
        when(is_parsed & regexp_like(raw, lit(_NO_LITERAL_SYNTAX)), "json")
        .when(is_parsed, "literal")
        .when(is_white_space(raw), "blank")
        .otherwise("unreadable")
    )


@reusable
def blob_value(blob: ColumnOrName, key: str, data_type: str = "string") -> Column:
    """Extract a value from a parsed blob as 'string' or 'bigint'; null if the key is missing."""
    text = try_element_at(blob, lit(key))
    return parse_truncated_int(text) if data_type == "bigint" else text


def is_blank(column_name: str, data_type: str) -> Column:
    """Check whether a column holds an exporter's placeholder for 'unknown': null, '' or 0."""
    placeholder = "''" if data_type == "string" else "0"
    return expr(f"{column_name} IS NULL OR {column_name} = {placeholder}")


def _normalize_map_keys(members: Column) -> Column:
    """Strip markers from map keys and deduplicate them. Most maps need neither and pass through."""
    keys = map_keys(members)
    has_unique_keys = size(array_distinct(keys)) == size(keys)
    is_normalized = has_unique_keys & ~_has_markers(concat_ws("", keys))
    entries = transform(
        map_entries(members),
        lambda entry, i: struct(
            _strip_markers(entry["key"]).alias("key"), i, entry["value"]
        ),
    )
    deduplicated = transform(
        max_per_key(entries), lambda x: struct(x["key"], x["value"])
    )
    return when(is_normalized, members).otherwise(map_from_entries(deduplicated))


def _entry_text(marked: Column) -> Column:
    bare_value = (
        when(marked == f"{BARE_MARKER}True", "true")
        .when(marked == f"{BARE_MARKER}False", "false")
        .when(marked != f"{BARE_MARKER}None", substr(marked, lit(2)))
    )
    is_nested = marked.startswith("{") | marked.startswith("[")
    return when(marked.startswith(BARE_MARKER), bare_value).when(
        ~is_nested, _strip_markers(marked)
    )


def _has_markers(text: Column) -> Column:
    return text.contains(TEXT_MARKER) | text.contains(ESCAPE_MARKER)


def _strip_markers(text: Column) -> Column:
    unescaped = regexp_replace(text, f"{ESCAPE_MARKER}(.)|{TEXT_MARKER}", "$1")
    return when(_has_markers(text), unescaped).otherwise(text)
