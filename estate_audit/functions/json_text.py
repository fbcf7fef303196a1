"""Strict, lossless parsing of JSON string columns, without leaving the JVM.

On its own ``from_json`` ignores text after the first value, returns partial results for malformed
documents, rewrites ``19.10`` as ``19.1`` and can't distinguish ``true`` from ``"true"``. An audit
must detect malformed files and preserve version numbers, so documents are wrapped in an envelope
before parsing, and unquoted values become marker-prefixed strings. The markers are Unicode
noncharacters; any already present in the input are escaped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

from estate_audit.functions.columns import ColumnOrName, column, let, reusable
from estate_audit.functions.dates import parse_date_or_timestamp
from estate_audit.functions.numbers import parse_truncated_int

BARE_MARKER = "\ufdd0"
_END_MARKER = "\ufdd1"
TEXT_MARKER = "\ufdd2"
ESCAPE_MARKER = "\ufdd3"

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""


def escape_markers(text: ColumnOrName) -> Column:
    """Prefix each marker in the text, literal or JSON-escaped, with ``ESCAPE_MARKER``."""
    marker = rf"[{BARE_MARKER}-{ESCAPE_MARKER}]|\\u(?i:fdd[0-3])"
    escaped = regexp_replace(
        text, rf"(?<!\\)((?:\\\\)*+)({marker})", f"$1{ESCAPE_MARKER}$2"
    )
    prefixes = (b"\\uf", b"\\uF", BARE_MARKER.encode()[:2])
    prefix_checks = [
        contains(column(text).cast("binary"), lit(prefix)) for prefix in prefixes
    ]
    return when(reduce(or_, prefix_checks), escaped).otherwise(column(text))


def mark_bare_values(
    text: ColumnOrName, keywords: Sequence[str] = ("true", "false")
) -> Column:
    """Rewrite unquoted numbers and ``keywords`` as strings prefixed with ``BARE_MARKER``.

    Each match starts where the previous one ended and skips whole strings, so quoted text is
    unchanged and the run time is linear in the length of the document.
    """
    initials = "".join(keyword[0] for keyword in keywords)
    skip_pattern = rf"""(?:[^"'{initials}0-9-]++|{_STRING})*+"""
    value_pattern = "|".join([_NUMBER, *keywords])
    return regexp_replace(
        text,
        rf"\G({skip_pattern})((?>{value_pattern}))(?!\s*+:)",
        f'$1"{BARE_MARKER}$2"',
    )


def parse_complete_json(
    text: ColumnOrName, data_type: str, single_quotes: bool = False
) -> Column:
    """Parse the text as exactly one complete JSON value of ``data_type``; null otherwise."""
    prefix = f'{{"{_END_MARKER}":{{"value":'
    suffix = f',"{_END_MARKER}":null}}}}'
    parsed = from_json(
        concat(lit(prefix), text, lit(suffix)),
        f"`{_END_MARKER}` map<string, {data_type}>, broken string",
        {
            "columnNameOfCorruptRecord": "broken",
            "allowNonNumericNumbers": "false",
            "allowSingleQuotes": str(single_quotes).lower(),
        },
    )

    def unwrap_if_valid(document: Column) -> Column:
        envelope = document[_END_MARKER]
        is_complete = map_keys(envelope) == lit(["value", _END_MARKER])
        return when(isnull(document["broken"]) & is_complete, envelope["value"])

    return let(parsed, unwrap_if_valid)


@reusable
def json_objects(text: ColumnOrName, object_type: str) -> Column:
    """Parse a JSON array of objects; null if the text is anything else."""
    return let(
        parse_complete_json(text, f"array<{object_type}>"),
        lambda objects: when(forall(objects, isnotnull), objects),
    )


def typed_value(marked: Column, data_type: str) -> Column:
    """Cast a field of a document preprocessed by ``escape_markers`` and ``mark_bare_values``.

    Strings accept any value verbatim, bigints accept quoted or unquoted numbers, and booleans
    and doubles accept only unquoted values. Incompatible values become null.
    """
    marker = lit(BARE_MARKER)
    if data_type == "string":
        marker_pattern = f'^{BARE_MARKER}|"{BARE_MARKER}([^"]*+)"|{ESCAPE_MARKER}(.)'
        has_markers = contains(marked, marker) | contains(marked, lit(ESCAPE_MARKER))
        return coalesce(
            when(has_markers, regexp_replace(marked, marker_pattern, "$1$2")), marked
        )
    if data_type in ("date", "timestamp"):
        return parse_date_or_timestamp(marked, data_type)
    if data_type == "bigint":
        return parse_truncated_int(replace(marked, marker))
    pattern = "true|false" if data_type == "boolean" else _NUMBER
    return regexp_substr(marked, lit(rf"(?<=\A{BARE_MARKER})(?:{pattern})")).cast(
        data_type
    )
