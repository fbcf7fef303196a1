"""Parsing of whole CSV files stored in a string column, each with its own header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_remove,
    array_size,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from estate_audit.functions.columns import ColumnOrName, let
from estate_audit.functions.text import fold

# A cell is quoted only if it starts with a quote. Within it, quotes are escaped by doubling and
# delimiters are literal text.
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED}"|(?!")){_UNQUOTED}'


def csv_rows(text: ColumnOrName) -> Column:
    """Split CSV text into rows of cells, skipping empty lines; null if a quote is unclosed."""
    body = regexp_replace(text, "\\A\ufeff", "")
    lines = regexp_extract_all(body, lit(rf"\G({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"))
    rows = transform(
        array_remove(lines, ""),
        lambda line: transform(
            regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CELL}),")), _unquote
        ),
    )
    return when(regexp_like(body, lit(rf"\A{_CELL}(?:(?:,|\r?\n){_CELL})*+\z")), rows)


def csv_records(
    text: ColumnOrName,
    headers: Mapping[str, str],
    required: Sequence[str],
    extras_field: str | None = None,
) -> Column:
    """Parse the data rows into structs with one string field per entry of ``headers``.

    Header matching ignores order, case and padding, and uses the first of any duplicates. Missing
    and empty cells are null. The result is null if the header of a ``required`` field is missing.
    If given, ``extras_field`` holds all unmapped columns as ``key`` and ``value`` structs.
    """

    def build_records(rows: Column, header: Column) -> Column:
        def get_cell(row: Column, field: str) -> Column:
            index = array_position(header, headers[field]).cast("int") - 1
            return nullif(get(row, index), lit("")).alias(field)

        def get_extras(row: Column) -> list[Column]:
            def build_entry(key: Column, index: Column) -> Column:
                return struct(
                    key.alias("key"), nullif(get(row, index), lit("")).alias("value")
                )

            entries = transform(get(rows, 0), build_entry)
            known_headers = lit(list(headers.values()))
            return [
                F.filter(
                    entries, lambda _, i: ~array_contains(known_headers, header[i])
                ).alias(extras_field)
            ]

        def build_record(row: Column) -> Column:
            return struct(
                *[get_cell(row, field) for field in headers],
                *(get_extras(row) if extras_field else ()),
            )

        missing_headers = array_except(
            lit([headers[field] for field in required]), header
        )
        data_rows = F.slice(rows, 2, array_size(rows))
        return when(
            array_size(missing_headers) == 0, transform(data_rows, build_record)
        )

    return let(
        csv_rows(text),
        lambda rows: let(
            transform(get(rows, 0), fold), lambda header: build_records(rows, header)
        ),
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, rf'\A"({_QUOTED})"', "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)
