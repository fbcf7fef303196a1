"""Parse the contents of export files, stored in a folder or a table, into typed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    map_entries,
    posexplode,
    struct,
    transform,
    zip_with,
)

from estate_audit.functions.columns import let
from estate_audit.functions.csv_text import csv_records
from estate_audit.functions.dates import parse_date_or_timestamp
from estate_audit.functions.json_text import (
    escape_markers,
    json_objects,
    mark_bare_values,
    typed_value,
)
from estate_audit.functions.numbers import parse_truncated_int
from estate_audit.schemas import (
    DECLARATION_HEADERS,
    DECLARATIONS,
    UNKNOWN_FIELDS,
    Export,
    to_ddl,
)


def text_format(export: Export) -> str:
    """Return the file format: CSV for manual declarations, JSON arrays for collector output."""
    return "csv" if export.name == DECLARATIONS.name else "json"


def file_name(export: Export) -> str:
    return f"{export.name}.{text_format(export)}"


def parse_json(export: Export) -> Column:
    """Parse JSON ``content`` into a record array with unquoted values marked; null if malformed."""
    declared_fields = _get_declared_fields(export)
    record_type = f"struct<{to_ddl(dict.fromkeys(declared_fields, 'string'))}>"
    marked_json = mark_bare_values(escape_markers("content"))
    if UNKNOWN_FIELDS not in export.fields:
        return json_objects(marked_json, record_type)

    def stringify_entry(entry: Column) -> Column:
        return struct(
            *[
                typed_value(entry[field], "string").alias(field)
                for field in ("key", "value")
            ]
        )

    def add_unknown_fields(record: Column, field_map: Column) -> Column:
        unknown_entries = F.filter(
            map_entries(field_map), lambda entry: ~entry["key"].isin(declared_fields)
        )
        return record.withField(
            UNKNOWN_FIELDS, transform(unknown_entries, stringify_entry)
        )

    def parse(text: Column) -> Column:
        structs_and_maps = (
            json_objects(text, data_type)
            for data_type in (record_type, "map<string, string>")
        )
        return zip_with(*structs_and_maps, add_unknown_fields)

    return let(marked_json, parse)


def parse_csv(export: Export) -> Column:
    """Parse CSV ``content`` into a record array; null if malformed."""
    header_overrides = DECLARATION_HEADERS if export.name == DECLARATIONS.name else {}
    headers = {
        field: header_overrides.get(field, field.lower())
        for field in _get_declared_fields(export)
    }
    unknown_fields_column = UNKNOWN_FIELDS if UNKNOWN_FIELDS in export.fields else None
    return csv_records("content", headers, export.required, unknown_fields_column)


def parse_file_records(
    files_df: DataFrame, export: Export, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse well-formed files into rows of ``passthrough_columns``, 1-based position and fields."""
    is_csv = text_format(export) == "csv"
    parse, convert = (parse_csv, typed_cell) if is_csv else (parse_json, typed_value)
    return to_typed_records(
        files_df.select(*passthrough_columns, posexplode(parse(export))),
        export,
        convert,
    )


def to_typed_records(
    exploded_df: DataFrame,
    export: Export,
    convert: Callable[[Column, str], Column],
    position: str = "position",
) -> DataFrame:
    """Convert the ``pos`` and ``col`` of exploded records to a 1-based position and typed fields."""
    passthrough_columns = [
        name for name in exploded_df.columns if name not in ("pos", "col")
    ]
    fields = [
        (
            exploded_df["col"][name]
            if name == UNKNOWN_FIELDS
            else convert(exploded_df["col"][name], data_type)
        )
        for name, data_type in export.fields.items()
    ]
    records_df = exploded_df.select(*passthrough_columns, expr("pos + 1"), *fields)
    return records_df.toDF(*passthrough_columns, position, *export.fields)


def typed_cell(text: Column, data_type: str) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if data_type in ("date", "timestamp"):
        return parse_date_or_timestamp(text, data_type)
    return (
        parse_truncated_int(text) if data_type == "bigint" else text.try_cast(data_type)
    )


def _get_declared_fields(export: Export) -> list[str]:
    return [name for name in export.fields if name != UNKNOWN_FIELDS]
