"""Read a single export from Parquet, JSON or CSV files."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    expr,
    flatten,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from estate_audit.functions.json_text import json_objects, typed_value
from estate_audit.operators.relational import conform_to_schema, quote_identifier
from estate_audit.schemas import UNKNOWN_FIELDS, Export
from estate_audit.sources import chunks
from estate_audit.sources.records import (
    parse_csv,
    parse_json,
    typed_cell,
    to_typed_records,
)
from estate_audit.storage.files import materialize

# Spark error conditions raised for non-Parquet files and empty folders.
_INVALID_PARQUET_ERRORS = ("CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")
_URI_SCHEME = r"^[A-Za-z0-9]+:/+"


class ExportError(Exception):
    """An export that the job needs can't be used."""


class MissingExportError(ExportError):
    """The export wasn't provided or its path doesn't exist."""


class MalformedExportError(ExportError):
    """At least one of the export's files is empty, truncated or structurally invalid."""


class MissingColumnsError(ExportError):
    """The export is readable but is missing a required column."""


def read_export(spark: SparkSession, export: Export, location: str) -> DataFrame:
    """Read a file, or a folder of files, with the export's declared schema.

    A location that ends in ``.json`` or ``.csv`` is validated and materialized as shared Parquet so
    reports don't reparse it. Files of any size are split across tasks, and values are parsed with
    the same rules as uploaded files. Any other location is read as Parquet.
    Unless every record has a ``record_no``, records are numbered by file name, then by position.
    """
    suffix = location.rstrip("/").lower().rpartition(".")[2]
    syntax = {"json": chunks.JSON, "csv": chunks.CSV}.get(suffix)
    if syntax is None:
        return _read_parquet(spark, export, location)
    return _read_text(spark, export, location, syntax)


def enforce_schema(df: DataFrame, export: Export) -> DataFrame:
    """Validate that ``df`` has the required columns and conform it to the export's schema."""
    actual_columns = {name.lower() for name in df.columns}
    required = [
        *export.required,
        *(["record_no"] if "record_no" in export.arrival else []),
    ]
    _raise_if_missing_columns(
        export, [name for name in required if name not in actual_columns]
    )
    if UNKNOWN_FIELDS in export.fields:
        df = df.withColumn(UNKNOWN_FIELDS, _pack_unknown_columns(df, export))
    return conform_to_schema(df, export.columns)


def _pack_unknown_columns(df: DataFrame, export: Export) -> Column:
    def to_entry(name: str, data_type: str) -> Column:
        value = (
            to_json(quote_identifier(name))
            if "<" in data_type
            else col(quote_identifier(name)).cast("string")
        )
        return struct(lit(name).alias("key"), value.alias("value"))

    declared_columns = {name.lower() for name in export.columns}
    return array(
        *[
            to_entry(*column)
            for column in df.dtypes
            if column[0].lower() not in declared_columns
        ]
    )


def _read_parquet(spark: SparkSession, export: Export, location: str) -> DataFrame:
    """Read Parquet using one file's schema, merging all footers only if a column is missing."""
    try:
        df = spark.read.parquet(location)
        if not set(export.columns) <= set(df.columns):
            df = spark.read.parquet(location, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _INVALID_PARQUET_ERRORS):
            raise MalformedExportError(
                f"{export.name} at {location} is not Parquet"
            ) from error
        raise
    if "record_no" in export.arrival and "record_no" not in df.columns:
        with_metadata_df = df.selectExpr(
            "*", "_metadata.file_path AS _path", "_metadata.row_index AS _row"
        )
        numbered_df = _assign_file_numbers(with_metadata_df).selectExpr(
            "*", "shiftleft(_file_no, 33) + _row AS record_no"
        )
        df = numbered_df.drop("_file_no", "_row")
    return enforce_schema(df, export)


def _read_text(
    spark: SparkSession, export: Export, location: str, syntax: chunks.Syntax
) -> DataFrame:
    expected_format = (
        "complete JSON arrays of records"
        if syntax is chunks.JSON
        else "CSV with its headers"
    )
    malformed_error = MalformedExportError(
        f"{export.name} at {location} is not {expected_format}"
    )
    file_chunks = chunks.read_file_chunks(spark, location, syntax)
    if file_chunks.is_broken:
        raise malformed_error
    staged_df = materialize(
        _parse_chunks(file_chunks.rows, export, syntax), export.name
    )
    if file_chunks.has_pieces:
        reassembled_df = chunks.reassemble_chunks(
            staged_df.filter("_piece IS NOT NULL").select("_piece.*")
        )
        cross_split_df = materialize(
            _parse_chunks(reassembled_df, export, syntax), export.name
        )
        staged_df = staged_df.filter("_piece IS NULL").unionByName(cross_split_df)

    sequence_column = "record_no" if "record_no" in export.arrival else "_place"
    malformed_count, record_count, numbered_count, *presence_flags = (
        staged_df.selectExpr(
            "count_if(_is_broken)",
            "count(_place)",
            f"count(_place, {sequence_column})",
            *[f"any(array_contains(_present, '{name}'))" for name in export.required],
        ).first()
    )
    if malformed_count:
        raise malformed_error
    if record_count:
        _raise_if_missing_columns(
            export,
            [name for name, found in zip(export.required, presence_flags) if not found],
        )
    records_df = staged_df.filter("_place IS NOT NULL")
    if numbered_count < record_count:
        records_df = records_df.withColumn("record_no", records_df["_place"])
    return conform_to_schema(records_df, export.columns)


def _parse_chunks(
    chunks_df: DataFrame, export: Export, syntax: chunks.Syntax
) -> DataFrame:
    """Parse chunks into typed records, with each record's position in ``_place``.

    Every chunk yields at least one row with its validation result. ``_present`` lists the required
    fields found in the chunk. Partial records are passed through unparsed as ``_piece``.
    """
    export_with_arrival = replace(export, fields=export.columns)
    required = lit(list(export.required))
    is_complete = isnull("piece")
    if syntax is chunks.JSON:
        parse = parse_json
        convert = typed_value
        is_record = "starts_file OR pos > 0"
        # An all-null field can only be distinguished from a missing one by reading the JSON keys.
        has_required_values = " AND ".join(
            f"exists(records, r -> r.{name} IS NOT NULL)" for name in export.required
        )
        keys = flatten(
            transform(json_objects("content", "map<string, string>"), map_keys)
        )
        present_fields = when(expr(has_required_values), required).otherwise(
            array_intersect(required, keys)
        )
    else:
        parse = parse_csv
        convert = typed_cell
        is_record = "true"
        present_fields = required
    parsed_df = chunks_df.withColumn(
        "records", when(is_complete, parse(export_with_arrival))
    )
    validated_df = parsed_df.select(
        "chunk_no",
        "starts_file",
        "records",
        when(~is_complete, struct(*chunks_df.columns)).alias("_piece"),
        (is_complete & isnull("records")).alias("_is_broken"),
        present_fields.alias("_present"),
    )
    exploded_df = validated_df.select("*", posexplode_outer("records")).selectExpr(
        "_piece",
        "_is_broken",
        "_present",
        f"if({is_record}, chunk_no * {chunks.CHUNK_BYTES} + pos, NULL) AS _place",
        "pos",
        "col",
    )
    return to_typed_records(
        exploded_df, export_with_arrival, convert, position="_position"
    )


def _assign_file_numbers(df: DataFrame) -> DataFrame:
    """Replace ``_path`` with ``_file_no``, its index in Spark's existing file listing once sorted.

    The join key is a hash of the path, so the lookup can be broadcast even with very many files.
    """
    paths = [re.sub(_URI_SCHEME, "", path) for path in sorted(df.inputFiles())]
    listing_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_path": pa.array(paths, pa.string()),
                "_file_no": pa.arange(0, len(paths)),
            }
        )
    )
    path_hash = xxhash64(regexp_replace("_path", _URI_SCHEME, ""))
    lookup_df = materialize(listing_df.withColumn("_path", path_hash), "file-numbers")
    return (
        df.withColumn("_path", path_hash).join(lookup_df, "_path", "left").drop("_path")
    )


def _raise_if_missing_columns(export: Export, missing: list[str]) -> None:
    if missing:
        raise MissingColumnsError(
            f"{export.name} lacks the required columns {', '.join(missing)}"
        )
