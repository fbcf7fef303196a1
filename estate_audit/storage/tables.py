"""Write-once Parquet or CSV tables, each stored in a directory with its schema metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from estate_audit.operators.relational import rename_with_metadata
from estate_audit.schemas import to_ddl
from estate_audit.storage import files

_METADATA_FILE = "_table.json"

# Spreadsheet-compatible CSV that preserves whitespace and line breaks within fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
FORMATS = tuple(_OPTIONS)


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Atomically write a table to ``path``, which must not already exist."""
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    with files.atomic_output(spark, path) as staging_path:
        write_in_place(df, staging_path, file_format)


def write_in_place(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a table without staging it. ``is_complete`` is true only after the write finishes."""
    df.write.save(path, file_format, **_OPTIONS[file_format])
    metadata = {"format": file_format, "schema": df.schema.jsonValue()}
    with files.atomic_output(
        df.sparkSession, f"{path}/{_METADATA_FILE}"
    ) as staging_path:
        files.write_json(df.sparkSession, staging_path, metadata)


def is_complete(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_METADATA_FILE}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table. CSV is returned as analysts see it: all strings, with '' for nulls."""
    metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
    schema = StructType.fromJson(metadata["schema"])
    if metadata["format"] == "parquet":
        return spark.read.schema(schema).parquet(path)
    # Read columns by position, because their names come from the data and may differ only in ways
    # that Spark ignores.
    positional_cols = [f"_{i}" for i in range(len(schema))]
    csv_df = (
        spark.read.schema(to_ddl(dict.fromkeys(positional_cols, "string")))
        .options(**CSV_OPTIONS)
        .csv(path)
    )
    return rename_with_metadata(
        csv_df.fillna(""), {field.name: field.metadata for field in schema}
    )


def write_output_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write the table ``name`` to a job's output directory and read it back."""
    spark = df.sparkSession
    path = f"{files.resolve_output_dir(spark, output_dir, name)}/{name}"
    write_table(df, path)
    return read_table(spark, path)
