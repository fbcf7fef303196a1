"""Test helpers for building small exports and comparing DataFrames regardless of row order."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from estate_audit.schemas import ALL_EXPORTS, Export
from estate_audit.sources.exports import Exports

EXPORTS = {export.name: export for export in ALL_EXPORTS}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(**offset)


def observed(device, database, option, result="used", **more) -> dict:
    return installed(device, database, option_name=option, result=result, **more)


def installed(device, database, **more) -> dict:
    return {"device_name": device, "database_name": database, **more}


def vm(name, host=None, **more) -> dict:
    return {"device_name": name, "physical_host": host, **more}


def host(name, cluster=None, cores=None, **more) -> dict:
    return {
        "device_name": name,
        "cluster_name": cluster,
        "total_number_of_cores": cores,
        **more,
    }


def make_upload_record(
    upload_id: int, name: str, content: str | list[dict], **more
) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "upload_id": upload_id,
        "file_name": name,
        "content": text,
        "uploaded_at": at(),
        **more,
    }


def make_export_table(export: Export, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the export's schema, defaulting record_no and file_id to the row number."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in export.columns.items()}
    )
    numbered_records = [
        {"record_no": i, "file_id": i} | record for i, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(numbered_records, schema)


def make_dataframe(
    spark: SparkSession, schema: str, records: Iterable[tuple]
) -> DataFrame:
    columns = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    row_dicts = [dict(zip(columns, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def make_exports(spark: SparkSession, **tables: Iterable[dict]) -> Exports:
    dataframes = {
        name: spark.createDataFrame(make_export_table(EXPORTS[name], records))
        for name, records in tables.items()
    }
    return Exports(spark, dataframes)


def write_exports(directory: Path, **tables: Iterable[dict]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            make_export_table(EXPORTS[name], records), directory / f"{name}.parquet"
        )
    return str(directory)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*[f"`{name}`" for name in columns]) if columns else df
    values = [tuple(_to_utc(value) for value in row) for row in selected_df.collect()]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def measure_shuffle_write_bytes(df: DataFrame) -> int:
    """Return the total shuffle bytes written by a DataFrame that has already been collected."""

    def sum_shuffle_bytes(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(plan.plan())
        metric = plan.metrics().get("shuffleBytesWritten")
        children = plan.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def query(directory: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the exports in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            if path.stem in EXPORTS:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, directory: str, sql: str) -> None:
    expected_columns, expected_rows = query(directory, sql)
    assert df.columns == expected_columns
    actual, expected = (
        Counter(map(_normalize_row, records)) for records in (rows(df), expected_rows)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nlacking: {missing[:5]}"


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _normalize_row(row: tuple) -> tuple:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None)
        return round(value, 9) if isinstance(value, float) else value

    return tuple(map(normalize_value, row))
