"""Streaming audits of customer uploads, recomputed whenever a file arrives for an upload."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from estate_audit.functions.json_text import typed_value
from estate_audit.operators.relational import conform_to_schema
from estate_audit.reports.uploads import UploadedEstates, UploadedExports
from estate_audit.reports.usage import CELL_KEY, LEVELS, priority_to_symbol
from estate_audit.schemas import (
    AUDIT_EXPORTS,
    DECLARATIONS,
    EVIDENCE,
    UPLOADED_FILES,
    Columns,
    Export,
    to_ddl,
)
from estate_audit.sources import uploads
from estate_audit.sources.exports import read_from_folder
from estate_audit.sources.records import parse_csv, parse_json
from estate_audit.sources.uploads import FILE_KEY, UPLOAD_PARTITION_EXPR
from estate_audit.storage.files import materialized, resolve_output_dir
from estate_audit.storage.keyed_table import KeyedTable
from estate_audit.streaming.job import StreamJob

# The fields that option cells depend on, across all exports. Declarations use the VM field names.
_NAMES_EXPORT = Export(
    "names",
    dict.fromkeys([*EVIDENCE.required, "physical_host", "cluster_name"], "string"),
    (),
    {},
)
_DECLARATION_COLUMN_MAP = {
    "device_name": "virtual_device",
    "physical_host": "physical_device",
}

_CURRENT_FILE_COLUMNS = {"file_id": "bigint", "status": "string"}


class UploadAudits(StreamJob):
    """Incrementally maintain each upload's option cells from its latest files.

    Each file is parsed once on arrival, and only its status and each record's name fields are
    stored. A micro-batch re-audits the affected uploads from that state and replaces only their cells.
    """

    export = UPLOADED_FILES

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)

        def create_table(
            name: str, key_columns: dict[str, str], value_columns: Columns
        ) -> KeyedTable:
            key_columns = {"upload_id": "bigint"} | key_columns
            return KeyedTable(
                spark,
                f"{output_dir}/{name}",
                list(key_columns),
                key_columns | value_columns,
                UPLOAD_PARTITION_EXPR,
            )

        file_key = {"file_name": "string"}
        self._files = create_table(
            "files", file_key, {"deliveries": "bigint"} | _CURRENT_FILE_COLUMNS
        )
        self._names = create_table(
            "names", file_key | {"position": "int"}, _NAMES_EXPORT.fields
        )
        source_columns = dict.fromkeys(
            ["vm_source", "host_source", "cluster_source", "reason"], "string"
        )
        self._selection = create_table(
            "sources", {}, source_columns | {"runnable": "boolean"}
        )
        self.cells = create_table(
            "cells", dict.fromkeys(CELL_KEY, "string"), {"symbol": "string"}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._keep_current_files(batch_df, batch_id)
        affected_uploads = self._files.changes(batch_id).select("upload_id").distinct()
        sources = uploads.select_sources(
            self._files.read_groups(affected_uploads, batch_id)
        )
        self._selection.merge(batch_id, sources)
        selection = self._selection.changes(batch_id)
        selected_names = uploads.filter_selected_source_files(
            self._names.read_groups(affected_uploads, batch_id), selection
        )
        with materialized(
            selected_names.select(*self._names.columns), "uploaded-names"
        ) as names:
            estates = UploadedEstates(_as_exports(names, selection))
            self.cells.replace(
                batch_id,
                priority_to_symbol(estates.cells),
                selection.select("upload_id"),
            )

    def result(self) -> DataFrame:
        """Return each upload's file count, last file ID, runnable flag and cell count per level."""
        file_stats = (
            self._files.read()
            .groupBy("upload_id")
            .agg(expr("sum(deliveries) AS files"), expr("max(file_id) AS last_file_id"))
        )
        cell_counts = (
            self.cells.read()
            .groupBy("upload_id")
            .agg(
                *[
                    expr(f"count_if(level = '{level}') AS {level}_cells")
                    for level in LEVELS
                ]
            )
        )
        runnable = self._selection.read().select("upload_id", "runnable")
        return (
            file_stats.join(runnable, "upload_id")
            .join(cell_counts, "upload_id", "left")
            .fillna(0)
        )

    def _keep_current_files(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_files = batch_df.groupBy(*FILE_KEY).agg(
            expr("max(file_id) AS file_id"), expr("count(*) AS deliveries")
        )
        parsed_records = (
            uploads.join_files(batch_df, latest_files.drop(*FILE_KEY))
            .withColumn("records", self._names_in_content)
            .withColumn("status", uploads.file_status(isnotnull("records")))
            .select(*self._files.columns, posexplode_outer("records"))
        )
        latest_value_template = "if(new.file_id > old.file_id, new.{0}, old.{0})"
        update_exprs = {
            name: latest_value_template.format(name) for name in _CURRENT_FILE_COLUMNS
        }
        update_exprs["deliveries"] = "old.deliveries + new.deliveries"
        with materialized(parsed_records, "arrived-files") as incoming_records:
            self._files.merge(
                batch_id,
                incoming_records.filter("coalesce(pos, 0) = 0"),
                update=update_exprs,
            )
            current_records = incoming_records.join(
                self._files.changes(batch_id).select("file_id"), "file_id"
            )
            names = current_records.filter("pos >= 0").selectExpr(
                *FILE_KEY, "pos + 1 AS position", "col.*"
            )
            self._names.replace(
                batch_id, names, current_records.select(*FILE_KEY).distinct()
            )

    @cached_property
    def _names_in_content(self) -> Column:
        def json_record_to_struct(record: Column) -> Column:
            return struct(
                *[typed_value(record[name], "string") for name in _NAMES_EXPORT.fields]
            )

        def csv_record_to_struct(record: Column) -> Column:
            columns = {
                name: record[field] for name, field in _DECLARATION_COLUMN_MAP.items()
            }
            return struct(
                *[columns.get(name, lit(None)) for name in _NAMES_EXPORT.fields]
            )

        json_records = transform(parse_json(_NAMES_EXPORT), json_record_to_struct)
        csv_records = transform(
            parse_csv(DECLARATIONS.only(DECLARATIONS.required)), csv_record_to_struct
        )
        records_type = f"array<struct<{to_ddl(_NAMES_EXPORT.fields)}>>"
        return when(
            uploads.is_export_file(*uploads.JSON_EXPORTS),
            json_records.cast(records_type),
        ).when(uploads.is_export_file(DECLARATIONS), csv_records.cast(records_type))


def _as_exports(names: DataFrame, selection: DataFrame) -> UploadedExports:
    def get_export_records(export: Export) -> DataFrame:
        records = names.filter(uploads.is_export_file(export))
        if export is DECLARATIONS:
            records = records.withColumnsRenamed(_DECLARATION_COLUMN_MAP)
        return conform_to_schema(
            records, {"upload_id": "bigint", "position": "int", **export.fields}
        )

    return UploadedExports(
        selection, {export.name: get_export_records(export) for export in AUDIT_EXPORTS}
    )


def stream_upload_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the streaming audit on the uploaded files in `data_dir` and return a summary per upload."""
    job = UploadAudits(spark, resolve_output_dir(spark, output_dir, "upload-audits"))
    return job.backfill(read_from_folder(spark, data_dir, UPLOADED_FILES))
