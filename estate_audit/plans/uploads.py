"""Jobs that validate, ingest and audit raw customer uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estate_audit.plans.audits import YEAR_END_STAMP
from estate_audit.plans.reports import INVENTORY_COLUMNS
from estate_audit.reports import vms
from estate_audit.reports.builder import ReportBuilder
from estate_audit.reports.evidence import build_evidence_report
from estate_audit.reports.layout import unpivot_extra_columns
from estate_audit.reports.publishing import published_cells, write_reports
from estate_audit.reports.uploads import (
    SOURCE_POSITION,
    UploadedEstates,
    UploadedExports,
)
from estate_audit.reports.usage import priority_to_symbol
from estate_audit.schemas import (
    DECLARATIONS,
    DEVICES,
    EVIDENCE,
    UPLOADED_FILES,
    VMS,
    Export,
)
from estate_audit.session import run_concurrently
from estate_audit.sources import uploads
from estate_audit.sources.exports import find_exports, read_from_folder
from estate_audit.storage.files import listing_digest, materialize, resolve_output_dir
from estate_audit.storage.keyed_table import KeyedTable
from estate_audit.storage.runs import Run
from estate_audit.storage.tables import write_output_table

RECORD_KEY = ("upload_id", "position")


def export_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a validation status to each uploaded file and quarantine empty or malformed files."""
    is_invalid = "status IN ('empty', 'malformed')"
    inspected_df = uploads.inspect_files(
        read_from_folder(spark, data_dir, UPLOADED_FILES)
    )
    invalid_content = expr(f"if({is_invalid}, content, NULL)")
    file_status_df = materialize(
        inspected_df.withColumn("content", invalid_content), "inspected-files"
    )
    write_output_table(
        file_status_df.filter(is_invalid).drop("record_count"),
        output_dir,
        "quarantined_files",
    )
    return uploads.mark_current(file_status_df).select(
        "file_id", "upload_id", "file_name", "status", "record_count", "is_current"
    )


def source_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each upload's VM, host and cluster sources and flag whether its audit can run."""
    files_df = read_from_folder(spark, data_dir, UPLOADED_FILES)
    return uploads.select_sources(uploads.inspect_files(files_df)).drop("reason")


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing and extra fields in uploaded exports, which schema enforcement would hide."""
    return uploads.detect_schema_drift(
        read_from_folder(spark, data_dir, UPLOADED_FILES)
    )


def evidence_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each upload's current evidence file into one table with the fixed evidence schema."""
    files_df = _read_uploaded_files(spark, data_dir, EVIDENCE)
    records_df = build_evidence_report(
        uploads.parse_uploaded_records(files_df, EVIDENCE), RECORD_KEY
    )
    return _load(records_df, files_df, output_dir, "uploaded_evidence")


def vm_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each upload's VM inventory from its VM export, falling back to its device export."""
    files_df = _read_uploaded_files(spark, data_dir, VMS, DEVICES)
    vm_file_ids = uploads.get_vm_file_ids(files_df)
    records_df = uploads.parse_uploaded_records(files_df, VMS, vm_file_ids).unionByName(
        uploads.parse_uploaded_records(files_df, DEVICES, vm_file_ids),
        allowMissingColumns=True,
    )
    inventory_df = vms.vm_inventory(vms.normalize_vm_records(records_df))
    return _load(
        inventory_df.selectExpr(*RECORD_KEY, *INVENTORY_COLUMNS),
        files_df,
        output_dir,
        "uploaded_vms",
    )


def declaration_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each upload's manual host declarations into one typed table."""
    files_df = _read_uploaded_files(spark, data_dir, DECLARATIONS)
    records_df = uploads.parse_uploaded_records(files_df, DECLARATIONS)
    return _load(records_df, files_df, output_dir, "uploaded_declarations")


def audit_run_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
    keep_unknown: bool = False,
) -> DataFrame:
    """Audit all uploads in one run, listing those that can't be audited in ``skipped_uploads``."""
    run = _audit_uploads(spark, data_dir, output_dir, stamp, keep_unknown)
    return priority_to_symbol(published_cells(run, UploadedEstates.scope))


def audit_extra_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
) -> DataFrame:
    """Audit all uploads, keeping unknown fields, and list those fields' values in the reports."""
    run = _audit_uploads(spark, data_dir, output_dir, stamp, keep_unknown=True)

    def read_extra_fields(report: str, *name_columns: str) -> DataFrame:
        unpivoted_df = unpivot_extra_columns(
            run.read(report), ["upload_id", SOURCE_POSITION, *name_columns]
        )
        device_expr, database_expr, *_ = *name_columns, "string(NULL)"
        return unpivoted_df.selectExpr(
            "upload_id",
            f"'{report}' AS report",
            f"{SOURCE_POSITION} AS position",
            "field",
            f"{device_expr} AS device_name",
            f"{database_expr} AS database_name",
            "value",
        )

    database_fields_df = read_extra_fields("databases", "device_name", "database_name")
    return database_fields_df.unionByName(read_extra_fields("vms", "virtual_device"))


def _audit_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stamp: str,
    keep_unknown: bool,
) -> Run:
    run = Run(spark, resolve_output_dir(spark, output_dir, "upload-audit-runs"), stamp)
    if not run.is_published:
        files_df = read_from_folder(spark, data_dir, UPLOADED_FILES)
        input_path = find_exports(spark, data_dir)[UPLOADED_FILES.name]
        input_digest = listing_digest(spark, [input_path])
        run.begin(
            {
                "files": input_path,
                "inputs": input_digest,
                "columns": {"all": keep_unknown},
            }
        )
        exports = UploadedExports.parse(files_df, keep_unknown)
        builder = ReportBuilder(
            UploadedEstates(exports), site_columns=[SOURCE_POSITION] * keep_unknown
        )
        run_concurrently(
            spark,
            lambda: write_reports(run, builder),
            lambda: run.write(
                "skipped_uploads", exports.selection.filter("NOT runnable")
            ),
        )
        run.publish()
    return run


def _read_uploaded_files(
    spark: SparkSession, data_dir: str, *exports: Export
) -> DataFrame:
    return read_from_folder(spark, data_dir, UPLOADED_FILES).filter(
        uploads.is_export_file(*exports)
    )


def _load(
    records_df: DataFrame, files_df: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    """Overwrite the stored rows of each upload in ``files_df``, leaving other uploads unchanged."""
    spark = records_df.sparkSession
    path = f"{resolve_output_dir(spark, output_dir, table_name)}/{table_name}"
    table = KeyedTable(
        spark, path, RECORD_KEY, dict(records_df.dtypes), uploads.UPLOAD_PARTITION_EXPR
    )
    table.replace(
        len(table.batches()), records_df, files_df.select("upload_id").distinct()
    )
    return table.read()
