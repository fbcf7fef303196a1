"""End-to-end audit jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from estate_audit.functions.dates import utc_midnight
from estate_audit.reports.layout import concat_option_columns
from estate_audit.reports.publishing import (
    compare_runs,
    published_cells,
    published_entities,
    published_sizes,
    run_audit,
)
from estate_audit.reports.usage import priority_to_symbol
from estate_audit.schemas import CLUSTERS, DATABASES, DECLARATIONS, EVIDENCE, HOSTS, VMS
from estate_audit.session import run_concurrently
from estate_audit.sources.exports import Exports, find_exports
from estate_audit.storage.files import resolve_output_dir
from estate_audit.storage.runs import STAMP_FORMAT

YEAR_END_STAMP = "20260101_000000"
MID_YEAR = date(2025, 7, 1)


def audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
    keep_unknown: bool = False,
) -> DataFrame:
    """Publish the five reports and return each option's usage symbol at every level."""
    exports = Exports(spark, find_exports(spark, data_dir), keep_unknown=keep_unknown)
    return priority_to_symbol(
        published_cells(run_audit(exports, _resolve_runs_dir(spark, output_dir), stamp))
    )


def audit_run_declared(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
) -> DataFrame:
    """Run the audit on the fallback sources: the general device export and manual declarations."""
    exports = Exports.in_folder(spark, data_dir, without=(VMS, HOSTS))
    return priority_to_symbol(
        published_cells(run_audit(exports, _resolve_runs_dir(spark, output_dir), stamp))
    )


def audit_run_without_hosts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
) -> DataFrame:
    """Run the audit without host or cluster data and return each report's row and column counts."""
    exports = Exports.in_folder(
        spark, data_dir, without=(HOSTS, DECLARATIONS, CLUSTERS)
    )
    run = run_audit(exports, _resolve_runs_dir(spark, output_dir), stamp)
    return published_sizes(run).select("report", "row_count", "column_count")


def audit_vm_scope(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
) -> DataFrame:
    """Audit only the VMs listed in the declarations and return the entities in each report."""
    exports = Exports.in_folder(spark, data_dir)
    declared_vms = exports.read(DECLARATIONS).select("virtual_device")
    return published_entities(
        run_audit(
            exports, _resolve_runs_dir(spark, output_dir), stamp, covered=declared_vms
        )
    )


def audit_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
) -> DataFrame:
    """Exercise recovery and idempotency: stop an audit midway, resume it, then rerun as a no-op."""
    exports = Exports.in_folder(spark, data_dir)
    runs_dir = _resolve_runs_dir(spark, output_dir)
    run_audit(exports, runs_dir, stamp, stop_after="databases")
    run_audit(exports, runs_dir, stamp)
    return published_sizes(run_audit(exports, runs_dir, stamp)).drop("column_count")


def audit_run_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
    since: date = MID_YEAR,
) -> DataFrame:
    """Publish a baseline audit of data before ``since`` and a current one, and return the diff."""
    exports = Exports.in_folder(spark, data_dir)
    runs_dir = _resolve_runs_dir(spark, output_dir)
    baseline_tables = {
        export.name: exports.read(export).filter(
            col("collected_at") < utc_midnight(since)
        )
        for export in (EVIDENCE, DATABASES, VMS)
    }
    baseline_exports = Exports(spark, find_exports(spark, data_dir) | baseline_tables)
    baseline_run, current_run = run_concurrently(
        spark,
        lambda: run_audit(baseline_exports, runs_dir, since.strftime(STAMP_FORMAT)),
        lambda: run_audit(exports, runs_dir, stamp),
    )
    return compare_runs(baseline_run, current_run)


def report_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str = YEAR_END_STAMP,
) -> DataFrame:
    """Publish the five reports as CSV and return the database report read back from its files."""
    run = run_audit(
        Exports.in_folder(spark, data_dir),
        _resolve_runs_dir(spark, output_dir),
        stamp,
        "csv",
    )
    return concat_option_columns(run.read("databases"))


def _resolve_runs_dir(spark: SparkSession, output_dir: str | None) -> str:
    return resolve_output_dir(spark, output_dir, "audit-runs")
