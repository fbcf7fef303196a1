"""Jobs that build individual reports and their intermediate tables.

Reports are written with one symbol column per option. The returned DataFrame concatenates those
columns into ``options`` so that its schema doesn't depend on the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from estate_audit.reports import databases, evidence, hosts, layout, vms
from estate_audit.reports.builder import ReportBuilder
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import DATABASE_KEY
from estate_audit.reports.packing import UsageBitPacker
from estate_audit.reports.publishing import warn_of_undeclared_vms
from estate_audit.reports.usage import format_options_agg
from estate_audit.schemas import DECLARATIONS, EVIDENCE, HOSTS, VMS
from estate_audit.session import run_concurrently
from estate_audit.sources.exports import Exports, read_from_folder
from estate_audit.storage.tables import write_output_table

INVENTORY_COLUMNS = (
    *layout.LEADING_COLUMNS["vms"],
    "number_of_virtual_threads",
    "cpu_threads",
    "siblings",
)


def evidence_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all raw observations in the fixed evidence schema, replacing placeholders with null."""
    report_df = evidence.build_evidence_report(
        read_from_folder(spark, data_dir, EVIDENCE)
    )
    return write_output_table(report_df, output_dir, "evidence")


def database_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each installed database with its ID and highest-priority symbol per option."""
    return _build_and_store_report(
        Estate.in_folder(spark, data_dir), "databases", output_dir
    )


def vm_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    databases_only: bool = True,
    roll_up: bool = True,
) -> DataFrame:
    """Report each database VM with its hardware and its databases' highest-priority symbols."""
    report_df = ReportBuilder(Estate.in_folder(spark, data_dir)).vms(
        databases_only, roll_up
    )
    return layout.concat_option_columns(
        write_output_table(report_df, output_dir, "vms")
    )


def vm_report_all_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the VM report from the general device export, which has no hosts or blobs."""
    estate = Estate(Exports.in_folder(spark, data_dir, without=[VMS]))
    return _build_and_store_report(estate, "vms", output_dir)


def hosts_discovered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report hosts of database VMs with repaired specs and their VMs' highest-priority symbols."""
    return _build_and_store_host_report(Exports.in_folder(spark, data_dir), output_dir)


def hosts_declared(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the host report from manual declarations, for estates with no discovery data."""
    return _build_and_store_host_report(
        Exports.in_folder(spark, data_dir, without=[VMS, HOSTS]), output_dir
    )


def hosts_declared_over_discovered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the host report without a host export, preferring declarations to discovery data."""
    return _build_and_store_host_report(
        Exports.in_folder(spark, data_dir, without=[HOSTS]), output_dir
    )


def cluster_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each exported cluster's settings, size and its hosts' highest-priority symbols."""
    return _build_and_store_report(
        Estate.in_folder(spark, data_dir), "clusters", output_dir
    )


def report_layout(
    spark: SparkSession,
    data_dir: str,
    leading: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """List each published report's columns in order, using default or custom leading columns."""
    options = evidence.collect_option_keys(read_from_folder(spark, data_dir, EVIDENCE))
    column_layout = layout.Layout(options, leading or {})
    rows = [
        {
            "report": report,
            "position": position,
            "column_name": name,
            "is_option": report in layout.OPTION_REPORTS
            and name in column_layout.option_columns,
        }
        for report in layout.REPORTS
        for position, name in enumerate(column_layout.columns(report), start=1)
    ]
    schema = "report string, position int, column_name string, is_option boolean"
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def vm_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every VM record with sizing fallbacks applied and fields extracted from its blob."""
    vm_observations_df = Estate.in_folder(spark, data_dir).sightings
    return vms.vm_inventory(vm_observations_df).selectExpr(
        "record_no", *INVENTORY_COLUMNS
    )


def host_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate physical hosts and repair invalid hardware counts from their blobs."""
    return hosts.repair_hardware(
        hosts.deduplicate_hosts(read_from_folder(spark, data_dir, HOSTS))
    )


def cluster_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per cluster with its blob fields, including those the report omits."""
    return Estate.in_folder(spark, data_dir).clusters


def declared_vm_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each database VM to its declared hosts, falling back to discovered hosts.

    The VM report doesn't include declared hosts, so this mapping links it to the host report.
    """
    estate = Estate(Exports.in_folder(spark, data_dir, without=[HOSTS]))
    return estate.covered_vms(estate.placements).select(
        *hosts.PLACEMENT_KEY, "placed_by"
    )


def host_vm_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum database VM sizes per host and flag hosts with no sizing data."""
    estate = Estate.in_folder(spark, data_dir)
    return vms.aggregate_host_vm_sizing(
        vms.vm_inventory(estate.covered_vms(estate.sightings))
    )


def unmapped_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List database VMs left unmapped by discovery or by declarations, with their dropped usage."""
    discovered_estate = Estate.in_folder(spark, data_dir)
    declared_estate = Estate(Exports.in_folder(spark, data_dir, without=[VMS, HOSTS]))
    undiscovered_df = hosts.unplaced_vms(discovered_estate.locations)
    undeclared_df = hosts.unplaced_vms(
        declared_estate.locations, declared_estate.exports.read(DECLARATIONS)
    )
    unmapped_df = undiscovered_df.withColumn(
        "placement", lit("discovered")
    ).unionByName(undeclared_df.withColumn("placement", lit("declared")))
    database_counts_df = (
        databases.select_database_names(discovered_estate.installed)
        .groupBy(expr("device_name AS virtual_device"))
        .agg(expr("count(*) AS database_count"))
    )
    return (
        unmapped_df.join(database_counts_df, "virtual_device")
        .join(discovered_estate.device_cells, "virtual_device", "left")
        .groupBy("placement", "virtual_device", "database_count")
        .agg(format_options_agg().alias("options"))
    )


def best_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority observation per database and option, with its source record."""
    return evidence.best_evidence(read_from_folder(spark, data_dir, EVIDENCE))


def option_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options that become report columns, with occurrence and name variant counts."""
    return evidence.option_catalog(read_from_folder(spark, data_dir, EVIDENCE))


def option_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide database-by-option matrix and return it unpivoted, including blank cells."""
    evidence_df = read_from_folder(spark, data_dir, EVIDENCE)
    packer = UsageBitPacker(evidence.collect_option_keys(evidence_df))
    option_columns = layout.name_option_columns(packer.options, DATABASE_KEY)
    column_order = [*DATABASE_KEY, *sorted(option_columns)]
    wide_df = layout.to_wide_format(
        evidence.option_matrix(evidence_df, packer),
        column_order,
        packer,
        option_columns,
    )
    return layout.unpivot_option_columns(
        write_output_table(wide_df, output_dir, "option_matrix"), DATABASE_KEY
    )


def database_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each database's IDs in the evidence and flag the one used in the database report."""
    return databases.database_ids(read_from_folder(spark, data_dir, EVIDENCE))


def _build_and_store_report(
    estate: Estate, name: str, output_dir: str | None
) -> DataFrame:
    return layout.concat_option_columns(
        write_output_table(ReportBuilder(estate).build(name), output_dir, name)
    )


def _build_and_store_host_report(exports: Exports, output_dir: str | None) -> DataFrame:
    estate = Estate(exports)
    report_df, _ = run_concurrently(
        exports.spark,
        lambda: _build_and_store_report(estate, "hosts", output_dir),
        lambda: warn_of_undeclared_vms(estate),
    )
    return report_df
