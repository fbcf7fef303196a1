"""Data quality and reconciliation jobs for the input exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from estate_audit.analysis import quality, reconciliation
from estate_audit.operators.sequences import deduplicate_records
from estate_audit.reports.estate import Estate
from estate_audit.reports.vms import normalize_vm_records
from estate_audit.schemas import CLUSTERS, DECLARATIONS, DEVICES, EVIDENCE, HOSTS, VMS
from estate_audit.session import run_concurrently
from estate_audit.sources.exports import Exports, read_from_folder
from estate_audit.storage.files import resolve_output_dir
from estate_audit.storage.tables import write_output_table


def evidence_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split evidence into clean and quarantine tables and return the rule violations."""
    validated_df = quality.with_rule_violations(
        deduplicate_records(read_from_folder(spark, data_dir, EVIDENCE))
    )
    invalid_df = validated_df.filter("size(rules) > 0")
    valid_df = validated_df.filter("size(rules) = 0").drop("rules")
    output_path = resolve_output_dir(spark, output_dir, "evidence-validation")
    quarantine_df, _ = run_concurrently(
        spark,
        lambda: write_output_table(invalid_df, output_path, "quarantined_evidence"),
        lambda: write_output_table(valid_df, output_path, "clean_evidence"),
    )
    return quarantine_df.select("record_no", explode("rules").alias("rule"))


def result_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result values that collectors send, showing which ones the rollup ignores."""
    return quality.result_value_variants(read_from_folder(spark, data_dir, EVIDENCE))


def vm_field_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source of each VM hardware field: its own column, fallback, blob or missing."""
    return quality.vm_field_sources(read_from_folder(spark, data_dir, VMS))


def blob_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten VM, host and cluster blobs into searchable key-value pairs."""
    return quality.blob_entries(_read_parsed_blobs(spark, data_dir))


def blob_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's blobs by format: JSON, literal, blank or unusable for repairs."""
    return quality.blob_formats(_read_parsed_blobs(spark, data_dir))


def host_spec_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts among duplicate host records or declarations, as reports keep the first."""
    exports = Exports.in_folder(spark, data_dir)
    return quality.host_spec_conflicts(exports.read(HOSTS), exports.read(DECLARATIONS))


def host_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List host spec values overridden by the blob so that customers can verify the repairs."""
    return quality.host_spec_overrides(read_from_folder(spark, data_dir, HOSTS))


def evidence_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find evidence with no matching installed database, and databases that were never scanned."""
    estate = Estate.in_folder(spark, data_dir)
    return quality.coverage_gaps(estate.evidence, estate.installed)


def rollup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List findings dropped in the evidence-to-cluster rollup and the last level each reached."""
    return quality.rollup_dropped_findings(Estate.in_folder(spark, data_dir))


def late_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily evidence arrival delays to decide how long an audit period must stay open."""
    return quality.arrival_delays(read_from_folder(spark, data_dir, EVIDENCE))


def device_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely VM for each database device name that has no exact match."""
    estate = Estate.in_folder(spark, data_dir)
    return reconciliation.device_name_matches(estate.installed, estate.sightings)


def placement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the customer's declared VM placements with the discovered placements."""
    estate = Estate.in_folder(spark, data_dir)
    declarations_df = estate.exports.read(DECLARATIONS)
    return reconciliation.placement_reconciliation(declarations_df, estate.sightings)


def device_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of falling back from the VM export to the general device export."""
    exports = Exports.in_folder(spark, data_dir)
    vms_df, devices_df = (
        normalize_vm_records(exports.read(export)) for export in (VMS, DEVICES)
    )
    return reconciliation.device_export_reconciliation(vms_df, devices_df)


def cluster_sizing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's reported size with its hosts and flag clusters in only one export."""
    estate = Estate.in_folder(spark, data_dir)
    return reconciliation.cluster_sizing_check(estate.clusters, estate.host_specs)


def host_overcommit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's current virtual threads and VMs with its cores and reported VM count."""
    estate = Estate.in_folder(spark, data_dir)
    return reconciliation.host_overcommit(estate.sightings, estate.host_specs)


def rac_member_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every node of a multi-node database is in the inventory and was scanned."""
    estate = Estate.in_folder(spark, data_dir)
    return reconciliation.rac_member_coverage(estate.installed, estate.evidence)


def _read_parsed_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = Exports.in_folder(spark, data_dir)
    return quality.parsed_blobs(
        {export.name: exports.read(export) for export in (VMS, HOSTS, CLUSTERS)}
    )
