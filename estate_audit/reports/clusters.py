"""Cluster sizes and settings, as reported by the cluster export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from estate_audit.functions.blobs import blob_value, is_blank, parse_blob
from estate_audit.functions.text import named
from estate_audit.operators.relational import first_per_key, skew_aware_join
from estate_audit.reports.usage import Scope

# Maps each cluster column that can be extracted from raw_data to its blob key and data type.
BLOB_COLUMNS = {
    "visdk_server": ("VI SDK Server", "string"),
    "instance_uuid": ("InstanceUUID", "string"),
    "number_of_hosts": ("NumHosts", "bigint"),
    "admission_control_enabled": ("AdmissionControlEnabled", "string"),
    "num_vmotions": ("Num Vmotions", "bigint"),
    "ha_enabled": ("HA Enabled", "string"),
    "drs_enabled": ("DRS enabled", "string"),
    "overall_status": ("OverallStatus", "string"),
    "total_number_of_cores": ("NumCpuCores", "bigint"),
    "total_number_of_threads": ("NumCpuThreads", "bigint"),
    "config_status": ("Config status", "string"),
    "failover_level": ("FailoverLevel", "bigint"),
}

EXCLUDED_COLUMNS = ("total_number_of_threads", "config_status", "failover_level")


def build_cluster_specs(clusters_df: DataFrame, scope: Scope = ()) -> DataFrame:
    """Keep the first record per cluster and fill its settings and blank sizes from its blob."""
    column_mapping = {
        "device_name": "cluster_name",
        "number_of_cluster_members": "number_of_hosts",
    }
    deduplicated_df = first_per_key(
        clusters_df.withColumnsRenamed(column_mapping), [*scope, "cluster_name"]
    )
    parsed_df = deduplicated_df.withColumn("_blob", parse_blob("raw_data"))
    column_exprs = {}
    for name, (blob_key, data_type) in BLOB_COLUMNS.items():
        column_exprs[name] = blob_value("_blob", blob_key, data_type)
        if name in deduplicated_df.columns:
            column_exprs[name] = when(
                is_blank(name, data_type), column_exprs[name]
            ).otherwise(parsed_df[name])
    return parsed_df.withColumns(column_exprs).drop("_blob", "raw_data", "record_no")


def host_clusters(
    hosts_df: DataFrame, clusters_df: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Map each host to its cluster, keeping only exact name matches in the cluster export."""
    members_df = hosts_df.filter(named("cluster_name")).select(
        *scope, "physical_device", "cluster_name"
    )
    cluster_names_df = clusters_df.selectExpr(
        *scope, "device_name AS cluster_name"
    ).distinct()
    return skew_aware_join(
        members_df, cluster_names_df, [*scope, "cluster_name"], "left_semi"
    )
