"""Reconciliation checks between sources that describe the same entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, split, substring_index

from estate_audit.functions.numbers import total
from estate_audit.functions.text import fold, named
from estate_audit.operators.relational import (
    first_per_key,
    latest_per_key,
    skew_aware_join,
)
from estate_audit.operators.similarity import nearest_within_one_edit
from estate_audit.reports.evidence import with_database_key
from estate_audit.reports.hosts import PLACEMENT_KEY


def device_name_matches(installed: DataFrame, vm_records: DataFrame) -> DataFrame:
    """Fuzzy-match each database device without an exact VM name match to the closest VM.

    Names are normalized, stripped of their domain, and matched within an edit distance of one.
    """

    def with_short_name(df: DataFrame, name_col: str) -> DataFrame:
        return df.withColumn("text", substring_index(fold(name_col), ".", 1))

    vm_names = vm_records.selectExpr("virtual_device AS name").distinct()
    devices = (
        installed.select("device_name").filter("device_name IS NOT NULL").distinct()
    )
    unmatched = devices.join(vm_names, expr("device_name = name"), "left_anti")
    unmatched = with_short_name(unmatched, "device_name")
    best_matches = nearest_within_one_edit(unmatched, with_short_name(vm_names, "name"))
    return skew_aware_join(unmatched, best_matches, ["text"]).selectExpr(
        "device_name",
        "name AS virtual_device",
        "distance",
        "coalesce(candidates, 0) AS candidates",
    )


def placement_reconciliation(
    declarations: DataFrame, vm_records: DataFrame
) -> DataFrame:
    """Compare each VM's declared and discovered hosts and classify how the two sets overlap."""
    declared = declarations.selectExpr(
        *PLACEMENT_KEY, "true AS declared", "false AS seen"
    )
    discovered = vm_records.selectExpr(
        *PLACEMENT_KEY, "false AS declared", "true AS seen"
    )
    status_sql = """CASE
        WHEN NOT any(declared) THEN 'undeclared' WHEN NOT any(seen) THEN 'undiscovered'
        WHEN every(declared AND seen) THEN 'agree' WHEN any(declared AND seen) THEN 'overlap'
        ELSE 'conflict' END AS status"""
    host_list_template = (
        "array_join(sort_array(collect_list(if({}, physical_device, NULL))), ',')"
    )
    return (
        declared.unionByName(discovered)
        .filter(named(*PLACEMENT_KEY))
        .groupBy(*PLACEMENT_KEY)
        .agg(expr("any(declared) AS declared"), expr("any(seen) AS seen"))
        .groupBy("virtual_device")
        .agg(
            expr(status_sql),
            expr(host_list_template.format("declared")).alias("declared_hosts"),
            expr(host_list_template.format("seen")).alias("discovered_hosts"),
        )
    )


def device_export_reconciliation(
    vm_records: DataFrame, device_records: DataFrame
) -> DataFrame:
    """Find VMs that are missing from one source or whose processor or thread counts differ."""

    def select_vm_sizes(df: DataFrame, prefix: str) -> DataFrame:
        deduplicated = first_per_key(
            df.filter("virtual_device IS NOT NULL"), ["virtual_device"]
        )
        return deduplicated.selectExpr(
            "virtual_device AS device_name",
            f"true AS {prefix}_listed",
            f"number_of_virtual_processors AS {prefix}_processors",
            f"number_of_virtual_threads AS {prefix}_threads",
        )

    status_sql = """CASE
        WHEN device_listed IS NULL THEN 'only_vm_export'
        WHEN vm_listed IS NULL THEN 'only_all_devices'
        WHEN vm_processors <> device_processors OR vm_threads <> device_threads THEN 'size_differs'
        END AS status"""
    joined = select_vm_sizes(vm_records, "vm").join(
        select_vm_sizes(device_records, "device"), "device_name", "full"
    )
    return joined.selectExpr(
        "device_name",
        status_sql,
        "vm_processors",
        "device_processors",
        "vm_threads",
        "device_threads",
    ).filter("status IS NOT NULL")


def cluster_hardware(host_specs: DataFrame) -> DataFrame:
    """Aggregate ``hosts`` and ``cores`` for each named cluster, with or without databases."""
    return (
        host_specs.filter(named("cluster_name"))
        .groupBy("cluster_name")
        .agg(expr("count(*) AS hosts"), total("total_number_of_cores").alias("cores"))
    )


def cluster_sizing_check(cluster_specs: DataFrame, host_specs: DataFrame) -> DataFrame:
    """Compare each cluster's reported host and core counts with the totals from its hosts."""
    reported = cluster_specs.filter(named("cluster_name")).selectExpr(
        "cluster_name",
        "true AS exported",
        "number_of_hosts AS claimed_hosts",
        "total_number_of_cores AS claimed_cores",
    )
    status_sql = """CASE
        WHEN exported IS NULL THEN 'unexported' WHEN hosts IS NULL THEN 'no_hosts'
        WHEN claimed_hosts IS NULL OR claimed_cores IS NULL THEN 'unknown'
        WHEN claimed_hosts = hosts AND claimed_cores = cores THEN 'match'
        ELSE 'mismatch' END AS status"""
    return reported.join(
        cluster_hardware(host_specs), "cluster_name", "full"
    ).selectExpr(
        "cluster_name",
        "claimed_hosts",
        "coalesce(hosts, 0) AS found_hosts",
        "claimed_cores",
        "coalesce(cores, 0) AS found_cores",
        status_sql,
    )


def host_overcommit(vm_records: DataFrame, host_specs: DataFrame) -> DataFrame:
    """Compare each host's VM and thread counts with its specs, using the latest record per VM."""
    latest_vms = latest_per_key(
        vm_records.filter("virtual_device IS NOT NULL"), ["virtual_device"]
    )
    host_load = latest_vms.groupBy("physical_device").agg(
        expr("count(*) AS vms"), expr("sum(number_of_virtual_threads) AS threads")
    )
    hosts = host_specs.join(host_load, "physical_device", "left").selectExpr(
        "physical_device",
        "number_of_vms AS claimed_vms",
        "coalesce(vms, 0) AS found_vms",
        "coalesce(threads, 0) AS virtual_threads",
        "total_number_of_cores AS cores",
    )
    threads_per_core = expr("if(cores > 0, virtual_threads / cores, NULL)")
    return hosts.withColumn("threads_per_core", threads_per_core)


def rac_member_coverage(installed: DataFrame, evidence: DataFrame) -> DataFrame:
    """Check whether each listed member of a RAC (multi-node) database is installed and scanned."""
    group_cols = ["db_key", "member_key"]
    databases = with_database_key(installed)
    listed_members = databases.withColumn(
        "piece", explode(split("rac_hosts", ","))
    ).select(
        "db_key",
        fold("piece").alias("member_key"),
        lit("named").alias("fact"),
        "device_key",
    )

    def tag_members(df: DataFrame, label: str) -> DataFrame:
        return df.selectExpr("db_key", "device_key AS member_key", f"'{label}' AS fact")

    observed_members = tag_members(databases, "installed").union(
        tag_members(with_database_key(evidence), "scanned")
    )
    return (
        listed_members.unionByName(observed_members, allowMissingColumns=True)
        .distinct()
        .groupBy(*group_cols)
        .agg(
            expr("count(device_key) AS named_by"),
            expr("any(fact = 'installed') AS installed"),
            expr("any(fact = 'scanned') AS scanned"),
            expr("any(fact = 'named') AS named"),
        )
        .filter("named AND member_key <> ''")
        .drop("named")
    )
