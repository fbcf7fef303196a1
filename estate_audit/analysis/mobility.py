"""VM placement history and the license exposure caused by VM migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from estate_audit.functions.numbers import total
from estate_audit.functions.strength import USED, has_strength
from estate_audit.functions.text import fold, named
from estate_audit.operators.graphs import (
    connected_components,
    compute_shortest_hops,
    with_component,
)
from estate_audit.operators.relational import first_per_key, skew_aware_join
from estate_audit.operators.sequences import as_of_join, build_validity_periods
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import get_option_observations
from estate_audit.reports.hosts import DECLARED_CLUSTER, PLACEMENT_KEY
from estate_audit.reports.usage import priority_to_symbol


def placement_history(vm_records: DataFrame) -> DataFrame:
    """Return the validity periods of each VM's successive host placements."""
    placements = _deduplicate_placements(vm_records)
    return build_validity_periods(
        placements, "virtual_device", "collected_at", "physical_device"
    )


def usage_by_historical_placement(
    evidence: DataFrame, vm_records: DataFrame
) -> DataFrame:
    """Aggregate evidence by host and option, using each VM's host at collection time."""
    placements = _deduplicate_placements(vm_records)
    vm_names = (
        vm_records.select("virtual_device").filter(named("virtual_device")).distinct()
    )
    observations = (
        get_option_observations(evidence)
        .filter("priority > 0 AND collected_at IS NOT NULL")
        .select("record_no", "collected_at", "device_key", "option_key", "priority")
        .distinct()
    )
    vm_usage = skew_aware_join(
        observations,
        vm_names.withColumn("device_key", fold("virtual_device")),
        ["device_key"],
        "inner",
    ).drop("device_key")
    host_usage = as_of_join(
        vm_usage, placements, "virtual_device", "collected_at", "physical_device"
    )
    return priority_to_symbol(
        host_usage.filter("physical_device IS NOT NULL")
        .groupBy("physical_device", "option_key")
        .agg(
            expr("max(priority) AS priority"),
            expr("count(DISTINCT record_no) AS records"),
            expr("min(collected_at) AS first_seen"),
            expr("max(collected_at) AS last_seen"),
        )
    )


def mobility_domains(host_specs: DataFrame, vm_records: DataFrame) -> DataFrame:
    """Assign each host to a domain: a connected component of hosts sharing clusters or VMs."""
    cluster_edges = host_specs.filter(
        f"cluster_name NOT IN ('', '{DECLARED_CLUSTER}')"
    ).selectExpr("physical_device AS member", "'cluster ' || cluster_name AS group")
    vm_edges = _vm_links(vm_records).withColumn("group", expr("'vm ' || group"))
    hosts = (
        host_specs.select("physical_device", "total_number_of_cores")
        .unionByName(vm_records.select("physical_device"), allowMissingColumns=True)
        .filter(named("physical_device"))
        .groupBy(expr("physical_device AS member"))
        .agg(expr("max(total_number_of_cores) AS cores"))
    )
    domains = with_component(
        hosts, connected_components(cluster_edges.unionByName(vm_edges))
    )
    domain_sizes = domains.groupBy("component").agg(
        expr("count(*) AS domain_hosts"), total("cores").alias("domain_cores")
    )
    return skew_aware_join(domains, domain_sizes, ["component"]).selectExpr(
        "member AS physical_device",
        "component AS domain_name",
        "domain_hosts",
        "domain_cores",
    )


def exposure_hops(estate: Estate) -> DataFrame:
    """Count the observed migration hops from each host to the nearest host using each option."""
    host_usage = estate.host_cells.filter(has_strength(USED))
    source_nodes = host_usage.selectExpr(
        "option_key AS label", "physical_device AS member"
    )
    distances = compute_shortest_hops(
        source_nodes, _vm_links(estate.sightings)
    ).selectExpr("label AS option_key", "member AS physical_device", "hops")
    with_clusters = distances.join(estate.host_specs, "physical_device", "left")
    return with_clusters.select("option_key", "physical_device", "cluster_name", "hops")


def _deduplicate_placements(vm_records: DataFrame) -> DataFrame:
    """Keep one host per VM and timestamp, breaking ties by the highest ``record_no``."""
    timestamped = vm_records.filter(named(*PLACEMENT_KEY)).filter(
        "collected_at IS NOT NULL"
    )
    latest = first_per_key(
        timestamped, ["virtual_device", "collected_at"], [desc("record_no")]
    )
    return latest.select(*PLACEMENT_KEY, "collected_at")


def _vm_links(vm_records: DataFrame) -> DataFrame:
    placements = vm_records.filter(named(*PLACEMENT_KEY))
    return placements.selectExpr(
        "physical_device AS member", "virtual_device AS group"
    ).distinct()
