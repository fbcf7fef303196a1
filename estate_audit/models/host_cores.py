"""Core counts estimated from hosts with similar hardware."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estate_audit.operators.relational import skew_aware_join
from estate_audit.storage.files import materialize

NUM_FOLDS = 5
# Used when no other host has a known core count. Matches a typical two-socket server.
FALLBACK_CORES = 16

# Grouping expression for each peer group. 'anything' is the global group of all hosts.
_PEER_GROUP_KEYS = {
    "cpu": "cpu_model",
    "chassis": "model",
    "cluster": "cluster_name",
    "anything": "'host'",
}


def estimate_cores(host_specs: DataFrame) -> DataFrame:
    """Estimate each host's core count as sockets times the median cores per socket of its CPU.

    The peer group median is robust to exporters that under-report. If an attribute is missing or
    unseen, the estimate falls back to the next broader group. Hosts are hashed into folds by name
    and medians are computed out of fold, so a host's own core count never leaks into its estimate.
    """
    hosts = host_specs.selectExpr(
        "physical_device",
        "if(total_number_of_cores > 1, total_number_of_cores, NULL) AS known_cores",
        "if(total_number_of_processors > 0, total_number_of_processors, NULL) AS sockets",
        f"pmod(hash(physical_device), {NUM_FOLDS}) AS fold",
        *[
            f"nullif({key_expr}, '') AS {group}"
            for group, key_expr in _PEER_GROUP_KEYS.items()
        ],
    )
    host_cols = ["physical_device", "known_cores", "sockets"]
    hosts = materialize(hosts, "host-traits")
    peer_groups = hosts.unpivot(
        [*host_cols, "fold"], list(_PEER_GROUP_KEYS), "trait", "value"
    )
    peer_medians = (
        peer_groups.filter("known_cores IS NOT NULL")
        .withColumn(
            "fold", expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
        )
        .groupBy("trait", "value", "fold")
        .agg(expr("""struct(median(known_cores) AS cores, median(sockets) AS sockets,
                median(known_cores / sockets) AS per_socket) AS usual"""))
    )
    # Exporters report one socket when the count is unknown, so the chassis median overrides a 1.
    sockets_expr = "coalesce(nullif(sockets, 1), chassis.sockets, sockets)"
    estimate_expr = f"""coalesce(
        cpu.per_socket * coalesce({sockets_expr}, cluster.sockets, anything.sockets),
        cluster.per_socket * {sockets_expr},
        cluster.cores,
        anything.per_socket * {sockets_expr},
        anything.cores,
        {FALLBACK_CORES}D) AS estimated_cores"""
    return (
        skew_aware_join(peer_groups, peer_medians, ["trait", "value", "fold"])
        .groupBy(*host_cols)
        .agg(
            *[
                expr(f"max(if(trait = '{group}', usual, NULL)) AS {group}")
                for group in _PEER_GROUP_KEYS
            ]
        )
        .selectExpr("physical_device", "known_cores", estimate_expr)
    )
