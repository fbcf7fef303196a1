"""Hardware footprint, license entitlements and remediation candidates for each option."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
)

from estate_audit.analysis.reconciliation import cluster_hardware
from estate_audit.functions.numbers import total
from estate_audit.functions.strength import USED, count_per_strength, has_strength
from estate_audit.functions.text import fold, named
from estate_audit.operators.relational import (
    first_per_key,
    skew_aware_join,
    top_n_per_key,
)
from estate_audit.reports.databases import (
    DATABASE_NAME_COLUMNS,
    database_cells,
    select_database_names,
)
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import (
    get_option_observations,
    get_findings_with_evidence,
)
from estate_audit.reports.hosts import PLACEMENT_KEY
from estate_audit.reports.usage import LEVELS, priority_to_symbol

PROCESSOR_METRIC = "processor"


def usage_summary(estate: Estate) -> DataFrame:
    """Count entities by option, level and evidence strength, including zero counts."""
    options = get_option_observations(estate.evidence).select("option_key").distinct()
    option_levels = options.select("*", explode(lit(list(LEVELS))).alias("level"))
    cells = estate.cells.unionByName(option_levels, allowMissingColumns=True)
    return cells.groupBy("option_key", "level").agg(*count_per_strength())


def license_demand(estate: Estate) -> DataFrame:
    """Aggregate hosts, sockets, cores and weighted cores by option and usage symbol."""
    weighted_cores = expr("total_number_of_cores * oracle_core_factor")
    demand = estate.sized_host_cells.groupBy("option_key", "priority").agg(
        expr("count(*) AS hosts"),
        total("total_number_of_processors").alias("processors"),
        total("total_number_of_cores").alias("cores"),
        total(weighted_cores).alias("weighted_cores"),
        count_if(isnull(weighted_cores)).alias("unsized_hosts"),
    )
    return priority_to_symbol(demand)


def cluster_wide_exposure(estate: Estate) -> DataFrame:
    """Compare the hosts using each option in a cluster with all hosts its VMs could migrate to."""
    specs = estate.host_specs
    cluster_usage = (
        estate.host_cells.filter(has_strength(USED))
        .join(specs, "physical_device")
        .groupBy("cluster_name", "option_key")
        .agg(
            expr("count(*) AS using_hosts"),
            total("total_number_of_cores").alias("using_cores"),
        )
    )
    cluster_totals = cluster_hardware(specs).toDF(
        "cluster_name", "all_hosts", "all_cores"
    )
    return cluster_usage.join(cluster_totals, "cluster_name")


def valid_entitlements(entitlements: DataFrame, as_of: date) -> DataFrame:
    """Return the entitlements active on a date, with ``option_key`` and a normalized ``metric``."""
    day = lit(as_of)
    is_active = day.between(coalesce("valid_from", day), coalesce("valid_to", day))
    return _normalize_entitlements(entitlements).filter(is_active)


def entitlement_position(
    entitlements: DataFrame, demand: DataFrame, as_of: date
) -> DataFrame:
    """Compute processor licenses held on a date minus weighted cores in use, per option."""
    active_entitlements = valid_entitlements(entitlements, as_of).filter(
        f"metric = '{PROCESSOR_METRIC}'"
    )
    return (
        demand.filter(f"symbol = '{USED.symbol}'")
        .unionByName(
            active_entitlements.select("option_key", "quantity"),
            allowMissingColumns=True,
        )
        .groupBy("option_key")
        .agg(
            total("quantity").alias("entitled"),
            total("weighted_cores").alias("required"),
            (total("quantity") - total("weighted_cores")).alias("balance"),
            total("unsized_hosts").alias("unsized_hosts"),
        )
    )


def entitlement_outlook(
    entitlements: DataFrame, demand: DataFrame, as_of: date
) -> DataFrame:
    """Project each option's balance on ``as_of`` and on every later date its entitlements change.

    Assumes constant usage. Changes are pre-aggregated, so a window partition has one row per day.
    """
    first_day = greatest("valid_from", lit(as_of))
    processor_entitlements = _normalize_entitlements(entitlements).filter(
        f"metric = '{PROCESSOR_METRIC}'"
    )
    current_or_future = processor_entitlements.filter(
        coalesce("valid_to", first_day) >= first_day
    )
    quantity_deltas = current_or_future.withColumn("first_day", first_day).selectExpr(
        "option_key",
        "stack(2, first_day, quantity, valid_to + 1, -quantity) AS (day, quantity)",
    )
    current_demand = demand.filter(f"symbol = '{USED.symbol}'").withColumn(
        "day", lit(as_of)
    )
    running_window = Window.partitionBy("option_key").orderBy("day")
    entitled = F.sum("change").over(running_window)
    required = F.sum("weighted_cores").over(running_window)
    return (
        quantity_deltas.filter(col("day") <= date.max)
        .unionByName(current_demand, allowMissingColumns=True)
        .groupBy("option_key", "day")
        .agg(
            total("quantity").alias("change"),
            total("weighted_cores").alias("weighted_cores"),
        )
        .filter((col("change") != 0) | (col("day") == as_of))
        .select("option_key", "day", entitled, required, entitled - required)
        .toDF("option_key", "day", "entitled", "required", "balance")
    )


def finding_trace(estate: Estate) -> DataFrame:
    """Trace each cluster-level finding to its earliest supporting record and roll-up path.

    Each level keeps only the best path per entity and option, which avoids join fan-out.
    """
    path_cols = ["physical_device", "virtual_device", "database_name"]
    evidence_cols = ["record_no", "feature_name", "file_name"]

    def select_best_paths(entity_col: str, paths: DataFrame) -> DataFrame:
        tiebreak_cols = [name for name in path_cols if name in paths.columns]
        order_by = [desc("priority"), "record_no", *tiebreak_cols]
        return first_per_key(paths, [entity_col, "option_key"], order_by)

    findings = get_findings_with_evidence(estate.evidence, evidence_cols[1:])
    databases = database_cells(select_database_names(estate.installed), findings)
    vm_paths = select_best_paths(
        "virtual_device", databases.withColumnRenamed("device_name", "virtual_device")
    )
    host_paths = skew_aware_join(
        vm_paths, estate.placements.select(*PLACEMENT_KEY), ["virtual_device"], "inner"
    )
    cluster_paths = skew_aware_join(
        host_paths, estate.host_clusters, ["physical_device"], "inner"
    )
    traces = select_best_paths("cluster_name", cluster_paths)
    return priority_to_symbol(
        traces.select(
            "cluster_name", "option_key", "priority", *path_cols, *evidence_cols
        )
    )


def remediation_candidates(estate: Estate, top_n: int) -> DataFrame:
    """Return the top databases per option, ranked by cores on hosts where they are its sole user."""
    users_per_vm = (
        estate.database_cells.filter(has_strength(USED))
        .groupBy(expr("device_name AS virtual_device"), "option_key")
        .agg(expr("count(*) AS users"), expr("min(database_name) AS database_name"))
    )
    sole_users = (
        skew_aware_join(
            users_per_vm,
            estate.placements.select(*PLACEMENT_KEY),
            ["virtual_device"],
            "inner",
        )
        .groupBy("physical_device", "option_key")
        .agg(
            expr("sum(users) AS users"),
            expr("min(virtual_device) AS device_name"),
            expr("min(database_name) AS database_name"),
        )
        .filter("users = 1")
    )
    savings = (
        sole_users.join(estate.host_specs, "physical_device", "left")
        .groupBy("option_key", *DATABASE_NAME_COLUMNS)
        .agg(
            expr("count(*) AS hosts_freed"),
            total("total_number_of_cores").alias("cores_freed"),
        )
    )
    order_by = [desc("cores_freed"), *DATABASE_NAME_COLUMNS]
    ranked = top_n_per_key(savings, ["option_key"], order_by, top_n, "rank")
    return ranked.select(
        "option_key", "rank", *DATABASE_NAME_COLUMNS, "hosts_freed", "cores_freed"
    )


def hardware_totals(hosts: DataFrame) -> DataFrame:
    """Roll up hosts, sockets and cores by manufacturer and CPU model, with subtotals and a total."""
    group_cols = ["manufacturer", "cpu_model"]
    # Spark's rollup returns no grand total for empty input, so add an all-null placeholder row.
    padded = hosts.unionByName(
        hosts.sparkSession.range(1).select(), allowMissingColumns=True
    )
    return (
        padded.rollup(*group_cols)
        .agg(
            expr(
                "decode(grouping_id(), 0, 'cpu_model', 1, 'manufacturer', 'total') AS grain"
            ),
            expr("count(physical_device) AS hosts"),
            total("total_number_of_processors").alias("processors"),
            total("total_number_of_cores").alias("cores"),
            expr(
                "count(physical_device) - count(total_number_of_cores) AS unsized_hosts"
            ),
        )
        .filter("hosts > 0 OR grain = 'total'")
        .select("grain", *group_cols, "hosts", "processors", "cores", "unsized_hosts")
    )


def _normalize_entitlements(entitlements: DataFrame) -> DataFrame:
    normalized_cols = {"option_key": fold("option_name"), "metric": fold("metric")}
    return entitlements.withColumns(normalized_cols).filter(named("option_key"))
