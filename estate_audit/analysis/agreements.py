"""License requirements under each agreement's terms, per host and in total."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, expr, greatest, lit

from estate_audit.analysis.licensing import PROCESSOR_METRIC, valid_entitlements
from estate_audit.functions.numbers import total
from estate_audit.functions.strength import USED, has_strength
from estate_audit.functions.text import fold, named
from estate_audit.operators.relational import first_per_key, skew_aware_join
from estate_audit.reports.databases import (
    DATABASE_NAME_COLUMNS,
    database_cells,
    database_inventory,
)
from estate_audit.reports.estate import Estate
from estate_audit.reports.hosts import PLACEMENT_KEY
from estate_audit.reports.vms import vm_inventory
from estate_audit.schemas import (
    AGREEMENT_HOSTS,
    AGREEMENT_TERMS,
    DATABASE_PROFILES,
    Export,
)

USER_METRIC = "named user"
SOCKET_EDITION = "standard"
STANDBY_ROLE = "standby"
CONCESSIONS = ("honors_capping", "counts_sockets", "allows_standby")


def host_license_requirements(estate: Estate) -> DataFrame:
    """Compute the license requirement and licensing basis for each host and option in use.

    A database is chargeable on every host of its VM, unless it is a standby and the host's
    agreement exempts standbys. ``basis`` is the first rule that matches:

    - 'sockets', if the agreement counts sockets and all chargeable databases are standard
      edition;
    - 'capped', if the agreement honors capping, all chargeable VMs are capped at a known size, and
      their total thread count is below the host's core count;
    - 'cores' otherwise.

    ``processors`` equals ``units`` for the 'sockets' basis, and otherwise ``units`` times the core
    factor, rounded up. It is null if a size is unknown. Hosts with no agreement get no concessions.
    """
    vm_capping = (
        vm_inventory(estate.sightings.filter(named(*PLACEMENT_KEY)))
        .groupBy(*PLACEMENT_KEY)
        .agg(
            expr(
                "every(coalesce(capped AND lscpu_total_threads > 0, false)) AS is_capped"
            ),
            expr("max(lscpu_total_threads) AS threads"),
        )
    )
    placements = estate.placements.select(*PLACEMENT_KEY).join(
        vm_capping, list(PLACEMENT_KEY), "left"
    )
    terms = _hosts_with_contract_terms(estate)
    standby_rules = terms.select("physical_device", "allows_standby")
    placements = skew_aware_join(placements, standby_rules, ["physical_device"])
    sum_aggs = [expr(f"sum({name}) AS {name}") for name in ("databases", "named_users")]
    flag_aggs = [
        expr(f"every({name} <=> true) AS {name}")
        for name in ("is_standard", "is_capped")
    ]
    chargeable_usage = (
        skew_aware_join(
            _vm_option_usage(estate), placements, ["virtual_device"], "inner"
        )
        .filter("NOT (is_standby AND allows_standby <=> true)")
        .groupBy(*PLACEMENT_KEY, "option_key")
        .agg(*sum_aggs, *flag_aggs, expr("max(threads) AS threads"))
        .groupBy("physical_device", "option_key")
        .agg(*sum_aggs, *flag_aggs, expr("try_sum(threads) AS threads"))
    )
    basis_sql = """CASE WHEN counts_sockets AND is_standard THEN 'sockets'
        WHEN honors_capping AND is_capped AND threads < total_number_of_cores THEN 'capped'
        ELSE 'cores' END"""
    units_sql = """CASE basis WHEN 'sockets' THEN total_number_of_processors WHEN 'capped' THEN threads
        ELSE total_number_of_cores END"""
    return (
        chargeable_usage.join(estate.hosts, "physical_device")
        .join(terms, "physical_device", "left")
        .selectExpr(
            "physical_device",
            "option_key",
            "contract_ref",
            f"if(metric = '{USER_METRIC}', metric, '{PROCESSOR_METRIC}') AS metric",
            "databases",
            f"{basis_sql} AS basis",
            f"{units_sql} AS units",
            "if(basis = 'sockets', units, ceil(units * oracle_core_factor)) AS processors",
            "named_users",
            "users_per_processor",
        )
    )


def licenses_owed(
    requirements: DataFrame, entitlements: DataFrame, as_of: date
) -> DataFrame:
    """Compute licenses held on a date, licenses owed and shortfall by option, agreement and metric.

    Under the named-user metric, a host owes the greater of the users declared for its chargeable
    databases and its agreement's per-processor minimum. Hosts with an unknown processor count are
    reported in ``unsized_hosts`` and make the totals a lower bound. Hosts and purchases without
    an agreement have a null ``contract_ref``.
    """
    user_licenses_sql = "greatest(named_users, processors * users_per_processor, 0)"
    owed_per_host = requirements.withColumn(
        "owed", expr(f"if(metric = '{USER_METRIC}', {user_licenses_sql}, processors)")
    )
    group_cols = ["option_key", "contract_ref", "metric"]
    entitled = valid_entitlements(entitlements, as_of).select(*group_cols, "quantity")
    shortfall = total("owed") - greatest(total("quantity"), lit(0))
    return (
        owed_per_host.unionByName(
            entitled.filter(col("metric").isin(PROCESSOR_METRIC, USER_METRIC)), True
        )
        .groupBy(group_cols)
        .agg(
            total("quantity").alias("entitled"),
            expr("count(physical_device) AS hosts"),
            total("processors").alias("processors"),
            total("owed").alias("licenses_owed"),
            greatest(shortfall, lit(0)).alias("shortfall"),
            expr("count(physical_device) - count(processors) AS unsized_hosts"),
        )
    )


def _vm_option_usage(estate: Estate) -> DataFrame:
    """Aggregate database usage by VM, option and standby status."""
    profiles = _read_deduplicated_export(
        estate, DATABASE_PROFILES, *DATABASE_NAME_COLUMNS
    )
    databases = database_inventory(estate.installed).join(
        profiles, list(DATABASE_NAME_COLUMNS), "left"
    )
    return (
        database_cells(databases, estate.findings.filter(has_strength(USED)))
        .groupBy(
            expr("device_name AS virtual_device"),
            "option_key",
            fold("database_role").eqNullSafe(STANDBY_ROLE).alias("is_standby"),
        )
        .agg(
            expr("count(*) AS databases"),
            expr("sum(greatest(named_users, 0)) AS named_users"),
            every(fold("product_edition").eqNullSafe(SOCKET_EDITION)).alias(
                "is_standard"
            ),
        )
    )


def _hosts_with_contract_terms(estate: Estate) -> DataFrame:
    hosts = _read_deduplicated_export(estate, AGREEMENT_HOSTS, "physical_device")
    terms = _read_deduplicated_export(estate, AGREEMENT_TERMS, "contract_ref")
    return skew_aware_join(
        hosts.withColumn("metric", fold("metric")), terms, ["contract_ref"]
    )


def _read_deduplicated_export(
    estate: Estate, export: Export, *key_cols: str
) -> DataFrame:
    return first_per_key(estate.exports.read_or_empty(export), key_cols).drop(
        "record_no"
    )
