"""Physical host hardware specs and discovered or declared VM-to-host placements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count_if,
    expr,
    isnull,
    lit,
    map_contains_key,
    nullif,
    try_multiply,
    when,
)

from estate_audit.functions.blobs import blob_format, blob_value, parse_blob
from estate_audit.functions.numbers import parse_digits_or_default
from estate_audit.functions.text import named
from estate_audit.operators.relational import (
    conform_to_schema,
    first_per_key,
    skew_aware_join,
)
from estate_audit.reports.usage import Scope
from estate_audit.schemas import HOSTS

PLACEMENT_KEY = ("virtual_device", "physical_device")

# Defaults for host columns that the declaration form doesn't provide.
DECLARED_CLUSTER = "DECLARED"
DECLARED_DEFAULTS = {
    "virtualization_type": "declared",
    "cluster_name": DECLARED_CLUSTER,
    "operating_system_type": "unknown",
    "esx_version": "N/A",
}

# The hypervisor whose blobs take precedence over exported values, and its blob keys.
REPAIRED_HYPERVISOR = "vmware"
SOCKETS_KEY = "# CPU"
CORES_KEY = "# Cores"
CORES_PER_SOCKET_KEY = "Cores per CPU"
VERSION_KEY = "ESX Version"
VENDOR_KEY = "Vendor"

REPAIRED_COLUMNS = (
    "total_number_of_processors",
    "total_number_of_cores",
    "total_number_of_threads",
    "cores_per_cpu",
    "esx_version",
    "manufacturer",
)

RECORD_COLUMNS = {
    "physical_device": "string",
    **{name: dtype for name, dtype in HOSTS.fields.items() if name != "device_name"},
}


def deduplicate_hosts(records_df: DataFrame, scope: Scope = ()) -> DataFrame:
    """Keep the first exported record per host, dropping records without a host name."""
    hosts_df = records_df.withColumnRenamed("device_name", "physical_device")
    deduped_df = first_per_key(
        hosts_df.filter(named("physical_device")), [*scope, "physical_device"]
    )
    return deduped_df.selectExpr(*scope, *RECORD_COLUMNS)


def repair_hardware(hosts_df: DataFrame) -> DataFrame:
    """Correct host specs from the hypervisor blob, as exporters often report 1 socket and 1 core.

    A strict JSON blob replaces counts of 1 or less and supplies the version and any missing vendor.
    In addition, any parseable socket or core count in a JSON or literal blob overrides the exported
    value, even a plausible one.
    """
    trusted_raw_data = expr(
        f"if(lower(virtualization_type) = '{REPAIRED_HYPERVISOR}', raw_data, NULL)"
    )
    parsed_df = hosts_df.withColumn("raw_data", trusted_raw_data).withColumn(
        "_blob", parse_blob("raw_data")
    )
    parsed_df = parsed_df.withColumn(
        "_strict", blob_format("raw_data", "_blob") == "json"
    )
    blob_col = "_blob"
    is_strict_json = parsed_df["_strict"]

    def replace_when(name: str, condition: Column, value: Column) -> Column:
        return when(is_strict_json & condition, value).otherwise(parsed_df[name])

    def replace_if_implausible(name: str, value: Column) -> Column:
        return replace_when(name, parsed_df[name] <= 1, value)

    def replace_if_key_present(name: str, key: str, value: Column) -> Column:
        return replace_when(name, map_contains_key(blob_col, key), value)

    def get_blob_count(key: str, fallback: Column) -> Column:
        return coalesce(blob_value(blob_col, key, "bigint"), fallback)

    sockets = parse_digits_or_default(blob_value(blob_col, SOCKETS_KEY), 1)
    cores = parse_digits_or_default(blob_value(blob_col, CORES_KEY), 1)
    cores_per_socket = parse_digits_or_default(
        blob_value(blob_col, CORES_PER_SOCKET_KEY), 0
    )
    vendor = nullif(blob_value(blob_col, VENDOR_KEY), lit(""))
    repaired_cols = {
        "total_number_of_processors": get_blob_count(
            SOCKETS_KEY, replace_if_implausible("total_number_of_processors", sockets)
        ),
        "total_number_of_cores": get_blob_count(
            CORES_KEY, replace_if_implausible("total_number_of_cores", cores)
        ),
        "total_number_of_threads": replace_if_implausible(
            "total_number_of_threads", try_multiply(cores, lit(2))
        ),
        "cores_per_cpu": get_blob_count(
            CORES_PER_SOCKET_KEY,
            replace_if_key_present(
                "cores_per_cpu", CORES_PER_SOCKET_KEY, cores_per_socket
            ),
        ),
        "esx_version": replace_if_key_present(
            "esx_version", VERSION_KEY, blob_value(blob_col, VERSION_KEY)
        ),
        "manufacturer": replace_when("manufacturer", isnull("manufacturer"), vendor),
    }
    return parsed_df.withColumns(repaired_cols).drop("raw_data", "_blob", "_strict")


def filter_valid_declarations(declarations_df: DataFrame) -> DataFrame:
    """Keep declarations that have both a VM name and a host name."""
    return declarations_df.filter(named(*PLACEMENT_KEY))


def build_declared_host_records(
    declarations_df: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Return the first valid declaration per host, conformed to the host record schema."""
    deduped_df = first_per_key(
        filter_valid_declarations(declarations_df), [*scope, "physical_device"]
    )
    filled_df = deduped_df.withColumns(
        {name: lit(value) for name, value in DECLARED_DEFAULTS.items()}
    )
    return conform_to_schema(filled_df, RECORD_COLUMNS, keep_others=True).selectExpr(
        *scope, *RECORD_COLUMNS
    )


def aggregate_vm_locations(vm_records_df: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return the maximum core factor per VM and host pair, including pairs with blank names."""
    max_core_factor = expr("max(oracle_core_factor) AS vm_core_factor")
    return vm_records_df.groupBy(*scope, *PLACEMENT_KEY).agg(max_core_factor)


def get_discovered_placements(locations_df: DataFrame) -> DataFrame:
    """Map each VM to every host it was discovered on."""
    return locations_df.filter(named("physical_device")).withColumn(
        "placed_by", lit("discovery")
    )


def resolve_declared_placements(
    locations_df: DataFrame, declarations_df: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Map each known VM to its declared hosts, or to its discovered hosts if none is declared."""
    vm_key = [*scope, "virtual_device"]
    declared_df = filter_valid_declarations(declarations_df).selectExpr(
        *scope, *PLACEMENT_KEY, "true AS declared"
    )
    candidates_df = (
        locations_df.withColumn("declared", lit(False))
        .unionByName(declared_df, allowMissingColumns=True)
        .groupBy(*scope, *PLACEMENT_KEY, "declared")
        .agg(expr("max(vm_core_factor) AS vm_core_factor"))
    )
    known_vms_df = (
        candidates_df.groupBy(*vm_key)
        .agg(
            expr("any(NOT declared) AS is_known"),
            expr("any(declared) AS has_declaration"),
            expr("max(vm_core_factor) AS largest_factor"),
        )
        .filter("is_known")
    )
    return (
        skew_aware_join(candidates_df, known_vms_df, vm_key, "inner")
        .filter("if(has_declaration, declared, physical_device <> '')")
        .selectExpr(
            *scope,
            *PLACEMENT_KEY,
            "if(declared, largest_factor, vm_core_factor) AS vm_core_factor",
            "if(declared, 'declaration', 'discovery') AS placed_by",
        )
    )


def unplaced_vms(
    locations_df: DataFrame, declarations_df: DataFrame | None = None
) -> DataFrame:
    """Return VMs that have neither a discovered nor a declared host."""
    unplaced_df = (
        locations_df.groupBy("virtual_device")
        .agg(count_if(named("physical_device")).alias("hosts"))
        .filter("hosts = 0")
        .drop("hosts")
    )
    if declarations_df is None:
        return unplaced_df
    declared_vms_df = (
        filter_valid_declarations(declarations_df).select("virtual_device").distinct()
    )
    return unplaced_df.join(declared_vms_df, "virtual_device", "left_anti")


def build_occupied_hosts(
    placements_df: DataFrame,
    specs_df: DataFrame,
    scope: Scope = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Count placements per host as ``placed_vms`` and left-join the hardware specs.

    A missing host core factor falls back to the maximum across the host's VMs. ``extra_aggs`` are
    additional aggregate expressions evaluated over each host's placements.
    """
    host_key = [*scope, "physical_device"]
    host_stats_df = placements_df.groupBy(*host_key).agg(
        expr("count(*) AS placed_vms"),
        expr("max(vm_core_factor) AS vm_core_factor"),
        *extra_aggs,
    )
    derived_cols = {
        "oracle_core_factor": expr("coalesce(oracle_core_factor, vm_core_factor)"),
        "data_source": expr(
            f"if(cluster_name = '{DECLARED_CLUSTER}', 'declared', 'discovered')"
        ),
    }
    hosts_df = host_stats_df.join(specs_df, host_key, "left").withColumns(derived_cols)
    return hosts_df.drop(
        "vm_core_factor", "virtualization_type", "total_number_of_threads"
    )
