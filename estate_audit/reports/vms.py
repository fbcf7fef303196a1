"""Builds the virtual machine inventory and filters it to VMs that host databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from estate_audit.functions.blobs import blob_value, is_blank, parse_blob
from estate_audit.functions.numbers import total
from estate_audit.functions.text import named
from estate_audit.operators.relational import conform_to_schema, skew_aware_join
from estate_audit.reports.usage import Scope
from estate_audit.schemas import VM_BLOB_FIELDS, VMS

THREAD_COUNT_COLUMNS = (
    "number_of_virtual_threads",
    "cpu_threads",
    "lscpu_total_threads",
)
NO_SIZING_NOTE = "NO VIRTUAL SIZING DATA FOUND"

# Fallback columns for null VM sizing values. Guest threads fall back to cores, not threads.
SIZING_FALLBACKS = {
    "number_of_virtual_processors": "total_number_of_processors",
    "number_of_virtual_cores": "total_number_of_cores",
    "number_of_virtual_threads": "total_number_of_threads",
    "lscpu_total_threads": "total_number_of_cores",
}

_EXCLUDED_COLUMNS = (
    "record_no",
    "collected_at",
    "device_type",
    "manufacturer",
    "operating_system_caption",
    "source",
    "number_of_virtual_cores",
    "number_of_virtual_threads",
    "cpu_threads",
    "siblings",
)


def normalize_vm_records(records_df: DataFrame) -> DataFrame:
    """Conform VM or general device export records to one schema and apply sizing fallbacks."""
    return (
        conform_to_schema(records_df, VMS.columns, keep_others=True)
        .withColumns(
            {
                name: expr(f"coalesce({name}, {fallback})")
                for name, fallback in SIZING_FALLBACKS.items()
            }
        )
        .drop(*SIZING_FALLBACKS.values())
        .withColumnsRenamed(
            {"device_name": "virtual_device", "physical_host": "physical_device"}
        )
    )


def vm_inventory(vm_records_df: DataFrame) -> DataFrame:
    """Fill blank hardware fields from each record's blob, leaving non-blank values unchanged."""
    parsed_df = vm_records_df.withColumn("_blob", parse_blob("raw_data"))
    has_blob = named("raw_data")
    filled_cols = {
        name: when(
            has_blob & is_blank(name, dtype), blob_value("_blob", name, dtype)
        ).otherwise(parsed_df[name])
        for name, dtype in VM_BLOB_FIELDS.items()
    }
    return parsed_df.withColumns(filled_cols).drop("_blob", "raw_data")


def filter_database_vms(
    vms_df: DataFrame,
    databases_df: DataFrame | None,
    scope: Scope = (),
    device_usage_df: DataFrame | None = None,
) -> DataFrame:
    """Keep VMs whose name exactly matches a ``device_name`` in ``databases_df``, or all if None.

    If provided, ``device_usage_df`` (one row per ``virtual_device``) is left-joined to the VMs.
    """
    join_key = [*scope, "virtual_device"]
    if databases_df is None:
        return (
            vms_df
            if device_usage_df is None
            else skew_aware_join(vms_df, device_usage_df, join_key)
        )
    devices_df = databases_df.selectExpr(
        *scope, "device_name AS virtual_device"
    ).distinct()
    if device_usage_df is not None:
        devices_df = devices_df.join(device_usage_df, join_key, "left")
    # Use an inner join: Spark would push a semi-join below upstream aggregations that reduce rows.
    return skew_aware_join(vms_df, devices_df, join_key, "inner")


def build_vm_report(
    vm_records_df: DataFrame,
    databases_df: DataFrame | None = None,
    device_usage_df: DataFrame | None = None,
    scope: Scope = (),
) -> DataFrame:
    """Return one row per record kept by ``filter_database_vms``, filling blank hardware fields."""
    return vm_inventory(
        filter_database_vms(vm_records_df, databases_df, scope, device_usage_df)
    ).drop(*_EXCLUDED_COLUMNS)


def aggregate_host_vm_sizing(inventory_df: DataFrame) -> DataFrame:
    """Sum VM thread counts per host, adding a note for hosts whose counts are all null."""
    thread_cols_sql = ", ".join(THREAD_COUNT_COLUMNS)
    return (
        conform_to_schema(
            inventory_df,
            {
                "physical_device": "string",
                **dict.fromkeys(THREAD_COUNT_COLUMNS, "bigint"),
            },
        )
        .filter(named("physical_device"))
        .groupBy("physical_device")
        .agg(
            expr("count(*) AS vm_rows"),
            *[total(name).alias(name) for name in THREAD_COUNT_COLUMNS],
            expr(
                f"if(count(coalesce({thread_cols_sql})) = 0, '{NO_SIZING_NOTE}', NULL) AS sizing_note"
            ),
        )
    )
