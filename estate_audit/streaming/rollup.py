"""Streaming rollups of evidence or VM observations into host and cluster usage symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from estate_audit.functions.numbers import total
from estate_audit.functions.strength import STRENGTH_LEVELS, has_strength
from estate_audit.incremental.findings import IS_STRONGER
from estate_audit.operators.relational import latest_per_key
from estate_audit.reports.databases import database_cells, select_database_names
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import findings
from estate_audit.reports.usage import priority_to_symbol, roll_up_to_parent_levels
from estate_audit.schemas import EVIDENCE, VMS
from estate_audit.session import run_concurrently
from estate_audit.storage.files import materialize, resolve_output_dir
from estate_audit.storage.keyed_table import KeyedTable
from estate_audit.streaming.job import StreamJob


class HostAndClusterUsage(StreamJob):
    """Rolls up incoming evidence using a snapshot of the estate's inventories taken at startup."""

    export = EVIDENCE.only(EVIDENCE.required)

    def __init__(self, spark: SparkSession, folder: str, estate: Estate):
        super().__init__(spark, folder)
        vm_parents_df = estate.covered_vms(estate.reach.filter("level <> 'vm'"))
        self._databases, self._reach = run_concurrently(
            spark,
            lambda: materialize(select_database_names(estate.installed), "databases"),
            lambda: materialize(vm_parents_df, "reach"),
        )
        key_cols = dict.fromkeys(["level", "entity", "option_key"], "string")
        self._cells = KeyedTable(
            spark, f"{folder}/cells", list(key_cols), key_cols | {"priority": "int"}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        usage_df = roll_up_to_parent_levels(
            database_cells(self._databases, findings(batch_df)), self._reach
        )
        self._cells.merge(batch_id, usage_df, update_when=IS_STRONGER)

    def result(self) -> DataFrame:
        return priority_to_symbol(self._cells.read())


class UsageByPlacement(StreamJob):
    """Attributes each VM's usage to the host on which it was last observed.

    A max aggregate doesn't support retraction, so VMs are counted by host, option and strength. A
    migration then decrements one host and increments another, independently of their other VMs.
    """

    export = VMS.only(["device_name", "physical_host"])

    def __init__(self, spark: SparkSession, folder: str, estate: Estate):
        super().__init__(spark, folder)
        self._vm_cells = materialize(estate.device_cells, "vm-cells")
        columns = {**self.export.columns, "previous_host": "string"}
        self._placements = KeyedTable(
            spark, f"{folder}/placements", ["device_name"], columns
        )
        key_cols = dict.fromkeys(["physical_device", "option_key"], "string")
        count_cols = {strength.result: "bigint" for strength in STRENGTH_LEVELS}
        self._cells = KeyedTable(
            spark, f"{folder}/cells", list(key_cols), key_cols | count_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._placements.merge(
            batch_id,
            latest_per_key(batch_df.filter("device_name IS NOT NULL"), ["device_name"]),
            update_when="(new.collected_at, new.record_no) > (old.collected_at, old.record_no)",
            update={"previous_host": "old.physical_host"},
        )
        host_changes_df = self._placements.changes(batch_id).filter(
            "NOT physical_host <=> previous_host"
        )
        vm_deltas_df = host_changes_df.selectExpr(
            "device_name AS virtual_device",
            "stack(2, physical_host, 1, previous_host, -1) AS (physical_device, step)",
        )
        host_deltas_df = (
            vm_deltas_df.filter("physical_device <> ''")
            .join(self._vm_cells, "virtual_device")
            .groupBy(*self._cells.key)
            .agg(
                *[
                    total(when(has_strength(s), col("step"))).alias(s.result)
                    for s in STRENGTH_LEVELS
                ]
            )
        )
        sum_exprs = {
            s.result: f"old.{s.result} + new.{s.result}" for s in STRENGTH_LEVELS
        }
        self._cells.merge(
            batch_id,
            host_deltas_df,
            update=sum_exprs,
            delete_when=f"{' + '.join(sum_exprs.values())} = 0",
        )

    def result(self) -> DataFrame:
        symbol_cases = " ".join(
            f"WHEN {s.result} > 0 THEN '{s.symbol}'" for s in STRENGTH_LEVELS
        )
        return self._cells.read().selectExpr(
            *self._cells.key,
            f"CASE {symbol_cases} END AS symbol",
            f"{' + '.join(s.result for s in STRENGTH_LEVELS)} AS vms",
        )


def stream_audit_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the evidence in ``data_dir`` into host and cluster symbols using its inventories."""
    estate = Estate.in_folder(spark, data_dir)
    job = HostAndClusterUsage(
        spark, resolve_output_dir(spark, output_dir, "audit-rollup"), estate
    )
    return job.backfill(estate.evidence)


def stream_vm_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the VM observations in ``data_dir`` into host symbols using each VM's latest host."""
    estate = Estate.in_folder(spark, data_dir)
    job = UsageByPlacement(
        spark, resolve_output_dir(spark, output_dir, "vm-placement"), estate
    )
    return job.backfill(estate.exports.read(VMS))
