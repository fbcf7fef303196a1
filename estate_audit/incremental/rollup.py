"""Incremental rollup of usage cells at all four levels as evidence, databases and VMs arrive."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from estate_audit.functions.text import fold, named
from estate_audit.incremental.findings import (
    DEVICE_LOCALITY,
    IS_STRONGER,
    findings_table,
)
from estate_audit.reports.databases import (
    DATABASE_NAME_COLUMNS,
    database_cells,
    select_database_names,
)
from estate_audit.reports.evidence import DATABASE_KEY, findings
from estate_audit.reports.hosts import PLACEMENT_KEY
from estate_audit.reports.usage import (
    CELL_KEY,
    priority_to_symbol,
    roll_up_all_levels,
    map_vms_to_entities,
)
from estate_audit.reports.vms import normalize_vm_records
from estate_audit.session import run_concurrently
from estate_audit.storage.keyed_table import KeyedTable

# The only fields of evidence, databases and VMs on which cells depend.
ROLLUP_FIELDS = (
    "device_name",
    "database_name",
    "option_name",
    "result",
    "physical_host",
)


class IncrementalRollup:
    """A persisted rollup over a static host-to-cluster mapping.

    Findings, database names and placements are stored alongside the cells, so evidence for a
    late-arriving database or VM is included once that record arrives. New rows can only raise a
    cell's priority, so it is enough to roll up the devices changed by a batch and keep the maximum.
    """

    def __init__(self, base_dir: str, host_clusters: DataFrame):
        spark = self._spark = host_clusters.sparkSession
        self._host_clusters = host_clusters

        def make_table(
            name: str, key_columns: tuple[str, ...], **value_types: str
        ) -> KeyedTable:
            columns = dict.fromkeys(key_columns, "string") | value_types
            locality = DEVICE_LOCALITY if "device_key" in key_columns else None
            return KeyedTable(
                spark, f"{base_dir}/{name}", key_columns, columns, locality
            )

        self._findings = findings_table(spark, f"{base_dir}/findings")
        self._databases = make_table(
            "databases", (*DATABASE_KEY, *DATABASE_NAME_COLUMNS)
        )
        self._placements = make_table("placements", ("device_key", *PLACEMENT_KEY))
        self._cells = make_table("cells", CELL_KEY, priority="int", since_batch="int")

    def apply(
        self, batch_id: int, evidence: DataFrame, installed: DataFrame, vms: DataFrame
    ) -> None:
        """Merge one batch of raw records. Idempotent and safe to retry after an interruption."""
        if batch_id in self._cells.batches():
            return
        device_key = fold("virtual_device").alias("device_key")
        placements = normalize_vm_records(vms).select(device_key, *PLACEMENT_KEY)
        run_concurrently(
            self._spark,
            lambda: self._findings.merge(
                batch_id, findings(evidence), update_when=IS_STRONGER
            ),
            lambda: self._databases.merge(
                batch_id, select_database_names(installed), update_when="false"
            ),
            lambda: self._placements.merge(
                batch_id, placements.distinct(), update_when="false"
            ),
        )
        cells = self._cells_of_changed_devices(batch_id).withColumn(
            "since_batch", lit(batch_id)
        )
        self._cells.merge(batch_id, cells, update_when=IS_STRONGER)

    def cells(self) -> DataFrame:
        """Return every cell with its symbol and the batch that set that symbol."""
        return priority_to_symbol(self._cells.read())

    def _cells_of_changed_devices(self, batch_id: int) -> DataFrame:
        tables = (self._findings, self._databases, self._placements)
        changed_keys = reduce(
            DataFrame.union, (t.changes(batch_id).select("device_key") for t in tables)
        )
        device_findings, databases, placements = run_concurrently(
            self._spark,
            *[
                partial(t.read_groups, changed_keys.distinct(), batch_id)
                for t in tables
            ],
        )
        host_placements = placements.filter(named("physical_device"))
        vm_entities = map_vms_to_entities(
            placements, host_placements, self._host_clusters
        )
        return roll_up_all_levels(
            database_cells(databases, device_findings), vm_entities
        )
