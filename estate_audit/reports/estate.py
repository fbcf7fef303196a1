"""Builds the DataFrames for every audit level from a single set of exports."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from estate_audit.functions.strength import Strength, result_priority
from estate_audit.operators.relational import create_empty_df
from estate_audit.reports import clusters, databases, evidence, hosts, usage, vms
from estate_audit.schemas import CLUSTERS, DATABASES, DECLARATIONS, EVIDENCE, HOSTS
from estate_audit.sources.exports import Exports


class Vms(Enum):
    """Selects the VMs to audit when no single-column DataFrame of VM names is provided."""

    WITH_DATABASES = "with-databases"
    ALL = "all"


class Estate:
    """Lazily built database, VM, host and cluster DataFrames, each derived from the level below.

    Each DataFrame reads only the exports it needs, and fallback sources apply at every level. Rows
    dropped at one level, such as a database on an unknown VM, are excluded from all higher levels.
    ``at_least`` filters out weaker evidence before usage cells are computed. ``covered`` selects
    the VMs included in the VM report and the levels above it.
    """

    scope: usage.Scope = ()

    def __init__(
        self,
        exports: Exports,
        at_least: Strength | None = None,
        covered: Vms | DataFrame = Vms.WITH_DATABASES,
    ):
        self.exports = exports
        self._covered = covered
        self._at_least = at_least

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, at_least: Strength | None = None
    ) -> Estate:
        return cls(Exports.in_folder(spark, folder), at_least)

    @cached_property
    def evidence(self) -> DataFrame:
        return self.exports.read(EVIDENCE)

    @cached_property
    def installed(self) -> DataFrame:
        return self.exports.read(DATABASES)

    @cached_property
    def findings(self) -> DataFrame:
        evidence_df = self.evidence
        if self._at_least:
            evidence_df = evidence_df.filter(
                result_priority() >= self._at_least.priority
            )
        return evidence.findings(evidence_df, self.scope)

    @cached_property
    def database_cells(self) -> DataFrame:
        names_df = databases.select_database_names(self.installed, self.scope)
        return databases.database_cells(names_df, self.findings, self.scope)

    @cached_property
    def sightings(self) -> DataFrame:
        """All normalized records from the selected VM source, including VMs without databases."""
        return vms.normalize_vm_records(self.exports.read(self.exports.vm_source))

    @cached_property
    def locations(self) -> DataFrame:
        """One row per VM and host pair in the VM records, including blank hosts."""
        locations_df = hosts.aggregate_vm_locations(self.sightings, self.scope)
        # Both Vms values include every VM with usage, so only an explicit list needs a filter.
        return (
            locations_df
            if isinstance(self._covered, Vms)
            else self.covered_vms(locations_df)
        )

    @cached_property
    def covered_devices(self) -> DataFrame | None:
        """Rows with the ``device_name`` of each audited VM, or None if all VMs are audited."""
        if isinstance(self._covered, Vms):
            return self.installed if self._covered is Vms.WITH_DATABASES else None
        return self._covered.toDF("device_name")

    def covered_vms(self, vms_df: DataFrame) -> DataFrame:
        """Filter to the audited VMs, which by default are those that host a database."""
        return vms.filter_database_vms(vms_df, self.covered_devices, self.scope)

    @cached_property
    def device_cells(self) -> DataFrame:
        """Usage cells for each device with databases, whether or not it is a known VM."""
        cells_df = self.database_cells.withColumnRenamed(
            "device_name", "virtual_device"
        )
        return usage.strongest(cells_df, [*self.scope, "virtual_device"])

    @cached_property
    def placements(self) -> DataFrame:
        """The VM-to-host mapping. Empty if there is no host source."""
        if self.exports.host_source is DECLARATIONS:
            return hosts.resolve_declared_placements(
                self.locations, self.exports.read(DECLARATIONS)
            )
        discovered_df = hosts.get_discovered_placements(self.locations)
        return discovered_df if self.exports.host_source else discovered_df.limit(0)

    @cached_property
    def unplaced_vms(self) -> DataFrame:
        """Database VMs with no discovered host and, if declarations are used, no declared host."""
        uses_declarations = self.exports.host_source is DECLARATIONS
        declarations_df = self.exports.read(DECLARATIONS) if uses_declarations else None
        return self.covered_vms(hosts.unplaced_vms(self.locations, declarations_df))

    @cached_property
    def host_records(self) -> DataFrame:
        """The first record per host in the selected source, including hosts without databases."""
        if self.exports.host_source is HOSTS:
            return hosts.deduplicate_hosts(self.exports.read(HOSTS))
        if self.exports.host_source is DECLARATIONS:
            return hosts.build_declared_host_records(self.exports.read(DECLARATIONS))
        return create_empty_df(self.exports.spark, hosts.RECORD_COLUMNS)

    @cached_property
    def host_specs(self) -> DataFrame:
        return hosts.repair_hardware(self.host_records)

    @cached_property
    def hosts(self) -> DataFrame:
        """Hosts that run at least one database VM."""
        return self.hosts_of(self.covered_vms(self.placements))

    def hosts_of(
        self, placements_df: DataFrame, extra_aggs: Sequence[Column] = ()
    ) -> DataFrame:
        """Return the hosts in ``placements_df``, deriving the VM count that declarations lack."""
        hosts_df = hosts.build_occupied_hosts(
            placements_df, self.host_specs, self.scope, extra_aggs
        )
        if self.exports.host_source is DECLARATIONS:
            hosts_df = hosts_df.withColumn("number_of_vms", hosts_df["placed_vms"])
        return hosts_df.drop("placed_vms")

    @cached_property
    def host_cells(self) -> DataFrame:
        return usage.roll_up(
            self.device_cells, self.placements, *hosts.PLACEMENT_KEY, self.scope
        )

    @cached_property
    def sized_host_cells(self) -> DataFrame:
        """Host usage cells with hardware specs, computed in a single pass over the placements."""
        scope = self.scope
        vm_usage_df = vms.filter_database_vms(
            self.placements, self.covered_devices, scope, self.device_cells
        )
        host_usage_df = vm_usage_df.groupBy(
            *scope, "physical_device", "option_key"
        ).agg(
            expr("max(priority) AS priority"),
            expr("max(vm_core_factor) AS vm_core_factor"),
        )
        cell_expr = "nvl2(option_key, struct(option_key, priority), NULL)"
        hosts_df = self.hosts_of(
            host_usage_df, [expr(f"collect_list({cell_expr}) AS cells")]
        )
        return hosts_df.select("*", inline("cells")).drop("cells", "number_of_vms")

    @cached_property
    def cluster_records(self) -> DataFrame:
        if self.exports.cluster_source:
            return self.exports.read(CLUSTERS)
        return create_empty_df(self.exports.spark, CLUSTERS.columns)

    @cached_property
    def clusters(self) -> DataFrame:
        return clusters.build_cluster_specs(self.cluster_records, self.scope)

    @cached_property
    def host_clusters(self) -> DataFrame:
        return clusters.host_clusters(
            self.host_records, self.cluster_records, self.scope
        )

    @cached_property
    def reach(self) -> DataFrame:
        """Mapping from each VM to the entities its usage rolls up to: itself, hosts and clusters."""
        return usage.map_vms_to_entities(
            self.locations, self.placements, self.host_clusters, self.scope
        )

    @cached_property
    def cells(self) -> DataFrame:
        """Usage cells for all four levels, computed without building the reports."""
        return usage.roll_up_all_levels(self.database_cells, self.reach, self.scope)
