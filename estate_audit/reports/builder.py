"""Build and format the five audit reports for an estate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from estate_audit.operators.relational import collect_pivot_values
from estate_audit.reports.clusters import EXCLUDED_COLUMNS
from estate_audit.reports.databases import (
    build_database_report,
    aggregate_database_usage,
)
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import build_evidence_report, collect_option_keys
from estate_audit.reports.layout import (
    REPORTS,
    Layout,
    get_option_columns,
    pack_option_columns,
)
from estate_audit.reports.packing import UsageBitPacker
from estate_audit.reports.usage import Scope
from estate_audit.reports.vms import filter_database_vms, build_vm_report
from estate_audit.schemas import UNKNOWN_FIELDS
from estate_audit.storage.files import materialize


@dataclass
class ReportBuilder:
    """Builds each report from the records at its level and their rolled-up usage.

    ``leading`` and ``site_columns`` configure the column layout.
    """

    estate: Estate
    leading: Mapping[str, Sequence[str]] = field(default_factory=dict)
    site_columns: Sequence[str] = ()
    options: Sequence[str] | None = None
    stored_usage: DataFrame | None = None

    def above(self, database_report_df: DataFrame) -> ReportBuilder:
        """Return a builder that rolls up a written database report without rereading evidence.

        Per-device usage is materialized once and shared by the VM, host and cluster reports.
        """
        packer = UsageBitPacker(list(get_option_columns(database_report_df).values()))
        scope = self.estate.scope
        usage_df = _aggregate_usage_by_device(
            pack_option_columns(database_report_df, [*scope, "device_name"]),
            packer,
            scope,
        )
        return replace(
            self, options=packer.options, stored_usage=materialize(usage_df, "usage")
        )

    def build(self, name: str) -> DataFrame:
        if name not in REPORTS:
            raise ValueError(f"unknown report: {name}")
        return getattr(self, name)()

    def evidence(self) -> DataFrame:
        report_df = build_evidence_report(self.estate.evidence, self.estate.scope)
        return self._laid_out("evidence", report_df, with_options=False)

    def databases(self) -> DataFrame:
        estate = self.estate
        report_df = build_database_report(
            estate.installed, estate.evidence, self.packing, estate.scope
        )
        return self._laid_out("databases", report_df, extras_of=estate.installed)

    def vms(self, databases_only: bool = True, roll_up: bool = True) -> DataFrame:
        """Build the VM report. The database filter and option columns can each be disabled."""
        estate = self.estate
        database_devices_df = estate.covered_devices if databases_only else None
        usage_df = self.device_usage if roll_up else None
        report_df = build_vm_report(
            estate.sightings, database_devices_df, usage_df, estate.scope
        )
        return self._laid_out("vms", report_df, roll_up, extras_of=estate.sightings)

    def hosts(self) -> DataFrame:
        report_df = self.estate.hosts_of(self.placed_usage, self.packing.strongest())
        return self._laid_out("hosts", report_df)

    def clusters(self) -> DataFrame:
        clusters_df = self.estate.clusters.drop(*EXCLUDED_COLUMNS)
        report_df = clusters_df.join(
            self.cluster_usage, [*self.estate.scope, "cluster_name"], "left"
        )
        return self._laid_out("clusters", report_df)

    @cached_property
    def packing(self) -> UsageBitPacker:
        return UsageBitPacker(
            collect_option_keys(self.estate.evidence)
            if self.options is None
            else self.options
        )

    @cached_property
    def device_usage(self) -> DataFrame:
        estate = self.estate
        if self.stored_usage is not None:
            return self.stored_usage
        usage_df = aggregate_database_usage(
            estate.installed, estate.evidence, self.packing, estate.scope
        )
        return _aggregate_usage_by_device(usage_df, self.packing, estate.scope)

    @cached_property
    def placed_usage(self) -> DataFrame:
        """Usage for each in-scope VM, with one row per host placement."""
        estate, usage_df = self.estate, self.device_usage
        return filter_database_vms(
            estate.placements, estate.covered_devices, estate.scope, usage_df
        )

    @cached_property
    def cluster_usage(self) -> DataFrame:
        scope = self.estate.scope
        usage_aggs = self.packing.strongest()
        host_keys = [*scope, "physical_device"]
        host_usage_df = self.placed_usage.groupBy(host_keys).agg(*usage_aggs)
        member_usage_df = host_usage_df.join(self.estate.host_clusters, host_keys)
        return member_usage_df.groupBy(*scope, "cluster_name").agg(*usage_aggs)

    def _laid_out(
        self,
        name: str,
        report_df: DataFrame,
        with_options: bool = True,
        extras_of: DataFrame | None = None,
    ) -> DataFrame:
        extra_fields = []
        if extras_of is not None and UNKNOWN_FIELDS in extras_of.columns:
            field_names_df = extras_of.select(explode(f"{UNKNOWN_FIELDS}.key"))
            extra_fields = collect_pivot_values(field_names_df, "unknown fields")
        options = self.packing.options if with_options else ()
        layout = Layout(options, self.leading, self.estate.scope, self.site_columns)
        return layout.apply(name, report_df, extra_fields)


def _aggregate_usage_by_device(
    usage_df: DataFrame, packer: UsageBitPacker, scope: Scope
) -> DataFrame:
    device_usage_df = usage_df.groupBy(*scope, "device_name").agg(*packer.strongest())
    return device_usage_df.withColumnRenamed("device_name", "virtual_device")
