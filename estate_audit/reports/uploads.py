"""Audits multiple uploaded estates in one batch by including ``upload_id`` in every key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from estate_audit.operators.relational import skew_aware_join
from estate_audit.reports import hosts, vms
from estate_audit.reports.estate import Estate
from estate_audit.schemas import (
    AUDIT_EXPORTS,
    CLUSTERS,
    DECLARATIONS,
    DEVICES,
    HOSTS,
    INVENTORIES,
    VMS,
    Export,
)
from estate_audit.session import run_concurrently
from estate_audit.sources import uploads
from estate_audit.sources.exports import NO_SOURCE
from estate_audit.storage.files import materialize

# Report column that identifies the source record of any retained unknown fields.
SOURCE_POSITION = "source_position"


@dataclass(frozen=True)
class UploadedExports:
    """The sources selected for each upload and their parsed records, keyed by export name."""

    selection: DataFrame
    records: Mapping[str, DataFrame]

    @classmethod
    def parse(cls, files_df: DataFrame, keep_unknown: bool = False) -> UploadedExports:
        """Validate all files, select the sources, and parse each selected file once.

        If ``keep_unknown`` is set, database and VM records retain fields that no schema declares.
        """
        inspected_df = materialize(
            uploads.inspect_files(files_df).drop("content"), "inspected-files"
        )
        selection_df = materialize(
            uploads.select_sources(inspected_df), "selected-sources"
        )
        file_ids_df = uploads.get_current_file_ids(
            uploads.filter_selected_source_files(inspected_df, selection_df)
        )
        file_ids_df = materialize(file_ids_df, "chosen-files")

        def materialize_export(export: Export) -> tuple[str, DataFrame]:
            if keep_unknown and export in INVENTORIES:
                records_df = uploads.parse_uploaded_records(
                    files_df, export.with_unknown_fields(), file_ids_df
                )
                records_df = records_df.withColumn(
                    SOURCE_POSITION, records_df["position"]
                )
            else:
                records_df = uploads.parse_uploaded_records(
                    files_df, export, file_ids_df
                )
            return export.name, materialize(records_df, export.name)

        tasks = [partial(materialize_export, export) for export in AUDIT_EXPORTS]
        return cls(selection_df, dict(run_concurrently(files_df.sparkSession, *tasks)))

    def read(self, export: Export) -> DataFrame:
        return self.records[export.name].withColumnRenamed("position", "record_no")


class UploadedEstates(Estate):
    """Audits all runnable uploads in a single query plan, regardless of their count or size skew.

    Each upload has records only in its selected sources, so alternative sources can be safely
    unioned.
    """

    scope = ("upload_id",)
    exports: UploadedExports

    @cached_property
    def sightings(self) -> DataFrame:
        records_df = self.exports.read(VMS).unionByName(
            self.exports.read(DEVICES), True
        )
        return vms.normalize_vm_records(records_df)

    @cached_property
    def placements(self) -> DataFrame:
        uploads_with_hosts_df = self.exports.selection.filter(
            f"host_source <> '{NO_SOURCE}'"
        )
        locations_df = skew_aware_join(
            self.locations, uploads_with_hosts_df, self.scope, "left_semi"
        )
        return hosts.resolve_declared_placements(
            locations_df, self.exports.read(DECLARATIONS), self.scope
        )

    @cached_property
    def host_records(self) -> DataFrame:
        declared_df = hosts.build_declared_host_records(
            self.exports.read(DECLARATIONS), self.scope
        )
        return hosts.deduplicate_hosts(
            self.exports.read(HOSTS), self.scope
        ).unionByName(declared_df)

    def hosts_of(
        self, placements_df: DataFrame, extra_aggs: Sequence[Column] = ()
    ) -> DataFrame:
        hosts_df = hosts.build_occupied_hosts(
            placements_df, self.host_specs, self.scope, extra_aggs
        )
        sources_df = self.exports.selection.select(*self.scope, "host_source")
        vm_count = expr(
            f"if(host_source = '{DECLARATIONS.name}', placed_vms, number_of_vms)"
        )
        joined_df = skew_aware_join(hosts_df, sources_df, self.scope).withColumn(
            "number_of_vms", vm_count
        )
        return joined_df.drop("placed_vms", "host_source")

    @cached_property
    def cluster_records(self) -> DataFrame:
        return self.exports.read(CLUSTERS)
