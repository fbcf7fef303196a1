"""Discover and load an estate's exports, and apply the fallback rules between sources."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from estate_audit.operators.relational import create_empty_df
from estate_audit.schemas import (
    ALL_EXPORTS,
    AUDIT_EXPORTS,
    CLUSTERS,
    DATABASES,
    DECLARATIONS,
    DEVICES,
    EVIDENCE,
    HOSTS,
    INVENTORIES,
    DEFAULT_FILE_NAMES,
    VMS,
    Export,
)
from estate_audit.session import run_concurrently
from estate_audit.sources.readers import (
    MalformedExportError,
    MissingExportError,
    read_export,
    enforce_schema,
)
from estate_audit.storage import files

log = logging.getLogger(__name__)

NO_SOURCE = "none"
_SUFFIXES = ("parquet", "json", "csv")


class Exports:
    """Lazily loaded exports, keyed by name and each given as a path or a DataFrame.

    ``extra_columns`` lists site-specific string columns to read in addition to the declared ones.
    With ``keep_unknown``, database and VM records also retain all undeclared fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str | DataFrame],
        extra_columns: Mapping[str, Sequence[str]] | None = None,
        keep_unknown: bool = False,
    ):
        self.spark = spark
        self.keep_unknown = keep_unknown
        self._locations = dict(locations)
        self.extra_columns = dict(extra_columns or {})
        self._tables: dict[str, DataFrame] = {}
        self._reading = {export.name: Lock() for export in ALL_EXPORTS}
        if unknown_names := {*self._locations, *self.extra_columns} - set(
            self._reading
        ):
            raise ValueError(f"unknown exports: {', '.join(sorted(unknown_names))}")

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, without: Iterable[Export] = ()
    ) -> Exports:
        """Discover the exports in a folder, treating those in ``without`` as missing."""
        return cls(spark, find_exports(spark, folder, without))

    def read(self, export: Export) -> DataFrame:
        """Return an export's records, conformed to its declared schema."""
        with self._reading[export.name]:
            if export.name not in self._tables:
                self._tables[export.name] = self._load(export)
        return self._tables[export.name]

    def read_or_empty(self, export: Export) -> DataFrame:
        """Read an optional export, returning an empty DataFrame if it is missing."""
        return (
            self.read(export)
            if self.delivered(export)
            else create_empty_df(self.spark, export.columns)
        )

    def fingerprint(self) -> dict[str, str]:
        """Compute digests of the audit's input files and DataFrame rows for change detection."""
        inputs = {
            e.name: self._locations[e.name] for e in AUDIT_EXPORTS if self.delivered(e)
        }
        paths = [location for location in inputs.values() if isinstance(location, str)]
        digest_fns = {
            name: partial(files.content_digest, source)
            for name, source in inputs.items()
            if not isinstance(source, str)
        }
        if paths:
            digest_fns["files"] = partial(files.listing_digest, self.spark, paths)
        return dict(zip(digest_fns, run_concurrently(self.spark, *digest_fns.values())))

    def files_of(self, sources: Mapping[str, str]) -> dict[str, str]:
        """Return the path of each selected file-based source, keyed by report."""
        locations = {
            report: self._locations.get(name) for report, name in sources.items()
        }
        return {
            report: path for report, path in locations.items() if isinstance(path, str)
        }

    def unused_files(self, sources: Mapping[str, str]) -> list[str]:
        """List the unused paths in the parent folders of the selected sources."""
        used_paths = {path.rstrip("/") for path in self.files_of(sources).values()}
        folders = {path[: path.rfind("/") + 1] for path in used_paths}
        all_paths = {
            folder + name
            for folder in folders
            for name in files.children(self.spark, folder or ".")
        }
        return sorted(all_paths - used_paths)

    def delivered(self, export: Export) -> bool:
        location = self._locations.get(export.name)
        if isinstance(location, str):
            return files.exists(self.spark, location)
        return location is not None

    def choose_sources(self) -> dict[str, str]:
        """Read and validate the exports a full audit needs, and return the selected sources."""

        def validate_source(source: Export | None) -> str:
            if source is None:
                return NO_SOURCE
            self.read(source)
            return source.name

        validators = {
            "evidence": lambda: validate_source(EVIDENCE),
            "databases": lambda: validate_source(DATABASES),
            "vms": lambda: validate_source(self.vm_source),
            "hosts": lambda: validate_source(self.host_source),
            "clusters": lambda: validate_source(self.cluster_source),
        }
        return dict(zip(validators, run_concurrently(self.spark, *validators.values())))

    @cached_property
    def vm_source(self) -> Export:
        """The VM export if it exists (even if malformed), otherwise the general device export."""
        if self.delivered(VMS):
            return VMS
        if not self.delivered(DEVICES):
            raise MissingExportError(
                f"neither {VMS.name} nor {DEVICES.name} was delivered"
            )
        log.warning("%s is missing; VMs are taken from %s", VMS.name, DEVICES.name)
        return DEVICES

    @cached_property
    def host_source(self) -> Export | None:
        """The host export if it is usable, falling back to the manual declarations if present."""
        if self._usable(HOSTS):
            return HOSTS
        if self.delivered(DECLARATIONS):
            log.warning(
                "hosts are taken from %s in place of %s", DECLARATIONS.name, HOSTS.name
            )
            return DECLARATIONS
        log.warning(
            "host data is missing, and is needed for the final license calculation"
        )
        return None

    @cached_property
    def cluster_source(self) -> Export | None:
        """The cluster export if it is usable. There is no fallback."""
        return CLUSTERS if self._usable(CLUSTERS) else None

    def _usable(self, export: Export) -> bool:
        try:
            self.read(export)
        except (MissingExportError, MalformedExportError) as error:
            log.warning("%s", error)
            return False
        return True

    def _load(self, export: Export) -> DataFrame:
        if not self.delivered(export):
            raise MissingExportError(f"{export.name} is missing")
        extended_export = export.with_text_fields(
            self.extra_columns.get(export.name, ())
        )
        if self.keep_unknown and export in INVENTORIES:
            extended_export = extended_export.with_unknown_fields()
        location = self._locations[export.name]
        if isinstance(location, str):
            return read_export(self.spark, extended_export, location)
        return enforce_schema(location, extended_export)


def find_exports(
    spark: SparkSession, folder: str, without: Iterable[Export] = ()
) -> dict[str, str]:
    """Return the path of each export found in a folder.

    Looks for ``<name>.parquet``, ``.json`` or ``.csv`` first, then falls back to the exporter's
    default file names.
    """
    file_names = files.children(spark, folder)
    excluded_names = {export.name for export in without}
    locations = {}
    for export in ALL_EXPORTS:
        patterns = [f"{export.name}.{suffix}" for suffix in _SUFFIXES]
        patterns += DEFAULT_FILE_NAMES.get(export.name, ())
        matches = [
            name
            for pattern in patterns
            for name in file_names
            if fnmatchcase(name, pattern)
        ]
        if matches and export.name not in excluded_names:
            locations[export.name] = f"{folder}/{matches[0]}"
    return locations


def read_from_folder(spark: SparkSession, folder: str, export: Export) -> DataFrame:
    """Read a single export from a folder, for jobs that need only one."""
    return Exports.in_folder(spark, folder).read(export)
