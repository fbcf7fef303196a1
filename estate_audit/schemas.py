"""Schema definitions for the exports that an audit reads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

Columns = Mapping[str, str]

# Optional column that stores a record's undeclared fields as string key-value pairs.
UNKNOWN_FIELDS = "_unknown_fields"
_MAP_ENTRIES_TYPE = "array<struct<key:string,value:string>>"


@dataclass(frozen=True)
class Export:
    """Schema definition for one input dataset.

    ``fields`` maps the fields a collector sends to their Spark types. ``arrival`` columns hold the
    ingestion order and timestamp. Columns not listed in ``required`` are optional.
    """

    name: str
    fields: Columns
    required: tuple[str, ...]
    arrival: Columns

    @property
    def columns(self) -> Columns:
        return {**self.arrival, **self.fields}

    @property
    def order(self) -> str:
        """Name of the sequence column that defines ingestion order."""
        return next(iter(self.arrival))

    def with_text_fields(self, names: Iterable[str]) -> Export:
        """Return a copy with additional site-specific string fields."""
        extra_fields = {name: "string" for name in names if name not in self.columns}
        return replace(self, fields={**self.fields, **extra_fields})

    def with_unknown_fields(self) -> Export:
        """Return a copy with an additional column that captures all undeclared fields."""
        return replace(self, fields={**self.fields, UNKNOWN_FIELDS: _MAP_ENTRIES_TYPE})

    def only(self, names: Iterable[str]) -> Export:
        """Return a copy with only the fields in ``names``, ignoring undeclared names."""
        selected_fields = {
            name: self.fields[name] for name in names if name in self.fields
        }
        return replace(self, fields=selected_fields)


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


_SEQUENCE_COLUMNS = {"record_no": "bigint"}
_SEQUENCE_AND_TIMESTAMP_COLUMNS = {"record_no": "bigint", "collected_at": "timestamp"}

EVIDENCE = Export(
    "usage_evidence",
    {
        "device_name": "string",
        "database_name": "string",
        "db_version": "string",
        "option_name": "string",
        "feature_name": "string",
        "file_name": "string",
        "result": "string",
        "note": "string",
        "dbid": "string",
        "name": "string",
        "version": "string",
        "detected_usages": "bigint",
        "total_samples": "bigint",
        "currently_used": "string",
        "first_usage_date": "string",
        "last_usage_date": "string",
        "feature_info": "string",
        "last_sample_date": "string",
        "last_sample_period": "string",
        "sample_interval": "string",
        "description": "string",
        "host_name": "string",
        "instance_name": "string",
        "evidence": "string",
    },
    required=("device_name", "database_name", "option_name", "result"),
    arrival=_SEQUENCE_AND_TIMESTAMP_COLUMNS,
)

DATABASES = Export(
    "installed_databases",
    {
        "device_name": "string",
        "database_name": "string",
        "product_name": "string",
        "product_edition": "string",
        "product_version": "string",
        "full_version": "string",
        "instance_status": "string",
        "goldengate_enabled": "string",
        "source": "string",
        "rac_hosts": "string",
        "rac_instances": "string",
        "rac_members_count": "bigint",
    },
    required=("device_name", "database_name"),
    arrival=_SEQUENCE_AND_TIMESTAMP_COLUMNS,
)

DEVICES = Export(
    "all_devices",
    {
        "device_name": "string",
        "device_type": "string",
        "virtualization_type": "string",
        "manufacturer": "string",
        "model": "string",
        "cpu_model": "string",
        "operating_system_type": "string",
        "operating_system_caption": "string",
        "source": "string",
        "capped": "boolean",
        "oracle_core_factor": "double",
        "total_number_of_processors": "bigint",
        "total_number_of_cores": "bigint",
        "total_number_of_threads": "bigint",
    },
    required=("device_name",),
    arrival=_SEQUENCE_COLUMNS,
)

# VM fields that collectors send as a column, as a key of the raw_data blob, or as both.
VM_BLOB_FIELDS = {
    "operating_system_release": "string",
    "cpu_speed": "string",
    "cpu_threads": "bigint",
    "siblings": "bigint",
    "hyper_threading": "string",
    "device_model": "string",
    "device_manufacturer": "string",
    "lscpu_total_threads": "bigint",
    "lscpu_cores_per_socket": "bigint",
    "lscpu_threads_per_core": "bigint",
    "lscpu_hypervisor": "string",
}

VMS = Export(
    "virtual_devices",
    {
        **DEVICES.fields,
        "physical_host": "string",
        "number_of_virtual_processors": "bigint",
        "number_of_virtual_cores": "bigint",
        "number_of_virtual_threads": "bigint",
        **VM_BLOB_FIELDS,
        "raw_data": "string",
    },
    required=("device_name",),
    arrival=_SEQUENCE_AND_TIMESTAMP_COLUMNS,
)

HOSTS = Export(
    "physical_hosts",
    {
        "device_name": "string",
        "virtualization_type": "string",
        "cluster_name": "string",
        "operating_system_type": "string",
        "esx_version": "string",
        "total_number_of_processors": "bigint",
        "cores_per_cpu": "bigint",
        "total_number_of_cores": "bigint",
        "total_number_of_threads": "bigint",
        "cpu_model": "string",
        "oracle_core_factor": "double",
        "manufacturer": "string",
        "model": "string",
        "number_of_vms": "bigint",
        "raw_data": "string",
    },
    required=("device_name",),
    arrival=_SEQUENCE_COLUMNS,
)

DECLARATIONS = Export(
    "host_declarations",
    {
        "virtual_device": "string",
        "physical_device": "string",
        "manufacturer": "string",
        "model": "string",
        "cpu_model": "string",
        "total_number_of_processors": "bigint",
        "cores_per_cpu": "bigint",
        "total_number_of_cores": "bigint",
    },
    required=("virtual_device", "physical_device"),
    arrival=_SEQUENCE_COLUMNS,
)

# The header of each field on the declaration form, trimmed and lower-cased.
DECLARATION_HEADERS = {
    "virtual_device": "virtual device",
    "physical_device": "physical host",
    "manufacturer": "manufacturer",
    "model": "model",
    "cpu_model": "cpu model",
    "total_number_of_processors": "# processors",
    "cores_per_cpu": "cores per cpu",
    "total_number_of_cores": "total cores",
}

CLUSTERS = Export(
    "virtualization_clusters",
    {
        "device_name": "string",
        "number_of_cluster_members": "bigint",
        "total_number_of_processors": "bigint",
        "total_number_of_cores": "bigint",
        "total_number_of_threads": "bigint",
        "raw_data": "string",
    },
    required=("device_name",),
    arrival=_SEQUENCE_COLUMNS,
)

ENTITLEMENTS = Export(
    "entitlements",
    {
        "contract_ref": "string",
        "option_name": "string",
        "metric": "string",
        "quantity": "bigint",
        "valid_from": "date",
        "valid_to": "date",
    },
    required=("option_name", "metric", "quantity"),
    arrival={},
)

AGREEMENT_TERMS = Export(
    "agreement_terms",
    {
        "contract_ref": "string",
        "honors_capping": "boolean",
        "counts_sockets": "boolean",
        "allows_standby": "boolean",
        "users_per_processor": "bigint",
    },
    required=("contract_ref",),
    arrival=_SEQUENCE_COLUMNS,
)

AGREEMENT_HOSTS = Export(
    "agreement_hosts",
    {"physical_device": "string", "contract_ref": "string", "metric": "string"},
    required=("physical_device",),
    arrival=_SEQUENCE_COLUMNS,
)

DATABASE_PROFILES = Export(
    "database_profiles",
    {
        "device_name": "string",
        "database_name": "string",
        "database_role": "string",
        "named_users": "bigint",
    },
    required=("device_name", "database_name"),
    arrival=_SEQUENCE_COLUMNS,
)

DEVICE_MEMORY = Export(
    "device_memory",
    {"device_name": "string", "memory_gb": "bigint"},
    required=("device_name",),
    arrival=_SEQUENCE_COLUMNS,
)

CLUSTER_POLICIES = Export(
    "cluster_policies",
    {
        "cluster_name": "string",
        "max_threads_per_core": "double",
        "max_memory_ratio": "double",
    },
    required=("cluster_name",),
    arrival=_SEQUENCE_COLUMNS,
)

UPLOADED_FILES = Export(
    "export_files",
    {"upload_id": "bigint", "file_name": "string", "content": "string"},
    required=("file_id", "upload_id", "file_name", "content"),
    arrival={"file_id": "bigint", "uploaded_at": "timestamp"},
)

AUDIT_EXPORTS = (EVIDENCE, DATABASES, VMS, DEVICES, HOSTS, DECLARATIONS, CLUSTERS)
# Inventory records become report rows, so these exports can pass extra fields through to reports.
INVENTORIES = (DATABASES, VMS, DEVICES)
ALL_EXPORTS = (
    *AUDIT_EXPORTS,
    ENTITLEMENTS,
    AGREEMENT_TERMS,
    AGREEMENT_HOSTS,
    DATABASE_PROFILES,
    DEVICE_MEMORY,
    CLUSTER_POLICIES,
    UPLOADED_FILES,
)

# Glob patterns for the exporter's default file names.
DEFAULT_FILE_NAMES = {
    EVIDENCE.name: ("Options Usage Evidence.json",),
    DATABASES.name: ("Databases on Infrastructure.json", "*Databases Installed.json"),
    VMS.name: ("Virtual Devices.json",),
    DEVICES.name: ("All Devices.json",),
    HOSTS.name: ("Physical Hosts.json",),
    DECLARATIONS.name: ("host_declaration_template.csv",),
    CLUSTERS.name: ("Virtualization Clusters.json",),
}
