"""A small synthetic estate with hand-computed expected reports. The malformed blob is intentional."""

from tests.support import host, installed, observed, make_upload_record, vm

VM_BLOB = '{"lscpu_total_threads": "8", "cpu_speed": "2100"}'
HOST_BLOB = """{"# CPU": 2, "# Cores": 24, "Cores per CPU": 12,
    "ESX Version": "7.0", "Vendor": "Acme"}"""

EXAMPLE_ESTATE = {
    "usage_evidence": [
        observed("vm-a", "SALES", "Partitioning", "historical"),
        observed(" VM-A ", "sales", " partitioning", "USED", dbid="101"),
        observed("vm-a", "hr", "Partitioning", "verify", dbid="102"),
        observed("vm-a", "hr", "Tuning Pack", "cloned", dbid="102"),
        observed("vm-a", "hr", "Tuning Pack", "used ", dbid="999"),
        observed("vm-b", "ops", "Tuning Pack", "historical", dbid="nan"),
        observed("vm-z", "ghost", "R.A.C.", "used", dbid="300"),
        observed("vm-d", "lab", "Partitioning", "cloned", dbid="400"),
    ],
    "installed_databases": [
        installed("vm-a", "hr", source="scan"),
        installed("vm-a", "SALES", source="scan"),
        installed("vm-a", "SALES", source="rescan"),
        installed("vm-b", "ops", source="scan"),
        installed("vm-c", "idle", source="scan"),
        installed("vm-d", "lab", source="scan"),
        installed("VM-E", "edge", source="scan"),
    ],
    "virtual_devices": [
        vm("vm-a", "h1", cpu_speed="2400", raw_data=VM_BLOB),
        vm(
            "vm-b", "h1", raw_data="{'lscpu_total_threads': 4, 'hyper_threading': True}"
        ),
        vm("vm-c", "h2", raw_data="{broken", oracle_core_factor=0.75),
        vm("vm-d"),
        vm("vm-e", "h3"),
    ],
    "all_devices": [
        {"device_name": name, "total_number_of_cores": 4, "total_number_of_threads": 8}
        for name in ("vm-a", "vm-b", "vm-c", "vm-d")
    ],
    "physical_hosts": [
        host(
            "h1",
            "c1",
            cores=1,
            total_number_of_processors=1,
            virtualization_type="VMWare",
            oracle_core_factor=0.5,
            raw_data=HOST_BLOB,
        ),
        host("h1", "c2", cores=64, virtualization_type="Xen", manufacturer="Other"),
        host(
            "h2",
            "c1",
            cores=1,
            total_number_of_processors=1,
            virtualization_type="Xen",
            manufacturer="Beta",
            raw_data='{"# CPU": 8}',
        ),
        host("h3", "c2", cores=16, virtualization_type="VMWare"),
    ],
    "host_declarations": [
        {"virtual_device": "vm-a", "physical_device": "d1", "cpu_model": "CPU X"},
        {"virtual_device": "vm-a", "physical_device": "d1", "cpu_model": "CPU Y"},
        {"virtual_device": "vm-d", "physical_device": "d2", "cpu_model": "CPU Y"},
    ],
    "virtualization_clusters": [
        {
            "device_name": "c1",
            "number_of_cluster_members": 0,
            "total_number_of_cores": 25,
            "raw_data": '{"NumHosts": 2, "NumCpuCores": 99, "HA Enabled": true}',
        },
        {
            "device_name": "c2",
            "number_of_cluster_members": 1,
            "raw_data": "{'HA Enabled': False}",
        },
        {
            "device_name": "c1",
            "number_of_cluster_members": 9,
            "total_number_of_cores": 9,
        },
    ],
}

EXAMPLE_CELLS = [
    ("cluster", "c1", None, "partitioning", "+"),
    ("cluster", "c1", None, "tuning pack", "~"),
    ("database", "vm-a", "SALES", "partitioning", "+"),
    ("database", "vm-a", "hr", "partitioning", "^"),
    ("database", "vm-a", "hr", "tuning pack", "#"),
    ("database", "vm-b", "ops", "tuning pack", "~"),
    ("database", "vm-d", "lab", "partitioning", "#"),
    ("host", "h1", None, "partitioning", "+"),
    ("host", "h1", None, "tuning pack", "~"),
    ("vm", "vm-a", None, "partitioning", "+"),
    ("vm", "vm-a", None, "tuning pack", "#"),
    ("vm", "vm-b", None, "tuning pack", "~"),
    ("vm", "vm-d", None, "partitioning", "#"),
]


def example_tables_without(*excluded: str) -> dict[str, list[dict]]:
    return {
        name: records
        for name, records in EXAMPLE_ESTATE.items()
        if name not in excluded
    }


def build_example_upload(upload_id: int) -> list[dict]:
    """Return the example estate as uploaded files, evidence first, with one host declaration."""
    exports = example_tables_without("host_declarations")
    return [
        *(
            make_upload_record(upload_id, f"{name}.json", records)
            for name, records in exports.items()
        ),
        make_upload_record(
            upload_id,
            "host_declarations.csv",
            "Virtual Device,Physical Host\nvm-a,d1\n",
        ),
    ]
