"""A synthetic estate in which nearly every name, timestamp, count and file is an edge case.

Values are sampled from small pools so that nulls, blanks, spelling variants and ties occur together.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date
from random import Random

from estate_audit.schemas import (
    AUDIT_EXPORTS,
    DECLARATION_HEADERS,
    DECLARATIONS,
    VM_BLOB_FIELDS,
)
from estate_audit.sources.records import file_name
from tests.support import EXPORTS, at, make_upload_record

DEVICES = [
    None,
    "",
    " ",
    "nan",
    "VM1",
    " vm1\t",
    "vm1.corp",
    "vm",
    "büro",
    "BÜRO",
    "buro",
    ".x",
]
DEVICES += [f"vm{number}" for number in range(1, 12)]
HOSTS = [None, "", "H1", *(f"h{number}" for number in range(1, 26))]
CLUSTERS = [None, "", "DECLARED", "C1", *(f"c{number}" for number in range(1, 6))]
OPTIONS = [None, "", "\xa0", "nan", "Model", "data_source"]
OPTIONS += ["a.b", " A.B", "`x`", "É/1", "zip", "usage"]
COUNTS = [None, -1, 0, 1, 2, 8, 16]
TEXTS = [
    None,
    "",
    "nan",
    "NaN",
    " a ",
    'say "hi", twice',
    "two\nlines",
    "#1",
    "back\\slash",
]
DATES = [None, "", "nan", "2021-03-04", "2025-06-07 08:09:10"]
DATES += ["2025-02-30", "04/03/2021", "2025-1-2"]
BLOB_VALUES = [None, True, 0, 1, 8, 8.0, "8", "8.7", " 8 ", "8d", ""]
BLOB_VALUES += ["None", "{x}", [1, None], {"a": 1}]
TIMES = [
    None,
    at(days=90, microseconds=-1),
    at(days=90),
    at(days=181),
    at(days=300),
    at(days=-40),
]
TIMES += [at(minutes=minutes) for minutes in (0, 10, 20, 50, 60, 80, 110.5, 300)]

COLUMN_VALUES = {
    "device_name": DEVICES,
    "virtual_device": DEVICES,
    "physical_host": HOSTS,
    "physical_device": HOSTS,
    "cluster_name": CLUSTERS,
    "database_name": [None, "", "db", "DB ", "hr"],
    "option_name": OPTIONS,
    "result": [
        None,
        "",
        "nan",
        "used",
        "USED",
        "used ",
        "historical",
        "Cloned",
        "verify",
        "other",
    ],
    "dbid": [None, "", "nan", "0"] * 40 + [str(number) for number in range(5, 65)],
    "first_usage_date": DATES,
    "last_usage_date": DATES,
    "last_sample_date": DATES,
    "product_edition": [None, "", "Standard", " STANDARD", "Enterprise"],
    "instance_status": [None, "OPEN", "MOUNTED"],
    "rac_hosts": [None, "", "vm1,VM1, vm2 ,", "vm3,gone"],
    "virtualization_type": [None, "VMWare", "vmware", "VMWARE", "vmware ", "Xen"],
    "metric": [None, "Processor", " PROCESSOR", "Named User"],
    "database_role": [None, "", "Primary", "Standby", " STANDBY"],
    "memory_gb": [None, 0, 16, 64, 512],
    "max_threads_per_core": [None, 1.0, 6.0],
}
TYPE_VALUES = {
    "string": TEXTS,
    "bigint": COUNTS,
    "double": [None, 0.25, 0.5, 1.0],
    "boolean": [None, False, True],
    "date": [None, date(2025, 12, 30), date(2025, 12, 31), date(2026, 1, 1)],
    "timestamp": TIMES,
}
BLOB_KEYS = {
    "virtual_devices": list(VM_BLOB_FIELDS),
    "physical_hosts": ["# CPU", "# Cores", "Cores per CPU", "ESX Version", "Vendor"],
    "virtualization_clusters": [
        "NumHosts",
        "NumCpuCores",
        "Num Vmotions",
        "HA Enabled",
    ],
}
ROW_COUNTS = {
    "usage_evidence": 700,
    "installed_databases": 90,
    "virtual_devices": 45,
    "all_devices": 25,
    "physical_hosts": 45,
    "host_declarations": 22,
    "virtualization_clusters": 12,
    "entitlements": 40,
}
SUPPLEMENT_ROW_COUNTS = {
    "agreement_terms": 12,
    "agreement_hosts": 45,
    "database_profiles": 120,
    "device_memory": 30,
    "cluster_policies": 8,
}


def generate_edge_case_estate(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        name: _generate_records(rng, name, num_rows)
        for name, num_rows in ROW_COUNTS.items()
    }
    tables["usage_evidence"] += rng.choices(tables["usage_evidence"], k=60)
    tables["export_files"] = _generate_uploaded_files(rng)
    return tables | {
        name: _generate_records(rng, name, num_rows)
        for name, num_rows in SUPPLEMENT_ROW_COUNTS.items()
    }


def _generate_records(rng: Random, table: str, num_rows: int) -> list[dict]:
    device_names_by_table = {
        "physical_hosts": HOSTS,
        "virtualization_clusters": CLUSTERS,
        "device_memory": DEVICES + HOSTS,
    }
    choices = COLUMN_VALUES | {"device_name": device_names_by_table.get(table, DEVICES)}
    records = []
    for record_no in rng.sample(range(-5, 2**40), num_rows):
        columns = EXPORTS[table].columns
        record = {
            name: rng.choice(choices.get(name, TYPE_VALUES[data_type]))
            for name, data_type in columns.items()
        }
        if table in BLOB_KEYS:
            record["raw_data"] = _blob(rng, BLOB_KEYS[table])
        records.append(record | {"record_no": record_no})
    return records


def _blob(rng: Random, keys: list[str]) -> str | None:
    entries = {key: rng.choice(BLOB_VALUES) for key in keys if rng.random() < 0.7}
    valid_json = json.dumps(entries)
    empty_or_malformed = [valid_json[:-1], "{}", "[1]", " ", "", None]
    return rng.choice([valid_json] * 5 + [repr(entries)] * 3 + empty_or_malformed)


def _generate_uploaded_files(rng: Random) -> list[dict]:
    files = []
    for upload_id in range(24):
        files.append(make_upload_record(upload_id, "All_Devices.JSON", "[]"))
        for export in AUDIT_EXPORTS:
            is_optional = export.name not in ("usage_evidence", "installed_databases")
            for _ in range(
                rng.choice([0, 1, 1, 2] if is_optional else [0] + [1, 2] * 6)
            ):
                records = _generate_records(
                    rng, export.name, ROW_COUNTS[export.name] // 3
                )
                is_csv = export is DECLARATIONS
                serialized = (
                    _to_csv(records) if is_csv else _to_json(rng, export, records)
                )
                content = rng.choice(
                    [serialized] * 16 + [serialized[:9], " \n", "[]", "[1]"]
                )
                files.append(make_upload_record(upload_id, file_name(export), content))
    rng.shuffle(files)
    return [file | {"uploaded_at": at(hours=hour)} for hour, file in enumerate(files)]


def _to_json(rng: Random, export, records: list[dict]) -> str:
    fields = [name for name in export.fields if rng.random() < 0.95]
    extra_fields = rng.choice([{}, {"tenant": {"result": "used"}}])
    objects = [
        {name: record[name] for name in fields} | extra_fields for record in records
    ]
    return json.dumps(objects, indent=rng.choice([None, 1]))


def _to_csv(records: list[dict]) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(f" {header.upper()}" for header in DECLARATION_HEADERS.values())
    writer.writerows(
        [record[name] for name in DECLARATION_HEADERS] for record in records
    )
    return buffer.getvalue()
