"""Tests for jobs that process uploaded files. The malformed files are synthetic."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from estate_audit.plans import uploads
from estate_audit.reports.layout import REPORTS
from estate_audit.schemas import DEVICES, VMS
from estate_audit.sql_definitions import complete
from estate_audit.storage.tables import read_table
from tests.awkward_estate import generate_edge_case_estate
from tests.support import assert_matches_sql, rows, make_upload_record, write_exports


def cast_value(value, data_type):
    if data_type == "boolean":
        return value if isinstance(value, bool) else None
    if data_type == "double":
        return float(value) if type(value) in (int, float) else None
    text = value if value is None or isinstance(value, str) else json.dumps(value)
    if data_type == "bigint":
        number_match = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]+)? *", text or "")
        return number_match and int(number_match[1])
    return text


def read_reference_vm_records(export_dir):
    """Yield each upload's VM records with ``record_no = 1000 * upload_id + position``."""
    files = (
        pq.read_table(Path(export_dir) / "export_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    )
    latest_contents = {
        (file["upload_id"], file["file_name"]): file["content"] for file in files
    }
    for upload_id in {file["upload_id"] for file in files}:
        export = (
            VMS if (upload_id, "virtual_devices.json") in latest_contents else DEVICES
        )
        try:
            records = json.loads(
                latest_contents.get((upload_id, f"{export.name}.json"), "[]")
            )
        except ValueError:
            continue
        if all(isinstance(record, dict) for record in records):
            for position, record in enumerate(records, 1):
                fields = {
                    name: cast_value(record.get(name), data_type)
                    for name, data_type in export.fields.items()
                }
                yield fields | {"record_no": 1000 * upload_id + position}


@pytest.mark.parametrize("estate", ["realistic", "awkward"])
def test_vm_file_ingest_matches_reference_inventory(
    spark, medium_estate, tmp_path, estate
):
    export_dir = (
        write_exports(tmp_path, **generate_edge_case_estate(2))
        if estate == "awkward"
        else medium_estate
    )
    reference_dir = write_exports(
        tmp_path / "parsed",
        virtual_devices=read_reference_vm_records(export_dir),
        physical_hosts=[],
        virtualization_clusters=[],
    )
    inventory_sql = """SELECT record_no // 1000 AS upload_id, record_no % 1000 AS position,
        * EXCLUDE (record_no) FROM vm_inventory"""
    assert_matches_sql(
        uploads.vm_files_ingest(spark, export_dir),
        reference_dir,
        complete(inventory_sql),
    )


def test_reingesting_upload_replaces_its_rows(spark, tmp_path):
    def ingest(contents):
        files = [
            make_upload_record(upload_id, "usage_evidence.json", content)
            for upload_id, content in contents.items()
        ]
        export_dir = write_exports(
            tmp_path / f"{len(contents)} files", export_files=files
        )
        stored_df = uploads.evidence_files_ingest(
            spark, export_dir, str(tmp_path / "tables")
        )
        return rows(stored_df, "upload_id", "position", "note")

    initial_records = [{"note": "old"}, {"note": "nan"}]
    assert (
        len(ingest({1: initial_records, 2: initial_records, 3: initial_records})) == 6
    )
    assert ingest({1: [{"note": "new"}], 2: "[{"}) == [
        (1, 1, "new"),
        (3, 1, "old"),
        (3, 2, None),
    ]


def test_invalid_files_are_quarantined_with_full_content(spark, tmp_path):
    files = [
        make_upload_record(1, "all_devices.json", content)
        for content in ("[{", " ", "[]")
    ]
    export_dir = write_exports(
        tmp_path, export_files=[*files, make_upload_record(1, "notes.txt", "")]
    )
    validation_df = uploads.export_file_validation(spark, export_dir, export_dir)
    assert rows(validation_df, "file_id", "status", "record_count", "is_current") == [
        (1, "malformed", None, False),
        (2, "empty", None, False),
        (3, "ok", 0, True),
        (4, "ignored", None, True),
    ]
    quarantine_df = read_table(spark, f"{export_dir}/quarantined_files")
    quarantined_rows = rows(quarantine_df, "file_id", "status", "content")
    assert quarantined_rows == [(1, "malformed", "[{"), (2, "empty", " ")]
