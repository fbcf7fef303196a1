import pytest

from estate_audit.incremental.rollup import IncrementalRollup
from estate_audit.plans.deliveries import (
    best_evidence_upsert,
    database_inventory_upsert,
)
from estate_audit.reports.estate import Estate
from estate_audit.schemas import DATABASES, EVIDENCE, VMS
from estate_audit.storage import files
from tests.example_estate import EXAMPLE_ESTATE, EXAMPLE_CELLS
from tests.support import (
    at,
    make_export_table,
    make_exports,
    installed,
    observed,
    rows,
    write_exports,
)


def test_rollup_handles_late_arriving_dimensions_and_batch_retries(
    spark, tmp_path, monkeypatch
):
    def apply_batch(batch_id, batch_export):
        batch_dfs = (
            spark.createDataFrame(
                make_export_table(
                    export, EXAMPLE_ESTATE[export.name] * (export is batch_export)
                )
            )
            for export in (EVIDENCE, DATABASES, VMS)
        )
        rollup.apply(batch_id, *batch_dfs)

    def fail_on_cells(session, source, target, move=files.move_into_place):
        if "/cells/" in target:
            raise OSError("power cut")
        move(session, source, target)

    rollup = IncrementalRollup(
        str(tmp_path), Estate(make_exports(spark, **EXAMPLE_ESTATE)).host_clusters
    )
    apply_batch(1, EVIDENCE)
    assert rollup.cells().isEmpty()
    apply_batch(2, DATABASES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "move_into_place", fail_on_cells)
        apply_batch(3, VMS)
    assert set(rows(rollup.cells(), "level")) == {("database",)}
    apply_batch(3, VMS)
    apply_batch(2, DATABASES)
    expected = [(*cell, 2 if cell[0] == "database" else 3) for cell in EXAMPLE_CELLS]
    assert rows(rollup.cells()) == expected


def test_evidence_upsert_logs_monthly_batches_idempotently(spark, tmp_path):
    evidence = [
        observed("vm", "db", "a", None, collected_at=at()),
        observed("vm", None, "a", "used", collected_at=at()),
        observed("VM", "db", "a", "cloned", collected_at=at(days=31)),
        observed("vm", None, "a", "verify", collected_at=at(days=31)),
        observed("vm", "db", "", "used", collected_at=at(days=60)),
        observed("vm", "db", "b", "used"),
    ]
    folder = write_exports(tmp_path, usage_evidence=evidence)
    expected = [
        ("2025-01", 2, 0, 0, 2),
        ("2025-02", 0, 1, 1, 2),
        ("undated", 1, 0, 0, 3),
    ]
    for _ in range(2):
        assert rows(best_evidence_upsert(spark, folder, folder)) == expected


def test_late_arriving_scan_is_counted_without_overwriting_attributes(spark, tmp_path):
    scans = [
        installed("vm", "db", source=None, collected_at=at(days=9)),
        installed("vm", "db", source="older", collected_at=at(days=1)),
        installed("vm", "db", source="undated"),
    ]
    folder = write_exports(tmp_path, installed_databases=scans)
    for _ in range(2):
        inventory_df = database_inventory_upsert(spark, folder, folder)
        actual = rows(
            inventory_df, "record_no", "source", "first_seen", "last_seen", "sightings"
        )
        assert actual == [(1, None, at(days=1), at(days=9), 3)]
