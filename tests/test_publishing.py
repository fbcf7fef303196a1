import csv
import json
import re

import pytest

from estate_audit.cli import main
from estate_audit.plans import audits, reports
from estate_audit.reports.layout import REPORTS, Layout
from estate_audit.storage.tables import read_table
from tests.example_estate import EXAMPLE_ESTATE, example_tables_without
from tests.support import observed, rows, write_exports

TIMESTAMP = "20260101_000000"
LAYOUT = Layout(["partitioning", "r.a.c.", "tuning pack"])


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("runs")


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_micro_sign_and_greek_mu_produce_distinct_option_keys(spark, tmp_path):
    evidence = [
        observed("vm-b", "ops", "\u00b5 pack"),
        observed("vm-b", "ops", "\u03bc pack", "verify"),
    ]
    folder = write_exports(tmp_path, **EXAMPLE_ESTATE | {"usage_evidence": evidence})
    expected = {("\u00b5 pack", "+"), ("\u03bc pack", "^")}
    for job in (reports.option_matrix, audits.audit_run):
        assert set(rows(job(spark, folder), "option_key", "symbol")) == expected
    assert ("\u00b5 pack=+;\u03bc pack=^",) in rows(
        audits.report_csv_export(spark, folder), "options"
    )


def test_cli_audit_reads_json_exports_and_writes_csv(spark, tmp_path, capsys):
    for name, records in example_tables_without("usage_evidence").items():
        records_with_owner = [record | {"owner": "finance"} for record in records]
        (tmp_path / f"{name}.json").write_text(json.dumps(records_with_owner))
    (tmp_path / "Scan Results.json").write_text(
        json.dumps(EXAMPLE_ESTATE["usage_evidence"])
    )

    arguments = {
        "--input": tmp_path,
        "--output": tmp_path / "runs",
        "--stamp": TIMESTAMP,
        "--format": "csv",
        "--export": f"usage_evidence={tmp_path}/Scan Results.json",
        "--keep": "virtual_devices=owner",
        "--leading": "vms=virtual_device,owner,partitioning,physical_device",
    }
    assert (
        main(["audit", *(f"{flag}={value}" for flag, value in arguments.items())]) == 0
    )
    assert capsys.readouterr().out.strip() == f"{tmp_path}/runs/{TIMESTAMP}"
    part_files = (tmp_path / "runs" / TIMESTAMP / "vms").glob("*.csv")
    lines = [
        line
        for path in part_files
        for line in csv.reader(path.read_text().splitlines())
    ]
    assert {tuple(line[:4]) for line in lines} == {
        ("virtual_device", "owner", "partitioning", "physical_device"),
        ("vm-a", "finance", "+", "h1"),
        ("vm-b", "finance", "", "h1"),
        ("vm-c", "finance", "", "h2"),
        ("vm-d", "finance", "#", ""),
    }


def test_cli_runs_job_with_settings(spark, tmp_path, capsys):
    dates = {"last_usage_date": "2025-01-01", "last_sample_date": "2025-01-31"}
    folder = write_exports(
        tmp_path, usage_evidence=[observed("vm", "db", "Option", **dates)]
    )
    command = ["job", "stale_usage", "--input", folder, "--output", folder, "--set"]
    assert main([*command, "idle_days=29"]) == 0
    result_df = read_table(spark, f"{folder}/result")
    assert rows(result_df, "option_key", "idle_days") == [("option", 30)]
    assert main([*command, "idle_days=29"]) == 1
    assert "never overwritten" in capsys.readouterr().err
    assert main([*command, "days=29"]) == 1
    assert "it has: idle_days" in capsys.readouterr().err
