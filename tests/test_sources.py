"""Tests for export readers and source fallbacks. The malformed files are synthetic."""

import csv
import gzip
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from estate_audit.schemas import (
    CLUSTERS,
    DECLARATIONS,
    DEVICES,
    EVIDENCE,
    HOSTS,
    UNKNOWN_FIELDS,
    VMS,
)
from estate_audit.sources import chunks
from estate_audit.sources.exports import Exports
from estate_audit.sources.readers import (
    MalformedExportError,
    MissingColumnsError,
    MissingExportError,
)
from estate_audit.sources.records import parse_file_records
from tests.support import at, make_dataframe, rows

HOSTS_JSON_ARRAY = '[{"device_name": "h1"}, {"device_name": "h2"}]'
HOSTS_JSON_LINES = '{"device_name": "h3"}\n{"device_name": "h4"}'
DECLARATION_CSV = "Virtual Device,Physical Host\nvm-a,d1\n"


@pytest.fixture
def exports_from(spark, tmp_path):
    def write_export_files(files: dict[str, str | bytes]) -> Exports:
        export_dir = tmp_path / "customer exports 100%"
        for name, content in files.items():
            (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (export_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return Exports.in_folder(spark, str(export_dir))

    return write_export_files


def collect_ordered_rows(df, *columns):
    return [row[1:] for row in rows(df, "record_no", *columns)]


def test_json_is_cast_to_declared_schema(exports_from):
    records = [
        {
            "device_name": " Büro",
            "siblings": "7",
            "capped": True,
            "raw_data": {"a": 1},
            "other": 1,
        },
        {"device_name": 42, "siblings": "many", "oracle_core_factor": 0.5},
    ]
    df = exports_from({"virtual_devices.json": json.dumps(records, indent=1)}).read(VMS)
    assert df.dtypes == list(VMS.columns.items())
    columns = ("device_name", "siblings", "capped", "oracle_core_factor", "raw_data")
    assert collect_ordered_rows(df, *columns) == [
        (" Büro", 7, True, None, '{"a":1}'),
        ("42", None, None, 0.5, None),
    ]


@pytest.fixture
def in_small_splits(spark, monkeypatch):
    """Return a session that reads a few hundred bytes as multiple input splits and chunks."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 250)
    return session


def edge_case_json() -> str:
    values = [
        "19.10",
        "12345678.9",
        "true",
        r'"}\"{\\"',
        '{"a": {"b": 8.10}}',
        '"\ufdd0é\\ufdd1"',
    ]
    values += ['"' + "}" * 600 + '"', "null"]
    records = [
        f'{{"device_name": {v}, "siblings": {v}, "model": "{n}"}}'
        for n, v in enumerate(values)
    ]
    return " [\n" + " ,\n".join(records + records[:6]) + "]\n"


def edge_case_csv() -> str:
    buffer = io.StringIO()
    values = ["plain", 'say "hi"', "two\nlines", "\n" * 300, '","', ""] * 2
    csv.writer(buffer).writerows(
        [["Physical Host", "Virtual Device"], *enumerate(values)]
    )
    return "\n" + buffer.getvalue() + '19" rack,vm\n\nlast,line'


@pytest.mark.parametrize(
    "export, name, content",
    [
        (VMS, "Virtual Devices.json", edge_case_json()),
        (DECLARATIONS, "host_declarations.csv", edge_case_csv()),
    ],
    ids=["json", "csv"],
)
def test_chunked_read_matches_whole_file_parse(
    in_small_splits, tmp_path, export, name, content
):
    (tmp_path / name).write_bytes(content.encode())
    whole_file_df = parse_file_records(
        make_dataframe(in_small_splits, "content string", [(content,)]), export, []
    )
    expected = [row[1:] for row in rows(whole_file_df)]
    assert len(expected) == 14
    assert (
        collect_ordered_rows(
            Exports.in_folder(in_small_splits, str(tmp_path)).read(export),
            *export.fields,
        )
        == expected
    )
    if export is VMS:
        expected_names = [
            "19.10",
            "12345678.9",
            "true",
            '}"{\\',
            '{"a":{"b":8.10}}',
            "\ufdd0é\ufdd1",
        ]
        assert [row[0] for row in expected[:6]] == expected_names
    file_chunks = chunks.read_file_chunks(
        in_small_splits, str(tmp_path), chunks.JSON if export is VMS else chunks.CSV
    )
    assert file_chunks.has_pieces and max(
        rows(file_chunks.rows.selectExpr("length(content)"))
    ) < (len(content) / 2,)


@pytest.mark.parametrize("joint", [" ", ",,", "][", ",1,"])
def test_invalid_separator_at_chunk_boundary_raises(in_small_splits, tmp_path, joint):
    record = json.dumps({"device_name": "h" * 100})
    (tmp_path / "physical_hosts.json").write_text(f"[{record},{record}{joint}{record}]")
    with pytest.raises(MalformedExportError):
        Exports.in_folder(in_small_splits, str(tmp_path)).read(HOSTS)


def test_text_files_preserve_ingestion_metadata_and_optionally_unknown_fields(
    spark, tmp_path
):
    records = [
        {
            "device_name": "a",
            "record_no": 9,
            "collected_at": "2025-01-02 00:00:00",
            "Own Tag": "x",
        },
        {
            "device_name": "b",
            "record_no": 1,
            "collected_at": "2025-01-01T03:00:00+02:00",
            "Own Tag": "y",
        },
    ]
    csv_rows = [records[0], *(record.values() for record in records)]
    (tmp_path / "vms.json").write_text(json.dumps(records))
    (tmp_path / "vms.csv").write_text(
        "".join(",".join(map(str, row)) + "\n" for row in csv_rows)
    )
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "vms.parquet")
    for name in ("vms.json", "vms.csv", "vms.parquet"):
        df = Exports(spark, {VMS.name: f"{tmp_path}/{name}"}, keep_unknown=True).read(
            VMS
        )
        assert rows(df, "record_no", UNKNOWN_FIELDS) == [
            (1, [("Own Tag", "y")]),
            (9, [("Own Tag", "x")]),
        ]
        assert name == "vms.parquet" or collect_ordered_rows(df, "collected_at") == [
            (at(hours=1),),
            (at(days=1),),
        ]


def test_records_are_ordered_by_file_name_then_position(exports_from):
    def build_hosts_json(*names):
        return json.dumps([{"device_name": name} for name in names])

    files = {
        "physical_hosts.json/b é.json": build_hosts_json(*"987654"),
        "physical_hosts.json/a[1].json": build_hosts_json("z"),
        "physical_hosts.json/c.json": "[]",
        "physical_hosts.json/d.json.gz": gzip.compress(build_hosts_json("y").encode()),
    }
    names = collect_ordered_rows(exports_from(files).read(HOSTS), "device_name")
    assert names == [(name,) for name in "z987654y"]


def test_gzip_file_is_valid_regardless_of_compressed_size(exports_from):
    payloads = {
        "a" * n: json.dumps([{"device_name": "a" * n}]).encode() for n in range(99)
    }
    compressed = {name: gzip.compress(payload) for name, payload in payloads.items()}
    name = next(
        name for name in payloads if len(compressed[name]) == len(payloads[name]) + 1
    )
    exports = exports_from({"physical_hosts.json/a.json.gz": compressed[name]})
    assert collect_ordered_rows(exports.read(HOSTS), "device_name") == [(name,)]


def test_parquet_without_record_numbers_preserves_row_order(spark, tmp_path):
    columns = {"device_name": ["b", "a"], "number_of_vms": ["3", "n/a"]}
    pq.write_table(pa.table(columns), tmp_path / "physical_hosts.parquet")
    df = Exports.in_folder(spark, str(tmp_path)).read(HOSTS)
    actual = collect_ordered_rows(df, "device_name", "number_of_vms", "model")
    assert actual == [("b", 3, None), ("a", None, None)]


def test_declaration_headers_are_parsed_per_file(exports_from):
    files = {
        "host_declarations.csv/1.csv": (
            '\N{BYTE ORDER MARK} PHYSICAL HOST ,virtual device,Total Cores\r\n"d,1", vm ,tbd'
        ),
        "host_declarations.csv/2.csv": "Virtual Device,Total Cores,Physical Host\n\nvm-b,16.0,d2\n",
    }
    df = exports_from(files).read(DECLARATIONS)
    actual = collect_ordered_rows(
        df, "virtual_device", "physical_device", "total_number_of_cores"
    )
    assert actual == [(" vm ", "d,1", None), ("vm-b", "d2", 16)]


@pytest.mark.parametrize(
    "broken",
    [
        HOSTS_JSON_ARRAY[:-1],
        HOSTS_JSON_ARRAY * 2,
        "",
        " \n",
        "<html>",
        "[{}, null]",
        "[1, 2]",
        HOSTS_JSON_LINES,
    ]
    + [HOSTS_JSON_ARRAY + "}", '[{"device_name": "h}]'],
)
def test_single_malformed_file_invalidates_host_export(exports_from, caplog, broken):
    files = {
        "physical_hosts.json/1.json": HOSTS_JSON_ARRAY,
        "physical_hosts.json/2.json": broken,
    }
    assert (
        exports_from(files | {"host_declarations.csv": DECLARATION_CSV}).host_source
        is DECLARATIONS
    )
    assert "hosts are taken from host_declarations" in caplog.text


def test_host_export_without_records_does_not_trigger_fallback(exports_from):
    exports = exports_from(
        {"physical_hosts.json": "[]", "host_declarations.csv": DECLARATION_CSV}
    )
    assert exports.host_source is HOSTS


def test_unreadable_parquet_is_treated_as_malformed(exports_from, caplog):
    exports = exports_from(
        {"physical_hosts.parquet": "<html>", f"{CLUSTERS.name}.parquet": ""}
    )
    assert exports.host_source is None and exports.cluster_source is None
    assert "needed for the final license calculation" in caplog.text


def test_missing_vm_export_falls_back_to_device_export(exports_from, caplog):
    assert exports_from({"all_devices.json": "[]"}).vm_source is DEVICES
    assert "VMs are taken from all_devices" in caplog.text


def test_malformed_vm_export_raises_without_fallback(exports_from):
    exports = exports_from({"virtual_devices.json": "[{", "all_devices.json": "[]"})
    with pytest.raises(MalformedExportError):
        exports.read(exports.vm_source)


def test_raises_when_no_vm_source_exists(spark, tmp_path):
    exports = Exports(spark, {VMS.name: str(tmp_path / "never sent.json")})
    with pytest.raises(MissingExportError, match="neither"):
        exports.read(exports.vm_source)


def test_required_columns_are_checked_in_every_format(spark, tmp_path, exports_from):
    incomplete_record = {"device_name": "a", "database_name": "b", "option_name": "c"}
    pq.write_table(
        pa.Table.from_pylist([incomplete_record]), tmp_path / "usage_evidence.parquet"
    )
    json_exports = exports_from(
        {
            "usage_evidence.json": json.dumps(
                [incomplete_record | {"evidence": {"result": "ok"}}]
            )
        }
    )
    for exports in (json_exports, Exports.in_folder(spark, str(tmp_path))):
        with pytest.raises(MissingColumnsError, match="result"):
            exports.read(EVIDENCE)
