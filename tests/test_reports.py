import pytest

from estate_audit.reports import vms
from estate_audit.reports.builder import ReportBuilder
from estate_audit.reports.estate import Estate
from estate_audit.reports.evidence import collect_option_keys
from estate_audit.reports.layout import (
    Layout,
    concat_option_columns,
    unpivot_non_blank_options,
)
from estate_audit.reports.usage import priority_to_symbol
from tests.example_estate import EXAMPLE_ESTATE, EXAMPLE_CELLS, example_tables_without
from tests.support import (
    make_exports,
    make_dataframe,
    host,
    installed,
    observed,
    rows,
    vm,
)


@pytest.fixture(scope="module")
def estate(spark):
    return Estate(make_exports(spark, **EXAMPLE_ESTATE))


def collect_report_rows(estate, report_name, *columns):
    return rows(
        concat_option_columns(ReportBuilder(estate).build(report_name)),
        *columns,
        "options",
    )


def test_evidence_report_keeps_all_rows_and_nulls_only_exact_placeholder(spark):
    notes = ["nan", "nan", "NaN", "nan ", ""]
    records = [observed("a", "b", "c", note=note) for note in notes]
    exports = make_exports(spark, usage_evidence=records)
    report_df = ReportBuilder(Estate(exports)).build("evidence")
    assert len(report_df.columns) == 24
    assert rows(report_df, "note") == [(None,), (None,), ("",), ("NaN",), ("nan ",)]


def test_database_report_joins_evidence_on_normalized_names(estate):
    assert collect_report_rows(
        estate, "databases", "device_name", "database_name", "dbid", "source"
    ) == [
        ("VM-E", "edge", None, "scan", ""),
        ("vm-a", "SALES", "101", "scan", "partitioning=+"),
        ("vm-a", "hr", "102", "scan", "partitioning=^;tuning pack=#"),
        ("vm-b", "ops", None, "scan", "tuning pack=~"),
        ("vm-c", "idle", None, "scan", ""),
        ("vm-d", "lab", "400", "scan", "partitioning=#"),
    ]


def test_zero_dbid_is_used_only_as_fallback(spark):
    dbids = [("a", "0"), ("a", "7"), ("a", "3"), (None, ""), (None, "0")]
    exports = make_exports(
        spark,
        usage_evidence=[
            observed("vm", database, None, None, dbid=dbid) for database, dbid in dbids
        ],
        installed_databases=[installed("vm", "a"), installed("vm", None)],
    )
    actual = collect_report_rows(Estate(exports), "databases", "database_name", "dbid")
    assert actual == [(None, "0", ""), ("a", "7", "")]


def test_vm_report_uses_highest_priority_symbol_and_fills_blanks_from_raw_data(estate):
    detail_columns = ("cpu_speed", "lscpu_total_threads", "hyper_threading")
    assert collect_report_rows(
        estate, "vms", "virtual_device", "physical_device", *detail_columns
    ) == [
        ("vm-a", "h1", "2400", 8, None, "partitioning=+;tuning pack=#"),
        ("vm-b", "h1", None, 4, "true", "tuning pack=~"),
        ("vm-c", "h2", None, None, None, ""),
        ("vm-d", None, None, None, None, "partitioning=#"),
    ]


def test_vm_filter_and_rollup_can_be_disabled_independently(estate):
    builder = ReportBuilder(estate)
    unfiltered_rows = rows(
        concat_option_columns(builder.vms(databases_only=False)),
        "virtual_device",
        "options",
    )
    assert unfiltered_rows[3:] == [("vm-d", "partitioning=#"), ("vm-e", "")]
    no_options_df = builder.vms(roll_up=False)
    assert no_options_df.count() == 4 and no_options_df.columns == Layout([]).columns(
        "vms"
    )
    assert builder.vms(databases_only=False, roll_up=False).count() == 5
    empty_databases_df = estate.installed.limit(0)
    assert (
        vms.build_vm_report(
            estate.sightings, empty_databases_df, builder.device_usage
        ).count()
        == 0
    )


def test_guest_threads_fall_back_to_cores_before_raw_data(spark):
    raw_data = '{"lscpu_total_threads": 9}'
    records = [
        vm(
            "cores",
            total_number_of_cores=4,
            total_number_of_threads=8,
            raw_data=raw_data,
        ),
        vm("no blob", lscpu_total_threads=0, raw_data=""),
        vm("no entry", lscpu_total_threads=0, raw_data="{}"),
        vm("zero", lscpu_total_threads=0, total_number_of_cores=4, raw_data=raw_data),
    ]
    inventory_df = vms.vm_inventory(
        Estate(make_exports(spark, virtual_devices=records)).sightings
    )
    actual = rows(inventory_df, "virtual_device", "lscpu_total_threads")
    assert actual == [("cores", 4), ("no blob", 0), ("no entry", None), ("zero", 9)]


def test_host_report_corrects_hardware_specs_and_falls_back_to_vm_core_factor(estate):
    cpu_columns = (
        "total_number_of_processors",
        "cores_per_cpu",
        "total_number_of_cores",
    )
    detail_columns = (
        "esx_version",
        "manufacturer",
        "oracle_core_factor",
        "data_source",
    )
    assert collect_report_rows(
        estate,
        "hosts",
        "physical_device",
        "cluster_name",
        *cpu_columns,
        *detail_columns,
    ) == [
        (
            "h1",
            "c1",
            2,
            12,
            24,
            "7.0",
            "Acme",
            0.5,
            "discovered",
            "partitioning=+;tuning pack=~",
        ),
        ("h2", "c1", 1, None, 1, None, "Beta", 0.75, "discovered", ""),
    ]


@pytest.mark.parametrize(
    "exported, blob, expected",
    [
        (1, '{"# Cores": 24}', (24, 48)),
        (16, '{"# Cores": 24}', (24, 16)),
        (1, "{'# Cores': 24}", (24, 1)),
        (0, '{"# Cores": "24.5"}', (24, 2)),
        (0, '{"# Cores": "n/a"}', (1, 2)),
        (None, "{}", (None, None)),
        (0, "[24]", (0, 0)),
    ],
)
def test_corrects_core_and_thread_counts(spark, exported, blob, expected):
    record = host(
        "h",
        cores=exported,
        total_number_of_threads=exported,
        virtualization_type="vmware",
        raw_data=blob,
    )
    specs_df = Estate(make_exports(spark, physical_hosts=[record])).host_specs
    assert rows(specs_df, "total_number_of_cores", "total_number_of_threads") == [
        expected
    ]


def test_cluster_report_keeps_first_record_and_includes_clusters_without_hosts(estate):
    detail_columns = ("number_of_hosts", "total_number_of_cores", "ha_enabled")
    assert collect_report_rows(estate, "clusters", "cluster_name", *detail_columns) == [
        ("c1", 2, 25, "true", "partitioning=+;tuning pack=~"),
        ("c2", 1, None, "false", ""),
    ]


def test_declared_hosts_count_each_vm_once(spark):
    estate = Estate(
        make_exports(
            spark, **example_tables_without("virtual_devices", "physical_hosts")
        )
    )
    detail_columns = ("number_of_vms", "cpu_model", "cluster_name", "data_source")
    assert collect_report_rows(estate, "hosts", "physical_device", *detail_columns) == [
        ("d1", 1, "CPU X", "DECLARED", "declared", "partitioning=+;tuning pack=#"),
        ("d2", 1, "CPU Y", "DECLARED", "declared", "partitioning=#"),
    ]
    assert rows(estate.unplaced_vms) == [("vm-b",), ("vm-c",)]
    assert set(rows(ReportBuilder(estate).build("vms"), "physical_device")) == {(None,)}


def test_undeclared_vms_fall_back_to_discovered_hosts(spark):
    estate = Estate(make_exports(spark, **example_tables_without("physical_hosts")))
    assert collect_report_rows(estate, "hosts", "physical_device", "data_source") == [
        ("d1", "declared", "partitioning=+;tuning pack=#"),
        ("d2", "declared", "partitioning=#"),
        ("h1", "discovered", "tuning pack=~"),
        ("h2", "discovered", ""),
    ]


def test_vm_sizing_is_summed_per_host_or_flagged_as_missing(estate):
    note = vms.NO_SIZING_NOTE
    database_vms_df = vms.filter_database_vms(estate.sightings, estate.installed)
    sizing_df = vms.aggregate_host_vm_sizing(vms.vm_inventory(database_vms_df))
    assert rows(sizing_df) == [("h1", 2, 0, 0, 12, None), ("h2", 1, 0, 0, 0, note)]
    missing_sizing_df = vms.aggregate_host_vm_sizing(
        database_vms_df.select("physical_device")
    )
    assert rows(missing_sizing_df, "sizing_note") == [(note,), (note,)]


def test_usage_cells_match_expected_at_all_levels(estate):
    assert rows(priority_to_symbol(estate.cells)) == EXAMPLE_CELLS


def test_option_columns_follow_leading_columns_in_code_point_order():
    layout = Layout(["é", "zip", "model", "audit", "option:model"])
    option_columns = ["option:model", "option:option:model", "zip", "é"]
    assert layout.columns("hosts")[12:] == ["audit", "data_source", *option_columns]
    assert layout.columns("databases")[12:] == ["audit", *option_columns]
    assert len(layout.columns("evidence")) == 24


def test_leading_columns_can_be_overridden():
    layout = Layout(["b"], {"hosts": ["physical_device", "b"]})
    assert layout.columns("hosts")[:4] == [
        "physical_device",
        "b",
        "cluster_name",
        "cores_per_cpu",
    ]
    with pytest.raises(ValueError, match="no column owner"):
        Layout([], {"hosts": ["owner"]}).columns("hosts")
    with pytest.raises(ValueError, match="unknown reports"):
        Layout([], {"racks": []})


def test_wide_report_unpivots_to_original_cells(estate):
    wide_df = ReportBuilder(estate).build("hosts")
    symbols = rows(wide_df, "physical_device", "r.a.c.", "tuning pack")
    assert symbols == [("h1", "", "~"), ("h2", "", "")]
    assert rows(unpivot_non_blank_options(wide_df, ["physical_device"])) == rows(
        estate.host_cells
    )
    assert rows(concat_option_columns(wide_df), "options") == [
        ("",),
        ("partitioning=+;tuning pack=~",),
    ]


@pytest.mark.parametrize("option_count", [0, 16, 70])
def test_rollup_from_existing_report_preserves_symbols_for_any_option_count(
    spark, option_count
):
    results = ["used", "verify", "cloned", None, "historical"]
    # These synthetic names are designed to break any SQL they are interpolated into.
    option_names = [f"${{env:HOME}} '{i}" for i in range(option_count)]
    evidence = [
        observed("vm-a", "hr", name, results[i % 5])
        for i, name in enumerate(option_names)
    ]
    estate = Estate(
        make_exports(spark, **EXAMPLE_ESTATE | {"usage_evidence": evidence})
    )
    wide_df = (
        ReportBuilder(estate)
        .above(ReportBuilder(estate).build("databases"))
        .build("hosts")
    )
    assert len(wide_df.columns) == 13 + option_count
    assert rows(unpivot_non_blank_options(wide_df, ["physical_device"])) == rows(
        estate.host_cells
    )


def test_exceeding_pivot_limit_raises_instead_of_truncating(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", 2)
    with pytest.raises(ValueError, match="more than 2 options"):
        collect_option_keys(
            make_dataframe(session, "option_name string", [("a",), ("b",), ("c",)])
        )
