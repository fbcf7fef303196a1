"""Property-based tests of rollup invariants on generated estates."""

from hypothesis import given, settings
from hypothesis import strategies as st

from estate_audit.reports.estate import Estate
from tests.support import make_exports, host, installed, observed, rows, vm

devices = st.sampled_from(["a", "b", "c", "A ", None])
databases = st.sampled_from(["x", "X", None])
hosts = st.sampled_from(["h1", "h2", "h3", "", None])
clusters = st.sampled_from(["c1", "c2"])
evidence = st.builds(
    observed,
    devices,
    databases,
    st.sampled_from(["p", " P", "q", ""]),
    st.sampled_from(["verify", "cloned", "historical", "used", "used ", None]),
)
estates = st.fixed_dictionaries(
    {
        "usage_evidence": st.lists(evidence, min_size=12, max_size=30),
        "installed_databases": st.lists(
            st.builds(installed, devices, databases), min_size=6
        ),
        "virtual_devices": st.lists(st.builds(vm, devices, hosts), min_size=4),
        "physical_hosts": st.lists(st.builds(host, hosts, clusters), min_size=3),
        "virtualization_clusters": st.just([{"device_name": "c1"}]),
    }
)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def compute_cells(spark, tables):
    cell_rows = rows(Estate(make_exports(spark, **tables)).cells)
    cells = {row[:-1]: row[-1] for row in cell_rows}
    assert len(cells) == len(cell_rows)
    return cells


@few_examples
@given(estates)
def test_parent_priority_is_max_of_child_priorities(spark, tables):
    cells = compute_cells(spark, tables)
    first_cluster = {
        h["device_name"]: h["cluster_name"] for h in tables["physical_hosts"][::-1]
    }
    vm_host_pairs = [
        (v["device_name"], v["physical_host"]) for v in tables["virtual_devices"]
    ]
    edges = {
        ("database", "vm"): [(name, name) for name, _ in vm_host_pairs if name],
        ("vm", "host"): [
            (name, host_name) for name, host_name in vm_host_pairs if host_name
        ],
        ("host", "cluster"): [
            pair for pair in first_cluster.items() if pair[1] == "c1"
        ],
    }
    expected = {
        key: priority for key, priority in cells.items() if key[0] == "database"
    }
    for (child_level, parent_level), pairs in edges.items():
        for (level, entity, _, option), priority in cells.items():
            for parent in (
                parent
                for child, parent in pairs
                if (child_level, child) == (level, entity)
            ):
                key = (parent_level, parent, None, option)
                expected[key] = max(priority, expected.get(key, 0))
    assert cells == expected


@few_examples
@given(estates, st.lists(evidence, min_size=5))
def test_rollup_ignores_duplicate_evidence_and_is_monotonic(
    spark, tables, extra_records
):
    records = tables["usage_evidence"]
    before = compute_cells(spark, tables)
    assert (
        compute_cells(spark, tables | {"usage_evidence": records[::-1] + records})
        == before
    )
    after = compute_cells(spark, tables | {"usage_evidence": extra_records + records})
    assert all(after[key] >= priority for key, priority in before.items())
