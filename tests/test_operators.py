"""Test the generic operators against brute-force reference implementations."""

from collections import defaultdict
from itertools import accumulate, groupby
from random import Random

import pytest

from estate_audit.operators.graphs import (
    MAX_ROWS_PER_TASK,
    connected_components,
    compute_shortest_hops,
)
from estate_audit.operators.relational import (
    conform_to_schema,
    latest_per_key,
    skew_aware_join,
    compute_range_bucket,
)
from estate_audit.operators.sequences import (
    as_of_join,
    build_validity_periods,
    running_max,
    partition_by_time,
)
from estate_audit.operators.similarity import nearest_within_one_edit
from tests.support import at, make_dataframe, rows


def test_skew_aware_join_matches_null_keys_only_when_enabled(spark):
    left_df = make_dataframe(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = make_dataframe(spark, "key string, value int", [("a", 1), (None, 2)])
    assert rows(skew_aware_join(left_df, lookup_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]
    assert rows(
        skew_aware_join(left_df, lookup_df, ["key"], "inner", match_nulls=True)
    ) == [(None, 2), ("a", 1)]
    assert rows(skew_aware_join(left_df, lookup_df, ["key"], "left_anti")) == [
        (None,),
        ("",),
    ]


def test_skew_aware_join_matches_int_and_bigint_keys(spark):
    lookup_df = make_dataframe(spark, "key bigint, value string", [(1, "found")])
    assert rows(
        skew_aware_join(make_dataframe(spark, "key int", [(1,)]), lookup_df, ["key"])
    ) == [(1, "found")]


def test_latest_per_key_prefers_non_null_timestamps_and_breaks_ties_by_record_no(spark):
    records = [("a", 1, at()), ("a", 2, at()), ("a", 3, None), ("a", 4, at(days=-1))]
    records.append((None, 5, None))
    df = make_dataframe(
        spark, "key string, record_no bigint, collected_at timestamp", records
    )
    assert rows(latest_per_key(df, ["key"]), "key", "record_no") == [
        (None, 5),
        ("a", 2),
    ]


def test_conform_to_schema_adds_casts_reorders_and_drops_columns(spark):
    df = make_dataframe(
        spark, "site.code string, Count string", [("x", "7"), ("y", "many")]
    )
    schema = {"absent": "date", "count": "bigint"}
    assert conform_to_schema(df, schema).dtypes == list(schema.items())
    assert rows(conform_to_schema(df, schema, keep_others=True)) == [
        (None, None, "y"),
        (None, 7, "x"),
    ]


def test_range_buckets_are_ordered_and_balanced_despite_outliers(spark):
    df = make_dataframe(
        spark, "n bigint", [(n,) for n in [-(2**63), *range(1000), 2**63 - 1]]
    )
    buckets = [
        bucket for _, bucket in rows(df.select("n", compute_range_bucket(df, "n", 7)))
    ]
    assert buckets == sorted(buckets)
    assert all(70 < buckets.count(bucket) < 220 for bucket in range(7))


def test_running_max_propagates_across_range_buckets(spark):
    rng = Random(1)
    sort_keys = sorted(rng.sample(range(-(2**61), 2**61), 500))
    values = [i + rng.randint(-300, 100) for i in range(500)]
    df = make_dataframe(
        spark, "place bigint, value bigint", [*zip(sort_keys, values)] * 2
    ).repartition(5)
    expected = list(zip(sort_keys, values, accumulate(values, max)))
    assert rows(running_max(df, "place", "value", "most")) == expected


def generate_random_states(rng):
    """Generate states for keys ranging from dense to sparse, to cover every kind of time slice."""
    return [
        (f"key {span}", at(minutes=minute), rng.choice("xxxyz"))
        for span in (70, 300, 1_000, 3_000, 100_000)
        for minute in sorted(rng.sample(range(-30, span), 80))
    ]


def test_validity_periods_merge_runs_within_and_across_time_slices(spark):
    states = generate_random_states(Random(2))
    expected = []
    for key, key_states in groupby(states, lambda state: state[0]):
        runs = [list(run) for _, run in groupby(key_states, lambda state: state[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], end, run[0][2], len(run)) for run, end in zip(runs, ends)
        ]
    df = make_dataframe(spark, "key string, time timestamp, value string", states)
    assert rows(build_validity_periods(df, "key", "time", "value")) == sorted(expected)


def test_as_of_join_matches_latest_state_at_or_before_event_time(spark):
    states = generate_random_states(Random(3))
    events = [(key, time) for key, time, _ in generate_random_states(Random(4))] * 2 + [
        ("unknown", at())
    ]

    def get_state_at(key, time):
        values = [
            value
            for state_key, start, value in states
            if state_key == key and start <= time
        ]
        return values[-1] if values else None

    joined_df = as_of_join(
        make_dataframe(spark, "key string, time timestamp", events),
        make_dataframe(spark, "key string, time timestamp, value string", states),
        "key",
        "time",
        "value",
    )
    assert rows(joined_df) == [
        (*event, get_state_at(*event)) for event in sorted(events)
    ]


def test_subsecond_burst_is_partitioned_and_merged_correctly(spark):
    burst_df = spark.range(8_000).selectExpr(
        "'hot' AS key", "timestamp_micros(id) AS time", "string(id DIV 3000) AS value"
    )
    slice_sizes = rows(
        partition_by_time(burst_df, "time").groupBy("_slice").count(), "count"
    )
    assert len(slice_sizes) == 16 and max(slice_sizes) < (1_000,)
    history_df = build_validity_periods(burst_df, "key", "time", "value")
    assert rows(
        history_df.selectExpr("value", "unix_micros(valid_to)", "sightings")
    ) == [
        ("0", 3_000, 3_000),
        ("1", 6_000, 3_000),
        ("2", None, 2_000),
    ]
    events_df = spark.range(9_000).selectExpr(
        "'hot' AS key", "timestamp_micros(2999 + id % 2) time"
    )
    joined_df = as_of_join(events_df, burst_df, "key", "time", "value")
    assert rows(joined_df.groupBy("value").count()) == [("0", 4_500), ("1", 4_500)]


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def test_nearest_within_one_edit_has_no_missing_or_duplicate_matches(spark):
    rng = Random(5)
    texts = ["".join(rng.choices("aabü😀", k=rng.randrange(7))) for _ in range(500)]
    texts[::9] = [f"{'long' * 15}{text}" for text in texts[::9]]
    queries = texts[:300]
    candidates = [(text, f"vm{i}") for i, text in enumerate(texts[300:])]
    expected = []
    for text in sorted(set(queries) - {""}):
        distances = [
            (edit_distance(text, candidate), name)
            for candidate, name in candidates
            if candidate
        ]
        min_distance, name = min(distances)
        if min_distance <= 1:
            expected.append(
                (
                    text,
                    min_distance,
                    sum(distance == min_distance for distance, _ in distances),
                    name,
                )
            )
    nearest_df = nearest_within_one_edit(
        make_dataframe(spark, "text string", [(text,) for text in queries]),
        make_dataframe(spark, "text string, name string", candidates),
    )
    assert rows(nearest_df) == expected


def generate_graph_edges(chain_length):
    """Generate edges for a chain of shuffled names, a large group, a cycle and a singleton."""
    chain = [f"m{i}" for i in Random(6).sample(range(chain_length), chain_length)]
    edges = [
        (member, f"link {i}")
        for i in range(chain_length)
        for member in chain[i : i + 2]
    ]
    edges += [(f"é{i}", "large") for i in range(40)]
    return edges + [
        (member, group) for group in ("ab", "bc", "ca", "z") for member in group
    ]


def reference_hop_counts(edges, sources):
    group_members = defaultdict(set)
    for member, group in edges:
        group_members[group].add(member)
    hops = dict.fromkeys(sources, 0)
    queue = list(sources)
    for member in queue:
        for neighbour in set().union(
            *(group for group in group_members.values() if member in group)
        ):
            if neighbour not in hops:
                hops[neighbour] = hops[member] + 1
                queue.append(neighbour)
    return hops


@pytest.mark.parametrize("task_rows", [1, MAX_ROWS_PER_TASK])
def test_connected_components_handles_long_chains(spark, task_rows):
    edges = generate_graph_edges(chain_length=120)
    component_ids = {
        member: min(reference_hop_counts(edges, [member])) for member in dict(edges)
    }
    components_df = connected_components(
        make_dataframe(spark, "member string, group string", edges), task_rows
    )
    assert rows(components_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("task_rows", [8, MAX_ROWS_PER_TASK])
def test_shortest_hops_are_independent_of_task_row_limit(spark, task_rows):
    edges = generate_graph_edges(chain_length=7)
    sources = {"one": ["m0", "a", "unlinked"], "two": ["m3", "m5", "é7", "z"]}
    expected = [
        (label, member, hops)
        for label, members in sources.items()
        for member, hops in reference_hop_counts(edges, members).items()
    ]
    source_rows = [
        (label, member) for label, members in sources.items() for member in members
    ]
    hops_df = compute_shortest_hops(
        make_dataframe(spark, "label string, member string", source_rows),
        make_dataframe(spark, "member string, group string", edges),
        task_rows,
    )
    assert rows(hops_df) == sorted(expected)
