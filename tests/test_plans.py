"""Test physical plan structure, including file scans and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from estate_audit.operators.relational import first_per_key, skew_aware_join
from estate_audit.plans import mobility, quality, reports, usage

UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large data: no auto-broadcast and an 8 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.fixture
def hot_rows(as_if_large):
    return as_if_large.range(60_000, numPartitions=8).selectExpr(
        "id AS record_no", "if(id % 3 = 0, 'hot', nullif(string(id), '1')) AS key"
    )


def test_join_with_aggregated_lookup_splits_skewed_partition(hot_rows):
    joined_df = skew_aware_join(
        hot_rows, hot_rows.groupBy("key").agg(count("*")), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_chained_joins_on_same_key_each_split_skewed_partition(hot_rows):
    grouped = hot_rows.groupBy("key")
    with_counts_df = skew_aware_join(hot_rows, grouped.agg(count("*")), ["key"])
    joined_df = skew_aware_join(
        with_counts_df, grouped.agg(F.max("record_no")), ["key"], "inner"
    )
    assert len(joined_df.collect()) == 59_999
    assert get_physical_plan(joined_df).count("skew=true") == 2


def test_first_per_key_applies_window_group_limit_before_shuffle(hot_rows):
    plan = get_physical_plan(first_per_key(hot_rows, ["key"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        mobility.host_usage_as_placed,
        quality.blob_entries,
        quality.device_name_matches,
        quality.late_evidence,
        quality.rollup_losses,
        reports.best_evidence,
        reports.vm_inventory,
        usage.clone_origins,
        usage.evidence_review_sample,
    ],
)
def test_jobs_avoid_broadcasts_single_partitions_and_python_udfs(
    as_if_large, small_estate, job
):
    plan = get_physical_plan(job(as_if_large, small_estate))
    assert not re.search(f"{UNSCALABLE_PLAN_PATTERN}|Broadcast", plan)


@pytest.mark.parametrize(
    "job", [reports.vm_inventory, reports.host_specs, quality.blob_entries]
)
def test_blob_is_parsed_once_per_file_scan(as_if_large, small_estate, job):
    plan = get_physical_plan(job(as_if_large, small_estate))
    assert plan.count("from_json") == plan.count("FileScan")
