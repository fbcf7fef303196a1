"""Order-dependent operators that never put an entire key or table in one window partition.

Each operator range-partitions rows into slices, processes the slices in parallel, and carries only
a summary of each slice forward. Slice boundaries are quantiles, so bursts are split as well.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    unix_micros,
    when,
)

from estate_audit.operators.relational import skew_aware_join, compute_range_bucket
from estate_audit.storage.files import materialize

_MIN_LONG = -(2**63)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicates. Only rows with a repeated ``record_no`` are compared in full."""
    duplicate_ids = (
        records.groupBy("record_no")
        .count()
        .filter("count > 1")
        .selectExpr("record_no AS repeated")
    )
    materialized_ids = materialize(duplicate_ids, "repeated-numbers")
    condition = expr("record_no <=> repeated")
    deduplicated = records.join(materialized_ids, condition, "left_semi").distinct()
    return records.join(materialized_ids, condition, "left_anti").unionByName(
        deduplicated
    )


def running_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Deduplicate rows and add the running max of ``value_col`` by ``order_col`` as ``output_col``.

    Both input columns must contain non-null integers.
    """
    num_slices = _slice_count(df)
    sliced = df.withColumn("_range", compute_range_bucket(df, order_col, num_slices))
    maxima = dict(sliced.groupBy("_range").agg(F.max(value_col)).collect())
    prefix_maxima = accumulate(
        (maxima.get(i, _MIN_LONG) for i in range(num_slices)), max, initial=_MIN_LONG
    )
    preceding_max = expr(
        f"array({', '.join(f'{maximum}L' for maximum in prefix_maxima)})[_range]"
    )
    local_max = F.max(value_col).over(Window.partitionBy("_range").orderBy(order_col))
    return (
        sliced.distinct()
        .withColumn(output_col, greatest(local_max, preceding_max))
        .drop("_range")
    )


def build_validity_periods(
    states: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into validity periods.

    Expects one row per key and timestamp. Returns ``key``, ``valid_from``, ``valid_to`` (exclusive,
    null for the last period), ``value_col`` and the row count as ``sightings``.
    """
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    changed = ~lag(value_col).over(slice_window).eqNullSafe(col(value_col))
    slice_periods = (
        partition_by_time(states.select(key, time_col, value_col), time_col)
        .withColumn("_change", when(changed, col(time_col)))
        .withColumn(time_col, F.max("_change").over(slice_window))
        .groupBy(key, "_slice", time_col, value_col)
        .count()
        .withColumn("_opens_slice", isnull(lag(time_col).over(slice_window)))
        .withColumn("_end", lead(time_col).over(slice_window))
    )

    # Only a slice's first and last periods can merge across slices, so they share one window
    # partition per key. Interior periods are already final and stay partitioned by slice.
    merge_window = Window.partitionBy(key, "_inner_slice").orderBy(time_col)
    is_continuation = col("_opens_slice") & lag(value_col).over(
        merge_window
    ).eqNullSafe(col(value_col))
    return (
        slice_periods.withColumn(
            "_inner_slice", expr("if(_opens_slice OR _end IS NULL, NULL, _slice)")
        )
        .withColumn("_change", when(~is_continuation, col(time_col)))
        .withColumn("_end", coalesce("_end", lead(time_col).over(merge_window)))
        .withColumn("valid_from", F.max("_change").over(merge_window))
        .groupBy(key, "_inner_slice", "valid_from", value_col)
        .agg(
            max_by("_end", time_col).alias("valid_to"),
            F.sum("count").alias("sightings"),
        )
        .select(key, "valid_from", "valid_to", value_col, "sightings")
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest state at or before each event, or null if none.

    Expects one state per key and timestamp, with non-null timestamps and state values. Each
    distinct timestamp is resolved once per key, so simultaneous events cannot skew a window.
    """
    timestamps = (
        events.select(key, time_col)
        .unionByName(states.select(key, time_col, value_col), allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    timeline = partition_by_time(timestamps, time_col)
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with its initial state, as a row with a null timestamp that sorts first.
    initial_states = (
        timeline.groupBy(key, "_slice")
        .agg(
            max_by(value_col, when(isnotnull(value_col), col(time_col))).alias(
                value_col
            )
        )
        .withColumn(value_col, last(value_col, ignorenulls=True).over(preceding_slices))
    )
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(asc_nulls_first(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = (
        timeline.unionByName(initial_states, allowMissingColumns=True)
        .select(
            key,
            time_col,
            last(value_col, ignorenulls=True).over(fill_window).alias(value_col),
        )
        .dropna(subset=[time_col, value_col])
    )
    return skew_aware_join(events, forward_filled, [key, time_col], match_nulls=True)


def partition_by_time(df: DataFrame, time_col: str) -> DataFrame:
    """Materialize ``df`` and add a ``_slice`` ID for time ranges of similar row count."""
    materialized = materialize(df, "timeline").withColumn(
        "_instant", unix_micros(time_col)
    )
    slice_id = compute_range_bucket(materialized, "_instant", _slice_count(df))
    return materialized.withColumn("_slice", slice_id).drop("_instant")


def _slice_count(df: DataFrame) -> int:
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
