"""Size-balanced sharding by range partitioning on sampled splitters.

Records are sampled with probability proportional to their size, and the sample's quantiles split
the key space into ranges much smaller than a shard. Exact range sizes are then computed; oversized
ranges are resampled and split again. A shard consists of consecutive ranges. Since ranges, not
shards, are the unit of work, a few shards or one hot key still spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from estate_audit.llm.batches import unique_column_name, with_arrow_columns
from estate_audit.storage.files import materialized

SAMPLES_PER_RANGE = 8
# Target range size as a fraction of the limit, leaving headroom for sampling error.
RANGE_FILL = 0.4

Splitter = tuple[Any, ...]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str,
    size: str,
    tie_breaker: str = "doc_id",
    tolerance: float = 0.02,
) -> DataFrame:
    """Add each row's ``shard`` and zero-based ``slot``, ordered by ``key`` and ``tie_breaker``.

    Both sort columns hold integers, strings or timestamps, with nulls first. A shard's total
    ``size`` differs from the mean by at most about ``tolerance`` times the mean plus one record.
    Rows with the same key stay together unless they exceed the size of a range. About
    ``20 * num_shards / tolerance`` sampled keys are collected, regardless of the row count.

    A size that is null or below 1 counts as 1. Rows that tie on both sort columns share a shard and
    get consecutive slots. With fewer ranges than shards, the last shards stay empty. Other columns
    pass through, unless they are named ``shard`` or ``slot``. The input is read twice.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    sort_key = struct(col(key).alias("key"), col(tie_breaker).alias("tie"))
    weight = greatest(col(size).cast("long"), lit(1)).alias("size")
    with materialized(df.select(sort_key.alias("place"), weight), "sizes") as sizes:
        splitters, ranges = _find_ranges(sizes, tolerance / num_shards)

    range_col = unique_column_name(df, "range")
    first_slot_col = unique_column_name(df, "first_slot")
    assignments = _assign_ranges_to_shards(ranges, num_shards)

    def look_up_assignments(sort_keys: pa.Array) -> list[tuple[int, ...]]:
        return list(
            zip(
                *(
                    assignments[range_id]
                    for range_id in _range_numbers(sort_keys, splitters)
                )
            )
        )

    assigned_df = with_arrow_columns(
        df,
        sort_key,
        f"{range_col} int, shard int, {first_slot_col} long",
        look_up_assignments,
    )
    offset_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key, tie_breaker)) - 1
    )
    return assigned_df.withColumn("slot", col(first_slot_col) + offset_in_range).drop(
        range_col, first_slot_col
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Files hold consecutive slots in file name order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _find_ranges(
    sizes: DataFrame, max_fraction: float
) -> tuple[list[Splitter], list[Row]]:
    """Return splitters and per-range statistics.

    Excluding its largest record, each range holds at most ``max_fraction`` of the total size,
    unless resampling finds no new splitter.
    """
    limit = max_fraction * (sizes.agg(F.sum("size")).first()[0] or 0)
    splitters: list[Splitter] = []
    oversized_df = sizes
    for attempt in count():
        new_splitters = _with_quantiles(
            splitters, oversized_df, RANGE_FILL * limit, attempt
        )
        bucketed_df = _with_range_number(sizes, new_splitters)
        aggregates = (
            expr("sum(size) AS size"),
            expr("max(size) AS largest"),
            F.count("*"),
        )
        ranges = sorted(bucketed_df.groupBy("range").agg(*aggregates).collect())
        oversized_ids = [
            range_id for range_id, size, largest, _ in ranges if size - largest > limit
        ]
        if not oversized_ids or new_splitters == splitters:
            return new_splitters, ranges
        splitters = new_splitters
        oversized_df = bucketed_df.filter(col("range").isin(oversized_ids))


def _with_quantiles(
    splitters: list[Splitter], sizes: DataFrame, step: float, seed: int
) -> list[Splitter]:
    """Add a splitter after every ``step`` bytes of these records, as estimated from a sample."""
    bytes_per_sample = step / SAMPLES_PER_RANGE
    sampled_df = sizes.filter(
        _deterministic_uniform(col("place"), seed) * bytes_per_sample < col("size")
    )
    weights = (
        sampled_df.groupBy("place")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .to_pydict()
    )
    new_splitters, range_size = set(splitters), 0.0
    for sort_key, size in sorted(
        zip(map(_position, weights["place"]), weights["size"])
    ):
        estimated_size = max(size, bytes_per_sample)
        if range_size + estimated_size / 2 > step:
            key_prefix = sort_key[:2]
            new_splitters.add(sort_key if key_prefix in new_splitters else key_prefix)
            range_size = 0.0
        range_size += estimated_size
    return sorted(new_splitters)


def _assign_ranges_to_shards(
    ranges: list[Row], num_shards: int
) -> dict[int, tuple[int, int, int]]:
    """Map each range id to ``(range id, shard, first slot)``.

    Each shard targets an equal share of the remaining size.
    """
    assignments = {}
    remaining_size = sum(size for _, size, _, _ in ranges)
    shard = shard_size = slot = 0
    for i, (range_id, size, _, row_count) in enumerate(ranges):
        is_full = shard_size + size / 2 > remaining_size / (num_shards - shard)
        if shard_size and (is_full or len(ranges) - i < num_shards - shard):
            shard = shard + 1
            remaining_size = remaining_size - shard_size
            shard_size = 0
            slot = 0
        assignments[range_id] = range_id, shard, slot
        shard_size = shard_size + size
        slot = slot + row_count
    return assignments


def _with_range_number(sizes: DataFrame, splitters: list[Splitter]) -> DataFrame:
    def compute_range_ids(sort_keys: pa.Array) -> list[list[int]]:
        return [_range_numbers(sort_keys, splitters)]

    return with_arrow_columns(sizes, col("place"), "range int", compute_range_ids)


def _range_numbers(sort_keys: pa.Array, splitters: list[Splitter]) -> list[int]:
    return [
        bisect_right(splitters, _position(sort_key))
        for sort_key in sort_keys.to_pylist()
    ]


def _position(place: dict[str, Any]) -> Splitter:
    """Convert a sort key struct to a tuple that matches Spark's nulls-first ordering."""
    return (
        place["key"] is not None,
        place["key"],
        place["tie"] is not None,
        place["tie"],
    )


def _deterministic_uniform(value: Column, seed: int) -> Column:
    """Hash ``value`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(value, lit(seed)), 11) / float(2**53)
