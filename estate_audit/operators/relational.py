"""Join, deduplication and schema helpers."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    desc_nulls_last,
    expr,
    get,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from estate_audit.functions.columns import ColumnOrName
from estate_audit.schemas import Columns


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on same-named keys so that adaptive query execution can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case after a grouping or join on the same key. The condition therefore also compares a hash
    of the keys, seeded by the right side's column names. This forces new shuffles without changing
    which rows match. Spark's size check still decides whether to use a broadcast join instead.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    seed = zlib.crc32(",".join(right.columns).encode())
    equality_op = "<=>" if match_nulls else "="
    string_keys = (
        ", ".join(f"string({key})" for key in side)
        for side in (keys, right_keys.values())
    )
    hash_condition = " = ".join(f"hash({side}, {seed})" for side in string_keys)
    condition = " AND ".join(
        [*(f"{key} {equality_op} {right_keys[key]}" for key in keys), hash_condition]
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = ("record_no",),
) -> DataFrame:
    """Deduplicate by key, keeping the first row (in export order by default)."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key.

    Null timestamps count as oldest, and the highest ``record_no`` breaks ties.
    """
    return first_per_key(df, keys, [desc_nulls_last("collected_at"), desc("record_no")])


def conform_to_schema(
    df: DataFrame, schema: Columns, keep_others: bool = False
) -> DataFrame:
    """Select and cast the schema columns in order. Missing columns and failed casts become null."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}

    def build_cast_expr(name: str, dtype: str) -> str:
        if actual_types.get(name.lower()) == dtype:
            return quote_identifier(name)
        value = quote_identifier(name) if name.lower() in actual_types else "NULL"
        return f"try_cast({value} AS {dtype}) AS {quote_identifier(name)}"

    exprs = [build_cast_expr(name, dtype) for name, dtype in schema.items()]
    if keep_others:
        schema_cols = {name.lower() for name in schema}
        exprs += [
            quote_identifier(name)
            for name in df.columns
            if name.lower() not in schema_cols
        ]
    return df.selectExpr(*exprs)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def rename_with_metadata(df: DataFrame, metadata: Mapping[str, dict]) -> DataFrame:
    """Rename columns by position to the keys of ``metadata``, and attach each one's metadata."""
    positional = df.toDF(*[f"_{index}" for index in range(len(metadata))])
    field_metadata = zip(positional.schema, metadata.values())
    fields = [
        StructField(field.name, field.dataType, metadata=meta)
        for field, meta in field_metadata
    ]
    return positional.to(StructType(fields)).toDF(*metadata)


def collect_pivot_values(df: DataFrame, description: str) -> list[str]:
    """Collect the sorted, distinct, non-null values of a single-column DataFrame for a pivot.

    Like Spark's own pivot, this fails if there are more than ``spark.sql.pivotMaxValues`` values.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        value
        for (value,) in df.distinct().limit(max_values + 2).collect()
        if value is not None
    ]
    if len(values) > max_values:
        raise ValueError(
            f"there are more than {max_values} {description} (spark.sql.pivotMaxValues)"
        )
    return sorted(values)


def compute_range_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return a 0-based bucket ID that splits an integer column into ranges of similar row count.

    Triggers a Spark job to compute the bounds as approximate quantiles. Equal values share a bucket.
    """
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = (
        df.approxQuantile(column, probabilities, 0.25 / num_buckets)
        if probabilities
        else []
    )
    bounds = sorted({int(bound) for bound in quantiles})
    if not bounds:
        return lit(0)
    upper_bounds = expr(f"array({', '.join(map(str, bounds))})")
    value = col(column)
    binary_search_steps = [
        1 << power for power in reversed(range(len(bounds).bit_length()))
    ]
    return aggregate(
        lit(binary_search_steps),
        lit(0),
        lambda acc, step: acc
        + when(value > get(upper_bounds, acc + step - 1), step).otherwise(0),
    )
