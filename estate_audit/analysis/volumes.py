"""Low-cost statistics on evidence volume and option usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from estate_audit.functions.dates import format_month, utc_month
from estate_audit.functions.strength import USED, has_strength
from estate_audit.functions.text import fold, named
from estate_audit.reports.evidence import DATABASE_KEY, get_option_observations
from estate_audit.reports.usage import priority_to_symbol

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB per sketch.
SKETCH_PRECISION = 14
# The relative rank error of each reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def monthly_reach_sketches(evidence: DataFrame) -> DataFrame:
    """Build HLL sketches of the databases and devices using each option per ``month``.

    ``month`` is YYYY-MM, or null for undated records.
    """
    return (
        get_option_observations(evidence)
        .filter(has_strength(USED) & named(*DATABASE_KEY))
        .groupBy("option_key", utc_month("collected_at").alias("month"))
        .agg(
            hll_sketch_agg(xxhash64(*DATABASE_KEY), SKETCH_PRECISION).alias(
                "databases"
            ),
            hll_sketch_agg(xxhash64("device_key"), SKETCH_PRECISION).alias("devices"),
        )
        .withColumn("month", when(isnotnull("month"), format_month("month")))
    )


def estimate_distinct_counts(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct databases and devices per option and ``period`` (any month grouping)."""
    return (
        sketches.groupBy("option_key", period.alias("period"))
        .agg(
            expr("hll_sketch_estimate(hll_union_agg(databases)) AS database_count"),
            expr("hll_sketch_estimate(hll_union_agg(devices)) AS device_count"),
        )
        .filter("period IS NOT NULL")
    )


def usage_quantiles(evidence: DataFrame) -> DataFrame:
    """Return approximate p50, p90, p99 and the maximum of detected usages per option and result."""
    observations = get_option_observations(evidence).filter(
        "priority > 0 AND detected_usages >= 0"
    )
    quantiles = percentile_approx(
        "detected_usages", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    usage_stats = (
        observations.select("option_key", "priority", "record_no", "detected_usages")
        .distinct()
        .groupBy("option_key", "priority")
        .agg(
            expr("count(*) AS records"),
            *[quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
            expr("max(detected_usages) AS max_usages"),
        )
    )
    return priority_to_symbol(usage_stats)


def heavy_hitter_devices(evidence: DataFrame, share_denominator: int) -> DataFrame:
    """Return the devices that account for more than ``1 / share_denominator`` of all rows.

    Counts are exact: aggregating by device shuffles so little data that a sketch would not help.
    """
    counts = (
        evidence.groupBy(fold("device_name").alias("device_key"))
        .agg(expr("count(*) AS estimated_rows"))
        .filter(named("device_key"))
    )
    total_rows = counts.select(F.sum("estimated_rows")).scalar()
    counts_with_total = counts.withColumn("total_rows", total_rows)
    return counts_with_total.filter(
        f"estimated_rows * {share_denominator} > total_rows"
    )
