"""Probability that a database uses an option, estimated without its own evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from estate_audit.functions.columns import text_array
from estate_audit.functions.strength import USED
from estate_audit.functions.text import fold
from estate_audit.operators.relational import skew_aware_join
from estate_audit.reports.databases import DATABASE_NAME_COLUMNS, database_inventory
from estate_audit.reports.evidence import (
    DATABASE_KEY,
    with_keys_and_priority,
    collect_option_keys,
)
from estate_audit.storage.files import materialize

NUM_FOLDS = 5
# Pseudo-count, in databases, for smoothing a group's usage rate toward its parent group's rate.
PRIOR_WEIGHT = 20


def estimate_usage_risk(installed: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return ``used`` (null if unscanned) and ``probability`` per installed database and option.

    The probability is the usage rate among scanned databases with the same edition and similar
    usage by neighbours on their device, smoothed toward broader groups. Devices are hashed into
    folds and rates are computed out of fold, so a database's own evidence cannot leak into its
    probability, either as a label or through a neighbour's features.
    """
    options = text_array(*collect_option_keys(evidence))
    neighbour_usage_expr = "coalesce(device_users[option_key], 0) - if(used, 1, 0)"
    samples = (
        materialize(_build_database_features(installed, evidence), "risk-context")
        .withColumn("option_key", explode(options))
        .withColumn("used", expr("array_contains(used_options, option_key)"))
        .withColumn(
            "thirds",
            expr(f"ceil(3 * ({neighbour_usage_expr}) / greatest(neighbours, 1))"),
        )
        .withColumn("neighbourhood", expr("4 * least(neighbours, 3) + thirds"))
        .select(
            *DATABASE_NAME_COLUMNS,
            "option_key",
            "used",
            "neighbourhood",
            "edition",
            "fold",
        )
    )
    feature_cols = ["option_key", "neighbourhood", "edition"]
    rates = materialize(
        _compute_out_of_fold_rates(samples, feature_cols), "usage-rates"
    )
    predictions = skew_aware_join(
        samples, rates, [*feature_cols, "fold"], match_nulls=True
    )
    return predictions.select(
        *DATABASE_NAME_COLUMNS, "option_key", "used", "probability"
    )


def _build_database_features(installed: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return each database with its used options and device-level usage counts."""
    used_option_expr = (
        f"if(priority = {USED.priority}, nullif(option_key, ''), NULL) AS option_key"
    )
    usage = (
        with_keys_and_priority(evidence)
        .selectExpr(*DATABASE_KEY, used_option_expr)
        .distinct()
    )
    scanned = usage.groupBy(*DATABASE_KEY).agg(
        expr("collect_list(option_key) AS used_options")
    )
    scanned = materialize(scanned, "scanned-databases")
    # Append a null sentinel option, whose count is the number of scanned databases on the device.
    device_usage = (
        scanned.selectExpr(
            "device_key", "explode(array_append(used_options, NULL)) AS option"
        )
        .groupBy("device_key", "option")
        .count()
        .groupBy("device_key")
        .agg(
            expr("max(count) AS device_scans"),
            expr(
                "map_from_entries(collect_list(nvl2(option, struct(option, count), NULL)))"
            ).alias("device_users"),
        )
    )
    databases = skew_aware_join(
        database_inventory(installed), scanned, DATABASE_KEY, match_nulls=True
    )
    return skew_aware_join(
        databases, device_usage, ["device_key"], match_nulls=True
    ).select(
        *DATABASE_NAME_COLUMNS,
        "used_options",
        "device_users",
        fold("product_edition").alias("edition"),
        expr("coalesce(device_scans - nvl2(used_options, 1, 0), 0) AS neighbours"),
        expr(f"pmod(hash(device_key), {NUM_FOLDS}) AS fold"),
    )


def _compute_out_of_fold_rates(
    samples: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Compute the smoothed out-of-fold usage rate for each feature combination and fold."""
    counts = samples.groupBy(*feature_cols, "fold").agg(
        expr("count_if(used) AS users"), expr("count(used) AS scans")
    )
    probability, weight = lit(0.5), 1
    for depth in range(1, len(feature_cols) + 1):
        group_window, fold_window = Window.partitionBy(
            feature_cols[:depth]
        ), Window.partitionBy(*feature_cols[:depth], "fold")
        positives, total = (
            F.sum(c).over(group_window) - F.sum(c).over(fold_window)
            for c in ("users", "scans")
        )
        probability = (positives + probability * weight) / (total + weight)
        weight = PRIOR_WEIGHT
    return counts.select(*feature_cols, "fold", probability.alias("probability"))
