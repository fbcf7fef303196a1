"""Option usage patterns by edition, feature, recency and co-occurrence."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, nullif, xxhash64

from estate_audit.functions.dates import parse_date_prefix
from estate_audit.functions.strength import USED, has_strength
from estate_audit.functions.text import PLACEHOLDER, fold
from estate_audit.operators.relational import (
    create_empty_df,
    skew_aware_join,
    top_n_per_key,
)
from estate_audit.reports.databases import database_cells, database_inventory
from estate_audit.reports.evidence import (
    DATABASE_KEY,
    FINDING_KEY,
    get_option_observations,
    get_findings_with_evidence,
    get_used_options,
)
from estate_audit.reports.usage import priority_to_symbol
from estate_audit.storage.files import materialize


def edition_option_usage(installed: DataFrame, evidence: DataFrame) -> DataFrame:
    """Compute the share of databases that use each option, by edition and version."""
    edition = coalesce(nullif(fold("product_edition"), lit("")), lit("unknown"))
    databases = database_inventory(installed).withColumn("edition", edition)
    release_cols = ["edition", "product_version"]
    total_counts = databases.groupBy(*release_cols).agg(
        expr("count(*) AS all_databases")
    )
    usage_counts = (
        database_cells(databases, get_used_options(evidence))
        .groupBy(*release_cols, "option_key")
        .agg(expr("count(*) AS using_databases"))
    )
    counts = skew_aware_join(
        usage_counts, total_counts, release_cols, "inner", match_nulls=True
    )
    return counts.withColumn("share", expr("using_databases / all_databases"))


def feature_usage_profile(evidence: DataFrame) -> DataFrame:
    """Return the database count, usage count and date range for each option and feature in use."""
    feature_cols = ["option_key", "feature_name"]
    return (
        get_option_observations(evidence)
        .filter(has_strength(USED))
        .withColumn("feature_name", expr(f"nullif(feature_name, '{PLACEHOLDER}')"))
        .groupBy(*feature_cols, *DATABASE_KEY)
        .agg(
            expr("coalesce(max(detected_usages), 0) AS usages"),
            F.min(parse_date_prefix("first_usage_date")).alias("first_used"),
            F.max(parse_date_prefix("last_usage_date")).alias("last_used"),
        )
        .groupBy(*feature_cols)
        .agg(
            expr("count(*) AS database_count"),
            expr("sum(usages) AS usages"),
            expr("min(first_used) AS first_used"),
            expr("max(last_used) AS last_used"),
        )
    )


def stale_usage(evidence: DataFrame, idle_days: int) -> DataFrame:
    """Find options reported as used but idle for over ``idle_days`` as of the latest sample."""
    return (
        get_option_observations(evidence)
        .filter(has_strength(USED))
        .groupBy(*FINDING_KEY)
        .agg(
            F.max(parse_date_prefix("last_usage_date")).alias("last_used"),
            F.max(parse_date_prefix("last_sample_date")).alias("last_sampled"),
        )
        .withColumn("idle_days", datediff("last_sampled", "last_used"))
        .filter(col("idle_days") > idle_days)
    )


def used_option_sets(evidence: DataFrame) -> DataFrame:
    """Collect a sorted ``options`` array for each database that uses at least one option."""
    options = expr("sort_array(collect_list(option_key)) AS options")
    return get_used_options(evidence).groupBy(*DATABASE_KEY).agg(options)


def option_bundles(evidence: DataFrame, min_support: Fraction) -> DataFrame:
    """Mine frequent itemsets of two or more options.

    An itemset must occur in at least two databases and ``min_support`` of those using any option.
    """
    baskets = materialize(used_option_sets(evidence).select("options"), "option-sets")
    spark = evidence.sparkSession
    num_databases = baskets.count()
    min_count = max(2, math.ceil(num_databases * min_support))
    if num_databases < min_count:
        itemsets = create_empty_df(spark, {"items": "array<string>", "freq": "bigint"})
    else:
        # Subtract 0.5 so that floating-point rounding can't shift the count threshold.
        fp_growth = FPGrowth(
            itemsCol="options", minSupport=(min_count - 0.5) / num_databases
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter("size(items) > 1").selectExpr(
        "array_join(sort_array(items), ';') AS bundle",
        "size(items) AS option_count",
        "freq AS database_count",
        f"try_divide(freq, {num_databases}) AS share",
    )


def review_sample(evidence: DataFrame, n_per_stratum: int, seed: int) -> DataFrame:
    """Return a deterministic, uniform sample of findings, stratified by option and strength."""
    strata_cols = ["option_key", "priority"]
    findings = get_findings_with_evidence(evidence)
    hash_order = [xxhash64(lit(seed), "record_no"), "record_no"]
    sampled_findings = top_n_per_key(
        findings, strata_cols, hash_order, n_per_stratum, "pick"
    )
    stratum_sizes = findings.groupBy(*strata_cols).agg(
        expr("count(record_no) AS stratum_size")
    )
    sample = sampled_findings.join(stratum_sizes, strata_cols)
    return priority_to_symbol(
        sample.select(*strata_cols, "pick", "stratum_size", *DATABASE_KEY, "record_no")
    )
