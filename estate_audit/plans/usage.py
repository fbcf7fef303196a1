"""Jobs that analyze option usage and database lineage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from estate_audit.analysis import lineage, patterns, volumes
from estate_audit.reports.estate import Estate
from estate_audit.schemas import EVIDENCE
from estate_audit.sources.exports import read_from_folder
from estate_audit.storage.tables import write_output_table


def edition_option_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize option usage by edition and version to identify unexpected use."""
    estate = Estate.in_folder(spark, data_dir)
    return patterns.edition_option_usage(estate.installed, estate.evidence)


def feature_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the features that trigger each option by database count, usage volume and dates."""
    return patterns.feature_usage_profile(read_from_folder(spark, data_dir, EVIDENCE))


def stale_usage(spark: SparkSession, data_dir: str, idle_days: int = 365) -> DataFrame:
    """Find options reported as used whose last use is stale relative to the latest sample."""
    return patterns.stale_usage(read_from_folder(spark, data_dir, EVIDENCE), idle_days)


def option_bundles(spark: SparkSession, data_dir: str, one_in: int = 100) -> DataFrame:
    """Find bundle candidates: frequent option sets used by at least 1/``one_in`` of databases."""
    return patterns.option_bundles(
        read_from_folder(spark, data_dir, EVIDENCE), Fraction(1, one_in)
    )


def evidence_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a seeded sample of findings for manual review, stratified by option and priority."""
    return patterns.review_sample(
        read_from_folder(spark, data_dir, EVIDENCE), per_stratum, seed
    )


def approx_option_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall database and device counts per option from stored sketches."""
    sketches_df = volumes.monthly_reach_sketches(
        read_from_folder(spark, data_dir, EVIDENCE)
    )
    stored_df = write_output_table(sketches_df, output_dir, "monthly_reach_sketches")
    monthly_df = volumes.estimate_distinct_counts(stored_df, col("month"))
    return monthly_df.unionByName(
        volumes.estimate_distinct_counts(stored_df, lit("all"))
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate usage count quantiles per option and result to separate one-off from regular use."""
    return volumes.usage_quantiles(read_from_folder(spark, data_dir, EVIDENCE))


def approx_heavy_devices(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Detect runaway collectors: heavy-hitter devices that sent over 1/``one_in`` of all rows."""
    return volumes.heavy_hitter_devices(
        read_from_folder(spark, data_dir, EVIDENCE), one_in
    )


def clone_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace usage marked as cloned back to its source database."""
    return lineage.clone_origins(read_from_folder(spark, data_dir, EVIDENCE))


def database_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group databases that are instances or clones of one another, directly or transitively."""
    return lineage.database_families(read_from_folder(spark, data_dir, EVIDENCE))
