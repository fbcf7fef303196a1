"""Aggregates evidence records (individual observations of option usage) into findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import countDistinct, desc, expr, lit, nullif

from estate_audit.functions.strength import (
    USED,
    has_strength,
    priority_symbol,
    result_priority,
)
from estate_audit.functions.text import PLACEHOLDER, fold
from estate_audit.operators.relational import first_per_key, collect_pivot_values
from estate_audit.reports.packing import UsageBitPacker
from estate_audit.reports.usage import Scope, strongest
from estate_audit.schemas import EVIDENCE

DATABASE_KEY = ("device_key", "db_key")
FINDING_KEY = (*DATABASE_KEY, "option_key")


def build_evidence_report(
    evidence_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the passthrough and evidence columns, replacing evidence placeholders with nulls."""
    cleaned_exprs = [
        f"nullif({name}, '{PLACEHOLDER}') AS {name}" if dtype == "string" else name
        for name, dtype in EVIDENCE.fields.items()
    ]
    return evidence_df.selectExpr(*passthrough_cols, *cleaned_exprs)


def with_database_key(df: DataFrame) -> DataFrame:
    """Add the normalized keys used to join evidence to the database inventory."""
    return df.withColumns(
        {"device_key": fold("device_name"), "db_key": fold("database_name")}
    )


def with_keys_and_priority(evidence_df: DataFrame) -> DataFrame:
    """Add the normalized device, database and option keys and the result priority."""
    derived_cols = {"option_key": fold("option_name"), "priority": result_priority()}
    return with_database_key(evidence_df).withColumns(derived_cols)


def get_option_observations(evidence_df: DataFrame) -> DataFrame:
    """Add keys and priority, keeping only records with a non-empty option key."""
    return with_keys_and_priority(evidence_df).filter("option_key <> ''")


def findings(evidence_df: DataFrame, scope: Scope = ()) -> DataFrame:
    """Return the highest priority per database and option, excluding blank results."""
    return strongest(
        get_option_observations(evidence_df).filter("priority > 0"),
        [*scope, *DATABASE_KEY],
    )


def get_used_options(evidence_df: DataFrame) -> DataFrame:
    """Return the distinct database and option pairs where the option is in use."""
    return (
        get_option_observations(evidence_df)
        .filter(has_strength(USED))
        .select(*FINDING_KEY)
        .distinct()
    )


def get_findings_with_evidence(
    evidence_df: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each finding with ``record_no`` and ``detail_cols`` of its first supporting record."""
    observations_df = get_option_observations(evidence_df).filter("priority > 0")
    projected_df = observations_df.select(
        *FINDING_KEY, "priority", "record_no", *detail_cols
    )
    return first_per_key(projected_df, FINDING_KEY, [desc("priority"), "record_no"])


def best_evidence(evidence_df: DataFrame) -> DataFrame:
    """Return the earliest top-priority record per database and option, including blank results."""
    observations_df = get_option_observations(evidence_df).select(
        *FINDING_KEY, "priority", "record_no", "result", "feature_name"
    )
    best_records_df = (
        observations_df.distinct()
        .groupBy(*FINDING_KEY)
        .agg(
            expr("max(priority) AS priority"),
            expr("min(struct(-priority, record_no, result, feature_name)) AS winner"),
            expr("count(*) AS records"),
        )
    )
    return best_records_df.select(
        *FINDING_KEY,
        "priority",
        priority_symbol().alias("symbol"),
        "winner.record_no",
        "winner.result",
        "winner.feature_name",
        "records",
    )


def option_catalog(evidence_df: DataFrame) -> DataFrame:
    """Return one row per option, using its most frequent spelling as the display name."""
    spelling_counts_df = evidence_df.groupBy("option_name").agg(
        countDistinct("record_no").alias("records")
    )
    return (
        spelling_counts_df.groupBy(fold("option_name").alias("option_key"))
        .agg(
            expr("min(struct(-records, option_name)).option_name AS display_name"),
            expr("count(*) AS spellings"),
            expr("sum(records) AS records"),
        )
        .filter("option_key <> ''")
    )


def collect_option_keys(evidence_df: DataFrame) -> list[str]:
    """Collect the sorted option keys. They become columns, so they are needed at planning time."""
    return collect_pivot_values(
        evidence_df.select(nullif(fold("option_name"), lit(""))), "options"
    )


def option_matrix(
    evidence_df: DataFrame, packer: UsageBitPacker, scope: Scope = ()
) -> DataFrame:
    """Return bit-packed usage for every database with option evidence, installed or not."""
    packed_df = packer.pack(get_option_observations(evidence_df))
    return packed_df.groupBy(*scope, *DATABASE_KEY).agg(*packer.strongest())
