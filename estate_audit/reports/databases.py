"""Join the installed database inventory with usage evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, expr

from estate_audit.functions.text import PLACEHOLDER
from estate_audit.operators.relational import first_per_key, skew_aware_join
from estate_audit.reports.evidence import (
    DATABASE_KEY,
    with_keys_and_priority,
    option_matrix,
    with_database_key,
)
from estate_audit.reports.packing import UsageBitPacker
from estate_audit.reports.usage import Scope
from estate_audit.storage.files import materialize

DATABASE_NAME_COLUMNS = ("device_name", "database_name")

# Collectors send '0' when they can't read an ID. It appears in reports but identifies no database.
HAS_ID = f"dbid NOT IN ('', '{PLACEHOLDER}')"
HAS_REAL_ID = f"{HAS_ID} AND dbid <> '0'"
_PREFERRED_ID = (
    f"min(if({HAS_ID}, struct(dbid = '0', first_record_no, dbid), NULL)).dbid"
)


def database_inventory(installed_df: DataFrame, scope: Scope = ()) -> DataFrame:
    """Keep the first record per exact device and database name, and add the normalized key."""
    deduplicated_df = first_per_key(installed_df, [*scope, *DATABASE_NAME_COLUMNS])
    return with_database_key(
        deduplicated_df.drop("record_no", "collected_at", "product_name")
    )


def select_database_names(installed_df: DataFrame, scope: Scope = ()) -> DataFrame:
    """Select the distinct device and database names, with their normalized key."""
    return with_database_key(
        installed_df.select(*scope, *DATABASE_NAME_COLUMNS).distinct()
    )


def build_database_report(
    installed_df: DataFrame,
    evidence_df: DataFrame,
    packer: UsageBitPacker,
    scope: Scope = (),
) -> DataFrame:
    """Add ``dbid`` and packed usage to each installed database in one pass over the evidence.

    Evidence with no matching installed database is dropped. Databases without evidence are kept.
    """
    join_keys = [*scope, *DATABASE_KEY]
    usage_df = (
        packer.pack(with_keys_and_priority(evidence_df))
        .groupBy(*join_keys, "dbid")
        .agg(expr("min(record_no) AS first_record_no"), *packer.strongest())
        .groupBy(*join_keys)
        .agg(expr(f"{_PREFERRED_ID} AS dbid"), *packer.strongest())
    )
    inventory_df = database_inventory(installed_df, scope)
    return skew_aware_join(inventory_df, usage_df, join_keys, match_nulls=True).drop(
        *DATABASE_KEY
    )


def aggregate_database_usage(
    installed_df: DataFrame,
    evidence_df: DataFrame,
    packer: UsageBitPacker,
    scope: Scope = (),
) -> DataFrame:
    """Return the exact names and packed usage of installed databases that have evidence."""
    names_df = select_database_names(installed_df, scope)
    matrix_df = option_matrix(evidence_df, packer, scope)
    return skew_aware_join(
        names_df, matrix_df, [*scope, *DATABASE_KEY], "inner", match_nulls=True
    )


def database_cells(
    databases_df: DataFrame, findings_df: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Join findings to databases on the normalized key, so name variants share their findings."""
    join_keys = [*scope, *DATABASE_KEY]
    return skew_aware_join(
        findings_df, databases_df, join_keys, "inner", match_nulls=True
    ).drop(*DATABASE_KEY)


def database_ids(evidence_df: DataFrame) -> DataFrame:
    """List each database's IDs in the evidence and flag the one used in the database report."""
    ids_df = (
        with_database_key(evidence_df.filter(HAS_ID))
        .groupBy(*DATABASE_KEY, "dbid")
        .agg(
            F.min("record_no").alias("first_record_no"),
            countDistinct("record_no").alias("records"),
        )
    )
    ids_df = materialize(ids_df, "database-ids")
    preferred_ids_df = ids_df.groupBy(*DATABASE_KEY).agg(
        expr("count(*) AS ids"), expr(f"{_PREFERRED_ID} AS kept")
    )
    return skew_aware_join(
        ids_df, preferred_ids_df, DATABASE_KEY, "inner", match_nulls=True
    ).selectExpr(
        *DATABASE_KEY,
        "dbid",
        "first_record_no",
        "records",
        "ids",
        "dbid = kept AS chosen",
    )
