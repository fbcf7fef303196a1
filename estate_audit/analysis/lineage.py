"""Database lineage: identify related instances and clones from shared database ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    ifnull,
    lit,
    sort_array,
    struct,
    when,
)

from estate_audit.functions.strength import CLONED, HISTORICAL, USED, has_strength
from estate_audit.operators.graphs import connected_components, with_component
from estate_audit.operators.relational import skew_aware_join, top_n_per_key
from estate_audit.reports.databases import HAS_REAL_ID
from estate_audit.reports.evidence import DATABASE_KEY, with_keys_and_priority
from estate_audit.storage.files import materialize


def clone_origins(evidence: DataFrame) -> DataFrame:
    """For each database and id with cloned usage, count the id's other owners and find the first."""
    group_cols = [*DATABASE_KEY, "dbid"]
    cloned_option = when(has_strength(CLONED), ifnull("option_key", lit("")))
    dbid_usage = (
        _filter_identified_evidence(evidence)
        .filter(has_strength(USED, HISTORICAL, CLONED))
        .groupBy(*group_cols, cloned_option.alias("cloned"))
        .agg(expr("min(record_no) AS record_no"))
        .groupBy(*group_cols)
        .agg(
            expr("sum(int(cloned <> '')) AS cloned_options"),
            expr("min(if(cloned IS NULL, record_no, NULL)) AS owned_since"),
        )
    )
    dbid_usage = materialize(dbid_usage, "id-claims")
    clones = dbid_usage.dropna(subset="cloned_options")
    owners = dbid_usage.dropna(subset="owned_since")
    # A clone may also own its id, so its origin is one of the id's first two owners.
    earliest_owners = (
        top_n_per_key(owners, ["dbid"], ["owned_since"], 2, "place")
        .groupBy("dbid")
        .agg(
            sort_array(collect_list(struct("owned_since", *DATABASE_KEY))).alias(
                "earliest"
            )
        )
    )
    owners_by_dbid = (
        owners.groupBy("dbid")
        .agg(expr("count(*) AS owners"))
        .join(earliest_owners, "dbid")
    )
    origin_sql = (
        "get(filter(earliest, owner -> NOT owner.owned_since <=> owned_since), 0)"
    )
    return skew_aware_join(clones, owners_by_dbid, ["dbid"]).selectExpr(
        *group_cols,
        "cloned_options",
        "coalesce(owners, 0) - nvl2(owned_since, 1, 0) AS owners",
        f"{origin_sql}.device_key AS origin_device_key",
        f"{origin_sql}.db_key AS origin_db_key",
    )


def database_families(evidence: DataFrame) -> DataFrame:
    """Assign each database to a family: a connected component of databases linked by shared ids."""
    edges = (
        _filter_identified_evidence(evidence)
        .selectExpr("dbid AS member", *DATABASE_KEY)
        .distinct()
    )
    edges = materialize(edges, "database-ids").selectExpr(
        "member", f"struct({', '.join(DATABASE_KEY)}) AS group"
    )
    min_dbids = edges.groupBy("group").agg(expr("min(member) AS member"))
    families = with_component(min_dbids, connected_components(edges))
    family_sizes = families.groupBy("component").agg(expr("count(*) AS family_size"))
    return skew_aware_join(families, family_sizes, ["component"]).selectExpr(
        "group.*", "component AS family_dbid", "family_size"
    )


def _filter_identified_evidence(evidence: DataFrame) -> DataFrame:
    has_identifiers = (
        f"device_name IS NOT NULL AND database_name IS NOT NULL AND {HAS_REAL_ID}"
    )
    return with_keys_and_priority(evidence.filter(has_identifiers))
