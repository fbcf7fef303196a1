"""Long-format option usage and its roll-up from one audit level to the next.

A *cell* is a row with an entity, an ``option_key`` and a ``priority`` above 0. A roll-up is a
grouped integer maximum, so Spark applies partial aggregation before the shuffle. Optional ``scope``
columns are added to the join and grouping keys to isolate unrelated estates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    sort_array,
    struct,
    transform,
    when,
)

from estate_audit.functions.strength import priority_symbol
from estate_audit.operators.relational import skew_aware_join

Scope = Sequence[str]

LEVELS = ("database", "vm", "host", "cluster")
CELL_KEY = ("level", "entity", "database_name", "option_key")


def strongest(cells_df: DataFrame, entity_cols: Sequence[str]) -> DataFrame:
    """Return the highest priority per entity and option."""
    return cells_df.groupBy(*entity_cols, "option_key").agg(
        expr("max(priority) AS priority")
    )


def roll_up(
    cells_df: DataFrame,
    mapping_df: DataFrame,
    child_col: str,
    parent_col: str,
    scope: Scope = (),
) -> DataFrame:
    """Aggregate child cells to the parent level. A child contributes to each of its parents."""
    pairs_df = mapping_df.select(*scope, child_col, parent_col)
    return strongest(
        skew_aware_join(cells_df, pairs_df, [*scope, child_col], "inner"),
        [*scope, parent_col],
    )


def format_options_agg() -> Column:
    """Aggregate an entity's cells (at most one per option) into a string such as ``a=+;b=~``."""
    cells = collect_list(when(col("priority") > 0, struct("option_key", "priority")))
    pairs = transform(
        sort_array(cells),
        lambda cell: concat_ws(
            "=", cell["option_key"], priority_symbol(cell["priority"])
        ),
    )
    return concat_ws(";", pairs)


def with_cell_key(
    cells_df: DataFrame, level: str, entity_col: str, scope: Scope = ()
) -> DataFrame:
    """Project cells to the schema shared by all levels, keyed by ``CELL_KEY``."""
    return cells_df.selectExpr(
        *scope,
        f"'{level}' AS level",
        f"{entity_col} AS entity",
        (
            "database_name"
            if level == "database"
            else "CAST(NULL AS string) AS database_name"
        ),
        "option_key",
        "priority",
    )


def map_vms_to_entities(
    vms_df: DataFrame,
    placements_df: DataFrame,
    host_clusters_df: DataFrame,
    scope: Scope = (),
) -> DataFrame:
    """Map each VM to every ``level`` and ``entity`` it rolls up to: itself, hosts and clusters."""
    vm_key = [*scope, "virtual_device"]
    hierarchy_df = skew_aware_join(
        placements_df, host_clusters_df, [*scope, "physical_device"]
    )
    ancestors_expr = (
        "stack(2, 'host', physical_device, 'cluster', cluster_name) AS (level, entity)"
    )
    vm_entities_df = hierarchy_df.selectExpr(*vm_key, ancestors_expr).union(
        vms_df.selectExpr(*vm_key, "'vm'", "virtual_device")
    )
    return vm_entities_df.filter("entity IS NOT NULL").distinct()


def roll_up_to_parent_levels(
    database_cells_df: DataFrame, vm_entities_df: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Roll up to all levels in ``vm_entities_df`` at once, for jobs that don't need the reports."""
    device_cells_df = strongest(database_cells_df, [*scope, "device_name"])
    vm_cells_df = device_cells_df.withColumnRenamed("device_name", "virtual_device")
    joined_df = skew_aware_join(
        vm_cells_df, vm_entities_df, [*scope, "virtual_device"], "inner"
    )
    return strongest(joined_df, [*scope, "level", "entity"])


def roll_up_all_levels(
    database_cells_df: DataFrame, vm_entities_df: DataFrame, scope: Scope = ()
) -> DataFrame:
    """Union the database cells with their parent-level roll-ups, keyed by ``CELL_KEY``."""
    keyed_df = with_cell_key(database_cells_df, "database", "device_name", scope)
    return keyed_df.unionByName(
        roll_up_to_parent_levels(database_cells_df, vm_entities_df, scope), True
    )


def priority_to_symbol(cells_df: DataFrame) -> DataFrame:
    """Replace the ``priority`` column with the corresponding ``symbol``."""
    return cells_df.withColumn("priority", priority_symbol()).withColumnRenamed(
        "priority", "symbol"
    )
