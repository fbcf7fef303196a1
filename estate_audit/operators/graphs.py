"""Connectivity among members that share a group, such as hosts that one VM has run on.

Input is bipartite ``(member, group)`` links rather than member pairs, so a large group costs one
row per member. Each iteration is checkpointed to shared storage, which truncates lineage and lets
a job survive executor loss. The previous checkpoint is then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from estate_audit.operators import graph_tasks
from estate_audit.operators.relational import skew_aware_join
from estate_audit.storage.files import IterationCheckpointer, materialize

# Maximum rows a task processes at once. Affects the number of iterations, never the result.
MAX_ROWS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, chunk_size: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``member``, identified by its smallest member.

    Component roots are omitted from the result.
    """
    group_roots = links.groupBy("group").agg(expr("min(member) AS component"))
    edges = skew_aware_join(links, group_roots, ["group"], "inner").select(
        "member", "component"
    )
    return connected_components_from_edges(edges, chunk_size)


def connected_components_from_edges(
    edges: DataFrame, chunk_size: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Like ``connected_components``, but for a two-column edge list.

    Each task contracts its local edges with union-find. Contractions alternate with the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations grows logarithmically with path length.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    contract_edges = graph_tasks.make_chunked_task(graph_tasks.stars, chunk_size)
    edges = edges.toDF("member", "component")
    while True:
        rebalanced = edges.filter("member <> component").hint("rebalance", "component")
        edges = checkpointer.advance(
            rebalanced.mapInArrow(contract_edges, rebalanced.schema)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpointer.advance(_large_star(edges)))


def with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``member``."""
    labeled = skew_aware_join(members, components, ["member"])
    return labeled.withColumn("component", coalesce("component", "member"))


def compute_shortest_hops(
    sources: DataFrame, links: DataFrame, chunk_size: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute the minimum ``hops`` from any source of a ``label`` to each reachable ``member``.

    One table holds the best known distances. In each iteration, tasks relax their local links and
    the results are merged, until no distance improves. Links are range-partitioned by component,
    label and group, so a search that fits in one task takes one iteration regardless of path
    length, and a larger search is distributed across as many tasks as it needs.
    """
    shared_groups = links.groupBy("group").count().filter("count > 1").select("group")
    links = materialize(
        skew_aware_join(links, shared_groups, ["group"], "left_semi"), "links"
    )
    components = connected_components(links, chunk_size)
    checkpointer = IterationCheckpointer(links.sparkSession, "hops")
    distances = checkpointer.advance(
        sources.selectExpr("label", "member", "0 AS hops").distinct()
    )

    component_labels = (
        with_component(distances, components).select("component", "label").distinct()
    )
    labeled_links = skew_aware_join(
        with_component(links, components), component_labels, ["component"], "inner"
    )
    labeled_links = materialize(labeled_links, "routes")
    sort_cols = ["component", "label", "group"]
    relax_links = graph_tasks.make_chunked_task(graph_tasks.shortened_hops, chunk_size)
    while True:
        link_hops = skew_aware_join(labeled_links, distances, ["label", "member"])
        group_hops = link_hops.groupBy("label", "group").agg(
            expr("min(hops) AS group_hops")
        )
        updates = (
            skew_aware_join(link_hops, group_hops, ["label", "group"])
            .orderBy(sort_cols)
            .mapInArrow(relax_links, distances.schema)
            .withColumn("improved", lit(True))
        )
        merged = checkpointer.advance(
            distances.unionByName(updates, allowMissingColumns=True)
            .groupBy("label", "member")
            .agg(expr("min(hops) AS hops"), expr("any(improved) AS improved"))
        )
        distances = merged.drop("improved")
        if merged.filter("improved").isEmpty():
            return distances


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to its smallest neighbour."""
    parents = edges.groupBy(expr("member AS component")).agg(
        expr("min(component) AS parent")
    )
    joined = skew_aware_join(edges, parents, ["component"])
    return joined.selectExpr(
        "member", "coalesce(parent, component) AS component"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("member").agg(expr("min(component) AS parent"))
    neighbours = skew_aware_join(edges, parents, ["member"]).select(
        "component", "parent"
    )
    return parents.union(neighbours).toDF("member", "component").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every member has exactly one parent edge and no children."""
    endpoints = edges.selectExpr(
        "stack(2, member, true, component, false) AS (node, is_member)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_member) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
