"""Near-duplicate clustering with SuperMinHash, LSH banding, Jaccard verification and union-find.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Representatives whose signatures match in a band share an LSH bucket.
3. Buckets are grouped by their smallest document id (the hub), and each group is split into bounded
   comparison cells that all include the hub. A task compares the full shingle sets in a cell and
   returns a spanning forest. This resolves small groups, and connects most of a large one in
   linear time.
4. If a split bucket still spans several components, some documents lie outside its largest one.
   Most of those can be pruned, as too many of their shingles are exclusive to their own component
   for them to match another. The rest are compared with all the others, again in bounded cells. No
   candidate is skipped, and candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
)
from xxhash import xxh3_128_digest

from estate_audit.llm.batches import (
    RaggedArray,
    slice_bounds,
    sanitized_text,
    with_arrow_columns,
)
from estate_audit.llm.selection import filter_by_ids, exclude_ids
from estate_audit.llm.superminhash import band_keys, shingle_sets, signatures
from estate_audit.operators.graph_tasks import find_component_roots
from estate_audit.operators.graphs import (
    connected_components_from_edges,
    with_component,
)
from estate_audit.operators.relational import first_per_key, skew_aware_join
from estate_audit.storage.files import materialize

_SHINGLE_BATCH_SIZE = 8_192


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``words``-word shingles reach ``percent`` Jaccard similarity.

    A pair with similarity s is missed with probability at most ``(1 - s**band_size)**bands``: three
    in a million at 80 percent. A comparison cell holds about ``cell_documents`` documents or
    ``cell_shingles`` shingles per side; these limits bound memory and don't affect the result.
    """

    words: int = 5
    percent: int = 80
    bands: int = 42
    band_size: int = 6
    cell_documents: int = 128
    cell_shingles: int = 1_000_000


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    are compared in full; null, empty and blank texts never match. A row with a null id has a null
    component and is kept. Rows with duplicate ids each get an output row, and are treated as
    versions of one document. Other columns are ignored.
    """
    docs = docs.select(docs["doc_id"].cast("long"), sanitized_text().alias("text"))
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    eligible = sketches.filter("digest IS NOT NULL")
    components = _find_components(
        docs, first_per_key(eligible, ["digest"], ["doc_id"]), similarity
    )

    representatives = eligible.groupBy("digest").agg(F.min("doc_id").alias("member"))
    clustered = skew_aware_join(
        eligible, with_component(representatives, components), ["digest"]
    )
    singletons = sketches.filter("digest IS NULL").withColumn(
        "component", col("doc_id")
    )
    return clustered.unionByName(singletons, allowMissingColumns=True).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` keeps, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts last.
    """
    per_id = (
        group_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(expr("any(kept) AS kept"), expr("count(*) AS versions"))
    )
    duplicate_ids = materialize(per_id.filter("NOT kept OR versions > 1"), "duplicates")
    kept_versions = filter_by_ids(docs, duplicate_ids.filter("kept")).selectExpr(
        "doc_id", "text", "struct(*) AS row"
    )
    deduplicated = first_per_key(kept_versions, ["doc_id"], [desc("text")]).select(
        "row.*"
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, band keys and set digest (null if it can't match)."""

    def sketch_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, similarity.words)
        signature_size = similarity.bands * similarity.band_size
        keys = band_keys(signatures(sets, signature_size), similarity.bands)
        digests = [xxh3_128_digest(row.tobytes()) if len(row) else None for row in sets]
        return [sets.lengths, digests, RaggedArray.of_rows(keys)]

    schema = "n_shingles long, digest binary, buckets array<long>"
    return with_arrow_columns(docs, col("text"), schema, sketch_batch).selectExpr(
        "doc_id", "n_shingles", "nvl2(doc_id, digest, NULL) AS digest", "buckets"
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        expr("min(doc_id) AS hub"), expr("count(*) AS n")
    )
    load = greatest(
        lit(1 / similarity.cell_documents), col("n_shingles") / similarity.cell_shingles
    )
    # Rebalance the aggregated side so it has its own shuffle and AQE can split a skewed bucket.
    members = entries.join(buckets.filter("n > 1").hint("rebalance"), "bucket")
    members = materialize(
        members.select("bucket", "hub", "doc_id", "n_shingles", load.alias("load")),
        "buckets",
    )
    texts = materialize(filter_by_ids(docs, members).distinct(), "candidates")

    spokes = members.filter("doc_id <> hub").select("hub", "doc_id", "load").distinct()
    hubs = materialize(
        spokes.groupBy("hub").agg(_cells(col("load")).alias("cells")), "hubs"
    )
    spoke_cells = skew_aware_join(spokes, hubs, ["hub"]).selectExpr(
        "doc_id", "array(hub, pmod(xxhash64(doc_id), cells)) AS cell"
    )
    hub_cells = hubs.selectExpr(
        "hub", "explode(transform(sequence(0, cells - 1), c -> array(hub, c)))"
    )
    components = connected_components_from_edges(
        _verified(spoke_cells.union(hub_cells), texts, similarity)
    )

    split_hubs = hubs.filter("cells > 1").select("hub")
    if split_hubs.isEmpty():
        return components
    split_members = skew_aware_join(
        members, split_hubs, ["hub"], "left_semi"
    ).withColumnRenamed("doc_id", "member")
    unresolved = _prune_isolated_docs(
        _unresolved_bucket_members(with_component(split_members, components)),
        texts,
        similarity,
    )
    if unresolved.filter("is_outside").isEmpty():
        return components
    extra_edges = _verified(_remaining_comparison_cells(unresolved), texts, similarity)
    return connected_components_from_edges(components.union(extra_edges))


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; ``leader`` is the bucket's largest component."""
    members = materialize(members, "cut-buckets")
    leaders = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, component)).component AS leader"),
            expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    unresolved = skew_aware_join(members, leaders, ["bucket"], "inner").selectExpr(
        "leader",
        "member AS doc_id",
        "component",
        "n_shingles",
        "load",
        "component <> leader AS is_outside",
    )
    return materialize(unresolved.distinct(), "unsettled")


def _prune_isolated_docs(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop documents that provably cannot match another component in ``unresolved``.

    A shingle exclusive to one component adds to the union of a cross-component pair but never to
    its intersection, which gives an upper bound on Jaccard similarity.
    """
    components = unresolved.select("doc_id", "component").distinct()
    exclusive_counts = _count_exclusive_shingles(
        skew_aware_join(texts, components, ["doc_id"], "inner"), similarity
    )
    min_sizes = unresolved.groupBy("leader").agg(expr("min(n_shingles) AS smallest"))
    n_shared = "(n_shingles - own)"
    may_match = f"100 * {n_shared} >= {similarity.percent} * (own + greatest({n_shared}, smallest))"
    with_counts = skew_aware_join(
        skew_aware_join(unresolved, min_sizes, ["leader"]), exclusive_counts, ["doc_id"]
    )
    return materialize(with_counts.filter(may_match), "linkable")


def _count_exclusive_shingles(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each document's shingles exclusive to its ``component`` (minimum across versions)."""

    def index_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                yield _shingle_membership(batch[start:end], similarity.words)

    versions = docs.withColumn("version", xxhash64("doc_id", "text"))
    schema = "shingle long, lowest long, highest long, versions array<long>"
    postings = versions.mapInArrow(index_shingles, schema)
    flagged = postings.groupBy("shingle").agg(
        expr("min(lowest) < max(highest) AS is_shared")
    )
    shared = flagged.filter("is_shared").hint("rebalance")
    exclusive = postings.filter("lowest = highest").join(shared, "shingle", "left_anti")
    return (
        exclusive.selectExpr("explode(versions) AS version", "1 AS own")
        .unionByName(versions.select("version", "doc_id"), allowMissingColumns=True)
        .groupBy("version")
        .agg(expr("max(doc_id) AS doc_id"), expr("count(own) AS own"))
        .groupBy("doc_id")
        .agg(expr("min(own) AS own"))
    )


def _shingle_membership(docs: pa.RecordBatch, words: int) -> pa.RecordBatch:
    """Return each shingle's min and max component and, if equal, the versions that contain it."""
    sets = shingle_sets(docs["text"], words)
    order = np.argsort(sets.values, kind="stable")
    shingles, starts, counts = np.unique(sets.values[order], True, return_counts=True)
    rows = sets.owners[order]
    components, versions = (
        docs[name].to_numpy()[rows] for name in ("component", "version")
    )
    lowest, highest = (
        ufunc.reduceat(components, starts) for ufunc in (np.minimum, np.maximum)
    )
    is_exclusive = lowest == highest
    postings = RaggedArray.of_lengths(
        versions[np.repeat(is_exclusive, counts)], counts * is_exclusive
    )
    columns = [shingles.view(np.int64), lowest, highest, postings.to_arrow()]
    return pa.record_batch(columns, ["shingle", "lowest", "highest", "versions"])


def _remaining_comparison_cells(unresolved: DataFrame) -> DataFrame:
    """Assign cells covering every pair with the same leader, unless both are in that component."""
    partition_counts = unresolved.groupBy("leader").agg(
        _cells(expr("if(is_outside, load, 0)")).alias("outside"),
        _cells(expr("if(is_outside, 0, load)")).alias("inside"),
    )
    part = "if(is_outside, pmod(xxhash64(doc_id), outside), outside + pmod(xxhash64(doc_id), inside))"
    other_parts = "sequence(0, outside + if(is_outside, inside, 0) - 1)"
    return (
        skew_aware_join(
            unresolved, partition_counts.filter("outside > 0"), ["leader"], "inner"
        )
        .selectExpr(
            "leader", "doc_id", f"{part} AS part", f"explode({other_parts}) AS other"
        )
        .selectExpr(
            "doc_id", "array(leader, least(part, other), greatest(part, other)) AS cell"
        )
    )


def _cells(load: Column) -> Column:
    """Return the number of cells a group needs. Decimals make the sum independent of row order."""
    return ceil(F.sum(load.cast("decimal(20, 8)"))).cast("long")


def _verified(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs in each ``cell`` and return spanning forest edges for the matches."""

    def iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                doc_ids, cell_keys, text_slice = batch[start:end].columns
                sets = shingle_sets(text_slice, similarity.words)
                yield from zip(cell_keys.to_pylist(), doc_ids.to_pylist(), sets)

    def find_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_shingle_sets(batches), itemgetter(0)):
            _, doc_ids, sets = zip(*rows)
            ids = np.array(doc_ids)
            root_ids = ids[
                find_component_roots(
                    len(ids),
                    *np.nonzero(_meets_similarity_threshold(sets, similarity.percent)),
                )
            ]
            if (non_root := ids != root_ids).any():
                yield pa.record_batch(
                    {"member": ids[non_root], "component": root_ids[non_root]}
                )

    return (
        skew_aware_join(cells, texts, ["doc_id"], "inner")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(find_cell_edges, "member long, component long")
    )


def _meets_similarity_threshold(rows: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Flag pairs that meet the Jaccard threshold, using a matrix product over shared shingles."""
    sets = RaggedArray.of_rows(rows)
    order = np.argsort(sets.values, kind="stable")
    shingles = sets.values[order]
    row_ids = sets.owners[order]
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])[
        : len(order) + 1
    ]
    is_shared = ~(is_first[:-1] & is_first[1:])
    columns = np.cumsum(is_first[:-1][is_shared]) - 1
    row_ids = row_ids[is_shared]

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    width = columns[-1] + 1 if len(columns) else 0
    for start in range(0, width, _SHINGLE_BATCH_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(width - start, _SHINGLE_BATCH_SIZE)), np.float32
        )
        incidence[row_ids[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sets.lengths[:, None] + sets.lengths - intersection
    return (intersection > 0) & (100 * intersection >= percent * union)
