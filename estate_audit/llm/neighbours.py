"""Approximate Euclidean nearest neighbours using an inverted file (IVF) index and adaptive scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are stored as bounded
blocks, one per row, and consecutive blocks form a shard (the ``shelf`` column), so a skewed list
just spans more shards. A search shuffles each query to the shards of the lists that it probes. A
task loads one shard and streams a bounded number of queries against it, while ``dimension_scan``
prunes most candidates early. The rest are scored exactly, and a shard returns at most k per query.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil, inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    countDistinct,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from estate_audit.llm.batches import with_arrow_columns
from estate_audit.llm.dimension_scan import (
    COLUMN_WIDTH,
    VectorBlock,
    QueryBatch,
    Quantizer,
    to_columnar,
    nearest,
)
from estate_audit.llm.selection import broadcast_if_small, sample
from estate_audit.operators.relational import first_per_key, top_n_per_key
from estate_audit.storage.files import materialize

_VECTOR_BATCH_SIZE = 1_024
_FLOAT32_MAX = np.finfo(np.float32).max
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, list int"

Batches = Iterator[pa.RecordBatch]
Record = dict[str, pa.Scalar]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the quantizer, stored ``blocks``, and block and distinct id counts per list."""

    quantizer: Quantizer
    blocks: DataFrame
    parts: np.ndarray
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.quantizer.centre)


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, block_rows: int = 256
) -> VectorIndex:
    """Index every valid ``embedding`` by its ``vec_id``.

    Centroids are fitted on at most ``sample_rows`` vectors. The number of lists is the square root
    of the row count, capped at one per 16 sampled vectors.

    A row is invalid if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its length isn't the most common one. Duplicate rows are stored once, and other
    columns are ignored.
    """
    lengths = _usable(vectors).groupBy(size("embedding").alias("size")).count()
    dimensions, n_rows = lengths.orderBy(desc("count"), "size").first() or (1, 0)
    vectors = _usable(vectors, dimensions)
    sampled = _to_matrix(
        sample(vectors, "vec_id", sample_rows).toArrow()["embedding"], dimensions
    )
    n_lists = max(1, min(isqrt(n_rows), len(sampled) // 16))
    quantizer = Quantizer.fit(sampled if n_rows else np.zeros((1, dimensions)), n_lists)

    def assign_lists(embeddings: pa.Array) -> list[np.ndarray]:
        matrix = _to_matrix(embeddings, dimensions)
        chunks = np.array_split(matrix, ceil(len(matrix) / _VECTOR_BATCH_SIZE))
        return [
            np.concatenate(
                [quantizer.list_distances(chunk).argmin(axis=1) for chunk in chunks]
            )
        ]

    def pack_block(members: pa.Table) -> pa.Table:
        originals = members["embedding"].combine_chunks()
        rotated = quantizer.rotate(_to_matrix(originals, dimensions))
        columns = to_columnar(
            rotated.clip(-_FLOAT32_MAX, _FLOAT32_MAX).astype(np.float32)
        )
        return pa.table(
            {
                "list": members["list"][:1],
                "block": members["block"][:1],
                "vec_ids": _to_single_list_array(members["vec_id"].to_numpy()),
                "columns": _to_single_list_array(columns.ravel()),
                "originals": _to_single_list_array(originals.flatten()),
            }
        )

    assigned = with_arrow_columns(vectors, col("embedding"), "list int", assign_lists)
    n_blocks, sizes = np.zeros((2, len(quantizer.centroids)), np.int64)
    counts = assigned.groupBy("list").agg(F.count("*"), countDistinct("vec_id"))
    for list_id, members, distinct_ids in counts.collect():
        n_blocks[list_id], sizes[list_id] = ceil(members / block_rows), distinct_ids
    offset, count = (
        lit(per_list)[col("list")]
        for per_list in (n_blocks.cumsum() - n_blocks, n_blocks)
    )
    block = offset + pmod(xxhash64("vec_id", "embedding"), greatest(count, lit(1)))
    dtype = dict(vectors.dtypes)["embedding"]
    schema = f"list int, block long, vec_ids array<long>, columns array<float>, originals {dtype}"
    members = assigned.withColumn("block", block).repartition("block").distinct()
    blocks = members.groupBy("list", "block").applyInArrow(pack_block, schema)
    return VectorIndex(quantizer, materialize(blocks, "vector-index"), n_blocks, sizes)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    caution: float = 2.1,
    shelf_blocks: int = 64,
    task_queries: int = 100_000,
) -> DataFrame:
    """Find each query's top ``k`` in its ``probes`` nearest lists: query_id, rank, vec_id, score.

    Queries have the columns of the indexed table; invalid ones return no rows, and a query never
    matches its own id. The score is the exact double-precision distance between the original
    vectors, with ties broken by the smaller id. Duplicate indexed ids count once, at their minimum
    distance; duplicate query ids use the vector that sorts first. Probing continues until it
    reaches a list with more than ``k`` ids, so a query returns fewer rows only if no more exist.

    A shard has ``shelf_blocks`` blocks. It is replicated to one task per ``task_queries`` queries
    routed to it, and skipped if there are none.
    """
    quantizer = index.quantizer

    def scan_shards(batches: Batches) -> Batches:
        for _, records in groupby(
            _iter_records(batches), lambda row: (row["shelf"], row["lane"])
        ):
            shard: list[VectorBlock] = []
            for record in records:
                if record["block"].is_valid:
                    shard.append(_decode_block(record).contenders(k))
                    continue
                query_batch = QueryBatch.of(*_decode_vectors(record), quantizer)
                probed = _cell_to_numpy(record["probed"]).reshape(
                    -1, len(query_batch.ids)
                )
                queries_by_list = dict(
                    zip(_cell_to_numpy(record["lists"]), map(np.flatnonzero, probed))
                )
                scans = (
                    (b, queries_by_list[b.list_number])
                    for b in shard
                    if b.list_number in queries_by_list
                )
                yield _to_candidate_batch(
                    nearest(query_batch, scans, k, caution), query_batch
                )

    # Materialize the queries so task retries produce the same batches and the same salt (``lane``).
    queries = materialize(_distinct_queries(index, queries), "queries")
    query_batches = _route_queries(index, queries, k, probes, shelf_blocks)
    n_replicas = F.ceil(F.sum(size("vec_ids")) / task_queries)
    replica_counts = broadcast_if_small(
        query_batches.groupBy("shelf").agg(n_replicas.alias("lanes"))
    )
    shards = (
        index.blocks.withColumn("shelf", expr(f"block DIV {shelf_blocks}"))
        .join(replica_counts, "shelf")
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
    )
    candidates = (
        query_batches.join(replica_counts, "shelf")
        .withColumn("lane", expr("pmod(xxhash64(vec_ids), lanes)"))
        .unionByName(shards, allowMissingColumns=True)
        .repartition("shelf", "lane")
        .sortWithinPartitions("shelf", "lane", asc_nulls_last("block"))
        .mapInArrow(scan_shards, _CANDIDATES_SCHEMA)
    )
    return _top_k_candidates(candidates, k).drop("list")


def exact_search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force ``search``: probe every list and disable probabilistic pruning."""
    return search(index, queries, k, len(index.parts), caution=inf)


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_queries: int = 200,
) -> int:
    """Return the minimum number of probes whose lists cover ``recall`` of the true neighbours.

    Ground truth is computed by brute force over all indexed rows, for at most ``sample_queries``
    queries. These are shipped in the task closure, so the blocks aren't shuffled.
    """
    sampled = sample(
        _distinct_queries(index, queries), "vec_id", sample_queries
    ).toArrow()
    if not len(sampled):
        return 1
    vectors = _to_matrix(sampled["embedding"], index.dimensions)
    query_batch = QueryBatch.of(sampled["vec_id"].to_numpy(), vectors, index.quantizer)

    def scan_blocks(batches: Batches) -> Batches:
        all_queries = np.arange(len(query_batch.ids))
        scans = (
            (_decode_block(record).contenders(k), all_queries)
            for record in _iter_records(batches)
        )
        yield _to_candidate_batch(
            nearest(query_batch, scans, k, caution=inf), query_batch
        )

    true_neighbours = _top_k_candidates(
        index.blocks.mapInArrow(scan_blocks, _CANDIDATES_SCHEMA), k
    ).collect()
    probe_ranks = dict(zip(query_batch.ids, index.quantizer.probe_numbers(vectors)))
    probe_counts = sorted(
        probe_ranks[row.query_id][row.list] + 1 for row in true_neighbours
    )
    return (
        int(probe_counts[ceil(recall * len(probe_counts)) - 1]) if probe_counts else 1
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    sample_queries: int = 1_000,
) -> float:
    """Return the recall@k of ``results``, measured on at most ``sample_queries`` queries."""
    exact = exact_search(index, sample(queries, "vec_id", sample_queries), k)
    hits = exact.join(
        results.selectExpr("query_id", "vec_id", "1D AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _usable(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('Infinity')"
    valid = vectors.select(vectors["vec_id"].cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite}) "
        "AND exists(embedding, x -> x <> 0)"
    )
    return (
        valid if dimensions is None else valid.filter(size("embedding") == dimensions)
    )


def _distinct_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return first_per_key(_usable(queries, index.dimensions), ["vec_id"], ["embedding"])


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    per_id = candidates.groupBy("query_id", "vec_id").agg(
        expr("min(struct(score, list)) AS at")
    )
    ranked = top_n_per_key(per_id, ["query_id"], ["at.score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "at.*")


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, shelf_blocks: int
) -> DataFrame:
    """Return one row per shard and query batch, with a mask of the ``lists`` each query probes."""
    quantizer = index.quantizer
    dimensions = index.dimensions
    exceeds_k = index.sizes > k
    ends = index.parts.cumsum()
    first_shards = (ends - index.parts) // shelf_blocks
    last_shards = (ends - 1) // shelf_blocks
    is_nonempty = index.parts > 0

    def route_batch(batch: pa.RecordBatch) -> Batches:
        probe_ranks = quantizer.probe_numbers(
            _to_matrix(batch["embedding"], dimensions)
        )
        required_rank = probe_ranks[:, exceeds_k].min(axis=1, initial=len(exceeds_k))
        is_probed = probe_ranks.T < np.maximum(probes, required_rank + 1)
        lists_by_shard = defaultdict(list)
        for list_id in np.flatnonzero(is_probed.any(axis=1) & is_nonempty):
            for shard in range(first_shards[list_id], last_shards[list_id] + 1):
                lists_by_shard[shard].append(list_id)
        for shard, lists in lists_by_shard.items():
            query_rows = np.flatnonzero(is_probed[lists].any(axis=0))
            yield pa.record_batch(
                {
                    "shelf": [shard],
                    "vec_ids": _to_single_list_array(batch["vec_id"].take(query_rows)),
                    "originals": _to_single_list_array(
                        batch["embedding"].take(query_rows).flatten()
                    ),
                    "lists": _to_single_list_array(np.array(lists)),
                    "probed": _to_single_list_array(
                        is_probed[np.ix_(lists, query_rows)].ravel()
                    ),
                }
            )

    def route_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                yield from route_batch(batch.slice(start, _VECTOR_BATCH_SIZE))

    schema = (
        f"shelf long, vec_ids array<long>, originals {dict(queries.dtypes)['embedding']}, "
        "lists array<long>, probed array<boolean>"
    )
    return queries.mapInArrow(route_partition, schema)


def _iter_records(batches: Batches) -> Iterator[Record]:
    for batch in batches:
        yield from (dict(zip(batch.schema.names, row)) for row in zip(*batch.columns))


def _decode_vectors(record: Record) -> tuple[np.ndarray, np.ndarray]:
    ids = _cell_to_numpy(record["vec_ids"])
    return ids, _cell_to_numpy(record["originals"]).reshape(len(ids), -1)


def _decode_block(record: Record) -> VectorBlock:
    ids, originals = _decode_vectors(record)
    columns = _cell_to_numpy(record["columns"]).reshape(-1, len(ids), COLUMN_WIDTH)
    return VectorBlock(record["list"].as_py(), ids, originals, columns)


def _to_candidate_batch(candidates: np.ndarray, queries: QueryBatch) -> pa.RecordBatch:
    columns = {name: candidates[name].copy() for name in ("vec_id", "score", "list")}
    return pa.record_batch({"query_id": queries.ids[candidates["query"]], **columns})


def _cell_to_numpy(cell: pa.ListScalar) -> np.ndarray:
    return cell.values.to_numpy(zero_copy_only=False)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values = pa.chunked_array(embeddings).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(-1, dimensions)


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
