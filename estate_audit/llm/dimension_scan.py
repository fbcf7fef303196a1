"""Numerical routines for nearest-neighbour search over bounded blocks of vectors.

Pruning follows Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations" (2023). After a random rotation, the first d
of D dimensions account for about d/D of any squared distance. A candidate whose partial distance
far exceeds that fraction of the search radius can be pruned without reading its other dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

COLUMN_WIDTH = 16

# Above this fraction of active pairs, a dense matrix product is cheaper than gathering them.
_DENSE_SHARE = 1 / 16
_BLOCKS_PER_UPDATE = 4
_PAIR_BATCH_SIZE = 2_048
_RESULT_DTYPE = np.dtype(
    [("query", "i8"), ("vec_id", "i8"), ("score", "f8"), ("list", "i4")]
)


@dataclass(frozen=True)
class Quantizer:
    """A random rotation about the data's centre, and the rotated centroids of the inverted lists."""

    centre: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(
        cls, vectors: np.ndarray, num_lists: int, seed: int = 0, iterations: int = 10
    ) -> Quantizer:
        """Fit up to ``num_lists`` centroids by k-means. Dimensions are padded to whole columns."""
        rng = np.random.default_rng(seed)
        padded_dim = -(-vectors.shape[1] // COLUMN_WIDTH) * COLUMN_WIDTH
        rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))[0][
            : vectors.shape[1]
        ]
        centre = np.median(vectors, axis=0)
        points = (vectors - centre) @ rotation
        centroids = rng.permutation(np.unique(points, axis=0))[:num_lists]
        for _ in range(iterations):
            batches = np.array_split(points, len(points) // 1_024 + 1)
            labels = np.concatenate(
                [
                    squared_distances(batch, centroids).argmin(axis=1)
                    for batch in batches
                ]
            )
            sums = np.zeros_like(centroids)
            counts = np.bincount(labels, minlength=len(centroids))
            np.add.at(sums, labels, points)
            centroids = sums[counts > 0] / counts[counts > 0, None]
        return cls(centre, rotation, centroids)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.rotation

    def list_distances(self, vectors: np.ndarray) -> np.ndarray:
        return squared_distances(self.rotate(vectors), self.centroids)

    def probe_numbers(self, vectors: np.ndarray) -> np.ndarray:
        """Return each inverted list's zero-based rank by centroid distance, for each vector."""
        return (
            self.list_distances(vectors).argsort(axis=1, kind="stable").argsort(axis=1)
        )


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors from one inverted list: ids, original values and rotated columns."""

    list_number: int
    ids: np.ndarray
    originals: np.ndarray
    columns: np.ndarray

    def contenders(self, k: int) -> VectorBlock:
        """Keep the ``k`` + 1 smallest ids per distinct vector; the rest can't be in a top ``k``."""
        as_bytes = self.originals.view(f"V{self.originals[0].nbytes}").ravel()
        _, groups = np.unique(as_bytes, return_inverse=True)
        indices = _top_k_indices(groups, self.ids, np.zeros(len(groups)), k + 1)
        return VectorBlock(
            self.list_number,
            self.ids[indices],
            self.originals[indices],
            self.columns[:, indices],
        )


@dataclass(frozen=True)
class QueryBatch:
    """A batch of query vectors: ids, original values and rotated columns."""

    ids: np.ndarray
    originals: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, quantizer: Quantizer
    ) -> QueryBatch:
        originals = vectors.astype(np.float64)
        return cls(ids, originals, to_columnar(quantizer.rotate(originals)))


def nearest(
    queries: QueryBatch,
    probes: Iterator[tuple[VectorBlock, np.ndarray]],
    k: int,
    caution: float,
) -> np.ndarray:
    """Return the ``k`` nearest neighbours as (query index, ``vec_id``, ``score``, ``list``) records.

    Each probe pairs a block with the indices of the queries that scan it. Every few blocks, each
    query's search radius shrinks to its ``k``-th best distance so far.
    """
    top_k = np.empty(0, _RESULT_DTYPE)
    radii = np.full(len(queries.ids), np.inf)
    while batch := list(islice(probes, _BLOCKS_PER_UPDATE)):
        results = np.concatenate(
            [
                top_k,
                *(
                    _score_candidates(queries, *probe, radii, k, caution)
                    for probe in batch
                ),
            ]
        )
        top_k = results[
            _top_k_indices(results["query"], results["vec_id"], results["score"], k)
        ]
        kth_nearest = top_k[_ranks_within_groups(top_k["query"]) == k - 1]
        radii[kth_nearest["query"]] = kth_nearest["score"]
    return top_k


def to_columnar(rotated: np.ndarray) -> np.ndarray:
    """Reshape vectors to ``[column, vector, dimension]`` so each column is contiguous in memory."""
    return np.ascontiguousarray(
        rotated.reshape(len(rotated), -1, COLUMN_WIDTH).swapaxes(0, 1)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return distances


def prune_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    radii: np.ndarray,
    wanted: int,
    caution: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that remain after partial-distance pruning.

    Both inputs use the columnar layout. An infinite radius is first tightened to cover the block's
    ``wanted`` nearest candidates by partial distance. The probability of wrongly pruning a candidate
    within the radius decays exponentially in the square of ``caution``.
    """
    candidates = candidates.astype(np.float64)
    partial_dists = squared_distances(queries[0], candidates[0])
    if partial_dists.shape[1] > wanted and (is_unbounded := np.isinf(radii)).any():
        shortlist = np.argpartition(partial_dists[is_unbounded], wanted - 1, axis=1)[
            :, :wanted
        ]
        full_dists = sum(
            ((candidate_col[shortlist] - query_col[is_unbounded, None]) ** 2).sum(
                axis=2
            )
            for query_col, candidate_col in zip(queries, candidates)
        )
        radii = radii.copy()
        radii[is_unbounded] = np.sqrt(full_dists.max(axis=1))

    # Columns are stored in single precision, so widen the radius to allow for rounding error.
    limits = (
        radii + 1e-6 * (radii + np.sqrt(np.einsum("cqd,cqd->q", queries, queries)))
    ) ** 2
    dims_read = COLUMN_WIDTH * np.arange(1, len(queries) + 1)
    ratios = np.minimum(
        1, dims_read / dims_read[-1] * (1 + caution / np.sqrt(dims_read)) ** 2
    )

    active = partial_dists <= ratios[0] * limits[:, None]
    columns_read = 1
    while (
        columns_read < len(queries)
        and np.count_nonzero(active) > _DENSE_SHARE * active.size
    ):
        partial_dists += squared_distances(
            queries[columns_read], candidates[columns_read]
        )
        active &= partial_dists <= ratios[columns_read] * limits[:, None]
        columns_read += 1

    query, candidate = np.divmod(np.flatnonzero(active), active.shape[1])
    partial_dists = partial_dists[query, candidate]
    for column in range(columns_read, len(queries)):
        diffs = candidates[column].take(candidate, axis=0) - queries[column].take(
            query, axis=0
        )
        partial_dists += np.einsum("ij,ij->i", diffs, diffs)
        active = partial_dists <= ratios[column] * limits[query]
        query = query[active]
        candidate = candidate[active]
        partial_dists = partial_dists[active]
    return query, candidate


def _score_candidates(
    queries: QueryBatch,
    block: VectorBlock,
    query_indices: np.ndarray,
    radii: np.ndarray,
    k: int,
    caution: float,
) -> np.ndarray:
    """Prune one block's candidates and compute exact distances for the rest."""
    # The shortlist may include the query itself and duplicate ids.
    shortlist_size = k + 1 + len(block.ids) - len(np.unique(block.ids))
    query, candidate = prune_candidates(
        queries.columns[:, query_indices],
        block.columns,
        radii[query_indices],
        shortlist_size,
        caution,
    )
    results = np.empty(len(query), _RESULT_DTYPE)
    results["query"], results["vec_id"] = query_indices[query], block.ids[candidate]
    results["list"] = block.list_number
    for start in range(0, len(results), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        diffs = (
            queries.originals[results["query"][batch]]
            - block.originals[candidate[batch]]
        )
        results["score"][batch] = np.sqrt((diffs * diffs).sum(axis=1))
    return results[queries.ids[results["query"]] != results["vec_id"]]


def _top_k_indices(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each group's ``k`` lowest-scoring distinct ids, by group, score and id."""
    order = np.lexsort((scores, ids, groups))
    is_duplicate = (np.diff(groups[order]) == 0) & (np.diff(ids[order]) == 0)
    order = np.delete(order, 1 + np.flatnonzero(is_duplicate))
    order = order[np.lexsort((scores[order], groups[order]))]
    return order[_ranks_within_groups(groups[order]) < k]


def _ranks_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)
