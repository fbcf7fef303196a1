"""Executor-side steps of the graph operators, each run on a bounded chunk of links."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_UNREACHED = np.iinfo(np.int32).max - 1


def make_chunked_task(
    func: Callable[[pa.Table], pa.Table], chunk_size: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` task that applies ``func`` to chunks of up to ``chunk_size`` rows."""

    def process_partition(batches: Batches) -> Batches:
        remainder: list[pa.RecordBatch] = []
        for batch in batches:
            buffer = pa.Table.from_batches([*remainder, batch])
            while len(buffer) >= chunk_size:
                yield from func(buffer.slice(0, chunk_size)).to_batches()
                buffer = buffer.slice(chunk_size)
            remainder = buffer.to_batches() if len(buffer) else []
        if remainder:
            yield from func(pa.Table.from_batches(remainder)).to_batches()

    return process_partition


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def stars(edges: pa.Table) -> pa.Table:
    """Contract ``(member, component)`` edges to stars rooted at each component's smallest node."""
    nodes = (
        pa.chunked_array(edges["member"].chunks + edges["component"].chunks)
        .unique()
        .sort()
    )
    roots = find_component_roots(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    members = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"member": nodes.take(members), "component": nodes.take(roots[members])}
    )


def shortened_hops(links: pa.Table) -> pa.Table:
    """Relax ``(label, member, group)`` links until convergence and return the improved distances.

    ``hops`` is the member's best known distance, and ``group_hops`` is the minimum over all members
    of its group, including those in other chunks. Both may be null.
    """
    label_ids = _factorize(links["label"])
    (first_rows, member_ids), (_, group_ids) = (
        np.unique(label_ids * len(links) + _factorize(links[name]), True, True)[1:]
        for name in ("member", "group")
    )
    initial_hops = links["hops"].fill_null(_UNREACHED).to_numpy()[first_rows]
    hops = initial_hops.copy()
    group_hops = np.full(len(links), _UNREACHED, initial_hops.dtype)
    group_hops[group_ids] = links["group_hops"].fill_null(_UNREACHED).to_numpy()
    changed = np.ones(len(hops), bool)
    while changed.any():
        previous_hops = hops.copy()
        frontier = changed[member_ids]
        np.minimum.at(group_hops, group_ids[frontier], hops[member_ids[frontier]])
        np.minimum.at(hops, member_ids, group_hops[group_ids] + 1)
        changed = hops < previous_hops
    improved = links.select(["label", "member"]).take(first_rows[hops < initial_hops])
    return improved.append_column("hops", pa.array(hops[hops < initial_hops]))


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(values, values.unique()).to_numpy().astype(np.int64)
