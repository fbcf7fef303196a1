import math

import numpy as np
import pyarrow as pa
import pytest

from estate_audit.llm.dimension_scan import Quantizer, to_columnar, prune_candidates
from estate_audit.llm.neighbours import (
    build_index,
    exact_search,
    measure_recall,
    probes_for_recall,
    search,
)
from estate_audit.llm.queries import nearest_neighbours
from tests.llm.corpora import read_parquet_rows, with_clashing_columns
from tests.support import rows


def embeddings(spark, pairs):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, p)) for p in pairs], schema)
    )


def brute_force_neighbours(pairs, every, k=10):
    ids, vectors = (np.array(column) for column in zip(*pairs))
    nearest = {}
    for query_id, vector in zip(ids[ids % every == 0], vectors[ids % every == 0]):
        distances = sorted(
            zip(
                np.linalg.norm(vectors - vector, axis=1)[ids != query_id],
                ids[ids != query_id],
            )
        )
        nearest |= {
            (query_id, neighbour_id): (rank, distance)
            for rank, (distance, neighbour_id) in enumerate(distances[:k], 1)
        }
    return nearest


def recall(actual, expected):
    hits = [
        (distance, expected[query_id, neighbour_id][1])
        for query_id, _, neighbour_id, distance in actual
        if (query_id, neighbour_id) in expected
    ]
    assert len(actual) == len(expected) and all(
        math.isclose(*pair, rel_tol=1e-14) for pair in hits
    )
    return len(hits) / len(expected)


def test_partial_distances_prune_far_candidates_and_keep_near_ones():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2_000, 128)) * np.repeat([1, 3], 1_000)[:, None]
    vectors[:1_000] /= np.linalg.norm(vectors[:1_000], axis=1, keepdims=True) / 11
    rotate = Quantizer.fit(vectors, 1).rotate
    query = to_columnar(rotate(np.zeros((1, 128))))
    columns = to_columnar(rotate(vectors))
    columns[1:, 1_000:] = query[1:]
    _, candidates = prune_candidates(
        query, columns, np.array([11.0]), wanted=2_000, caution=2.1
    )
    assert (candidates < 1_000).sum() >= 990 and (candidates >= 1_000).sum() <= 10


def test_few_probes_reach_target_recall_on_clustered_data_with_a_hot_vector(spark):
    rng = np.random.default_rng(1)
    vectors = 4 * rng.normal(size=(40, 20))[rng.integers(40, size=3_000)] + rng.normal(
        size=(3_000, 20)
    )
    vectors[::3] = vectors[0]
    pairs = list(enumerate(vectors.astype(np.float32).tolist()))
    df = embeddings(spark, pairs)
    expected = brute_force_neighbours(pairs, every=20)
    index = build_index(df, sample_rows=1_000, block_rows=100)
    queries = df.filter("vec_id % 20 = 0")
    block_sizes = [size for (size,) in rows(index.blocks.selectExpr("size(vec_ids)"))]
    assert sum(block_sizes) == 3_000 and max(block_sizes) < 140
    probes = probes_for_recall(index, queries, 10, sample_queries=50)
    assert probes <= len(index.parts) / 5
    neighbours_df = search(index, queries, 10, probes)
    assert (
        measure_recall(index, queries, neighbours_df, 10)
        == recall(rows(neighbours_df), expected)
        >= 0.9
    )
    exact = rows(exact_search(index, queries, 10))
    assert [row[:3] for row in exact] == sorted(
        (q, rank, v) for (q, v), (rank, _) in expected.items()
    )


def test_results_are_unaffected_by_small_block_groups_query_batching_and_duplicate_rows(
    spark,
):
    vectors = np.random.default_rng(2).normal(size=(1_500, 40)).astype(np.float32)
    vectors[::3] = vectors[0]
    pairs = list(enumerate(vectors.tolist()))
    df = embeddings(spark, pairs + pairs[1:2] * 700)
    index = build_index(df, block_rows=30)
    assert max(rows(index.blocks.selectExpr("size(vec_ids)"))) < (60,)
    neighbours_df = search(
        index, df, 3, len(index.parts), math.inf, shelf_blocks=7, task_queries=400
    )
    assert recall(rows(neighbours_df), brute_force_neighbours(pairs, every=1, k=3)) == 1


def test_query_in_small_inverted_list_probes_more_lists_to_find_k_neighbours(spark):
    dense_cluster = [(n, [1.0 + n, 1.0]) for n in range(1, 300)]
    df = embeddings(spark, [(0, [9_000.0, 1.0]), *dense_cluster])
    neighbours_df = search(build_index(df), df.filter("vec_id = 0"), 10, probes=1)
    assert rows(neighbours_df, "rank", "vec_id") == [
        (rank, 300 - rank) for rank in range(1, 11)
    ]


def test_stored_embeddings_reach_target_recall(spark, large_corpus):
    expected = brute_force_neighbours(
        read_parquet_rows(large_corpus, "embeddings", "vec_id", "embedding"), every=100
    )
    assert recall(rows(nearest_neighbours(spark, large_corpus)), expected) >= 0.95


@pytest.mark.parametrize("usable", [True, False])
def test_invalid_vectors_are_ignored_and_ties_break_by_smallest_id(spark, usable):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (9, [1.0, 2.0]),
        (8, [2.0, 1.0]),
        (8, [2.0, 1.0]),
        (0, [1.0, 1.0]),
    ]
    extra_rows = [*valid_rows, (7, [4.0, 5.0]), (6, [1.0, 1.0, 1.0])] if usable else []
    df = with_clashing_columns(
        embeddings(
            spark, [*enumerate(invalid_vectors, 100), (None, [1.0, 1.0]), *extra_rows]
        )
    )
    index = build_index(df)
    queries = df.filter("vec_id = 0 OR vec_id >= 100")
    neighbours_df = search(index, queries, 10, probes_for_recall(index, queries, 10))
    assert rows(neighbours_df) == (
        [(0, 1, 8, 1.0), (0, 2, 9, 1.0), (0, 3, 7, 5.0)] if usable else []
    )
