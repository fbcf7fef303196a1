import random
from itertools import combinations

import numpy as np
import pytest

from estate_audit.llm import near_duplicates, superminhash
from estate_audit.llm.batches import RaggedArray
from estate_audit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from estate_audit.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    generate_random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import make_dataframe, rows


def brute_force_clusters(docs, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def test_early_termination_matches_full_shuffle_signature():
    def compute_reference_signature(elements, num_slots):
        signature = [2**64 - 1] * num_slots
        for element in elements:
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                (swap_index,), (value,) = superminhash._draw_shuffle_step(
                    np.array([element]), rank, num_slots
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], int(value)
                )
        return signature

    rng = np.random.default_rng(0)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (0, 1, 2, 9, 200, 30)
    ]
    actual = superminhash.signatures(RaggedArray.of_rows(sets), 16)
    assert actual.tolist() == [
        compute_reference_signature(elements, 16) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(600, 60), dtype=np.uint64)
    left, right = (
        superminhash.signatures(RaggedArray.of_rows(s), 128)
        for s in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_large_cluster_with_outliers_and_chains_matches_brute_force_with_small_cells(
    spark,
):
    rng = random.Random(0)

    def make_variant(words, num_changes):
        positions = rng.sample(range(len(words)), num_changes)
        return [
            generate_random_text(rng.getrandbits(40), 1) if i in positions else w
            for i, w in enumerate(words)
        ]

    texts = [
        make_variant(
            generate_random_text(0, 100).split(), rng.choice([0, 1, 2, 3, 5, 6, 7, 9])
        )
        for _ in range(200)
    ]
    for _ in range(150):
        texts.append(make_variant(texts[-rng.randint(1, 20)], rng.randint(3, 6)))
    rng.shuffle(texts)
    docs = [(n, " ".join(words)) for n, words in enumerate(texts)]
    groups_df = group_near_duplicates(
        documents(spark, docs), SimilarityConfig(words=2, cell_documents=6)
    )
    assert rows(groups_df) == brute_force_clusters(docs, 2)


@pytest.fixture
def compared(spark, monkeypatch):
    """Return a function that clusters templated texts and reports cell rows per text for both passes."""
    cell_row_counts = []
    original_verified = near_duplicates._verified

    def count_and_verify(cells, *args):
        cell_row_counts.append(cells.count())
        return original_verified(cells, *args)

    def run_clustering(make_suffix):
        docs = [
            (n, f"{generate_random_text(0, 100)} {make_suffix(n)}")
            for n in range(1, 300)
        ]
        groups_df = group_near_duplicates(
            documents(spark, docs), SimilarityConfig(cell_documents=16)
        )
        assert rows(groups_df) == brute_force_clusters(docs, 5)
        return cell_row_counts[0] / len(docs), sum(cell_row_counts[1:]) / len(docs)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return run_clustering


def test_outliers_in_hot_bucket_need_no_extra_comparisons(compared):
    first_pass, second_pass = compared(
        lambda n: generate_random_text(n, 1 if n < 200 else 30)
    )
    assert first_pass < 3 and second_pass == 0


def test_two_similar_large_clusters_are_not_cross_compared(compared):
    first_pass, second_pass = compared(
        lambda n: f"{generate_random_text(900 + n % 2, 20)} {generate_random_text(n, 1)}"
    )
    assert first_pass < 3 and second_pass == 0


def test_duplicate_pairs_in_hot_bucket_need_no_extra_comparisons(compared):
    _, second_pass = compared(
        lambda n: f"{generate_random_text(900 + n // 2, 30 * (n >= 200))} {generate_random_text(n, 1)}"
    )
    assert second_pass == 0


def test_exclusive_shingles_are_counted_per_version_and_may_be_shared_within_a_component(
    spark,
):
    versions = [
        (1, "a b x y", 1),
        (1, "a b c z", 1),
        (2, "a b c q", 2),
        (3, "q r", 2),
        (4, "", 4),
    ]
    docs = make_dataframe(
        spark, "doc_id bigint, text string, component bigint", versions
    )
    for partitioned_df in (docs.coalesce(1), docs.repartition(5)):
        counts = near_duplicates._count_exclusive_shingles(
            partitioned_df, SimilarityConfig(words=1)
        )
        assert rows(counts) == [(1, 1), (2, 1), (3, 2), (4, 0)]


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = [
        "a b c d e f",
        "a b c d e",
        "p q r s t",
        "p q r s",
        "Solo",
        "solo\n",
        "É",
        "é",
        "x\xa0y",
        "x y",
    ]
    docs = list(enumerate([*texts, "", "", " ", None, None]))
    actual = rows(
        group_near_duplicates(documents(spark, docs), SimilarityConfig(words=2))
    )
    assert actual == brute_force_clusters(docs, 2)
    assert [doc_id for doc_id, _, _, is_canonical in actual if not is_canonical] == [
        1,
        5,
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = max((text or "" for _, text in edge_case_rows()), key=len)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *edge_case_rows(),
                (20, f"{long_text} more"),
                (21, generate_random_text(6, 30)),
            ],
        )
    )
    expected = with_clashing_columns(documents(spark, dict.fromkeys(edge_case_rows())))
    assert rows(drop_near_duplicates(docs)) == rows(expected)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_corpus_groups_match_brute_force(spark, medium_corpus):
    expected = brute_force_clusters(
        read_parquet_rows(medium_corpus, "documents", "doc_id", "text"), 2
    )
    assert rows(near_duplicate_groups(spark, medium_corpus)) == expected
