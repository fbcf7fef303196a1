import random
import zlib
from collections import Counter

import pytest

from estate_audit.llm import sharding
from estate_audit.llm.queries import balanced_shards
from estate_audit.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import read_parquet_rows, with_clashing_columns
from tests.support import make_dataframe, rows


def records(spark, values):
    return make_dataframe(spark, "name string, doc_id bigint, bytes bigint", values)


def assert_valid_sharding(assignments, num_shards, tolerance=0.02):
    """Assert that (shard, slot, key, id, size) rows are key-ordered, contiguous and size-balanced."""
    sort_keys = [(key, doc_id) for _, _, key, doc_id, _ in sorted(assignments)]
    assert sort_keys == sorted(sort_keys)
    row_counts = Counter(row[0] for row in assignments)
    shard_sizes = Counter()
    assert sorted(row[:2] for row in assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(row_counts[shard])
    ]
    for shard, *_, size in assignments:
        shard_sizes[shard] += size
    mean = sum(shard_sizes.values()) / num_shards
    max_row_size = max(row[-1] for row in assignments)
    assert all(
        abs(shard_sizes[shard] - mean) <= tolerance * mean + max_row_size
        for shard in range(num_shards)
    )


@pytest.mark.parametrize("fill", [sharding.RANGE_FILL, 3])
def test_hot_key_is_split_and_oversized_ranges_are_refined(spark, monkeypatch, fill):
    rng, refinements = random.Random(0), []
    original_with_quantiles = sharding._with_quantiles

    def with_coarse_initial_quantiles(splitters, sizes, step, attempt):
        refinements.append(attempt)
        return original_with_quantiles(
            splitters,
            sizes,
            step if attempt else step * fill / sharding.RANGE_FILL,
            attempt,
        )

    monkeypatch.setattr(sharding, "_with_quantiles", with_coarse_initial_quantiles)
    values = [
        ("hot" if n % 3 else f"k{rng.random()}", n, rng.randint(1, 99))
        for n in range(20_000)
    ]
    sharded_df = assign_shards(records(spark, values), 7, "name", "bytes")
    assert_valid_sharding(
        rows(sharded_df, "shard", "slot", "name", "doc_id", "bytes"), 7
    )
    assert fill < 1 or len(refinements) > 1


def test_documents_are_balanced_by_bytes(spark, medium_corpus):
    assignments = rows(
        balanced_shards(spark, medium_corpus),
        "shard",
        "slot",
        "text_crc32",
        "doc_id",
        "size",
    )
    assert_valid_sharding(assignments, 40)
    texts = [
        (n, text.encode())
        for n, text in read_parquet_rows(medium_corpus, "documents", "doc_id", "text")
    ]
    assert {row[2:] for row in assignments} == {
        (zlib.crc32(text), n, len(text) + 16) for n, text in texts
    }


def test_sharding_is_deterministic_with_nulls_duplicates_and_few_rows(spark, tmp_path):
    values = [
        ("b", 1, 5),
        ("b", 1, 5),
        (None, None, None),
        ("a", None, -3),
        ("c", 2, 9),
    ]
    sharded_df = assign_shards(
        with_clashing_columns(records(spark, values)).repartition(3), 9, "name", "bytes"
    )
    expected = [(0, 0, None), (1, 0, "a"), (2, 0, "b"), (2, 1, "b"), (3, 0, "c")]
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows(written_df, "shard", "slot", "name") == expected
    assert set(rows(written_df, "range")) == {("mine",)}


def test_empty_input_returns_empty_result(spark):
    assert assign_shards(records(spark, []), 4, "name", "bytes").count() == 0
