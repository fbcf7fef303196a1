import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from estate_audit.llm.batches import RaggedArray
from estate_audit.llm.cgk import PassageIndex, Walk, fewest_edits
from estate_audit.llm.decontamination import (
    LeakageConfig,
    drop_contaminated,
    find_leaks,
)
from estate_audit.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    LONG_TEXT_WORD_COUNT,
    edge_case_rows,
    documents,
    generate_random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import make_dataframe, rows


def reference_min_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = rng.getrandbits(32)
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return words


def benchmark(spark, items):
    return make_dataframe(spark, "item_id bigint, text string", items)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert fewest_edits(item, text) == reference_min_edit_distance(item, text)


def test_cgk_walk_usually_realigns_after_deletion():
    rng = np.random.default_rng(0)
    words = rng.integers(2**32, size=200, dtype=np.uint32)
    match_rates = []
    for _ in range(100):
        original, shifted, unrelated = np.array(
            [*Walk.draw(60, rng).embed(words, np.array([0, 1, 100]), 60)]
        ).T
        match_rates.append(
            [(original == shifted).mean(), (original == unrelated).mean()]
        )
    assert np.mean(match_rates, axis=0).tolist() == pytest.approx([0.8, 0], abs=0.1)


@pytest.mark.parametrize("share", [0.1, 0.2])
def test_index_meets_recall_at_edit_threshold_without_false_positives(share):
    rng = random.Random(0)

    def generate_words(count):
        return [rng.getrandbits(32) for _ in range(count)]

    def to_ragged_array(texts):
        return RaggedArray.of_rows([np.array(text, np.uint32) for text in texts])

    items = [generate_words(rng.randint(5, 90)) for _ in range(400)]
    index = PassageIndex(to_ragged_array(items), share, recall=0.95)
    for edits_per_word, min_recall in ((0, 1), (share, 0.93), (3 * share, 0)):
        copies = [
            apply_random_edits(item, int(edits_per_word * len(item)), rng)
            for item in items
        ]
        texts = [
            generate_words(rng.randint(0, 30))
            + copy
            + generate_words(rng.randint(0, 30))
            for copy in copies
        ]
        matches = index.matches(to_ragged_array(texts))
        assert len(matches) >= min_recall * len(items)
        for (text_idx, item_idx), edits in matches.items():
            max_edits = share * len(items[item_idx]) + 1e-9
            assert (
                edits
                == reference_min_edit_distance(items[item_idx], texts[text_idx])
                <= max_edits
            )


def test_matches_very_long_item_with_full_edit_distance():
    rng = random.Random(1)
    item = [rng.getrandbits(32) for _ in range(3_000)]
    item_row, edited_row = (
        RaggedArray.of_rows([np.array(w, np.uint32)])
        for w in (item, apply_random_edits(item, 300, rng))
    )
    assert (
        250 < PassageIndex(item_row, 0.1, recall=0.95).matches(edited_row)[0, 0] <= 300
    )


@pytest.mark.parametrize("index_words", [45, 1_000])
def test_finds_leaks_regardless_of_benchmark_batch_size(spark, index_words):
    text_a, text_b, text_c = (
        generate_random_text(seed, 20) for seed in (101, 102, 103)
    )
    items = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (None, text_c),
        (4, None),
        (5, ""),
        (6, text_a[:20]),
    ]
    overlapping_rows = [
        (
            10,
            f"{generate_random_text(1, LONG_TEXT_WORD_COUNT)} “{text_a.upper().replace(' ', ', ')}”{text_b}",
        ),
        (11, text_c),
        (12, text_a[:70]),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_rows() + overlapping_rows))
    actual = rows(
        find_leaks(
            docs, benchmark(spark, items), LeakageConfig(index_words=index_words)
        ),
        "doc_id",
        "leaks",
        "more_leaks",
    )
    assert len(actual) == docs.count()
    assert [row for row in actual if row[1]] == [
        (10, [(1, 0), (2, 0)], "mine"),
        (11, [(None, 0)], "mine"),
    ]


@pytest.mark.parametrize("index_words", [400, 10_000])
def test_excerpt_of_long_item_is_reported_as_single_leak(spark, index_words):
    item = generate_random_text(104, 300).split()
    excerpts = [item[start : start + 96] for start in (0, 1, 33, 170, 204)]
    reworded = [
        "other" if pos % 16 == 0 else word for pos, word in enumerate(item[64:192])
    ]
    passages = [*excerpts, item, reworded, item[100:140]]
    texts = [
        f"{generate_random_text(n, 20)} {' '.join(passage)} {generate_random_text(50, 20)}"
        for n, passage in enumerate(passages)
    ]
    result = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, [(7, " ".join(item))]),
        LeakageConfig(index_words=index_words),
    )
    assert [leaks for _, leaks in rows(result, "doc_id", "leaks")] == [
        *[[(7, 0)]] * 6,
        [(7, 4)],
        [],
    ]


def test_excerpt_matching_is_independent_of_start_offset(spark):
    item = [f"word{pos}" for pos in range(200)]
    leaks_by_size = {82: [(7, 0)], 64: [(7, 0)], 58: [(7, 6)], 57: []}
    excerpts = [
        item[start : start + size]
        for size in leaks_by_size
        for start in range(len(item) - size + 1)
    ]
    texts = [
        f"{generate_random_text(n, n % 20)} {' '.join(excerpt)} {generate_random_text(50, 9)}"
        for n, excerpt in enumerate(excerpts)
    ]
    result = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, [(7, " ".join(item))])
    )
    expected = [leaks_by_size[len(excerpt)] for excerpt in excerpts]
    assert [leaks for _, leaks in rows(result, "doc_id", "leaks")] == expected


def test_excerpt_matching_meets_recall_at_edit_threshold():
    rng = random.Random(2)
    item = [rng.getrandbits(32) for _ in range(400)]
    copies = [
        np.array(apply_random_edits(item[start : start + 64], 6, rng), np.uint32)
        for start in range(337)
    ]
    index = PassageIndex(
        RaggedArray.of_rows([np.array(item, np.uint32)]), 0.1, 0.95, excerpt=64
    )
    assert (
        len(index.matches(RaggedArray.of_rows([np.pad(copy, 20) for copy in copies])))
        >= 0.93 * 337
    )


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, generate_random_text(1, 9)), (2, None)])
    )
    items = benchmark(spark, [(1, generate_random_text(1, 9))])
    assert rows(drop_contaminated(docs, items)) == rows(docs)[1:]
    assert rows(drop_contaminated(docs, items.limit(0))) == rows(docs)
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_corpus_leaks_match_exact_substring_search(spark, medium_corpus):
    def read_normalized_texts(table, id_column):
        return [
            (n, " ".join(re.findall(r"\w+", t.casefold())))
            for n, t in read_parquet_rows(medium_corpus, table, id_column, "text")
        ]

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, ",".join(str(item_id) for item_id, item in items if item in text))
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    ]
    assert rows(benchmark_leaks(spark, medium_corpus), "doc_id", "items") == expected
    assert sum(bool(leaked_ids) for _, leaked_ids in expected) > 10
