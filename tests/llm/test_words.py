import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from estate_audit.llm import batches, selection
from estate_audit.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    Vocabulary,
    TokenizedTexts,
)
from tests.llm.corpora import documents
from tests.support import rows

TEXTS = st.lists(
    st.text("aAbÉé0 \t\n\x0b\x1c\x00\xa0.-_😀", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    for translation, word_pattern in (
        (WHITESPACE_TRANSLATION, rb"\S+"),
        (PUNCTUATION_TRANSLATION, rb"[0-9a-z\x80-\xff]+"),
    ):
        expected = [re.findall(word_pattern, text.encode().lower()) for text in texts]
        hashes = TokenizedTexts.of(pa.array(texts), translation).hashes()
        assert hashes.lengths.tolist() == [len(words) for words in expected]
        pairs = set(zip(sum(expected, []), hashes.values.tolist()))
        assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_plain_tokenization_ignores_case_width_and_punctuation():
    texts = pa.array(["“Straße”—ＡＢＣ, Привет! 日本", "STRASSE abc привет 日 本"])
    left, right = TokenizedTexts.plain(texts).hashes()
    assert len(left) == 5 and left.tolist() == right.tolist()


def test_vocabulary_maps_known_hashes_to_ids_and_unknown_hashes_to_zero():
    vocab = Vocabulary(np.array([2**63 + 5, 7, 7], np.uint64))
    assert vocab(np.array([7, 8, 2**63 + 5, 2**63 + 6], np.uint64)).tolist() == [
        1,
        0,
        2,
        0,
    ]
    assert Vocabulary(np.array([]))(np.array([7], np.uint64)).tolist() == [0]


def test_slices_are_bounded_and_cover_every_row(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    texts = pa.array(["1234", None, "1234", "x" * 50, "", "1234"])
    assert batches.slice_bounds(texts) == [(0, 3), (3, 5), (5, 6)]
    assert batches.slice_bounds(texts[:0]) == []


def test_arrow_udf_appears_once_in_filtered_plan(spark):
    df = batches.with_arrow_columns(
        spark.range(3), col("id"), "a long, b long", lambda x: [x, x]
    )
    filtered_df = df.filter("a > 0")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert rows(filtered_df) == [(1, 1, 1), (2, 2, 2)]


def test_exclude_ids_omits_broadcast_hint_above_threshold(spark, monkeypatch):
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids = documents(spark, [(1, "")] * 2)
    for threshold, expect_broadcast in ((1, True), (0, False)):
        monkeypatch.setattr(selection, "BROADCAST_IDS", threshold)
        remaining_df = selection.exclude_ids(docs, ids)
        assert (
            "broadcast" in remaining_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
        assert rows(remaining_df) == [(None, "c"), (2, "b")]
