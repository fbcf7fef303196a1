import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from estate_audit.llm.byte_bpe import SPLIT_PATTERN, Encoder, Vocabulary, decode, encode
from estate_audit.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000aAsé日1²'.!_😀\u0301",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def by_ranks(tokenizer_dir):
    lines = map(
        bytes.split,
        Path(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoders(vocabulary, tokenizer_dir):
    return Encoder(vocabulary), Encoder(
        Vocabulary.from_json(f"{tokenizer_dir}/byte_bpe_50k.json")
    )


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(encoders, by_ranks, texts):
    for encoder in encoders:
        assert [ids.tolist() for ids in encoder(pa.array(["x", *texts])[1:])] == [
            *map(by_ranks, texts)
        ]


def test_trailing_whitespace_encoding_is_independent_of_next_text(encoders, by_ranks):
    texts = ["a\n\n", "0"]
    for encoder in encoders:
        assert [ids.tolist() for ids in encoder(pa.array(texts))] == [
            *map(by_ranks, texts)
        ]


def test_offsets_match_tokenizers_library(spark, vocabulary, tokenizer_dir):
    texts = ["Größe  😀 日本語\n\n it's", "", "a"]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.post_processor = None
    actual = rows(
        encode(documents(spark, enumerate(texts)), vocabulary),
        "doc_id",
        "token_starts",
        "token_ends",
    )
    assert [list(zip(*offsets)) for _, *offsets in actual] == [
        tokenizer.encode(t).offsets for t in texts
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    actual = rows(
        decode(encode(docs, vocabulary), vocabulary), "text", "decoded_text", "row"
    )
    assert len(actual) == len(edge_case_rows())
    assert all(
        (decoded, passthrough) == (text or "", "mine")
        for text, decoded, passthrough in actual
    )
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_decode_handles_truncated_characters_and_unknown_ids(
    spark, vocabulary, by_ranks
):
    token_id_lists = [
        by_ranks("a😀")[:-1],
        None,
        [],
        [64, None],
        [-1],
        [len(vocabulary)],
    ]
    encoded = spark.createDataFrame(
        enumerate(token_id_lists), "n int, token_ids array<int>"
    ).coalesce(1)
    actual = rows(decode(encoded, vocabulary), "n", "decoded_bytes", "decoded_text")
    assert [row[1:] for row in actual] == [
        (b"a\xf0\x9f\x98", "a\ufffd"),
        *[(b"", "")] * 2,
        *[(None, None)] * 3,
    ]


def test_rejects_lossy_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="lossless"):
        Vocabulary.from_json(f"{tokenizer_dir}/word_bpe_49k.json")


def test_corpus_digests_match_reference(spark, small_corpus, by_ranks):
    def compute_digests(doc_id, text):
        ids = np.array(by_ranks(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids.tobytes(), text.encode())),
        )

    expected = sorted(
        compute_digests(*row)
        for row in read_parquet_rows(small_corpus, "documents", "doc_id", "text")
    )
    assert rows(bpe_round_trip(spark, small_corpus)) == expected
