"""Tests for secret detection and redaction. All credentials in this file are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from estate_audit.llm import crf
from estate_audit.llm.queries import secret_spans
from estate_audit.llm.secret_examples import generate_synthetic_examples
from estate_audit.llm.secret_scan import (
    default_tagger,
    find_secrets,
    fit_secret_tagger,
    redact_secrets,
)
from tests.llm.corpora import (
    LONG_TEXT_WORD_COUNT,
    edge_case_rows,
    documents,
    generate_random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import rows

FAKE_SECRET = "Zq3xV8bN1mK7pL0wR5tY2uI9oA4sD6fG3hJc"


def score_all_paths(emissions, transitions):
    def score_path(tags):
        transition_score = sum(
            transitions[pair] for pair in pairwise((crf.OUTSIDE, *tags, crf.OUTSIDE))
        )
        return transition_score + sum(row[tag] for row, tag in zip(emissions, tags))

    return {tags: score_path(tags) for tags in product(crf.TAGS, repeat=len(emissions))}


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4, 7, 8])
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(length, 3))
    transitions = rng.normal(size=(3, 3))
    transitions[crf.OUTSIDE, crf.INSIDE] = -np.inf
    path_scores = score_all_paths(emissions, transitions)
    assert tuple(crf.viterbi(emissions, transitions)) == max(
        path_scores, key=path_scores.get
    )
    if length:
        expected_log_z = np.logaddexp.reduce(list(path_scores.values()))
        expected_marginals = sum(
            np.exp(score - expected_log_z) * np.eye(3)[list(tags)]
            for tags, score in path_scores.items()
        )
        log_z, marginals, transition_counts = crf.marginals(
            np.tile(emissions, (2, 1)), np.array([length] * 2), transitions
        )
        assert np.isclose(log_z, 2 * expected_log_z) and np.allclose(
            marginals, np.tile(expected_marginals, (2, 1))
        )
        assert np.isclose(transition_counts.sum(), 2 * (length + 1))


def test_tagger_predicts_exact_spans_on_unseen_examples():
    examples = generate_synthetic_examples(1_000, seed=1)
    predictions = default_tagger().find(pa.array([text for text, _ in examples]))
    assert (
        sum(spans == expected for spans, (_, expected) in zip(predictions, examples))
        >= 970
    )


@pytest.mark.parametrize(
    "before, secret, after",
    [
        ("Größe 😀 use ", f"ghp_{FAKE_SECRET}", " to log in"),
        ("Authorization: Bearer ", FAKE_SECRET, "\nHost: example.com"),
        ("see postgres://admin:", "h7Kq2ZpX9wLm", "@db.example.com/orders now"),
        ('name = "ada"\npassphrase = "', "Tr0ub4dor3x", '"\n'),
        (
            "commit 9fceb02d0ae598e95dc970b74767f19372d61af8 by ada.1@mail.example.org",
            "",
            "",
        ),
        (
            "the token is valid, call +1 (555) 010-4477 about card 4111111111111111",
            "",
            "",
        ),
        ("incomprehensibilities " * 30 + "so%%% it&&& goes*** " * 30, "", ""),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns_without_false_positives(
    before, secret, after
):
    expected = [(len(before), len(before + secret))] if secret else []
    assert default_tagger().find(
        pa.array(["token =", before + secret + after, ""])
    ) == [[], expected, []]


def test_patterns_match_leftmost_and_drop_short_matches(spark):
    texts = [
        f"é API_KEY' : \"{'0' * 15}f\"",
        f"token=secret : {'x' * 12} to\u212aen={'x' * 12}",
        f"AKIA{'Z' * 13} AKIA{'Z' * 14} {'a' * 15}",
    ]
    actual = rows(find_secrets(documents(spark, enumerate(texts))), "doc_id", "secrets")
    assert [
        [tuple(s) for s in secrets if s.kind != "tagged"] for _, secrets in actual
    ] == [
        [("assign", 2, 30), ("hex", 14, 30)],
        [],
        [("access", 18, 36)],
    ]


def test_corpus_scan_matches_reference_regexes(spark, medium_corpus):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    actual = {row.doc_id: row for row in secret_spans(spark, medium_corpus).collect()}
    for doc_id, text in read_parquet_rows(medium_corpus, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        expected = [span for _, _, span in spans]
        assert (
            actual[doc_id].base_sha256
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(actual[doc_id].spans.split(","))
        assert expected or not actual[doc_id].spans or "TOKEN" in text
    assert sum(row.n_tagged for row in actual.values()) > 10


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    long_text = generate_random_text(1, LONG_TEXT_WORD_COUNT)
    secret_rows = [
        (8, f'{long_text} token = "{"ab12" * 10}" and ghp_{FAKE_SECRET}'),
        (9, "f" * 20),
    ]
    redacted_rows = [(8, f'{long_text} [SECRET]" and [SECRET]'), (9, "[SECRET]")]
    docs, expected = (
        with_clashing_columns(documents(spark, edge_case_rows() + extra_rows))
        for extra_rows in (secret_rows, redacted_rows)
    )
    assert redact_secrets(docs).columns == docs.columns
    assert rows(redact_secrets(docs)) == rows(expected)
    assert redact_secrets(docs.limit(0)).count() == 0


def test_tagger_learns_custom_secret_format(spark):
    snippets = [
        (f"{generate_random_text(n, 1)} door pin {1000 + 37 * n} ok", [(16, 20)])
        for n in range(40)
    ]
    labelled_df = spark.createDataFrame(
        [*snippets, (None, None)],
        "text string, secrets array<struct<start: int, end: int>>",
    )
    texts = pa.array(["my door pin 4821 ok", "in the year 4821 ok"])
    assert default_tagger().find(texts) == [[], []]
    assert fit_secret_tagger(labelled_df).find(texts) == [[(12, 16)], []]
