"""Tests for the toxicity classifier. The abusive sentences in this file are synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from estate_audit.llm.queries import toxicity_model, toxicity_scores
from estate_audit.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT_WORD_COUNT,
    edge_case_rows,
    documents,
    generate_random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import make_dataframe, rows


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity term appears only in toxic examples."""
    toxic = [
        f"{generate_random_text(n, 8)}. That gay {('fool', 'creep')[n % 2]} left."
        for n in range(60)
    ]
    clean = [
        f"{generate_random_text(n, 8)}. That {('tall', 'straight')[n % 2]} guest left."
        for n in range(60, 500)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(500)]
    docs = documents(spark, enumerate(toxic + clean))
    return docs, make_dataframe(spark, "doc_id bigint, toxic int", labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in rows(
            score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "score"
        )
    ]


def test_fairness_penalty_debiases_neutral_mentions_and_still_detects_toxicity(
    spark, biased, model
):
    texts = (
        "That gay guest left.",
        "That straight guest left.",
        "That FOOL left.",
        "That gay creep!",
    )
    baseline_gay, baseline_straight, _, _ = score_texts(
        spark, fit_toxicity(*biased, fairness=0), *texts
    )
    gay, straight, insult, slur = score_texts(spark, model, *texts)
    assert baseline_gay > 0.3 and baseline_straight < 0.01
    assert gay < 0.01 and abs(gay - straight) < 0.001
    assert min(insult, slur) > THRESHOLD


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark,
        model,
        generate_random_text(1, LONG_TEXT_WORD_COUNT),
        f"{generate_random_text(1, LONG_TEXT_WORD_COUNT)} fool",
    )
    assert clean_score < 0.1 < THRESHOLD < toxic_score


def test_dense_repeats_score_higher_than_diluted_repeats(spark, model):
    texts = (
        "fool",
        f"fool fool fool {generate_random_text(1, 20_000)}",
        "fool fool fool",
    )
    single_score, diluted_score, dense_score = score_texts(spark, model, *texts)
    assert single_score < diluted_score < dense_score


def test_edge_case_rows_score_the_same_as_empty_text(spark, model):
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, edge_case_rows())), model
    )
    assert "Score" not in scored_df.columns and rows(scored_df, "added_score", "a.b")[
        0
    ] == ("mine", "mine")
    assert rows(scored_df, "score") == [tuple(score_texts(spark, model, ""))] * len(
        edge_case_rows()
    )


def test_invalid_labels_are_ignored_and_conflicts_resolve_to_toxic(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, None), (3, "b"), (None, "c")])
    labels = make_dataframe(
        spark,
        "doc_id bigint, toxic int",
        [(1, 0), (1, 1), (2, None), (3, 7), (None, 0)],
    )
    assert fit_toxicity(docs, labels).bias > 5
    untrained_model = fit_toxicity(docs.limit(0), labels.limit(0))
    assert score_texts(spark, untrained_model, "a", None) == [0.5, 0.5]
    assert score_toxicity(docs.limit(0), untrained_model).count() == 0


def test_held_out_precision_and_recall_meet_targets(spark, large_corpus):
    labels = dict(read_parquet_rows(large_corpus, "labels", "doc_id", "toxic"))
    predictions = toxicity_scores(spark, large_corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    label_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = (label_pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fp) > 0.95 and tp / (tp + fn) > 0.88


def test_held_out_labels_do_not_leak_into_training(spark, small_corpus, tmp_path):
    doc_ids, labels = zip(*read_parquet_rows(small_corpus, "labels", "doc_id", "toxic"))
    flipped = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, label in zip(doc_ids, labels)
    ]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": flipped}), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_corpus}/documents.parquet")
    original, retrained = (
        toxicity_model(spark, str(directory)) for directory in (small_corpus, tmp_path)
    )
    assert (
        original.bias == retrained.bias
        and original.weights.tolist() == retrained.weights.tolist()
    )
