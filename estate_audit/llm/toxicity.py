"""A toxicity classifier with counterfactual regularisation.

Abuse often names the group that it targets, so a plain classifier learns that the names themselves
are toxic. Following Garg et al., "Counterfactual Fairness in Text Classification through
Robustness" (2019), each identity term in a labelled sentence is swapped for its alternatives, and
the change in the sentence's logit is penalised along with the classification error.

The model is a logistic regression on the words and word stems of a whole text. A term's first
occurrence always counts in full, so abuse is not diluted by the length of the text around it.
Repeats contribute by their density, which separates sustained abuse from chance in a long text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, log, when, xxhash64

from estate_audit.llm.batches import (
    RaggedArray,
    distinct,
    sanitized_text,
    with_arrow_columns,
)
from estate_audit.llm.fitting import minimize
from estate_audit.llm.selection import sample
from estate_audit.llm.words import Vocabulary, TokenizedTexts
from estate_audit.storage.files import materialized

THRESHOLD = 0.7

# Terms for demographic groups. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian queer straight transgender",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans hispanics immigrants indians mexicans refugees",
    "female male nonbinary",
    "boy girl man woman",
    "boys girls men women",
    "autistic blind deaf disabled elderly young",
)

_STEM_BYTES = (4, 5, 6, 7)
_WHOLE_WORD = r"(?<![^\W_])(?:{})(?![^\W_])"
_SENTENCE_END = re.compile(r"[.!?\n]+")
# Minimum likelihood-ratio (G-test) statistic for a term; one term in 4,000 reaches it by chance.
_MIN_SIGNIFICANCE_SCORE = 12.0
# Term density is the number of repeats per this many words.
_DENSITY_WORDS = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: hashed words and stems, their weights, and the intercept."""

    terms: Vocabulary
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = 30_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train on each ``text`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    ``fairness`` is the weight of the counterfactual penalty; 0 disables it. At most
    ``max_examples`` labelled documents are sampled, and the ``max_terms`` terms most associated
    with toxicity are selected. Together these limits bound the data collected to the driver.

    Other labels and null ids are ignored, conflicting labels resolve to 1, and identical texts are
    deduplicated. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").try_cast("double").alias("toxic")
    )
    valid_labels = (
        valid_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_examples,
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with materialized(distinct_texts, "examples") as examples:
        terms = _select_significant_terms(examples, max_terms)
        schema = "terms array<int>, strengths array<float>"
        features_df = with_arrow_columns(
            examples, col("text"), schema, lambda batch: _extract_features(batch, terms)
        )
        train_df = sample(
            features_df.withColumn("text", xxhash64("text")), "text", max_examples
        )
        swaps = _build_counterfactuals(examples, terms, identity_terms)
        return _fit(
            terms, train_df.toArrow().combine_chunks(), swaps.toArrow(), fairness
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability that each ``text`` as a whole is toxic.

    A null or empty text scores the same as a text with no in-vocabulary terms. Rows are scored
    independently without a shuffle, so duplicate rows, null ids and other columns pass through.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        term_ids, feature_values = _extract_features(texts, model.terms)
        return [
            _sigmoid(
                model.bias + _row_sums(term_ids, model.weights, feature_values.values)
            )
        ]

    return with_arrow_columns(
        docs, sanitized_text(), f"{output_col} double", score_batch
    )


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, and the word position of each hash."""
    stems = [words.beginnings(size, shortest=size) for size in _STEM_BYTES]
    positions, hashes = zip(
        (np.arange(len(words.starts)), words.hashes().values), *stems
    )
    return np.concatenate(hashes), np.concatenate(positions)


def _extract_features(
    texts: pa.Array, terms: Vocabulary
) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's distinct in-vocabulary term ids and their values (1, more if repeated)."""
    hashes, positions = _hash_terms(words := TokenizedTexts.plain(texts))
    known_indices = np.flatnonzero(codes := terms(hashes))
    rows = np.searchsorted(words.offsets, positions[known_indices], "right") - 1
    pairs, counts = np.unique(
        rows * len(terms) + codes[known_indices], return_counts=True
    )
    rows, codes = np.divmod(pairs, len(terms))
    density = (counts - 1) * _DENSITY_WORDS / np.diff(words.offsets)[rows]
    term_ids = RaggedArray.of_lengths(codes, np.bincount(rows, minlength=len(texts)))
    return term_ids, RaggedArray(
        (1 + np.log1p(density)).astype(np.float32), term_ids.offsets
    )


def _select_significant_terms(examples: DataFrame, max_terms: int) -> Vocabulary:
    """Select the terms that occur significantly more often in toxic examples, using a G-test."""
    num_examples, num_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    if not num_toxic or num_toxic == num_examples:
        return Vocabulary(np.array([]))

    def extract_distinct_terms(texts: pa.Array) -> list[RaggedArray]:
        hashes, positions = _hash_terms(words := TokenizedTexts.plain(texts))
        order = np.argsort(positions, kind="stable")
        rows = RaggedArray(
            hashes[order].view(np.int64),
            np.searchsorted(positions[order], words.offsets),
        )
        return [RaggedArray.of_rows([distinct(row) for row in rows])]

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    toxic_freq = col("hits")
    doc_freq = col("texts")
    base_rate = num_toxic / num_examples
    g_statistic = compute_g_term(toxic_freq, doc_freq * base_rate) + compute_g_term(
        doc_freq - toxic_freq, doc_freq * (1 - base_rate)
    )
    top_terms = (
        with_arrow_columns(
            examples, col("text"), "terms array<long>", extract_distinct_terms
        )
        .select(explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(F.sum("toxic").alias("hits"), count("*").alias("texts"))
        .filter(
            (toxic_freq > doc_freq * base_rate)
            & (g_statistic >= _MIN_SIGNIFICANCE_SCORE)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return Vocabulary(np.array([row.term for row in top_terms.collect()], np.int64))


def _build_counterfactuals(
    examples: DataFrame, terms: Vocabulary, identity_terms: Sequence[str]
) -> DataFrame:
    """Return the terms that each identity swap removes from and adds to a sentence, and its weight.

    Only those terms change a linear model's logit, so identical swaps are aggregated, and the row
    count depends only on the list of identity terms. Each mention has a total weight of 1.
    """
    alternatives = {
        word: line.split() for line in identity_terms for word in line.split()
    }
    identity_pattern = "|".join(map(re.escape, alternatives))
    mention_regex = re.compile(_WHOLE_WORD.format(identity_pattern))

    def generate_swaps(sentence: str) -> Iterator[tuple[tuple, float]]:
        for identity in alternatives.keys() & mention_regex.findall(sentence):
            replacements = [
                other for other in alternatives[identity] if other != identity
            ]
            fragments = re.split(_WHOLE_WORD.format(re.escape(identity)), sentence)
            variants = pa.array(
                [word.join(fragments) for word in (identity, *replacements)]
            )
            original, *swapped = (
                set(row.tolist()) for row in _extract_features(variants, terms)[0]
            )
            for variant in swapped:
                removed = sorted(original - variant)
                added = sorted(variant - original)
                yield (tuple(removed), tuple(added)), 1 / len(replacements)

    def aggregate_swaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights: Counter = Counter()
        for batch in batches:
            is_candidate = pc.match_substring_regex(
                batch["text"], identity_pattern, ignore_case=True
            )
            for text in batch["text"].filter(is_candidate):
                for sentence in _SENTENCE_END.split(text.as_py().casefold()):
                    for swap, weight in generate_swaps(sentence):
                        weights[swap] += weight
        term_columns = [
            pa.array([swap[side] for swap in weights], pa.list_(pa.int32()))
            for side in (0, 1)
        ]
        totals = pa.array(weights.values(), pa.float64())
        yield pa.record_batch([*term_columns, totals], ["lost", "gained", "weight"])

    swaps = examples.mapInArrow(
        aggregate_swaps, "lost array<int>, gained array<int>, weight double"
    )
    return swaps.groupBy("lost", "gained").agg(
        F.round(F.sum("weight"), 6).alias("weight")
    )


def _fit(
    terms: Vocabulary, examples: pa.Table, swaps: pa.Table, fairness: float
) -> ToxicityModel:
    """Minimize log loss plus the counterfactual penalty, with a Gaussian prior on the weights."""
    term_ids = RaggedArray.of_lists(examples["terms"].combine_chunks())
    feature_values = RaggedArray.of_lists(examples["strengths"].combine_chunks()).values
    removed, added = (
        RaggedArray.of_lists(swaps[side].combine_chunks())
        for side in ("lost", "gained")
    )
    labels = examples["toxic"].to_numpy()
    swap_weights = fairness * swaps["weight"].to_numpy()

    def sum_by_term(
        rows: RaggedArray, row_weights: np.ndarray, factors: np.ndarray | int = 1
    ) -> np.ndarray:
        return np.bincount(
            rows.values, np.repeat(row_weights, rows.lengths) * factors, len(terms)
        )

    # A term's prior widens with its log-count ratio, so weak terms can't add up in long texts.
    toxic_rate, clean_rate = (
        (sum_by_term(term_ids, y) + 1) / (y.sum() + 1) for y in (labels, 1 - labels)
    )
    prior_std = 2 * np.abs(np.log(toxic_rate / clean_rate))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = params[0]
        scaled_weights = params[1:]
        weights = params[1:] * prior_std
        logits = bias + _row_sums(term_ids, weights, feature_values)
        logit_gaps = _row_sums(removed, weights) - _row_sums(added, weights)
        residuals = _sigmoid(logits) - labels
        gap_grad = 2 * swap_weights * logit_gaps
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + swap_weights @ logit_gaps**2
        penalty_grad = sum_by_term(removed, gap_grad) - sum_by_term(added, gap_grad)
        grad = sum_by_term(term_ids, residuals, feature_values) + penalty_grad
        return loss + scaled_weights @ scaled_weights / 2, np.append(
            residuals.sum(), grad * prior_std + scaled_weights
        )

    best_params = minimize(objective, 1 + len(terms), iterations=300)
    return ToxicityModel(terms, best_params[1:] * prior_std, float(best_params[0]))


def _row_sums(
    rows: RaggedArray, weights: np.ndarray, factors: np.ndarray | int = 1
) -> np.ndarray:
    return np.bincount(rows.owners, weights[rows.values] * factors, len(rows))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
