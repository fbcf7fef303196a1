"""Detect license notices using a positional inverted index of their rare words.

The first pass computes the document frequency of each template word. The second looks up each
document's rarest template words in the postings lists, where every posting implies a candidate
start position for its template. Where several candidates agree, the template's key phrases are
verified and the passage is scored against it. Only the document frequencies are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, explode

from estate_audit.llm.batches import RaggedArray, sanitized_text, with_arrow_columns
from estate_audit.llm.license_templates import TEMPLATES, Template
from estate_audit.llm.words import PUNCTUATION_TRANSLATION, Vocabulary, TokenizedTexts

# License names that are reported wherever they occur, even outside a license notice.
MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# DuckDB reference query for ``n_words`` and per-document aggregates of ``mentions``.
MENTION_TOTALS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
mentions AS (
    SELECT doc_id, unnest(list_filter(list_transform(words, lambda word, i: {
        'place': i - 1, 'label':
        CASE WHEN word = 'mit' AND words[i + 1] = 'license' THEN 'mit'
             WHEN word = 'apache' AND words[i + 1] = 'license' THEN 'apache'
             WHEN words[i : i + 2] = ['general', 'public', 'license'] THEN 'gpl'
        END}), lambda found: found.label IS NOT NULL), recursive := true)
    FROM worded)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id
"""

_OTHER_WORD = 0

Phrase = tuple[int, ...]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a template.

    The ``anchors`` rarest words shared by the document and the template are looked up, and two of
    them must imply the same start position to within ``slack`` words. The passage must then contain
    at least ``min_score`` of the template's words in order, weighted by inverse document frequency.
    """

    anchors: int = 4
    slack: int = 6
    min_score: float = 0.65


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add the columns ``n_words``, ``mentions`` (license names) and ``licenses`` (matched notices).

    Each mention has a ``label`` and the zero-based position of its first ``word``. Each license
    also has a ``score`` of at most 1 and is reported once, at its best-scoring passage. Text is
    split on ASCII whitespace, control characters and punctuation, and only A-Z is lowercased.

    Texts are scanned in full; null or empty text has no words. Duplicate rows and null IDs are
    preserved and count toward document frequencies. Existing columns are preserved unless their
    names collide with the new ones.
    """
    phrases = [
        *mentions,
        *(part for t in templates for part in (t.text, *t.key_phrases)),
    ]
    vocab = Vocabulary(
        TokenizedTexts.of(pa.array(phrases, pa.string()), PUNCTUATION_TRANSLATION)
        .hashes()
        .values
    )
    index = _TemplateIndex(
        templates, mentions, vocab, _inverse_frequencies(docs_df, vocab), config
    )

    def scan_batch(texts: pa.Array) -> list:
        words = _encode_texts(texts, vocab)
        return [words.lengths, index.mentions(words), index.licenses(words)]

    schema = (
        "n_words long, mentions array<struct<label: string, word: long>>, "
        "licenses array<struct<label: string, word: long, score: double>>"
    )
    return with_arrow_columns(docs_df, sanitized_text(), schema, scan_batch)


class _TemplateIndex:
    """Templates encoded as word IDs, each with positional postings ordered rarest word first."""

    def __init__(
        self,
        templates: Sequence[Template],
        mentions: Mapping[str, str],
        vocab: Vocabulary,
        idf_weights: np.ndarray,
        config: MatchConfig,
    ):
        def encode(phrase: str) -> Phrase:
            return tuple(_encode_texts(pa.array([phrase]), vocab).values.tolist())

        self._weights = idf_weights
        self._matching = config
        self._mentions = {encode(phrase): label for phrase, label in mentions.items()}
        self._templates = [
            (t.label, encode(t.text), [*map(encode, t.key_phrases)]) for t in templates
        ]
        self._postings = [
            {
                word: _find_phrase_positions(np.array(template), (word,))
                for word in sorted(template, key=lambda w: -idf_weights[w])
            }
            for _, template, _ in self._templates
        ]

    def mentions(self, texts: RaggedArray) -> list[list[tuple[str, int]]]:
        matches: list[list[tuple[str, int]]] = [[] for _ in range(len(texts))]
        for phrase, label in self._mentions.items():
            positions = _find_phrase_positions(texts.values, phrase)
            for position, row in zip(positions, texts.rows_of(positions)):
                if position + len(phrase) <= texts.offsets[row + 1]:
                    matches[row].append((label, int(position - texts.offsets[row])))
        return [sorted(row, key=lambda mention: mention[1]) for row in matches]

    def licenses(self, texts: RaggedArray) -> list[list[tuple[str, int, float]]]:
        in_vocab = np.flatnonzero(texts.values)
        rows_by_word = RaggedArray.of_pairs(
            texts.values[in_vocab], texts.rows_of(in_vocab), len(self._weights)
        )
        best: list[dict[str, tuple[float, int]]] = [{} for _ in range(len(texts))]
        for (label, template, key_phrases), postings in zip(
            self._templates, self._postings
        ):
            for row in self._possible_rows(
                rows_by_word, template, key_phrases, len(texts)
            ):
                for start in self._agreed_starts(texts[row], postings):
                    score, position = self._verify(
                        texts[row], start, template, key_phrases
                    )
                    if (
                        score >= self._matching.min_score
                        and score > best[row].get(label, (0,))[0]
                    ):
                        best[row][label] = score, position
                    if score == 1:
                        break
        return [
            [(label, row[label][1], row[label][0]) for label in sorted(row)]
            for row in best
        ]

    @staticmethod
    def _possible_rows(
        rows_by_word: RaggedArray,
        template: Phrase,
        key_phrases: list[Phrase],
        num_rows: int,
    ):
        """Return rows containing all of a template's keywords, or any of its words if it has none."""
        keywords = {word for phrase in key_phrases for word in phrase}
        match_counts = np.bincount(
            np.concatenate([rows_by_word[w] for w in keywords or set(template)]),
            minlength=num_rows,
        )
        return np.flatnonzero(match_counts >= max(1, len(keywords)))

    def _agreed_starts(
        self, words: np.ndarray, postings: dict[int, np.ndarray]
    ) -> Iterator[int]:
        """Yield candidate template start positions supported by at least two anchor words."""
        anchors_by_start = defaultdict(set)
        num_anchors = 0
        for word, offsets in postings.items():
            if num_anchors < self._matching.anchors and len(
                positions := _find_phrase_positions(words, (word,))
            ):
                num_anchors += 1
                for start in (positions[:, None] - offsets).ravel().tolist():
                    anchors_by_start[start].add(word)
        starts = sorted(anchors_by_start)
        slack = self._matching.slack
        for start in starts:
            nearby_starts = starts[
                bisect_left(starts, start - slack) : bisect_right(starts, start + slack)
            ]
            if len(
                set().union(*(anchors_by_start[other] for other in nearby_starts))
            ) >= min(2, len(postings)):
                yield start

    def _verify(
        self, words: np.ndarray, start: int, template: Phrase, key_phrases: list[Phrase]
    ) -> tuple[float, int]:
        """Return the score and position of the passage at ``start``. A missing key phrase scores 0."""
        window_start = max(0, start - self._matching.slack)
        passage = words[window_start : start + len(template) + self._matching.slack]
        if not all(
            len(_find_phrase_positions(passage, phrase)) for phrase in key_phrases
        ):
            return 0.0, window_start
        matches = SequenceMatcher(
            None, template, passage.tolist(), autojunk=False
        ).get_matching_blocks()
        matched_words = [
            word
            for match in matches
            for word in template[match.a : match.a + match.size]
        ]
        score = self._weights[matched_words].sum() / self._weights[list(template)].sum()
        return float(score), window_start + matches[0].b


def _inverse_frequencies(docs_df: DataFrame, vocab: Vocabulary) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each vocabulary word over the corpus."""

    def extract_vocab_words(texts: pa.Array) -> list[RaggedArray]:
        words = _encode_texts(texts, vocab)
        in_vocab = np.flatnonzero(words.values)
        return [
            RaggedArray.of_pairs(
                words.rows_of(in_vocab), words.values[in_vocab], len(texts)
            )
        ]

    words_df = with_arrow_columns(
        docs_df.select("text"),
        sanitized_text(),
        "words array<int>",
        extract_vocab_words,
    )
    exploded_df = words_df.select(
        explode(array_append("words", _OTHER_WORD)).alias("word")
    )
    doc_freqs = np.zeros(len(vocab))
    for word, doc_count in exploded_df.groupBy("word").count().collect():
        doc_freqs[word] = doc_count
    return 1 + np.log((1 + doc_freqs[_OTHER_WORD]) / (1 + doc_freqs))


def _find_phrase_positions(words: np.ndarray, phrase: Phrase) -> np.ndarray:
    positions = np.flatnonzero(
        words[: max(0, len(words) - len(phrase) + 1)] == phrase[0]
    )
    for offset in range(1, len(phrase)):
        positions = positions[words[positions + offset] == phrase[offset]]
    return positions


def _encode_texts(texts: pa.Array, vocab: Vocabulary) -> RaggedArray:
    word_hashes = TokenizedTexts.of(texts, PUNCTUATION_TRANSLATION).hashes()
    return RaggedArray(vocab(word_hashes.values), word_hashes.offsets)
