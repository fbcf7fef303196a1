"""Token-level secret detection with a conditional random field (CRF).

A token is a run of ASCII letters and digits, a line break or any other visible ASCII character. Its
features are its own shape, word and prefix, the shapes and words of its neighbours, and its shape
crossed with the file type.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from estate_audit.llm import crf
from estate_audit.llm.batches import RaggedArray
from estate_audit.llm.words import Vocabulary, TokenizedTexts, concat_utf8

Span = tuple[int, int]
Example = tuple[str, Sequence[Span]]

# Character class bit flags. A token's mask is the bitwise OR of its characters' flags.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_SYMBOL = 16
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_CLASSES = {
    _LOWER: ascii_lowercase,
    _UPPER: ascii_uppercase,
    _DIGIT: digits,
    _BEYOND_HEX: ascii_lowercase[6:] + ascii_uppercase[6:],
    _SYMBOL: punctuation + "\n",
}
_BYTE_TO_CLASS = bytes(
    sum(bit for bit in _CLASSES if chr(b) in _CLASSES[bit]) for b in range(256)
)
_LENGTH_CLASS = np.searchsorted([1, 3, 7, 11, 15, 19, 31, 47], np.arange(49))

# A coarse shape encodes a token's class mask and whether it directly follows the previous token.
# A full shape adds its length bucket and how often it switches between lower, upper and digits.
_NUM_COARSE_SHAPES = 2 * (2 * _SYMBOL)
_NUM_SHAPES = (_LENGTH_CLASS[-1] + 1) * 3 * _NUM_COARSE_SHAPES

_CONTEXT_WINDOW = 5
_WORD_OFFSETS = range(-_CONTEXT_WINDOW, 3)
_SHAPE_OFFSETS = range(-2, 3)
_PREFIX_BYTES, _SHORTEST_PREFIXED = 3, 16

# File-level signals: a private key header, and config-style assignment lines.
_SECRET_FILE_PATTERNS = (
    "PRIVATE KEY-----",
    r"(?m)^\s*(?:export )?[\"']?[\w.-]+[\"']? ?[:=]",
)


@dataclass(frozen=True)
class SecretTagger:
    """A CRF tagger with a word and prefix vocabulary, feature weights and transition weights."""

    lexicon: Vocabulary
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], min_count: int = 8) -> SecretTagger:
        """Train on texts labelled with the code point spans of their secrets.

        Words and prefixes seen fewer than ``min_count`` times are left out of the vocabulary, so
        the model generalises instead of memorising the secrets in the training data.
        """
        sequence = _TokenSequence(
            pa.array([text for text, _ in examples], pa.large_string())
        )
        hashes, counts = np.unique(
            np.concatenate([sequence.words, sequence.prefixes]), return_counts=True
        )
        lexicon = Vocabulary(hashes[counts >= min_count])
        templates = list(sequence.features(lexicon))
        features = np.array(
            [start + codes[sequence.places.values] for start, _, codes in templates]
        )
        tags = RaggedArray.of_rows(
            [sequence.tags(row, spans) for row, (_, spans) in enumerate(examples)]
        )
        weights, transitions = crf.fit(features, tags, size=templates[-1][1])
        return cls(lexicon, weights, transitions)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the code point spans of the secrets in each text, using Viterbi decoding."""
        sequence = _TokenSequence(texts)
        # Only differences between tags matter, and two floats are much faster to gather than three.
        relative_weights = (
            self.weights[:, crf.BEGIN :] - self.weights[:, : crf.BEGIN]
        ).astype(np.float32)
        scores = np.zeros((sequence.length, relative_weights.shape[1]), np.float32)
        scores[sequence.gaps] = -np.inf
        for start, end, codes in sequence.features(self.lexicon):
            scores += relative_weights[start:end].take(codes, axis=0, mode="clip")
        best_path = crf.viterbi(np.pad(scores, ((0, 0), (crf.BEGIN, 0))), self.steps)
        tags = RaggedArray(best_path[sequence.places.values], sequence.places.offsets)
        return [
            sequence.spans(row, row_tags) if row_tags.any() else []
            for row, row_tags in enumerate(tags)
        ]


class _TokenSequence:
    """The concatenated tokens of several texts, padded so that no feature spans two texts."""

    def __init__(self, texts: pa.Array):
        content, self._text_starts = concat_utf8(texts)
        classes = np.frombuffer(content.translate(_BYTE_TO_CLASS), np.uint8)
        alnum_classes = classes & _ALPHANUMERIC
        is_same_token = (alnum_classes[:-1] > 0) & (alnum_classes[1:] > 0)
        starts = np.flatnonzero((classes[1:] > 0) & ~is_same_token) + 1
        lengths = np.flatnonzero((classes[:-1] > 0) & ~is_same_token) + 1 - starts
        self._tokens = TokenizedTexts(
            content.lower(), starts, lengths, np.searchsorted(starts, self._text_starts)
        )
        self.words = self._tokens.hashes().values
        self._prefixed, self.prefixes = self._tokens.beginnings(
            _PREFIX_BYTES, _SHORTEST_PREFIXED
        )

        switches = np.flatnonzero(
            is_same_token & (alnum_classes[:-1] != alnum_classes[1:])
        )
        switch_counts = np.bincount(
            np.searchsorted(starts, switches, "right") - 1, minlength=len(starts)
        )
        switch_buckets = (switch_counts > 1) * (1 + (3 * switch_counts > lengths))
        class_masks = np.bitwise_or.reduceat(classes, starts)
        class_masks[class_masks & _DIGIT == 0] |= _BEYOND_HEX
        is_adjacent = starts == np.roll(starts + lengths, 1)
        length_buckets = _LENGTH_CLASS.take(lengths, mode="clip")
        self._shapes = ((length_buckets * 3 + switch_buckets) * 2 + is_adjacent) * (
            2 * _SYMBOL
        ) + class_masks

        counts = np.diff(self._tokens.offsets)
        self.length = len(starts) + _CONTEXT_WINDOW * len(texts)
        shifts = _CONTEXT_WINDOW * np.arange(len(texts))
        self.places = RaggedArray.of_lengths(
            np.arange(len(starts)) + np.repeat(shifts, counts), counts
        )
        self.gaps = (
            (self._tokens.offsets[1:] + shifts)[:, None] + np.arange(_CONTEXT_WINDOW)
        ).ravel()
        matches = (
            np.array(pc.match_substring_regex(texts, pattern), np.int64)
            for pattern in _SECRET_FILE_PATTERNS
        )
        self._file_kinds = np.repeat(
            sum(match << bit for bit, match in enumerate(matches)),
            counts + _CONTEXT_WINDOW,
        )

    def features(self, lexicon: Vocabulary) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each template's feature index range and its feature code at every position."""
        words = self._laid_out(
            lexicon(self.words), self.places.values, elsewhere=len(lexicon)
        )
        shapes = self._laid_out(self._shapes, self.places.values)
        prefixes = self._laid_out(
            lexicon(self.prefixes), self.places.values[self._prefixed]
        )
        file_type_shapes = (
            self._file_kinds * _NUM_SHAPES + shapes[_CONTEXT_WINDOW:-_CONTEXT_WINDOW]
        )
        templates = [
            *(
                (len(lexicon) + 1, words[_CONTEXT_WINDOW + offset :])
                for offset in _WORD_OFFSETS
            ),
            *(
                (_NUM_SHAPES, shapes[_CONTEXT_WINDOW + offset :])
                for offset in _SHAPE_OFFSETS
            ),
            (_NUM_COARSE_SHAPES, shapes[_CONTEXT_WINDOW:] & _NUM_COARSE_SHAPES - 1),
            (len(lexicon), prefixes[_CONTEXT_WINDOW:]),
            (_NUM_SHAPES << len(_SECRET_FILE_PATTERNS), file_type_shapes),
        ]
        start = 0
        for size, codes in templates:
            yield start, start + size, codes[: self.length]
            start += size

    def tags(self, row: int, spans: Sequence[Span]) -> np.ndarray:
        """Convert a text's spans to BIO tags. A token belongs to a span if it starts inside it."""
        starts, _ = self._code_points(row)
        tags = np.full(len(starts), crf.OUTSIDE)
        for span in spans:
            span_tags = tags[slice(*np.searchsorted(starts, span))]
            span_tags[:], span_tags[:1] = crf.INSIDE, crf.BEGIN
        return tags

    def spans(self, row: int, tags: np.ndarray) -> list[Span]:
        starts, ends = self._code_points(row)
        is_span_end = (tags != crf.OUTSIDE) & (
            np.append(tags[1:], crf.OUTSIDE) != crf.INSIDE
        )
        return list(zip(starts[tags == crf.BEGIN].tolist(), ends[is_span_end].tolist()))

    def _code_points(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of a text's tokens in code points rather than bytes."""
        text_start, text_end = self._text_starts[row : row + 2]
        token_slice = slice(*self._tokens.offsets[row : row + 2])
        content = np.frombuffer(self._tokens.content, np.uint8)[text_start:text_end]
        starts = self._tokens.starts[token_slice] - text_start
        starts -= np.searchsorted(np.flatnonzero(content & 0xC0 == 0x80), starts)
        return starts, starts + self._tokens.lengths[token_slice]

    def _laid_out(
        self, codes: np.ndarray, positions: np.ndarray, elsewhere: int = 0
    ) -> np.ndarray:
        """Scatter codes into a sequence padded on both sides, with ``elsewhere`` as fill value."""
        sequence = np.full(self.length + 2 * _CONTEXT_WINDOW, elsewhere)
        sequence[_CONTEXT_WINDOW:][positions] = codes
        return sequence
