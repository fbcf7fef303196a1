"""Vectorized tokenization and token hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from estate_audit.llm.batches import RaggedArray

SPACE = ord(" ")

# Byte translation tables that lowercase A-Z and map delimiters to spaces. Delimiters are either
# ASCII whitespace only, or all non-alphanumeric ASCII characters.
WHITESPACE_TRANSLATION = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE for b in range(256)
).lower()

_NON_ASCII_PUNCTUATION = r"[^\pL\pN\pM\x00-\x7F]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Token positions in a buffer of concatenated texts, with each text's token offset."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> TokenizedTexts:
        content, text_starts = concat_utf8(texts)
        content = content.translate(translation)
        is_token = np.frombuffer(content, np.uint8) != SPACE
        bounds = np.flatnonzero(is_token[1:] != is_token[:-1])
        starts = bounds[::2] + 1
        return cls(
            content,
            starts,
            bounds[1::2] - bounds[::2],
            np.searchsorted(starts, text_starts),
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into Unicode alphanumeric tokens after NFKC normalization and case folding.

        Each Kana or Han character is a separate token, because those scripts do not use spaces.
        """
        normalized = (
            unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
        )
        delimited = pa.array(map(str.encode, normalized), pa.large_binary()).view(
            pa.large_string()
        )
        for pattern, replacement in (
            (_NON_ASCII_PUNCTUATION, " "),
            (_UNSPACED_SCRIPTS, r" \0 "),
        ):
            delimited = pc.replace_substring_regex(delimited, pattern, replacement)
        return cls.of(delimited, PUNCTUATION_TRANSLATION)

    def hashes(self) -> RaggedArray:
        """Return the 64-bit hash of every token, with one row per text.

        Hashing is vectorized over 8-byte blocks. Long tokens are rare and are hashed individually.
        """
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        first_block = blocks[self.starts] & _LOW_BYTE_MASKS.take(
            self.lengths, mode="clip"
        )
        hashes = mix_hash64(first_block) + self.lengths.view(np.uint64)
        for index in np.flatnonzero(self.lengths > _LONG_WORD_BYTES):
            start = self.starts[index]
            hashes[index] = xxh3_64_intdigest(
                self.content[start : start + self.lengths[index]]
            )
        pending = np.flatnonzero(
            (self.lengths > 8) & (self.lengths <= _LONG_WORD_BYTES)
        )
        offset = 8
        while len(pending):
            remaining = self.lengths[pending] - offset
            block = blocks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix_hash64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
            offset = offset + 8
        return RaggedArray(hashes, self.offsets)

    def beginnings(
        self, prefix_length: int, shortest: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of tokens with at least ``shortest`` bytes."""
        indices = np.flatnonzero(self.lengths >= shortest)
        prefixes = TokenizedTexts(
            self.content,
            self.starts[indices],
            np.full(len(indices), prefix_length),
            self.offsets,
        )
        return indices, ~prefixes.hashes().values


class Vocabulary:
    """Maps known hashes to 1-based IDs in ascending order, and out-of-vocabulary hashes to 0."""

    _FILTER_BITS = 17

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self._is_possible = np.zeros(2**self._FILTER_BITS, bool)
        self._is_possible[self._first_bits(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes) + 1

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        token_ids = np.zeros(len(hashes), np.int64)
        candidates = np.flatnonzero(self._is_possible.take(self._first_bits(hashes)))
        positions = np.searchsorted(self.hashes, hashes[candidates])
        is_known = self.hashes.take(positions, mode="clip") == hashes[candidates]
        token_ids[candidates] = (positions + 1) * is_known
        return token_ids

    def _first_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._FILTER_BITS)).view(np.int64)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate non-null texts as UTF-8 and return the buffer and their start offsets.

    Each text is preceded by a space, and the buffer is padded with eight trailing spaces.
    """
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return b" ".join([b"", *encoded, b" " * 7]), starts


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
