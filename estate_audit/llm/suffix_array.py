"""Suffix array search for token n-grams shared across pages."""

from __future__ import annotations

from functools import reduce

import numpy as np

from estate_audit.llm.batches import RaggedArray

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start positions, sorted by the first ``depth`` tokens, and their interval ids.

    Suffixes that share that prefix form an interval and stay in text order; interval ids start at
    0. Sorting uses prefix doubling (Manber and Myers, 1993). A suffix in a singleton interval is
    already in its final position, so each round sorts only the suffixes that are still tied.
    """
    order = np.arange(len(tokens))
    rank = np.zeros(len(tokens) + 1, np.int64)
    tied = order.copy()
    keys = tokens
    prefix_length = 1
    while len(tied):
        permutation = np.argsort(keys, kind="stable")
        order[tied], keys = order[tied][permutation], keys[permutation]
        is_first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_first[:-1], tied + 1, 0))
        if prefix_length >= depth:
            break
        tied = tied[~(is_first[:-1] & is_first[1:])]
        step = min(prefix_length, depth - prefix_length)
        keys = rank[order[tied]] * len(rank) + rank.take(
            order[tied] + step, mode="clip"
        )
        prefix_length += step
    return order, np.cumsum(np.diff(rank[order], prepend=1) > 0)


class NgramIntervals:
    """Distinct n-grams of ``length`` tokens, as suffix intervals that cross no page boundary."""

    def __init__(self, pages: RaggedArray, length: int):
        self._offsets = pages.offsets
        self._length = length
        separators = -1 - np.arange(len(pages))
        self._tokens = np.insert(
            pages.values.astype(np.int64), pages.offsets[1:], separators
        )
        order, interval_ids = suffix_array(self._tokens, length)
        page_ids = np.repeat(np.arange(len(pages)), pages.lengths + 1)[order]
        fits_in_page = order + length <= pages.offsets[1:][page_ids] + page_ids
        self._starts = order[fits_in_page]
        self._page = page_ids[fits_in_page]
        self._is_first = np.diff(interval_ids[fits_in_page], prepend=-1) > 0
        self._run = np.cumsum(self._is_first) - 1

    def holders(self, page_mask: np.ndarray) -> np.ndarray:
        """Return each n-gram's document frequency among the pages selected by ``page_mask``."""
        is_new_page = self._is_first | (np.diff(self._page, prepend=-1) != 0)
        ngram_ids = self._run[is_new_page & page_mask[self._page]]
        return np.bincount(ngram_ids, minlength=np.count_nonzero(self._is_first))

    @property
    def starts(self) -> np.ndarray:
        """The start offset of one occurrence of each n-gram in the pages' flattened tokens."""
        return (self._starts - self._page)[self._is_first]

    def around(self, counts: np.ndarray) -> RaggedArray:
        """Return the maximum count of the n-grams covering each token, or 1 if there are none."""
        counts_by_start = np.ones(len(self._tokens), np.int32)
        counts_by_start[self._starts] = counts[self._run]
        max_counts = counts_by_start.copy()
        for shift in range(1, self._length):
            np.maximum(
                max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:]
            )
        return RaggedArray(max_counts[self._tokens >= 0], self._offsets)


def page_counts(pages: RaggedArray, length: int) -> RaggedArray:
    """Return the maximum page count of the n-grams of ``length`` tokens covering each token.

    Any longer shared sequence consists of such n-grams, so a count above 1 means that the token is
    in a duplicate span of at least that length. Duplicates within one page don't count. Token ids
    must be non-negative.
    """
    ngrams = NgramIntervals(pages, length)
    return ngrams.around(ngrams.holders(np.ones(len(pages), bool)))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` token hashes to 64 bits by combining two shorter n-grams."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        mixed += hashes[step:]
        hashes = mixed
        current_length = current_length + step
    return hashes


def minimizers(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash within each n-gram of ``length`` token hashes.

    k is just over half of ``length``. Equal n-grams share a minimizer, as do most adjacent ones, so
    there are far fewer distinct minimizers than n-grams (Schleimer, Wilkerson and Aiken, 2003).
    """
    if len(hashes) < length:
        return hashes[:0]
    k = length // 2 + 1
    num_ngrams = len(hashes) - length + 1
    kgram_hashes = ngram_hashes(hashes, k)
    return reduce(
        np.minimum, (kgram_hashes[i : i + num_ngrams] for i in range(length - k + 1))
    )
