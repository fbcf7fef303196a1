"""Vectorized shingling and SuperMinHash signatures for batches of documents.

Implements Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity
Estimation" (2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from estate_audit.llm.batches import RaggedArray, distinct
from estate_audit.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, mix_hash64

_EMPTY = np.iinfo(np.uint64).max
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Limits how many elements have their permutations in memory at once.
_ELEMENT_BATCH_SIZE = 4_096


def shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``size`` words.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``size`` words yields one shingle, and a text without words yields none.
    """
    words = TokenizedTexts.of(texts, WHITESPACE_TRANSLATION).hashes()
    padding = np.zeros(size, np.uint64)
    padded = np.concatenate([part for row in words for part in (row, padding)])
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        hashes *= np.uint64(_GOLDEN_RATIO)
        hashes += padded[offset : offset + len(hashes)]
    starts = words.offsets[:-1] + size * np.arange(len(words))
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    segments = zip(starts.tolist(), counts.tolist())
    return RaggedArray.of_rows(
        [distinct(hashes[start : start + count]) for start, count in segments]
    )


def signatures(sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Return one signature per set. The fraction of matching slots estimates Jaccard similarity.

    Each element assigns the ranks 0 to ``num_slots - 1``, each plus a random fraction, to the slots
    by its own random permutation, and each slot keeps its minimum. Since an element uses each rank
    only once, minima are spread more evenly across elements than with independent hashes, which
    lowers the variance. Ranks are assigned lowest first, so a set is done once no slot is empty.
    """
    result = np.full((len(sets), num_slots), _EMPTY)
    slot_indices, values = _draw_shuffle_step(sets.values, 0, num_slots)
    np.minimum.at(result.ravel(), sets.owners * num_slots + slot_indices, values)

    incomplete_rows = np.flatnonzero(
        (result.max(axis=1) == _EMPTY) & (sets.lengths > 0)
    )
    incomplete_rows = incomplete_rows[np.argsort(sets.lengths[incomplete_rows])]
    batch_ids = np.cumsum(sets.lengths[incomplete_rows]) // _ELEMENT_BATCH_SIZE
    for rows in np.split(incomplete_rows, np.flatnonzero(np.diff(batch_ids)) + 1):
        if len(rows):
            result[rows] = _fill_signature_slots(
                RaggedArray.of_rows([sets[row] for row in rows]), num_slots
            )
    return result


def band_keys(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a signed 64-bit key, salted by the band index."""
    banded = signature_rows.reshape(len(signature_rows), num_bands, -1)
    keys = mix_hash64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for i in range(banded.shape[2]):
        keys = mix_hash64(keys + banded[:, :, i])
    return keys.view(np.int64)


def _fill_signature_slots(sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Advance a Fisher-Yates shuffle per element, one rank at a time, until no slot is empty.

    The sets are of similar size, so their signatures complete at about the same rank.
    """
    result = np.full((len(sets), num_slots), _EMPTY)
    elements = sets.values
    row_offsets = sets.owners * num_slots
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    permutation_offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        swap_indices, values = _draw_shuffle_step(elements, rank, num_slots)
        swap_indices += permutation_offsets
        np.minimum.at(
            result.ravel(), row_offsets + permutations.take(swap_indices), values
        )
        permutations[swap_indices] = permutations[rank::num_slots].copy()
        if result.max() != _EMPTY:
            break
    return result


def _draw_shuffle_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per element, a swap index >= ``rank`` and the rank plus a 40-bit random fraction."""
    random_bits = mix_hash64(elements + np.uint64((rank + 1) * _GOLDEN_RATIO % 2**64))
    swap_indices = rank + (
        (random_bits >> np.uint64(40)).view(np.int64) * (num_slots - rank) >> 24
    )
    return swap_indices, random_bits & np.uint64(2**40 - 1) | np.uint64(rank << 40)
