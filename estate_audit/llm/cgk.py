"""Find passages within a small edit distance of given items, in a stream of 32-bit word hashes.

Uses the CGK embedding from Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding
and Computing Edit Distance in the Low Distance Regime" (2016). A random walk emits the word at its
pointer, then advances or stays based on a random bit determined by the step and that word. Two
walks misaligned by an edit drift until they realign and then stay aligned, so a small edit distance
leaves many coordinates equal. Hashing sampled coordinates (LSH) then finds similar embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from estate_audit.llm.batches import RaggedArray, distinct

_SAMPLED_COORDINATES = 6
_KEYS_PER_WALK = 4
_TRIALS, _TRIAL_WORDS = 1_000, 200_000
_MAX_WALKS = 200
# Distortion grows quadratically with the edit count, so longer items use multiple windows.
_MAX_WINDOW_WIDTH = 62
_WINDOW_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class Walk:
    """One CGK embedding: each step's hash multiplier and the (key, multiplier) pairs sampling it."""

    coins: np.ndarray
    samples: list[list[tuple[int, np.uint32]]]

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> Walk:
        def draw_odd_integers(count: int) -> np.ndarray:
            return rng.integers(2**32, size=count, dtype=np.uint32) | np.uint32(1)

        # Neighbouring coordinates often hold the same word, so only every other one is sampled.
        samples: list[list] = [[] for _ in range(2 * width)]
        for key in range(_KEYS_PER_WALK):
            steps = 2 * rng.permutation(width)
            for step, multiplier in zip(steps, draw_odd_integers(_SAMPLED_COORDINATES)):
                samples[step].append((key, multiplier))
        while not samples[-1]:
            samples.pop()
        return cls(draw_odd_integers(len(samples)), samples)

    def embed(
        self, words: np.ndarray, starts: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Yield each window's output word at every step. Pointers stop at a window's last word."""
        pointers = starts.copy()
        last_positions = starts + width - 1
        for step, multiplier in enumerate(self.coins):
            if step >= width:
                np.minimum(pointers, last_positions, out=pointers)
            yield (output := words.take(pointers, mode="clip"))
            advances = output * multiplier
            advances >>= np.uint32(31)
            pointers += advances

    def keys(self, words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the hash keys of all windows, with one row per set of sampled coordinates."""
        keys = np.zeros((_KEYS_PER_WALK, len(starts)), np.uint32)
        for output, samples in zip(self.embed(words, starts, width), self.samples):
            for key, multiplier in samples:
                keys[key] += output * multiplier
        return keys


class _WalkHashTable:
    """One walk's hash keys for the item windows, with a prefilter on their high bits."""

    def __init__(self, walk: Walk, keys: np.ndarray):
        self.walk = walk
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._windows = (order % keys.shape[1]).astype(np.int32)
        bits = min(20, (128 * keys.size).bit_length())
        self._shift = np.uint32(32 - bits)
        self._is_taken = np.zeros(2**bits, bool)
        self._is_taken[self._keys >> self._shift] = True

    def collisions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query window, item window) pairs that share a hash key."""
        candidates = np.flatnonzero(
            self._is_taken.take(keys >> self._shift, mode="clip")
        )
        start, end = (
            np.searchsorted(self._keys, keys.take(candidates), side)
            for side in ("left", "right")
        )
        matches = RaggedArray.counting(end - start)
        rows = matches.owners
        return (
            candidates[rows] % keys.shape[1],
            self._windows[start[rows] + matches.values],
        )


class _SizeClass:
    """Index for items of similar length that share a window width.

    Texts are embedded only at every ``stride``-th word. To compensate, each item is indexed at every
    offset where the window fits, so every occurrence contains an aligned window. The search targets
    every span of ``excerpt`` words, or the whole item if ``excerpt`` is not set.
    """

    def __init__(
        self, items: RaggedArray, members: np.ndarray, width: int, excerpt: int | None
    ):
        self.width = width
        self.stride = _stride(width)
        self.excerpt = excerpt
        self.tables = []
        shifts = RaggedArray.counting(items.lengths[members] - width + 1)
        self._words = items.values
        self._items = members[shifts.owners]
        self._shifts = shifts.values
        self._starts = items.offsets[self._items] + self._shifts

    def add_walk(self, rng: np.random.Generator) -> None:
        walk = Walk.draw(self.width, rng)
        self.tables.append(
            _WalkHashTable(walk, walk.keys(self._words, self._starts, self.width))
        )

    def candidates(
        self, texts: RaggedArray, tables: list[_WalkHashTable]
    ) -> Iterator[np.ndarray]:
        """Yield batches of (text, item, text offset, item offset) rows for colliding windows."""
        grid = RaggedArray.counting(
            np.maximum(0, (texts.lengths - self.width) // self.stride + 1)
        )
        text_indices = grid.owners
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            rows = text_indices[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            positions = (
                grid.values[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                * self.stride
            )
            starts = texts.offsets[rows] + positions
            pairs = [
                t.collisions(t.walk.keys(texts.values, starts, self.width))
                for t in tables
            ]
            window, entry = np.concatenate(pairs, axis=1)
            window, entry = np.divmod(
                distinct(window * len(self._items) + entry), len(self._items)
            )
            yield np.column_stack(
                [
                    rows[window],
                    self._items[entry],
                    positions[window],
                    self._shifts[entry],
                ]
            )


class PassageIndex:
    """Approximate-match index of items, with enough walks per size class to reach a target recall.

    Recall is measured on copies of the items with the maximum allowed number of edits at random
    positions. Closer copies are more likely to be found, and exact copies always are. An item longer
    than ``excerpt`` words also matches on any span of that length, with that span's edit distance.
    """

    def __init__(
        self,
        items: RaggedArray,
        max_edit_ratio: float,
        recall: float,
        seed: int = 0,
        excerpt: int | None = None,
    ):
        self._items = items
        self._edit_share = max_edit_ratio
        self._vocabularies: dict[int, frozenset[int]] = {}
        rng = np.random.default_rng(seed)
        widths = np.array([_width(length) for length in items.lengths.tolist()])
        self._classes = [
            self._calibrated(np.flatnonzero(widths == width), width, None, recall, rng)
            for width in np.unique(widths).tolist()
        ]
        if excerpt and len(long_items := np.flatnonzero(items.lengths > excerpt)):
            self._classes.append(
                self._calibrated(long_items, _width(excerpt), excerpt, recall, rng)
            )

    def matches(self, texts: RaggedArray) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance found for each (text, item) pair within the limit."""
        distances: dict[tuple[int, int], int] = {}
        for size_class in self._classes:
            for candidates in size_class.candidates(texts, size_class.tables):
                for row, item, item_start, text_start in self._stretches(
                    size_class, candidates
                ):
                    pattern = self._items[item][item_start:][: size_class.excerpt]
                    cutoff = self._allowed(len(pattern)) + 1
                    if not (
                        upper_bound := min(cutoff, distances.get((row, item), cutoff))
                    ):
                        continue
                    edits = self._verified(
                        texts[row], item, pattern, text_start, upper_bound
                    )
                    if edits < upper_bound:
                        distances[row, item] = edits
        return distances

    def _allowed(self, length: int) -> int:
        return int(self._edit_share * length + 1e-9)

    def _stretches(
        self, size_class: _SizeClass, candidates: np.ndarray
    ) -> set[tuple[int, ...]]:
        """Return (text, item, item start, text start) for each span covering a candidate window."""
        spans = set()
        for row, item, position, shift in candidates.tolist():
            length = len(self._items[item])
            size = size_class.excerpt or length
            starts = range(
                max(0, shift + size_class.width - size), min(shift, length - size) + 1
            )
            spans.update(
                (row, item, start, position - shift + start) for start in starts
            )
        return spans

    def _verified(
        self,
        text: np.ndarray,
        item: int,
        pattern: np.ndarray,
        start: int,
        upper_bound: int,
    ) -> int:
        """Return the edit distance near ``start``, or ``upper_bound`` if word overlap is too low."""
        slack = self._allowed(len(pattern))
        passage = text[max(0, start - slack) : start + len(pattern) + slack].tolist()
        if item not in self._vocabularies:
            self._vocabularies[item] = frozenset(self._items[item].tolist())
        lower_bound = max(
            0, len(pattern) - sum(map(self._vocabularies[item].__contains__, passage))
        )
        return (
            upper_bound
            if lower_bound >= upper_bound
            else fewest_edits(pattern.tolist(), passage)
        )

    def _calibrated(
        self,
        members: np.ndarray,
        width: int,
        excerpt: int | None,
        recall: float,
        rng: np.random.Generator,
    ) -> _SizeClass:
        sampled_items = rng.choice(members, _TRIALS)
        lengths = self._items.lengths[sampled_items].clip(0, excerpt)
        originals = sampled_items[: 1 + np.cumsum(lengths).searchsorted(_TRIAL_WORDS)]
        trials = RaggedArray.of_rows(
            [self._edited(item, width, excerpt, rng) for item in originals]
        )
        size_class = _SizeClass(self._items, members, width, excerpt)
        is_found = np.zeros(len(trials), bool)
        for _ in range(_MAX_WALKS):
            size_class.add_walk(rng)
            for candidates in size_class.candidates(trials, size_class.tables[-1:]):
                trial, item, *_ = candidates.T
                hits = candidates[(originals[trial] == item) & ~is_found[trial]]
                is_found[
                    self._confirmed(size_class, trials, hits) if excerpt else hits[:, 0]
                ] = True
            if is_found.mean() >= recall:
                return size_class
        raise ValueError(f"a recall of {recall} is out of reach with so many edits")

    def _confirmed(
        self, size_class: _SizeClass, trials: RaggedArray, hits: np.ndarray
    ) -> list[int]:
        """Return the trials with a verified match. Hits elsewhere in a long item don't count."""
        cutoff = self._allowed(size_class.excerpt) + 1
        confirmed = set()
        for trial, item, item_start, text_start in self._stretches(size_class, hits):
            if trial not in confirmed:
                pattern = self._items[item][item_start:][: size_class.excerpt]
                if (
                    self._verified(trials[trial], item, pattern, text_start, cutoff)
                    < cutoff
                ):
                    confirmed.add(trial)
        return list(confirmed)

    def _edited(
        self, item: int, width: int, excerpt: int | None, rng: np.random.Generator
    ) -> np.ndarray:
        """Randomly insert, delete and substitute words in an item or excerpt, then pad with noise."""
        start = rng.integers(len(self._items[item]) - excerpt + 1) if excerpt else 0
        words = self._items[item][start:][:excerpt].tolist()
        max_edits = self._allowed(len(words))
        noise = rng.choice(self._items.values, max_edits + 2 * width).tolist()
        for _ in range(max_edits):
            position, edit_type = rng.integers([len(words), 3]).tolist()
            words[position : position + (edit_type > 0)] = [noise.pop()] * (
                edit_type < 2
            )
        return np.array(
            noise[: rng.integers(width)] + words + noise[-width:], np.uint32
        )


def fewest_edits(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any passage of ``text``.

    Uses the bit-parallel dynamic programming algorithm of Myers (1999), which stores each column as
    bit vectors of its positive and negative vertical deltas.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    edits = len(pattern)
    min_edits = edits
    for word in text:
        match_mask = word_masks.get(word, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        edits += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_edits = min(min_edits, edits)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_edits


def _stride(width: int) -> int:
    return max(1, width // 3)


def _width(length: int) -> int:
    """Return the largest width in 1, 2, 3, 5, 8, 12, 18, ... that fits at every stride offset."""
    width = 1
    while (
        width < _MAX_WINDOW_WIDTH
        and (next_width := (3 * width + 1) // 2) + _stride(next_width) - 1 <= length
    ):
        width = next_width
    return width
