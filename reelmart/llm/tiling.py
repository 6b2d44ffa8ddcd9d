"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over sequences of word hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import GOLDEN_RATIO_64

_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class KarpRabin:
    """Polynomial rolling hash. Prefix sums are computed once, and their differences hash windows of any length."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.full(len(words), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(len(words), _HASH_BASE_INVERSE).cumprod()

    def windows(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._shifts[: len(sums)]


class _TiledSequence:
    """A word sequence that tracks which positions are already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hashes = KarpRabin(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hashes.windows(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        # Checking the endpoints is enough: earlier tiles are at least this long, so none fits strictly inside.
        return not (self.marked[start] or self.marked[start + length - 1])


def _find_hash_matches(
    item: _TiledSequence, doc: _TiledSequence, length: int
) -> list[tuple[int, deque[int]]]:
    """Match unmarked windows by hash, returning each matched item offset with its candidate document offsets."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
        length
    ), doc.free_windows(length)
    is_shared = np.isin(doc_hashes, item_hashes, kind="sort")
    doc_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        doc_starts_by_hash[window_hash].append(start)
    item_windows = zip(item_starts.tolist(), item_hashes.tolist())
    return [
        (start, doc_starts_by_hash[window_hash])
        for start, window_hash in item_windows
        if window_hash in doc_starts_by_hash
    ]


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest match between unmarked words until none of at least ``min_match`` words remains.

    Tiles may appear in any order but never overlap. Ties are broken by the earliest position in the item, then by
    the earliest position in the document.
    """
    item = _TiledSequence(item_words)
    doc = _TiledSequence(doc_words)
    tiles = []
    max_length = min(len(item_words), len(doc_words))
    while True:
        lengths = range(
            min(max_length, len(item_words) - int(item.marked.sum())), min_match - 1, -1
        )
        length_index = bisect_left(
            lengths,
            True,
            key=lambda length: bool(_find_hash_matches(item, doc, length)),
        )
        if length_index == len(lengths):
            return tiles
        length = lengths[length_index]
        for item_start, doc_starts in _find_hash_matches(item, doc, length):
            while doc_starts and item.is_free(item_start, length):
                doc_start = doc_starts.popleft()
                item_slice = slice(item_start, item_start + length)
                doc_slice = slice(doc_start, doc_start + length)
                if doc.is_free(doc_start, length) and np.array_equal(
                    item.words[item_slice], doc.words[doc_slice]
                ):
                    item.marked[item_slice] = doc.marked[doc_slice] = True
                    tiles.append(Tile(item_start, doc_start, length))
        max_length = length - 1
