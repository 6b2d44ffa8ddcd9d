"""Recompression, based on Jez, "Recompression: a simple and powerful technique for word equations" (2016).

Each round partitions the alphabet into left, right and run symbols. A left symbol followed by a right symbol is
merged into a new symbol, as is a maximal run of the same run symbol. A symbol's role is derived from its id and the
round number, and a new id from the ids it replaces, so all tasks assign the same ids without a shared dictionary.

Whether two symbols merge depends only on those two symbols, so surrounding context can only affect the symbol or run
at either end of a substring. Once those are trimmed in each round, the interior is identical for every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from reelmart.llm.arrays import GOLDEN_RATIO_64, combine, hash_uint64

# A symbol id stores its word count (capped to fit) in the high bits and a hash in the low bits.
_LENGTH_BITS = 5
_HASH_BITS = 64 - _LENGTH_BITS
# Symbols hash uniformly into 16 role buckets: left if below _LEFT_BELOW, right if at or above _RIGHT_FROM.
_LEFT_BELOW, _RIGHT_FROM = 7, 9
# Number of windows processed together through all rounds.
_WINDOWS_PER_BATCH = 1 << 15


def _encode_symbol(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return (
        np.minimum(word_counts, (1 << _LENGTH_BITS) - 1) << _HASH_BITS
        | hashes >> _LENGTH_BITS
    )


def compress(
    symbols: np.ndarray, round_number: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one recompression round.

    Returns the new symbols, their start offsets in the input (plus the final end offset), and the role bucket of
    each input symbol.
    """
    role_buckets = (
        hash_uint64(symbols + np.uint64(round_number * int(GOLDEN_RATIO_64) % 2**64))
        >> 60
    ).astype(np.uint8)
    is_left = role_buckets < _LEFT_BELOW
    is_right = role_buckets >= _RIGHT_FROM
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~(
        is_left[:-1] & is_right[1:]
        | ~(is_left | is_right)[1:] & (symbols[:-1] == symbols[1:])
    )
    bounds = np.flatnonzero(is_boundary)
    parents = symbols[bounds[:-1]]
    merged_idx = np.flatnonzero(np.diff(bounds) > 1)
    start = bounds[merged_idx]
    end = bounds[merged_idx + 1]
    first = symbols[start]
    last = symbols[end - 1]
    tail_length = (end - start - 1).view(np.uint64)
    parents[merged_idx] = _encode_symbol(
        combine(first, hash_uint64(last) + tail_length),
        (first >> _HASH_BITS) + tail_length * (last >> _HASH_BITS),
    )
    return parents, bounds, role_buckets


def _iter_window_interiors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each round, yield the windows with a non-empty interior, its end symbols, and the count trimmed at each end."""
    for batch_offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[batch_offset : batch_offset + _WINDOWS_PER_BATCH]
        symbols = _encode_symbol(
            word_hashes[batch_starts[0] : batch_starts[-1] + width], np.uint64(1)
        )
        active = batch_offset + np.arange(len(batch_starts))
        first = batch_starts - batch_starts[0]
        last = first + (width - 1)
        for round_number in count(1):
            parents, bounds, role_buckets = compress(symbols, round_number)
            parent_idx = np.repeat(np.arange(len(parents)), np.diff(bounds))
            next_first = (parent_idx + (role_buckets >= _LEFT_BELOW))[first]
            next_last = (parent_idx - (role_buckets < _RIGHT_FROM))[last]
            left_trim = np.minimum(bounds[next_first], last + 1) - first
            right_trim = last + 1 - np.maximum(bounds[next_last + 1], first)
            yield active, symbols[first], symbols[last], left_trim.view(
                np.uint64
            ), right_trim.view(np.uint64)
            remaining = np.flatnonzero(next_first <= next_last)
            if not len(remaining):
                break
            symbols = parents
            active = active[remaining]
            first = next_first[remaining]
            last = next_last[remaining]


def window_core_symbols(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the maximum interior symbol of each window of ``width`` word hashes.

    Identical windows get the same symbol. ``starts`` must be in ascending order.
    """
    max_symbols = np.zeros(len(starts), np.uint64)
    # Checking the ends is enough: every interior symbol either merges into a larger one or eventually reaches an end.
    for active, first, last, _, _ in _iter_window_interiors(word_hashes, starts, width):
        max_symbols[active] = np.maximum(max_symbols[active], np.maximum(first, last))
    return max_symbols


def window_signatures(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the symbols trimmed from each window's left and right, which together cover the whole window."""
    left, right = np.zeros((2, len(starts)), np.uint64)
    for active, first, last, left_trim, right_trim in _iter_window_interiors(
        word_hashes, starts, width
    ):
        left[active] = combine(left[active] + left_trim, first)
        right[active] = combine(right[active] + right_trim, last)
    return left, right
