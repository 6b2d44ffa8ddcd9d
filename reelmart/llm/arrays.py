"""NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of ordered pairs of hashes."""
    return hash_uint64(first * GOLDEN_RATIO_64 + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts when pieces of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each stretch of rows over which no column changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def find_true_spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the exclusive end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as ordered spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def sliding_reduce(values: np.ndarray, width: int, join) -> np.ndarray:
    """Reduce every ``width`` consecutive values in logarithmically many passes; ``join`` must tolerate overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = join(values[:-step], values[step:])
        covered += step
    return values


def windows(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The start and the piece of each window of ``width`` that lies within one of several pieces laid end to end."""
    counts = np.maximum(lengths - width + 1, 0)
    return concat_ranges(lengths_to_offsets(lengths), counts), np.repeat(
        np.arange(len(lengths)), counts
    )


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between ASCII white space, and the number of words in each text."""
    joined = b" ".join(texts) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    starts, ends = find_true_spans((data != 32) & (data - 9 > 4))
    eight_bytes = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))

    def hash_at(positions: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        left = (word_ends - positions).view(np.uint64)
        return hash_uint64(
            (eight_bytes[positions] << (64 - 8 * np.minimum(left, 8)))
            + left * GOLDEN_RATIO_64
        )

    hashes = hash_at(starts, ends)
    long = np.flatnonzero(ends - starts > 8)
    more = (ends[long] - starts[long] - 1) // 8
    rest = hash_at(
        np.repeat(starts[long], more) + 8 * concat_ranges(1, more),
        np.repeat(ends[long], more),
    )
    hashes[long] += np.add.reduceat(rest, lengths_to_offsets(more))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)
