"""Word segmentation lattices over a fixed subword vocabulary, marginalized with the forward algorithm."""

from __future__ import annotations

import base64
from collections.abc import Iterable
from pathlib import Path

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets, concat_ranges

# Longer words are split into consecutive words of this length, which keeps every sum within floating-point range.
MAX_WORD_BYTES = 64
# Per-byte scale factor applied to probabilities during summation, also to avoid underflow.
_SCALE = 3000.0
# End-of-word sentinel. This byte never occurs in valid UTF-8.
_STOP = 0xFF


class Vocabulary:
    """A trie of UTF-8 subword pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = {bytes([byte]) for byte in range(_STOP)}
        self.pieces = sorted(
            single_bytes.union(
                piece for piece in pieces if piece and _STOP not in piece
            )
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        node_ids = {
            prefix: idx
            for idx, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self.piece_at = np.full(len(node_ids), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

        # Edge bitmap, one bit per (node, byte). Nodes are numbered breadth-first, so the n-th set bit leads to node n.
        edges = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix],
            np.uint64,
        )
        self._edges = np.zeros(len(node_ids) * 4, np.uint64)
        np.bitwise_or.at(self._edges, edges >> 6, 1 << (edges & 63))
        self._edges_before = lengths_to_offsets(
            np.bitwise_count(self._edges).astype(np.int64)
        ).astype(np.int32)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tiktoken rank file, where each line starts with a Base64-encoded piece."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes that have an edge for their next byte, and the child nodes reached."""
        block_idx = nodes * 4 + (next_bytes >> 6)
        shifted_bits = self._edges.take(block_idx) << (63 - (next_bytes & 63))
        matched = np.flatnonzero(shifted_bits.view(np.int64) < 0)
        return matched, self._edges_before.take(block_idx[matched]) + np.bitwise_count(
            shifted_bits[matched]
        )


class Lattice:
    """A segmentation lattice, vectorized over a batch of words. Each piece occurrence is an arc between positions."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray):
        self._parts = -(-lengths // MAX_WORD_BYTES)
        remaining = np.repeat(lengths, self._parts) - MAX_WORD_BYTES * concat_ranges(
            0, self._parts
        )
        self._lengths = np.minimum(remaining, MAX_WORD_BYTES)
        self._starts = lengths_to_offsets(self._lengths + 1)
        self._ends = self._starts + self._lengths
        text = np.insert(data, np.cumsum(self._lengths), _STOP)
        self._size = len(text)

        # Arcs are stored in groups, ordered by start offset within the word. A group has at most one arc per word.
        self._arcs = []
        positions = self._starts
        while len(positions):
            origins = positions
            nodes = np.zeros(len(positions), np.int32)
            length = 0
            while len(origins):
                matched, nodes = vocabulary.step(nodes, text[length:][origins])
                origins = origins[matched]
                length = length + 1
                pieces = vocabulary.piece_at.take(nodes)
                terminal_idx = np.flatnonzero(pieces >= 0)
                self._arcs.append((origins[terminal_idx], length, pieces[terminal_idx]))
            positions = positions[text[1:][positions] != _STOP] + 1

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((self._size, *weights.shape[1:]))
        sums[self._starts] = 1.0
        for origins, length, pieces in self._arcs:
            shifted = sums[length:]
            shifted[origins] = shifted.take(origins, axis=0) + sums.take(
                origins, axis=0
            ) * weights.take(pieces, axis=0)
        return sums

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of ``weights``, marginalized over segmentations."""
        part_scores = (
            np.log(self._forward(weights)[self._ends])
            - np.log(_SCALE) * self._lengths[:, None]
        )
        return np.add.reduceat(part_scores, lengths_to_offsets(self._parts))

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts for a single column of weights with the forward-backward algorithm."""
        forward = self._forward(weights)
        backward = np.zeros(self._size)
        backward[self._ends] = np.repeat(word_counts, self._parts) / forward[self._ends]
        counts = np.zeros(len(weights))
        for origins, length, pieces in reversed(self._arcs):
            arc_backward = weights.take(pieces) * backward[length:][origins]
            backward[origins] += arc_backward
            np.add.at(counts, pieces, forward[origins] * arc_backward)
        return counts


def arc_weights(vocabulary: Vocabulary, probabilities: np.ndarray) -> np.ndarray:
    """Convert piece probabilities, one column per model, to the scaled arc weights that ``Lattice`` expects."""
    return (
        probabilities
        * _SCALE ** np.minimum(vocabulary.lengths, MAX_WORD_BYTES)[:, None]
    )
