"""Multi-string Burrows-Wheeler transforms (BWTs): construction, and merging by interleave refinement.

A BWT has one row for each suffix of each string, in sorted order, and stores the symbol preceding that suffix.
Symbol 0 terminates a string and byte b is symbol b + 1. Terminators sort in string order and never compare equal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets, find_runs


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys and return them with their original indices.

    Packing the index into each key and sorting is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _first_symbol_keys(symbols: np.ndarray) -> np.ndarray:
    terminators = np.flatnonzero(symbols == 0)
    keys = symbols.astype(np.int64) + len(terminators)
    keys[terminators] = np.arange(len(terminators))
    return keys


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard from a suffix array built by prefix doubling."""
    symbols = np.frombuffer(b" ".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[np.cumsum([len(string) + 1 for string in strings]) - 1] = 0
    size = len(symbols)
    rank = np.empty(size, np.int64)
    tied_suffixes = np.arange(size)
    rows = np.arange(size)
    keys = _first_symbol_keys(symbols)
    depth = 1
    while len(tied_suffixes):
        keys, order = _sort_with_indices(keys)
        tied_suffixes = tied_suffixes[order]
        starts, counts = find_runs(keys)
        group_rank = np.repeat(rows[starts], counts)
        rank[tied_suffixes] = group_rank
        unresolved = np.flatnonzero(np.repeat(counts > 1, counts))
        tied_suffixes = tied_suffixes[unresolved]
        rows = rows[unresolved]
        keys = group_rank[unresolved] * size + rank[tied_suffixes + depth]
        depth *= 2
    bwt = np.empty(size, np.uint16)
    bwt[rank] = np.roll(symbols, 1)
    return bwt


@dataclass(frozen=True)
class ShardedBWT:
    """The concatenated BWTs of several shards, with rows numbered consecutively across shards."""

    before: np.ndarray
    first: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, transforms: Sequence[np.ndarray]) -> ShardedBWT:
        """Build from per-shard BWTs, deriving each row's ``first`` symbol and the inverse LF mapping, ``shorter``."""
        offsets = lengths_to_offsets(np.array([len(shard) for shard in transforms]))
        bwt = np.concatenate(transforms)
        psi = np.concatenate(
            [
                offset + np.argsort(shard, kind="stable")
                for offset, shard in zip(offsets, transforms)
            ]
        )
        return cls(bwt, bwt[psi], psi.astype(np.int32))

    def interleave(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the shards, ordering suffixes by their first ``depth`` symbols.

        Returns the rows in merged order and their longest common prefix (LCP) array, capped at ``depth``.
        The interleave starts sorted by the first symbol, with one block per symbol. Each pass splits every block by
        the blocks in which its suffixes continue, as in Holt and McMillan, "Merging of multi-string BWTs with
        applications" (2014). Their algorithm advances one symbol per pass. This one composes the row mapping with
        itself to double the prefix length, so a depth of 400 takes 9 passes. Order within a shard never changes:
        the keys form one ascending run per shard, so the stable sort only has to merge the runs.
        """
        size = len(self.first)
        keys = _first_symbol_keys(self.first)
        prefix_length = 1
        jump, levels = self.shorter, []
        while True:
            order = np.argsort(keys, kind="stable")
            is_block_start = np.diff(keys[order], prepend=-1) != 0
            block_ids = np.empty(size, np.int32)
            block_ids[order] = np.cumsum(is_block_start, dtype=np.int32) - 1
            if prefix_length >= depth or is_block_start.all():
                break
            levels.append((prefix_length, block_ids, jump))
            step = min(prefix_length, depth - prefix_length)
            next_block_ids = block_ids
            for length, _, level_jump in levels:
                if step & length:
                    next_block_ids = next_block_ids.take(level_jump)
            keys = block_ids.astype(np.int64) * size + next_block_ids
            jump = jump.take(jump)
            prefix_length = prefix_length + step

        # Compute the LCP of adjacent rows in different blocks by binary lifting over the earlier passes.
        boundaries = np.flatnonzero(is_block_start)[1:]
        prev_rows = order[boundaries - 1]
        curr_rows = order[boundaries]
        boundary_lcp = np.zeros(len(boundaries), np.int32)
        for length, block_ids, level_jump in reversed(levels):
            matched = np.flatnonzero(block_ids[prev_rows] == block_ids[curr_rows])
            prev_rows[matched], curr_rows[matched] = (
                level_jump[prev_rows[matched]],
                level_jump[curr_rows[matched]],
            )
            boundary_lcp[matched] += length
        lcp = np.full(size, depth, np.int32)
        lcp[0], lcp[boundaries] = 0, boundary_lcp
        return order, lcp

    def rows_in_text_order(self, lengths: np.ndarray) -> np.ndarray:
        """Return the row of every suffix in text order, following the LF mapping back from all terminators at once."""
        lf_mapping = np.empty(len(self.shorter), np.int64)
        lf_mapping[self.shorter] = np.arange(len(lf_mapping))
        length_order = np.argsort(-lengths)
        rows = np.flatnonzero(self.first == 0)[length_order]
        positions = (np.cumsum(lengths + 1) - 1)[length_order]
        suffix_rows = np.empty(len(lf_mapping), np.int64)
        for n_active in np.searchsorted(
            -lengths[length_order], -np.arange(lengths.max() + 1)
        ).tolist():
            suffix_rows[positions] = rows
            rows = lf_mapping[rows[:n_active]]
            positions = positions[:n_active] - 1
        return suffix_rows
