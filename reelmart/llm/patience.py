"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    positions: dict[str, int] = {}
    for pos in range(start, end):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order on both sides.

    Words that occur exactly once on each side and in a consistent order serve as anchors. Each gap between anchors
    is then aligned the same way, since a word that repeats overall may be unique within the gap. Equal words at
    either end of a gap are matched even if they are not unique.
    """
    aligned = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        left_positions, right_positions = _unique_word_positions(
            left, a, a_end
        ), _unique_word_positions(right, b, b_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, right_positions[word])
                for word, pos in left_positions.items()
                if word in right_positions
            ]
        )
        aligned += anchors
        boundaries = [(a - 1, b - 1), *anchors, (a_end, b_end)] if anchors else []
        for (a, b), (a_end, b_end) in zip(boundaries, boundaries[1:]):
            while (
                a >= 0
                and a + 1 < a_end
                and b + 1 < b_end
                and left[a + 1] == right[b + 1]
            ):
                a, b = a + 1, b + 1
                aligned.append((a, b))
            while (
                a_end < len(left)
                and a + 1 < a_end
                and b + 1 < b_end
                and left[a_end - 1] == right[b_end - 1]
            ):
                a_end, b_end = a_end - 1, b_end - 1
                aligned.append((a_end, b_end))
            if a + 1 < a_end and b + 1 < b_end:
                gaps.append((a + 1, a_end, b + 1, b_end))
    return sorted(aligned)
