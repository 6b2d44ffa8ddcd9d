"""Brute-force reference implementations of the corpus operators, over in-memory lists of ids and texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def _flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def _doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def without_repeated_bytes(docs: list[tuple], ngram_size: int) -> list[tuple]:
    """Remove all occurrences of duplicate byte n-grams and return each row's id, remaining bytes and removed spans."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    ngram_counts = Counter(
        data[i : i + ngram_size]
        for _, data in set(docs)
        for i in range(len(data) - ngram_size + 1)
    )
    results = []
    for doc_id, data in docs:
        removed = [False] * len(data)
        for i in range(len(data) - ngram_size + 1):
            if ngram_counts[data[i : i + ngram_size]] > 1:
                removed[i : i + ngram_size] = [True] * ngram_size
        results.append(
            (
                doc_id,
                bytes(byte for byte, flag in zip(data, removed) if not flag),
                tuple(_flags_to_spans(removed)),
            )
        )
    return results


def without_repeated_words(docs: list[tuple], ngram_size: int) -> list[tuple]:
    """Remove word n-grams seen under a lower id; return each row's id, word count, remaining text and removed spans."""
    docs = [(doc_id, tuple(WORD_PATTERN.findall(text or ""))) for doc_id, text in docs]
    min_id_by_ngram = {}
    for doc_id, words in sorted(docs, key=lambda doc: _doc_id_sort_key(doc[0])):
        for i in range(len(words) - ngram_size + 1):
            min_id_by_ngram.setdefault(
                words[i : i + ngram_size], _doc_id_sort_key(doc_id)
            )
    results = []
    for doc_id, words in docs:
        removed = [False] * len(words)
        for i in range(len(words) - ngram_size + 1):
            if min_id_by_ngram[words[i : i + ngram_size]] < _doc_id_sort_key(doc_id):
                removed[i : i + ngram_size] = [True] * ngram_size
        deduplicated_text = " ".join(
            word for word, flag in zip(words, removed) if not flag
        )
        results.append(
            (doc_id, len(words), deduplicated_text, tuple(_flags_to_spans(removed)))
        )
    return results


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, linking fingerprints within Hamming ``radius``."""
    component_ids = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += [
                    other
                    for other, fingerprint in fingerprints.items()
                    if (fingerprint ^ fingerprints[node]).bit_count() <= radius
                ]
    return component_ids


def find_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", *match.span()) for match in re.finditer("[0-9a-f]{24,}", text or "")
    ]
    return sorted(matches, key=lambda match: match[1])


def top_k_by_inner_product(
    matrix: np.ndarray, query_ids: range, k: int
) -> list[tuple[int, int, int]]:
    """Return (query id, rank, row index) for each query's top ``k`` rows by inner product, excluding itself."""
    ranked = []
    for query_id in query_ids:
        neighbours = [
            row
            for row in np.argsort(
                -(matrix * matrix[query_id]).sum(axis=1), kind="stable"
            ).tolist()
            if row != query_id
        ]
        ranked += [(query_id, rank, row) for rank, row in enumerate(neighbours[:k], 1)]
    return ranked


def allocate_budget(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    """Allocate a budget by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess."""
    targets, remaining = {}, set(sizes)
    while remaining:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: max_epochs * sizes[source]
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
        remaining -= set(targets)
    return targets
