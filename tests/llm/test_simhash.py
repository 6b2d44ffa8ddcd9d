"""Tests for SimHash fingerprints, BK-trees and near-duplicate grouping."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from reelmart.llm.bk_trees import BKForest
from reelmart.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from reelmart.operators.graph import connected_components
from reelmart.runtime.frames import create_local_df
from tests.llm.brute_force import hamming_components, simhash
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints by flipping bits in earlier ones to form chains, dense clusters and singletons."""
    random, fingerprints = Random(0), [0, 2**64 - 1]
    for _ in range(count):
        flipped_bits = random.sample(range(64), random.choice([1, 2, 3, 3, 4, 30]))
        fingerprints.append(
            random.choice(fingerprints[-30:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_matches_brute_force_within_each_shard(radius):
    fingerprints = generate_clustered_fingerprints(300)
    shards = np.array([value % 3 for value in fingerprints])
    nodes = np.array(fingerprints, np.uint64).view(np.int64)
    actual_pairs = [
        pair
        for probes, hits in BKForest.grow(shards, nodes).search(shards, nodes, radius)
        for pair in zip(probes, hits)
    ]
    expected_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a % 3 == b % 3 and (a ^ b).bit_count() <= radius
    ]
    assert sorted(actual_pairs) == sorted(
        (to_signed_int64(a), to_signed_int64(b)) for a, b in expected_pairs
    )


def test_splitting_oversized_shards_preserves_connected_components(spark, as_if_large):
    fingerprints = {
        to_signed_int64(value): value for value in generate_clustered_fingerprints(400)
    }
    edges_df = find_near_duplicate_edges(
        create_local_df(spark, list(zip(fingerprints)), "fingerprint long"),
        3,
        shard_size=16,
    )
    roots = dict(connected_components(edges_df).collect())
    assert {
        value: roots.get(value, value) for value in fingerprints
    } == hamming_components(fingerprints, 3)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return make_edge_case_texts() + [
        (300 + n, apply_random_edits(generate_text(8, 400), n)) for n in range(15)
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    """Return (doc_id, fingerprint, index of the group's first row) for each row, sorted by ID with nulls last."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = {index: simhash(text) for index, (_, text) in enumerate(sorted_rows)}
    roots = hamming_components(fingerprints, 3)
    return [
        (doc_id, to_signed_int64(fingerprints[index]), roots[index])
        for index, (doc_id, _) in enumerate(sorted_rows)
    ]


def test_edge_case_groups_match_brute_force(spark, rows, expected):
    actual = Counter(
        map(tuple, near_duplicate_groups(documents(spark, rows)).collect())
    )
    assert actual == Counter(
        (doc_id, fingerprint, expected[root][0])
        for doc_id, fingerprint, root in expected
    )
    assert {(0, 0, 0), (1, 0, 0), (2, 0, 0)} <= set(actual)


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected[root][0] for root in {row[2] for row in expected}
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
