"""Tests for cross-polytope LSH and nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelmart.llm.cross_polytope import LSHTables, hadamard_transform
from reelmart.llm.neighbours import nearest_neighbours
from tests.llm.brute_force import top_k_by_inner_product
from tests.llm.corpora import documents

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_probes_start_at_query_bucket_and_visit_every_bucket_once():
    tables = LSHTables.random(10, tables=2, cells=200, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 10))
    probes = tables.cells(vectors, tables.cells_per_table)
    assert tables.axes == (16, 3)
    assert (probes[:, :, :1] == tables.cells(vectors * 1e200)).all()
    assert (probes[:, :, :7] == tables.cells(vectors, 7)).all()
    assert (
        np.sort(probes.reshape(5, -1)) == np.arange(2 * tables.cells_per_table)
    ).all()


def test_closer_vectors_have_higher_collision_rate():
    tables, (vectors, noise) = LSHTables.random(
        64, 8, 1, seed=0
    ), np.random.default_rng(0).normal(size=(2, 200, 64))
    near_rate, mid_rate, far_rate = (
        (tables.cells(vectors) == tables.cells(vectors + scale * noise)).mean()
        for scale in (0.1, 1, 50)
    )
    assert near_rate > 0.7 > mid_rate > 0.05 > far_rate


def test_recall_with_varying_norms_skewed_bucket_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 24)) * rng.lognormal(0, 0.4, (900, 1))
    matrix[:300:2], matrix[1:300:2] = matrix[0], matrix[0] + rng.normal(
        0, 0.01, (150, 24)
    )
    vectors_df = documents(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        k=10,
        sampled_queries=60,
        block_rows=40,
    )
    actual = result.pairs.collect()
    expected = top_k_by_inner_product(matrix, range(0, 900, 5), 10)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [matrix[row.query_id] @ matrix[row.vec_id] for row in actual]
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert result.recall >= 0.97


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (4, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 5),
    ]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    pairs_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 4)"), tables=1, target_recall=0
    ).pairs
    assert sorted(map(tuple, pairs_df.collect())) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, -2.0),
        (3, 1, 4, 2.0),
        (3, 2, 1, 1.0),
        (3, 3, 2, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_pairs(spark, rows):
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).pairs.collect() == []
