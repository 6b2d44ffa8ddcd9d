"""Tests that approximate reports stay within their error bounds of the exact results."""

from __future__ import annotations

import numpy as np
import pytest

from reelmart.reports import queries
from tests.support import fetch_rows


@pytest.fixture(params=["sf0.1", "odd_source", "empty_source"])
def source(request, data_dir) -> str:
    return (
        str(data_dir / request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def test_approx_films_per_market_within_tolerance(spark, source):
    cube_query = """SELECT region_code, language_code, count(DISTINCT tconst) AS n
              FROM localized GROUP BY CUBE (1, 2) HAVING n > 0"""
    exact = {row[:2]: row[2] for row in fetch_rows(source, cube_query)}
    estimated = {
        row[:2]: row[2]
        for row in queries.approx_films_per_market(spark, source).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_vote_quantiles_within_rank_error(spark, source):
    query = """SELECT genre_name, localized_versions > 0, list(num_votes)
                   FROM film_totals JOIN movie_genres USING (tconst) WHERE num_votes > 0 GROUP BY ALL"""
    votes_by_group = {row[:2]: np.array(row[2]) for row in fetch_rows(source, query)}
    rows = queries.approx_vote_quantiles(spark, source).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, pct) for group in votes_by_group for pct in (50, 90, 99)
    )
    for *group, pct, film_count, value in rows:
        votes = votes_by_group[tuple(group)]
        assert film_count == len(votes) and value in votes
        assert (
            100 * np.mean(votes < value) <= pct + 1
            and 100 * np.mean(votes <= value) >= pct - 1
        )


def test_approx_heavy_titles_finds_all_heavy_hitters(spark, source):
    exact = dict(
        fetch_rows(
            source,
            "SELECT titleid, count(*) FROM title_akas WHERE titleid IS NOT NULL GROUP BY titleid",
        )
    )
    total = sum(exact.values())
    rows = queries.approx_heavy_titles(spark, source).collect()
    assert {title for title, count in exact.items() if count >= total / 1000} <= {
        row.titleid for row in rows
    }
    for title, estimate, reported_total in rows:
        assert exact[title] >= total / 2000 >= abs(estimate - exact[title])
        assert reported_total == total


def test_approx_comparable_films_are_close_to_exact_nearest_neighbours(spark, source):
    markets = dict(
        fetch_rows(
            source,
            "SELECT tconst, list(region_code) FROM markets GROUP BY tconst HAVING count(*) >= 5",
        )
    )
    rows = queries.approx_comparable_films(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (film, len(codes)) for film, codes in markets.items()
    )

    film_index = {film: index for index, film in enumerate(markets)}
    codes = sorted({code for film_markets in markets.values() for code in film_markets})
    market_matrix = np.array(
        [[code in film_markets for code in codes] for film_markets in markets.values()],
        dtype=float,
    )
    sizes = market_matrix.sum(axis=-1)
    within_tolerance = []
    for film, size, neighbour, similarity in rows:
        intersection_sizes = market_matrix @ market_matrix[film_index[film]]
        jaccard = intersection_sizes / (sizes + size - intersection_sizes)
        jaccard[film_index[film]] = -1
        assert similarity == jaccard[film_index[neighbour]]
        if jaccard.max() >= 0.5:
            within_tolerance.append(similarity >= 0.8 * jaccard.max())
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)
