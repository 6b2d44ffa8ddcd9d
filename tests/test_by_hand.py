"""Test statistics and source data quality checks against hand-calculated results for a small catalogue."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from reelmart.registry import discover_queries
from tests.samples import (
    make_change_event,
    delivery,
    make_event,
    timestamp_at_hour,
    make_rating_reading,
    make_records,
)
from tests.support import write_source

LN_10 = math.log(10)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write source tables for four 1990 films with 1, 1, 2 and 4 versions. The last two films are localized."""
    late_event = make_event(4, "c", 0, "FR") | {
        "received_at": timestamp_at_hour(0) + timedelta(days=3)
    }
    tables = {
        "title_basics": [
            {
                "tconst": film,
                "titletype": "movie",
                "primarytitle": film,
                "startyear": 1990,
            }
            for film in "abcd"
        ],
        "title_ratings": make_records(
            "tconst averagerating numvotes",
            *zip("abcd", map(Decimal, (4, 6, 5, 9)), (10, 1000, 100, 10_000)),
        ),
        "title_akas": make_records(
            "titleid region language isoriginaltitle",
            *((film, None, None, True) for film in "abcd"),
            ("c", "US", "en", False),
            ("d", "US", "en", False),
            ("d", "us", "es", None),
            ("d", "FR", None, False),
            ("old", "JP", "ja", False),
        ),
        "title_redirects": make_records(
            "old_tconst new_tconst", ("old", "older"), ("older", "a")
        ),
        "akas_feed": [
            make_event(1, "d", 1, "US"),
            make_event(1, "d", 1, "US"),
            make_event(2, "d", 3, "FR"),
            make_event(3, "c", 1, "US"),
            late_event,
        ],
        "ratings_feed": [
            make_rating_reading(1, "a", 1, "5", 30),
            make_rating_reading(2, "a", 2, "55", 1),
            make_rating_reading(3, "a", 3, "5", 20),
        ],
        "basics_changes": [
            make_change_event(1, "d", 2, titletype="movie", primarytitle="renamed"),
            make_change_event(2, "c", 1, "delete"),
        ],
        # The second file is deliberately malformed.
        "dump_lines": delivery(
            {
                "basics-1": [r"a|movie|A|A|0|1990|\N|90|x"],
                "basics-2": [
                    r"a|movie|A|A|0|1990|\N|90|x",
                    r"e|movie|E|E|0| 1987|\N|80|x",
                ],
            }
        ),
    }
    return write_source(tmp_path_factory.mktemp("by_hand"), tables)


# The deviations from the mean are (-1, -1, 0, 2) for version counts and (-2, 0, -1, 3) for ratings.
R_RATING = 8 / math.sqrt(6 * 14)
RATING_INTERVAL = [math.tanh(math.atanh(R_RATING) + margin) for margin in (-1.96, 1.96)]

EXPECTED_RESULTS = {
    "correlation_significance": (
        "measure = 'rating' AND decade IS NULL",
        [("rating", None, 4, R_RATING, *RATING_INTERVAL, False)],
    ),
    # The ranks are (1.5, 1.5, 3, 4) for version counts and (1, 3, 2, 4) for both votes and ratings.
    "localization_rank_correlation": (
        "true",
        [(4, 3 / math.sqrt(4.5 * 5), 3 / math.sqrt(4.5 * 5))],
    ),
    # In units of ln 10, the groups' log vote counts are (2, 4) and (1, 3), so both have a sample variance of 2.
    "localized_votes_test": (
        "true",
        [(1990, 2, 2, 3 * LN_10, 2 * LN_10, 1 / math.sqrt(2), 2.0)],
    ),
    "reception_by_language_reach": (
        "true",
        [
            ("0", 2, 505, 505, 5, 6040 / 1010),
            ("1", 1, 100, 100, 5, 5),
            ("2-4", 1, 10_000, 10_000, 9, 9),
        ],
    ),
    "market_entry_lag": ("true", [("FR", 2, 1, 60), ("US", 2, 1, 30)]),
    "code_spelling_variants": ("true", [("region", "us", 1, "US", 2)]),
    "falling_vote_readings": (
        "true",
        [(3, "a", timestamp_at_hour(3), 20, timestamp_at_hour(1), 30)],
    ),
    "feed_delivery_profile": (
        "feed = 'akas_feed'",
        [
            ("akas_feed", date(2025, 3, 8), 3, 1, 0, 0),
            ("akas_feed", date(2025, 3, 11), 1, 0, 1, 0),
        ],
    ),
    "recoverable_versions": (
        "true",
        [("a", "old", None, None, "JP", "ja", None, None, False)],
    ),
    "layer_reconciliation": ("true", [(1990, 4, 4, 8, 8)]),
    "films_in_refused_files": ("true", [("e", "E", 1987, 1980, 80, "basics-2", 2)]),
    "versions_with_title_state": (
        "true",
        [
            (1, "d", timestamp_at_hour(1), True, "movie", "d", 1990, None, None),
            (2, "d", timestamp_at_hour(3), True, "movie", "renamed", None, None, None),
            (3, "c", timestamp_at_hour(1), False, None, None, None, None, None),
            (4, "c", timestamp_at_hour(0), True, "movie", "c", 1990, None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, source, name):
    condition, expected = EXPECTED_RESULTS[name]
    actual = sorted(
        map(tuple, discover_queries()[name](spark, source).filter(condition).collect())
    )
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
