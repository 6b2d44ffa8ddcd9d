"""Tests for applying change feeds incrementally across multiple runs."""

from __future__ import annotations

from collections import Counter

from reelmart.plans import changes
from reelmart.sources.layer import Layer
from reelmart.sources.raw import (
    AKAS_FEED,
    BASICS_CHANGES,
    RATINGS_FEED,
    TITLE_BASICS,
    TITLE_RATINGS,
)
from tests.samples import (
    make_change_event,
    make_event,
    timestamp_at_hour,
    make_rating_reading,
)
from tests.support import to_multiset, make_dataframe


def test_late_reading_does_not_overwrite_newer_rating(spark):
    layer = Layer(spark)
    ratings_df = make_dataframe(
        spark, TITLE_RATINGS, [{"tconst": "tt1", "numvotes": 900}, {"tconst": "tt2"}]
    )
    invalid_reading = make_rating_reading(9, "tt1", 50, "85", 1)
    first_batch = [make_rating_reading(2, "tt1", 5, "7", 20), invalid_reading]
    for batch in (
        first_batch,
        [
            make_rating_reading(3, "tt1", 4, "7", 30),
            make_rating_reading(4, "tt3", 0, "1", 0),
            invalid_reading,
        ],
    ):
        merged_df = changes.merge_ratings(
            layer, ratings_df, make_dataframe(spark, RATINGS_FEED, batch)
        )
    assert to_multiset(merged_df, "tconst", "numvotes") == Counter(
        [("tt1", 20), ("tt2", None), ("tt3", 0)]
    )
    assert to_multiset(
        layer.current().read(changes.REJECTED_READINGS), "reading_id"
    ) == {(9,): 1}


def test_late_upsert_does_not_restore_deleted_title(spark):
    layer = Layer(spark)
    titles_df = make_dataframe(
        spark, TITLE_BASICS, [{"tconst": "tt1"}, {"tconst": "tt2", "genres": "Drama"}]
    )
    first_batch = [
        make_change_event(1, "tt1", 5, "delete"),
        make_change_event(2, "tt2", 5, "DELETE"),
        make_change_event(3, None, 5),
    ]
    for batch in (
        first_batch,
        [make_change_event(4, "tt1", 4), make_change_event(5, "tt2", 1)],
    ):
        merged_df = changes.merge_titles(
            layer, titles_df, make_dataframe(spark, BASICS_CHANGES, batch)
        )
    assert to_multiset(merged_df, "tconst", "genres", "change_id") == {
        ("tt2", None, 5): 1
    }
    assert to_multiset(
        layer.current().read(changes.REJECTED_CHANGES), "change_id"
    ) == Counter([(2,), (3,)])


def test_insert_titles_is_idempotent(spark):
    layer = Layer(spark)
    titles_df = make_dataframe(spark, TITLE_BASICS, [{"tconst": "tt1"}])
    upserts = [
        make_change_event(1, "tt1", 0),
        make_change_event(3, "tt2", 0),
        make_change_event(2, "tt2", 9),
        make_change_event(4, None, 0),
    ]
    for _ in range(2):
        stored_df = changes.insert_titles(
            layer, titles_df, make_dataframe(spark, BASICS_CHANGES, upserts)
        )
        assert to_multiset(stored_df, "tconst", "change_id") == Counter(
            [("tt1", None), ("tt2", 2)]
        )
        assert to_multiset(
            layer.current().read(changes.REJECTED_CHANGES), "change_id"
        ) == {(4,): 1}


def test_buffered_versions_are_released_when_title_arrives(spark):
    layer = Layer(spark)

    def run_batch(titles, version_events, title_changes):
        inputs = (
            make_dataframe(spark, TITLE_BASICS, titles),
            make_dataframe(spark, AKAS_FEED, version_events),
            make_dataframe(spark, BASICS_CHANGES, title_changes),
        )
        return to_multiset(
            changes.buffer_early_versions(layer, *inputs),
            "event_id",
            "status",
            "available_at",
        )

    assert run_batch(
        [], [make_event(n, f"tt{n}", 1) for n in (1, 2, 3)], []
    ) == Counter((n, "waiting", None) for n in (1, 2, 3))
    second_result = run_batch([{"tconst": "tt2"}], [], [make_change_event(1, "tt1", 7)])
    assert second_result == Counter(
        [
            (1, "released", timestamp_at_hour(7)),
            (2, "released", timestamp_at_hour(1)),
            (3, "waiting", None),
        ]
    )
    assert to_multiset(layer.current().read(changes.PENDING_VERSIONS), "event_id") == {
        (3,): 1
    }
