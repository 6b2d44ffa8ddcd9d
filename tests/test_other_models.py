"""Tests for the wide and reserved-key models, and how they differ from the star schema."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from reelmart.model.catalogue import Catalogue
from reelmart.plans import maintenance, reserved, wide
from reelmart.runtime.frames import create_local_df
from reelmart.sources.layer import Layer
from reelmart.sources.raw import AKAS_FEED, MEMBER_REQUESTS
from tests.samples import make_event, make_records
from tests.support import to_multiset, make_dataframe


@pytest.fixture(scope="module")
def catalogue(spark, small_source) -> Catalogue:
    return Catalogue.read(spark, small_source)


@pytest.fixture
def reserved_layer(spark, catalogue) -> Layer:
    layer = Layer(spark)
    reserved.build_reserved_model(catalogue, layer)
    return layer


def make_requests_df(spark, request_type: str, *rows):
    request_rows = (
        (request_id, request_type, *row) for request_id, row in enumerate(rows)
    )
    return make_dataframe(
        spark,
        MEMBER_REQUESTS,
        make_records(
            "request_id request_type dim_name member_code new_id", *request_rows
        ),
    )


def test_wide_model_append_adds_rows_and_preserves_existing_rows(spark, catalogue):
    layer = Layer(spark)
    initial_snapshot = wide.load_wide_model(catalogue, layer)
    facts_df = initial_snapshot.read(wide.FACT_LOCALIZATION)
    counts = to_multiset(
        facts_df, "tconst", "localization_count", "num_regions", "num_languages"
    )
    assert counts == {("tt1", 2, 1, 2): 3, ("tt2", 0, 1, 1): 2}
    assert facts_df.filter("region_id IS NULL").count() == 2

    new_akas_df = make_dataframe(
        spark,
        AKAS_FEED,
        [
            make_event(1, "tt1", 0, "AR", isoriginaltitle=False),
            make_event(2, "tt2", 0, None),
        ],
    )
    updated_snapshot = wide.load_wide_model(
        replace(catalogue, akas=new_akas_df), layer, append=True
    )
    added_rows = {}
    for table in wide.TABLES:
        before = to_multiset(initial_snapshot.read(table))
        after = to_multiset(updated_snapshot.read(table))
        assert before <= after
        added_rows[table.name] = list((after - before).elements())
    assert (
        added_rows["dim_region"],
        added_rows["dim_language"],
        len(added_rows["fact_genre"]),
    ) == ([(5, "AR", None)], [], 3)
    assert min(row[0] for row in added_rows["fact_localization"]) > max(
        row.fact_id for row in facts_df.collect()
    )


def test_reserved_model_uses_sentinel_keys_and_cascades_deletes(spark, reserved_layer):
    before = reserved_layer.current()
    facts = before.read(reserved.FACT_FILM_VERSION).collect()
    assert [
        sum(row[key] == -1 for row in facts)
        for key in ("region_id", "language_id", "time_id")
    ] == [3, 4, 2]
    expected_facts = [tuple(row) for row in facts if row.tconst != "tt1"]
    expected_bridge_rows = [
        pair
        for pair in to_multiset(before.read(reserved.FACT_GENRE_BRIDGE))
        if pair[0] in {row[0] for row in expected_facts}
    ]
    for _ in range(2):
        after = maintenance.delete_titles(
            reserved_layer,
            create_local_df(spark, [("tt1",), ("absent",)], "tconst string"),
        )
        assert to_multiset(after.read(reserved.FACT_FILM_VERSION)) == Counter(
            expected_facts
        )
        assert to_multiset(after.read(reserved.FACT_GENRE_BRIDGE)) == Counter(
            expected_bridge_rows
        )


def test_deletes_only_unreferenced_dimension_members(spark, reserved_layer):
    before = to_multiset(
        reserved.members(reserved_layer.current()), *maintenance.MEMBER_KEY
    )
    members = [
        ("genre", "Sci-Fi"),
        ("genre", "Drama"),
        ("time", "2029"),
        ("region", "us"),
    ]
    requests_df = make_requests_df(
        spark, "delete", *((*member, None) for member in members)
    )
    snapshot = maintenance.delete_members(reserved_layer, requests_df)
    outcomes = (
        snapshot.read(maintenance.DELETE_OUTCOMES)
        .orderBy("request_id")
        .select("outcome", "blockers")
        .collect()
    )
    assert outcomes == [
        ("deleted", 0),
        ("blocked", 5),
        ("deleted", 0),
        ("not_found", 0),
    ]
    assert set(
        before - to_multiset(reserved.members(snapshot), *maintenance.MEMBER_KEY)
    ) == {("genre", "Sci-Fi"), ("time", "2029")}


def test_rekey_cascades_to_facts_and_reports_rejection_reasons(spark, reserved_layer):
    expected_outcomes = {
        ("region", "US", 40): "superseded",
        ("region", "US", 50): "granted",
        ("region", "JP", 3): "id_in_use",
        ("region", "FR", None): "no_id",
        ("language", "en", 50): "id_contested",
        ("language", "es", 50): "id_contested",
        ("time", "Unknown", 50): "granted",
        ("genre", "Drama", 60): "not_found",
    }
    snapshot = maintenance.rekey_members(
        reserved_layer, make_requests_df(spark, "rekey", *expected_outcomes)
    )
    outcome_rows = (
        snapshot.read(maintenance.REKEY_OUTCOMES).orderBy("request_id").collect()
    )
    assert [row.outcome for row in outcome_rows] == list(expected_outcomes.values())
    facts_df = snapshot.read(reserved.FACT_FILM_VERSION)
    assert to_multiset(facts_df, "region_id") == {(-1,): 3, (1,): 1, (2,): 1, (50,): 3}
    assert facts_df.filter("time_id = 50").count() == 2


def test_append_region_events_rejects_unmatched_events_and_is_idempotent(
    spark, catalogue, reserved_layer
):
    event_records = [
        make_event(1, "tt1", 0, "JP"),
        make_event(2, "tt1", 0, "IT"),
        make_event(3, "tt1", 0, None),
        make_event(4, "tt5", 0),
    ]
    events_df = make_dataframe(spark, AKAS_FEED, event_records)
    for _ in range(2):
        snapshot = reserved.append_region_events(reserved_layer, catalogue, events_df)
    *existing_facts, appended_fact = (
        snapshot.read(reserved.FACT_FILM_VERSION).orderBy("fact_id").collect()
    )
    assert (len(existing_facts), appended_fact[1:]) == (
        8,
        ("tt1", 2, -1, -1, None, None, None, 1),
    )
    assert to_multiset(snapshot.read(reserved.REJECTED_FACTS), "event_id") == Counter(
        [(2,), (3,)]
    )
