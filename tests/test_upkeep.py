"""Tests for interleaved refreshes, incremental updates, streams, partial builds and merges on one star schema."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from reelmart.model.catalogue import Catalogue
from reelmart.model.star import DIM_TITLE, FACT_FILM_VERSION, STAR_TABLES, Star
from reelmart.model.warehouse import Warehouse
from reelmart.plans.incremental import update_star
from reelmart.plans.queries import feeds as feed_jobs
from reelmart.plans.queries import star as jobs
from reelmart.plans.redirects import apply_redirects, films_after_merges
from reelmart.plans.refresh import build_star
from reelmart.quality.audits import audit_load
from reelmart.sources.feeds import FEED_TABLES, Feeds
from reelmart.sources.raw import AKAS_FEED, TITLE_REDIRECTS, read_stream
from reelmart.streaming import facts
from reelmart.streaming import queries as streams
from tests.samples import (
    make_change_event,
    make_event,
    make_rating_reading,
    make_records,
    make_small_tables,
)
from tests.support import to_multiset, make_dataframe, write_source, written_plans
from tests.test_streaming import deliver


def feeds(spark, changes=(), readings=(), events=()) -> Feeds:
    return Feeds(
        *(
            make_dataframe(spark, table, rows)
            for table, rows in zip(FEED_TABLES, (changes, readings, events))
        )
    )


def films(star: Star) -> dict[str, tuple]:
    """Return each film's vote and fact row counts, asserting that the latter equals its localization count."""
    rows = star.film_inventory().collect()
    assert all(row.fact_rows == row.localization_count for row in rows)
    return {row.tconst: (row.num_votes, row.fact_rows) for row in rows}


@pytest.fixture
def catalogue(spark, small_source) -> Catalogue:
    return Catalogue.read(spark, small_source)


@pytest.fixture
def warehouse(spark, catalogue) -> Warehouse:
    build_star(catalogue, built_warehouse := Warehouse(spark))
    return built_warehouse


@pytest.mark.parametrize(
    "order",
    ["update ratings facts star", "ratings facts refresh star facts ratings update"],
)
def test_jobs_with_different_inputs_converge_in_any_order(
    spark, small_source, catalogue, tmp_path, order
):
    inputs_by_job = {
        "update": {
            "ratings_feed": [
                make_rating_reading(1, "tt1", 9, "9", 9000),
                make_rating_reading(2, "tt2", 1, "2", 2000),
            ],
            "akas_feed": [make_event(1, "tt2", 0)],
        },
        "ratings": {
            "ratings_feed": [
                make_rating_reading(3, "tt1", 3, "3", 3000),
                make_rating_reading(4, "tt2", 8, "8", 8000),
                make_rating_reading(5, "tt5", 5, "5", 5000),
            ]
        },
        "facts": {
            "akas_feed": [
                make_event(1, "tt2", 0),
                make_event(2, "tt6", 0),
                make_event(3, "tt5", 0),
            ]
        },
        "star": {
            "basics_changes": [make_change_event(1, "tt5", 0, titletype="movie")],
            "akas_feed": [make_event(2, "tt6", 0), make_event(4, "tt1", 0)],
        },
    }
    warehouse = Warehouse(spark)
    build_star(catalogue, warehouse)
    streaming_jobs = {
        "ratings": streams.stream_latest_ratings,
        "facts": streams.stream_fact_append,
        "star": streams.stream_star_refresh,
    }
    input_dirs = {
        job: write_source(tmp_path / job, tables)
        for job, tables in inputs_by_job.items()
    }
    for job in order.split():
        if job == "refresh":
            build_star(catalogue, warehouse)
        elif job == "update":
            update_star(catalogue, Feeds.read(spark, input_dirs[job]), warehouse)
        else:
            streaming_jobs[job](spark, small_source, warehouse.path, input_dirs[job])
    assert films(warehouse.published_star()) == {
        "tt1": (9000, 4),
        "tt2": (8000, 3),
        "tt3": (0, 2),
        "tt4": (100, 1),
        "tt5": (5000, 2),
        "tt6": (None, 1),
    }


def test_running_stream_fails_when_star_is_rebuilt(
    spark, catalogue, warehouse, tmp_path
):
    deliver(tmp_path, AKAS_FEED, 0, [])
    query = facts.stream_facts(
        read_stream(spark, str(tmp_path), AKAS_FEED), warehouse, every="1 second"
    )
    try:
        query.processAllAvailable()
        build_star(catalogue, warehouse)
        deliver(tmp_path, AKAS_FEED, 1, [make_event(1, "tt1", 0)])
        with pytest.raises(StreamingQueryException, match="start the stream again"):
            query.awaitTermination(120)
    finally:
        query.stop()


def test_backfills_missing_ratings_and_preserves_streamed_facts(
    spark, small_source, tmp_path
):
    target = str(tmp_path / "warehouse")
    input_dir = write_source(
        tmp_path / "inbox",
        {"akas_feed": [make_event(1, "tt1", 0, "FR", language="fr")]},
    )
    streams.stream_fact_append(spark, small_source, target, input_dir)
    assert jobs.warehouse_sql_query(spark, small_source, target).collect() == [
        ("FR", 1990, 1, 1, 9)
    ]


def test_rating_updates_skip_source_and_fact_scans_and_events_are_append_only(
    spark, catalogue, warehouse
):
    unreadable_catalogue = Catalogue(
        *(
            df.filter(raise_error("read").isNull())
            for df in (catalogue.basics, catalogue.ratings, catalogue.akas)
        )
    )
    original_files = set(
        warehouse.published_star().read(FACT_FILM_VERSION).inputFiles()
    )
    after_append = update_star(
        unreadable_catalogue, feeds(spark, events=[make_event(1, "tt1", 0)]), warehouse
    )
    current_files = set(after_append.read(FACT_FILM_VERSION).inputFiles())
    assert original_files < current_files
    assert not after_append.tables.entry(FACT_FILM_VERSION).retired

    # Deliberately corrupt the fact table's files so that any scan of them fails.
    for path in current_files:
        Path(path.removeprefix("file://")).write_bytes(b"spoilt")
    after_rating = update_star(
        unreadable_catalogue,
        feeds(spark, readings=[make_rating_reading(1, "tt1", 0, "5", 55)]),
        warehouse,
    )
    assert after_rating.read(DIM_TITLE).filter("tconst = 'tt1'").first().num_votes == 55
    assert after_rating.tables.entry(FACT_FILM_VERSION) == after_append.tables.entry(
        FACT_FILM_VERSION
    )


def test_large_fact_build_and_update_avoid_sort_merge_join(
    spark, catalogue, as_if_large
):
    with written_plans() as plans:
        build_star(catalogue, warehouse := Warehouse(spark))
        year_change_feeds = feeds(
            spark, [make_change_event(1, "tt1", 0, titletype="movie", startyear=1950)]
        )
        updated = update_star(catalogue, year_change_feeds, warehouse)
    fact_plans = [plan for plan in plans if "version_id#" in plan]
    assert len(fact_plans) == 2
    assert all(
        "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        for plan in fact_plans
    )
    assert to_multiset(updated.resolved_facts().filter("tconst = 'tt1'"), "year") == {
        (1950,): 3
    }


def test_partial_builds_preserve_published_star(
    spark, small_source, catalogue, warehouse
):
    before = update_star(
        catalogue,
        feeds(spark, readings=[make_rating_reading(1, "tt1", 0, "5", 55)]),
        warehouse,
    )
    expected_contents = [to_multiset(before.read(table)) for table in STAR_TABLES]
    for build in (
        jobs.star_small_dimensions,
        jobs.star_title_dimension,
        jobs.star_genre_bridge,
    ):
        build(spark, small_source, warehouse.path)
        after = warehouse.published_star()
        assert [
            to_multiset(after.read(table)) for table in STAR_TABLES
        ] == expected_contents
    assert (after.tables.number, after.built_from) == (
        before.tables.number + 3,
        before.built_from,
    )
    assert all(check.passed for check in audit_load(catalogue, after).collect())


def test_rebuilding_titles_from_different_source_leaves_no_orphan_rows(
    spark, warehouse, tmp_path
):
    tables = make_small_tables()
    source = write_source(
        tmp_path, tables | {"title_basics": tables["title_basics"][1:]}
    )
    jobs.star_title_dimension(spark, source, warehouse.path)
    members_df = jobs.star_small_dimensions(spark, source, warehouse.path).filter(
        "dim_name = 'language'"
    )
    assert to_multiset(members_df, "member_id", "member_code") == Counter(
        [(1, "UNK"), (2, "en"), (4, "ja")]
    )
    assert all(
        check.passed
        for check in audit_load(
            Catalogue.read(spark, source), warehouse.published_star()
        ).collect()
    )


def test_merges_reassign_facts_idempotently_and_redirect_later_messages(
    spark, catalogue, warehouse
):
    def merge_titles(*id_pairs: tuple[str, str]) -> Star:
        return apply_redirects(
            catalogue,
            make_dataframe(
                spark, TITLE_REDIRECTS, make_records("old_tconst new_tconst", *id_pairs)
            ),
            warehouse,
        )

    original_ids = set(
        to_multiset(warehouse.published_star().read(FACT_FILM_VERSION), "version_id")
    )
    redirects = [
        ("tt9", "tt2"),
        ("tt2", "tt1"),
        ("tt5", "tt6"),
        ("tt3", "tt4"),
        ("tt4", "tt3"),
    ]
    merged = merge_titles(*redirects)
    assert films(merged) == {
        "tt1": (1000, 6),
        "tt3": (0, 2),
        "tt4": (100, 1),
        "tt6": (None, 1),
    }
    assert original_ids < set(to_multiset(merged.read(FACT_FILM_VERSION), "version_id"))
    assert to_multiset(
        merged.resolved_facts().filter("tconst = 'tt1'"), "year", "fact_decade"
    ) == {(1994, 1990): 6}
    assert merge_titles(*redirects).tables.entry(
        FACT_FILM_VERSION
    ) == merged.tables.entry(FACT_FILM_VERSION)

    update_star(
        catalogue,
        feeds(
            spark,
            [make_change_event(1, "tt2", 0, titletype="movie")],
            events=[make_event(1, "tt9", 0)],
        ),
        warehouse,
    )
    chained_merge_df = films_after_merges(merge_titles(("tt1", "tt6"))).filter(
        "merged_ids > 0"
    )
    columns = "tconst", "merged_ids", "localization_count", "fact_rows", "fact_year"
    assert to_multiset(chained_merge_df, *columns) == {("tt6", 4, 8, 8, 2029): 1}


def test_snapshot_rerun_overwrites_only_requested_date(spark, tmp_path):
    snapshot_dates = [date(2025, 3, 7), date(2025, 3, 8), date(2025, 3, 9)]
    target = str(tmp_path / "snapshots")
    for votes, run_dates in ((5, snapshot_dates), (6, snapshot_dates[1:2])):
        source = write_source(
            tmp_path / str(votes),
            make_small_tables()
            | {"ratings_feed": [make_rating_reading(1, "tt1", 23.99, "5", votes)]},
        )
        snapshots_df = feed_jobs.film_snapshot_backfill(
            spark, source, target, run_dates
        )
    assert to_multiset(
        snapshots_df.filter("tconst = 'tt1'"), "snapshot_date", "num_votes"
    ) == Counter(zip(snapshot_dates, (1000, 6, 5)))
