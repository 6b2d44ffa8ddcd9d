"""Tests for the star schema and its reports, audits and layouts, using a catalogue small enough to verify by hand."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, lit

from reelmart.definitions import load_sql_definition
from reelmart.model import star as tables
from reelmart.model.catalogue import Catalogue
from reelmart.model.star import Star
from reelmart.model.warehouse import Warehouse
from reelmart.operators import joins
from reelmart.plans import layouts
from reelmart.plans.incremental import update_star
from reelmart.plans.refresh import build_star, refresh_star
from reelmart.quality import audits
from reelmart.reports import headline
from reelmart.sources.feeds import FEED_TABLES, Feeds
from reelmart.sources.layer import Layer
from tests.samples import make_change_event, make_event, make_rating_reading
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_dataframe,
    get_executed_plan,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def catalogue(spark, small_source) -> Catalogue:
    return Catalogue.read(spark, small_source)


@pytest.fixture(scope="module")
def warehouse(spark, catalogue) -> Warehouse:
    target = Warehouse(spark)
    refresh_star(catalogue, target)
    return target


@pytest.fixture(scope="module")
def star(warehouse) -> Star:
    return warehouse.published_star()


@pytest.fixture(params=["catalogue", "star"])
def view(request):
    return request.getfixturevalue(request.param)


def collect_tuples(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_dimensions_start_with_unknown_member(star):
    members = {
        name: sorted(collect_tuples(star.read(table)))
        for name, table in tables.SMALL_DIMENSIONS.items()
    }
    assert members == {
        "region": [(1, "UNK"), (2, "FR"), (3, "JP"), (4, "US")],
        "language": [(1, "UNK"), (2, "en"), (3, "es"), (4, "ja")],
        "genre": [
            (1, "Unknown"),
            (2, "Action"),
            (3, "Comedy"),
            (4, "Drama"),
            (5, "Sci-Fi"),
        ],
        "time": [
            (1, -1, -1),
            (2, 1979, 1970),
            (3, 1994, 1990),
            (4, 2015, 2010),
            (5, 2029, 2020),
        ],
    }
    counts = to_multiset(
        star.read(tables.DIM_TITLE),
        "tconst",
        "localization_count",
        "num_regions",
        "num_languages",
    )
    assert counts == Counter(
        [
            ("tt1", 3, 1, 2),
            ("tt2", 2, 1, 1),
            ("tt3", 2, 2, 1),
            ("tt4", 1, 0, 0),
            ("tt6", 0, 0, 0),
        ]
    )


def test_headline_reports(view):
    assert collect_tuples(headline.top_region_languages(view)) == [
        ("US", "en", 2),
        ("JP", "ja", 1),
        ("US", "es", 1),
    ]
    assert collect_tuples(headline.top_regions(view)) == [("US", 3), ("JP", 1)]
    assert collect_tuples(headline.top_regions(view, pairs=2)) == [("US", 2), ("JP", 1)]
    assert collect_tuples(headline.votes_by_localization(view)) == [
        ("Highly Localized (2+ regions)", 1000.0, 1),
        ("Localized (1 region)", 200.0, 1),
        ("Not Localized", 100.0, 1),
    ]
    assert collect_tuples(headline.genres_by_region(view)) == [
        ("FR", "Drama", 1),
        ("JP", "Action", 1),
        ("US", "Drama", 3),
        ("US", "Comedy", 2),
    ]
    assert [
        count
        for *_, count in sorted(collect_tuples(headline.genre_region_matrix(view)))
    ] == [0, 0, 1, 1, 0, 0, 0, 2, 3]
    assert collect_tuples(headline.genre_trend(view)) == [
        (1990, "Comedy", 2),
        (1990, "Drama", 2),
        (2010, "Action", 1),
    ]
    assert tuple(headline.localization_correlation(view).first()) == pytest.approx(
        (0.803379, 0.956183), abs=1e-6
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, catalogue):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(headline.genres_by_region(catalogue))
    assert "In(region, [BR,DE,FR,JP,US])" in plan
    assert "Not(EqualNullSafe(isoriginaltitle,true))" in plan
    assert "EqualTo(titletype,movie)" in plan
    assert "struct<titleid:string,region:string,isoriginaltitle:boolean>" in plan


def test_reports_use_partition_pruning_and_predicate_pushdown(spark, catalogue, star):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        reports = (
            headline.top_region_languages,
            headline.genres_by_region,
            headline.genre_trend,
        )
        pairs_plan, genres_plan, trend_plan = (
            get_executed_plan(report(star)) for report in reports
        )
        assert (
            "GreaterThanOrEqual(startyear,1980), LessThanOrEqual(startyear,2029)"
            in get_executed_plan(reports[2](catalogue))
        )
    assert all(
        re.search(r"PartitionFilters: \[[^]]*NOT is_original_title", plan)
        for plan in (pairs_plan, genres_plan, trend_plan)
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(region_id,4\)", genres_plan)
    assert re.search(r"PartitionFilters: \[[^]]*fact_decade#\d+ >= 1980", trend_plan)


def test_large_refresh_detects_hot_keys_once_and_writes_sorted_files(
    spark, odd_source, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "hot_keys", hot_keys_spy := Mock(wraps=joins.hot_keys))
    refreshed = refresh_star(Catalogue.read(spark, odd_source), Warehouse(spark))
    assert_same_rows(
        refreshed.resolved_facts(),
        run_sql(odd_source, load_sql_definition("star_full_refresh")),
    )
    assert hot_keys_spy.call_count == 1
    for table in (tables.FACT_FILM_VERSION, tables.BRIDGE_TITLE_GENRE):
        for path in refreshed.read(table).inputFiles():
            values = (
                pq.ParquetFile(path.removeprefix("file://"))
                .read()[table.sort_by[0]]
                .to_pylist()
            )
            assert values == sorted(values)


def test_sql_binds_parameters_as_values(star):
    statement = "SELECT count(*) FROM fact_film_version JOIN dim_region USING (region_id) WHERE region_code = :code"
    assert [
        star.sql(statement, {"code": code}).first()[0]
        for code in ("US", "US' OR '' = '")
    ] == [3, 0]


@pytest.mark.parametrize(
    ("table", "kept", "failing"),
    [
        (tables.DIM_TIME, "true", []),
        (tables.DIM_GENRE, "genre_name != 'Unknown'", [("unknown_genre", 1, 0)]),
        (tables.FACT_FILM_VERSION, "region_id != 2", [("fact_rows", 8, 7)]),
        (tables.DIM_TITLE, "tconst != 'tt1'", [("orphan_facts", 0, 3)]),
    ],
)
def test_load_audit_detects_missing_and_orphaned_rows(
    catalogue, warehouse, table, kept, failing
):
    unpublished = warehouse.star.release()
    unpublished.replace(table, unpublished.read(table).filter(kept))
    checks = audits.audit_load(catalogue, Star(unpublished)).collect()
    assert len(checks) == 6
    assert [row[:3] for row in checks if not row.passed] == failing


def test_title_and_orphan_audits_detect_modified_and_missing_titles(
    catalogue, warehouse
):
    unpublished = warehouse.star.release()
    titles_df = unpublished.read(tables.DIM_TITLE).filter("tconst != 'tt1'")
    modified_df = titles_df.withColumn(
        "average_rating", expr("if(tconst = 'tt2', 1, average_rating)")
    )
    unpublished.replace(tables.DIM_TITLE, modified_df)
    corrupt_star = Star(unpublished)
    assert to_multiset(
        audits.audit_titles(catalogue, corrupt_star).filter("NOT passed"), "tconst"
    ) == Counter([("tt1",), ("tt2",)])
    assert to_multiset(
        audits.audit_titles(catalogue, corrupt_star, "tt3"), "tconst", "passed"
    ) == {("tt3", True): 1}
    assert to_multiset(audits.orphans_by_region(corrupt_star)) == Counter(
        [
            ("UNK", 3, 1, 1, False),
            ("US", 3, 2, 1, False),
            ("JP", 1, 0, 0, True),
            ("FR", 1, 0, 0, True),
        ]
    )


def test_failed_refresh_leaves_published_star_unchanged(catalogue, warehouse, star):
    overflow_source = replace(
        catalogue,
        ratings=catalogue.ratings.withColumn("averagerating", lit(Decimal(100))),
    )
    with pytest.raises(Exception, match="does not fit"):
        refresh_star(overflow_source, warehouse)
    assert warehouse.star.current().number == star.tables.number
    assert warehouse.published_star().resolved_facts().count() == 8


def test_build_is_correct_after_task_retries(spark, odd_source, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    source = Catalogue.read(spark, odd_source)
    flaky_source = replace(
        source,
        akas=source.akas.repartition(2).mapInArrow(
            fail_first_attempt, source.akas.schema
        ),
    )
    facts_df = build_star(flaky_source, Warehouse(spark)).resolved_facts()
    assert_same_rows(
        facts_df, run_sql(odd_source, load_sql_definition("star_full_refresh"))
    )


def test_updates_preserve_ids_and_handle_out_of_order_and_replayed_batches(
    spark, catalogue
):
    def make_feeds(*messages) -> Feeds:
        return Feeds(
            *(
                make_dataframe(spark, table, rows)
                for table, rows in zip(FEED_TABLES, messages)
            )
        )

    def collect_facts(snapshot: Star) -> dict:
        return {
            row.version_id: (row.tconst, row.region_code, row.year)
            for row in snapshot.resolved_facts().collect()
        }

    def collect_titles(snapshot: Star) -> dict:
        return {row.tconst: row for row in snapshot.read(tables.DIM_TITLE).collect()}

    movie = {"titletype": "movie", "genres": "Drama,Western"}
    first_batch = make_feeds(
        [
            make_change_event(1, "tt1", 5, startyear=1950, **movie),
            make_change_event(2, "tt2", 5, "delete"),
        ],
        [make_rating_reading(2, "tt3", 9, "8.25", 40)],
        [make_event(1, "tt1", 1, "IT"), make_event(2, "tt5", 1, "IT")],
    )
    # The tt2 and tt3 updates are older than those in the first batch, so they must be ignored.
    # tt5 becomes a film, so its earlier event is backfilled.
    second_batch = make_feeds(
        [
            make_change_event(3, "tt2", 1, **movie),
            make_change_event(4, "tt5", 6, startyear=2001, **movie),
        ],
        [make_rating_reading(1, "tt3", 2, "2", 30)],
        [make_event(1, "tt1", 1, "IT")],
    )
    target = Warehouse(spark)
    original = refresh_star(catalogue, target)
    update_star(catalogue, first_batch, target)
    updated = update_star(catalogue, second_batch, target)

    old_facts = collect_facts(original)
    new_facts = collect_facts(updated)
    expected_retained = {
        key: (tconst, code, 1950 if tconst == "tt1" else year)
        for key, (tconst, code, year) in old_facts.items()
        if tconst != "tt2"
    }
    assert {
        key: fact for key, fact in new_facts.items() if key in old_facts
    } == expected_retained
    inserted = sorted(fact for key, fact in new_facts.items() if key not in old_facts)
    assert inserted == [("tt1", "IT", 1950), ("tt5", "DE", 2001), ("tt5", "IT", 2001)]
    old_titles = collect_titles(original)
    new_titles = collect_titles(updated)
    assert new_titles.keys() == {"tt1", "tt3", "tt4", "tt5", "tt6"}
    assert all(
        new_titles[tconst].title_id == old_titles[tconst].title_id
        for tconst in new_titles.keys() & old_titles.keys()
    )
    assert (
        new_titles["tt3"].average_rating,
        new_titles["tt5"].num_votes,
        new_titles["tt1"].localization_count,
    ) == (Decimal("8.3"), 50, 4)
    assert to_multiset(original.read(tables.DIM_REGION)) < to_multiset(
        updated.read(tables.DIM_REGION)
    )

    replayed = update_star(catalogue, first_batch, target)
    assert (collect_facts(replayed), collect_titles(replayed)) == (
        new_facts,
        new_titles,
    )


def test_filter_layout_prunes_partitions_and_sorts_by_region(
    spark, odd_source, tmp_path
):
    facts_df = layouts.write_filter_layout(
        Catalogue.read(spark, odd_source), Layer(spark, str(tmp_path))
    )
    assert dict(facts_df.dtypes)["is_original_title"] == "boolean"
    decade_df = facts_df.filter("NOT is_original_title AND decade = 1990")
    assert re.search(r"PartitionFilters: \[[^]]*decade", get_executed_plan(decade_df))
    paths = list(
        tmp_path.glob("facts_by_filter/*/is_original_title=false/decade=1990/*.parquet")
    )
    assert paths
    for path in paths:
        regions = pq.ParquetFile(path).read()["region_code"].to_pylist()
        assert regions == sorted(regions)


def test_title_layout_joins_without_shuffle_and_isolates_hot_key(
    spark, odd_source, tmp_path, as_if_large
):
    layout = layouts.write_title_layout(
        spark, Catalogue.read(spark, odd_source), str(tmp_path), buckets=4
    )
    assert ("tt7",) in to_multiset(
        layout.table("versions").filter("oversized"), "title_id"
    )
    joined_df = (
        layout.table("versions")
        .join(layout.table("films"), "title_id")
        .join(layout.table("genres"), "title_id")
    )
    assert "Exchange" not in get_executed_plan(joined_df)


def test_title_layout_accepts_catalogue_or_star(spark, view, tmp_path):
    assert to_multiset(
        layouts.write_title_layout(spark, view, str(tmp_path), buckets=2).genre_totals()
    ) == Counter(
        [("Drama", 2, 5, 4, 1000), ("Comedy", 1, 3, 2, 1000), ("Action", 1, 2, 1, 200)]
    )


def test_title_layout_rewrite_reuses_database_name(spark, catalogue, tmp_path):
    first = layouts.write_title_layout(spark, catalogue, str(tmp_path), buckets=2)
    second = layouts.write_title_layout(
        spark, catalogue.where_versions(col("region") == "US"), str(tmp_path), buckets=2
    )
    assert first.database == second.database
    assert spark.table(f"{first.database}.versions").count() == 3
