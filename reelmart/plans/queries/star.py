"""Queries that build, update and read the star schema."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.model import star
from reelmart.model.catalogue import Catalogue
from reelmart.model.warehouse import Warehouse
from reelmart.operators.dimensions import list_members, join_dimensions
from reelmart.plans import (
    drills,
    export,
    incremental,
    loading,
    partial,
    preview,
    redirects,
    refresh,
    suite,
)
from reelmart.sources.feeds import Feeds
from reelmart.sources.layer import Layer
from reelmart.sources.raw import (
    AKAS_FEED,
    TITLE_AKAS,
    TITLE_RATINGS,
    TITLE_REDIRECTS,
    read_table,
)

LANGUAGE_REACH_SQL = """
    WITH per_film AS (
        SELECT title_id, region_id, time_id, count(*) AS versions
        FROM fact_film_version JOIN dim_language USING (language_id)
        WHERE NOT is_original_title AND language_code = :language
        GROUP BY ALL
    )
    SELECT region_code, decade, sum(versions) AS versions, count(*) AS films, max(average_rating) AS best_rating
    FROM per_film JOIN dim_title USING (title_id) JOIN dim_region USING (region_id) JOIN dim_time USING (time_id)
    WHERE num_votes >= :min_votes
    GROUP BY ALL
"""
STAGING_RECONCILIATION_SQL = """
    WITH staged AS (
        SELECT titleid AS tconst, count(*) AS versions FROM IDENTIFIER(:staging || '.title_akas') GROUP BY titleid
    ),
    published AS (
        SELECT title_id, count(*) AS facts FROM IDENTIFIER(:star || '.fact_film_version') GROUP BY title_id
    )
    SELECT if(startyear >= 0, startyear - startyear % 10, -1) AS decade,
           count(*) AS staged_movies, count(title_id) AS published_films,
           coalesce(sum(versions), 0) AS staged_versions, coalesce(sum(facts), 0) AS published_facts
    FROM IDENTIFIER(:staging || '.title_basics')
    LEFT JOIN staged USING (tconst)
    LEFT JOIN IDENTIFIER(:star || '.dim_title') USING (tconst)
    LEFT JOIN published USING (title_id)
    GROUP BY ALL
"""


def star_full_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema in the warehouse at ``target``; return the facts joined to their dimensions."""
    facts = refresh.refresh_star(
        Catalogue.read(spark, source), Warehouse(spark, target)
    ).resolved_facts()
    return facts.select(
        "version_id",
        "tconst",
        "region_code",
        "language_code",
        "year",
        "decade",
        "is_original_title",
    )


def star_refresh_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run a refresh, then interrupt and restart one that adds the version feed; return row counts after each step."""
    catalogue = Catalogue.read(spark, source)
    extended_catalogue = catalogue.with_events(read_table(spark, source, AKAS_FEED))
    return drills.simulate_interrupted_refresh(
        catalogue, extended_catalogue, Warehouse(spark, target)
    )


def star_small_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild only the region, language, genre and time dimensions; list their members."""
    rebuilt = partial.rebuild_small_dimensions(
        Catalogue.read_unrated(spark, source), Warehouse(spark, target)
    )
    return list_members(rebuilt.tables, star.SMALL_DIMENSIONS)


def star_title_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild only the title dimension; return each film with its rating and version, region and language counts."""
    rebuilt = partial.rebuild_titles(
        Catalogue.read(spark, source), Warehouse(spark, target)
    )
    return rebuilt.read(star.DIM_TITLE).drop("year")


def star_genre_bridge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild only the title-genre bridge table; return it joined to both dimensions."""
    titles = Catalogue.read(spark, source, without=[TITLE_RATINGS, TITLE_AKAS])
    rebuilt = partial.rebuild_bridge(titles, Warehouse(spark, target))
    bridge = rebuilt.with_titles(rebuilt.read(star.BRIDGE_TITLE_GENRE))
    return join_dimensions(bridge, rebuilt.tables, star.DIM_GENRE).select(
        "title_id", "genre_id", "tconst", "genre_name"
    )


def star_apply_redirects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge redirected title ids into their target films, building the star schema if needed; return remaining films."""
    catalogue = Catalogue.read(spark, source)
    warehouse = Warehouse(spark, target)
    partial.ensure_star(warehouse, source)
    merged = redirects.apply_redirects(
        catalogue, read_table(spark, source, TITLE_REDIRECTS), warehouse
    )
    return redirects.films_after_merges(merged)


def reports_on_arranged_star(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema and run the four main reports on its optimized tables; return the combined results."""
    return suite.main_reports(
        refresh.refresh_star(Catalogue.read(spark, source), Warehouse(spark, target))
    )


def export_star_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the star schema to ``output`` as bulk-load files, building it if needed; return the lines read back."""
    warehouse = Warehouse(spark, target)
    partial.ensure_star(warehouse, source)
    export_layer = Layer(spark, output) if output else warehouse.layer("export")
    return export.resolve_exported_lines(export.export_star(warehouse, export_layer))


def star_incremental_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the three feeds to the star schema, building it if needed; return each film with its row counts."""
    catalogue = Catalogue.read(spark, source)
    warehouse = Warehouse(spark, target)
    partial.ensure_star(warehouse, source)
    return incremental.update_star(
        catalogue, Feeds.read(spark, source), warehouse
    ).film_inventory()


def refresh_difference(spark: SparkSession, source: str) -> DataFrame:
    """Preview the inserts, updates and deletes that the feeds would apply to the title dimension."""
    return preview.preview_refresh(
        Catalogue.read(spark, source), Feeds.read(spark, source)
    )


def files_to_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load text files into the raw layer, build and audit the star schema, and report the top region-language pairs."""
    report_name = "top_region_languages"
    lines = loading.read_delivery(spark, source)
    return suite.load_and_report(lines, Warehouse(spark, target), [report_name]).read(
        report_name
    )


def report_suite_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the audits and standard reports to ``output``, building the star schema if needed; return row counts."""
    catalogue = Catalogue.read(spark, source)
    warehouse = Warehouse(spark, target)
    partial.ensure_star(warehouse, source)
    report_layer = Layer(spark, output) if output else warehouse.layer("reports")
    return (
        suite.run_reports(catalogue, warehouse, report_layer)
        .row_counts(suite.RESULT_NAMES)
        .toDF("report_name", "row_count")
    )


def warehouse_sql_query(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    statement: str = LANGUAGE_REACH_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against the star schema, building it if needed.

    The default query summarizes French localizations of films with at least 1,000 votes by region and decade.
    """
    published = partial.ensure_star(Warehouse(spark, target), source)
    return published.sql(statement, parameters or {"language": "fr", "min_votes": 1000})


def layer_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the star schema and reconcile it with staging by decade, querying both layers as catalog databases."""
    warehouse = Warehouse(spark, target)
    refresh.refresh_star(Catalogue.read(spark, source), warehouse)
    databases = {layer: f"{layer}_{uuid.uuid4().hex}" for layer in ("staging", "star")}
    warehouse.register(databases)
    return spark.sql(STAGING_RECONCILIATION_SQL, args=databases)
