"""Queries that write copies of the film data in storage layouts optimized for specific reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmart.model.catalogue import Catalogue
from reelmart.plans import layouts
from reelmart.sources.layer import Layer


def layout_for_filters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the facts laid out by original-title flag, decade and region; count versions and films per group."""
    facts = layouts.write_filter_layout(
        Catalogue.read_unrated(spark, source), Layer(spark, target)
    )
    groups = facts.groupBy("is_original_title", "decade", "region_code")
    return groups.agg(
        expr("count(*) AS versions"), expr("count(DISTINCT title_id) AS films")
    )


def layout_for_title_joins(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write films, versions and genres bucketed by title; join the bucketed tables to compute totals per genre.

    The tables are registered in the catalog for later reports, under ``database`` (by default derived from ``target``).
    """
    layout = layouts.write_title_layout(
        spark, Catalogue.read(spark, source), Layer(spark, target).path, database
    )
    return layout.genre_totals()


def localized_subset_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write only the region and language of localized versions; return the row count per pair."""
    pairs = layouts.write_localized_pairs(
        Catalogue.read_unrated(spark, source), Layer(spark, target)
    )
    return pairs.groupBy(*pairs.columns).agg(expr("count(*) AS localized_count"))
