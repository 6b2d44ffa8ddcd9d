"""Model queries. Each fits a model on a directory of source tables and returns its estimates or predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.learning import footprints, language, launches, market_entry, votes
from reelmart.model.catalogue import Catalogue
from reelmart.sources.raw import (
    AKAS_FEED,
    RATINGS_FEED,
    RATINGS_PANEL,
    TITLE_RATINGS,
    read_table,
)


def votes_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress votes on localization, controlling for release year, runtime and genre."""
    return votes.votes_regression(Catalogue.read(spark, source))


def localization_causal_effect(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the causal effect of localization on votes, alongside naive estimates confounded by popularity."""
    events, readings = (
        read_table(spark, source, table) for table in (AKAS_FEED, RATINGS_FEED)
    )
    return votes.estimate_localization_effect(
        Catalogue.read(spark, source), events, readings
    )


def launch_event_study(
    spark: SparkSession, source: str, first_day: date = date(2025, 1, 1)
) -> DataFrame:
    """Estimate the weekly effect of a title's first localization on votes, with not-yet-localized titles as controls."""
    tables = (
        read_table(spark, source, table)
        for table in (RATINGS_PANEL, AKAS_FEED, TITLE_RATINGS)
    )
    return launches.estimate_launch_effects(*tables, first_day).orderBy(
        "weeks_since_launch"
    )


def predict_market_entry(spark: SparkSession, source: str) -> DataFrame:
    """Predict each film's probability of being localized for each of the five main markets."""
    return market_entry.predict_market_entry(Catalogue.read(spark, source))


def impute_version_language(spark: SparkSession, source: str) -> DataFrame:
    """Predict a language for every localized version, to impute the missing values that language reports exclude."""
    return language.impute_language(Catalogue.read_unrated(spark, source))


def recommend_markets(spark: SparkSession, source: str) -> DataFrame:
    """Recommend three new markets for each localized film, flagging those that later appear in the feed."""
    recommendations = footprints.recommend_markets(
        Catalogue.read_unrated(spark, source)
    )
    return footprints.with_hits(recommendations, read_table(spark, source, AKAS_FEED))


def film_footprint_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster localized films into eight segments by market footprint."""
    return footprints.cluster_films_by_markets(Catalogue.read_unrated(spark, source))
