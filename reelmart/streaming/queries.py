"""Streaming queries that process all available feed data and return the stored result.

Rerun a query with the same ``target`` to resume from its checkpoint. Feeds are read from ``inbox``, which defaults to
the source directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.catalogue import Catalogue
from reelmart.model.warehouse import Warehouse
from reelmart.plans.partial import ensure_star
from reelmart.sources.feeds import Feeds
from reelmart.sources.layer import Layer
from reelmart.sources.raw import (
    AKAS_FEED,
    RATINGS_FEED,
    TITLE_AKAS,
    TITLE_RATINGS,
    read_stream,
)
from reelmart.streaming import counts, facts, levels, matches, waves


def stream_star_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Refresh the star schema from all three feeds, building it first if needed, and return every stored film."""
    catalogue = Catalogue.read(spark, source)
    warehouse = Warehouse(spark, target)
    ensure_star(warehouse, source)
    facts.stream_star(
        catalogue, Feeds.stream(spark, inbox or source), warehouse
    ).awaitTermination()
    return warehouse.published_star().film_inventory().drop("title_id")


def stream_fact_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append incoming versions to the fact table and return all facts appended so far.

    If the star schema does not exist, it is first built from the source titles and versions, without ratings.
    """
    warehouse = Warehouse(spark, target)
    ensure_star(warehouse, source, without=[TITLE_RATINGS])
    facts.stream_facts(
        read_stream(spark, inbox or source, AKAS_FEED), warehouse
    ).awaitTermination()
    return facts.appended_facts(warehouse.published_star())


def stream_latest_ratings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Merge incoming rating readings into the title dimension and return each film's current rating and votes.

    If the star schema does not exist, it is first built from the source titles and ratings, without versions.
    """
    warehouse = Warehouse(spark, target)
    ensure_star(warehouse, source, without=[TITLE_AKAS])
    facts.stream_ratings(
        read_stream(spark, inbox or source, RATINGS_FEED), warehouse
    ).awaitTermination()
    return facts.current_ratings(warehouse.published_star())


def stream_top_region_languages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the top 20 (region, language) pairs, counting versions from both the catalogue and the feed."""
    layer = Layer(spark, target)
    events = read_stream(spark, inbox or source, AKAS_FEED)
    counts.stream_top_pairs(
        events, Catalogue.read_unrated(spark, source), layer
    ).awaitTermination()
    return layer.current().read(counts.TOP_PAIRS)


def stream_daily_localizations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Count newly localized versions per day and region, with late events counted separately."""
    layer = Layer(spark, target)
    counts.stream_daily_counts(
        read_stream(spark, inbox or source, AKAS_FEED), layer
    ).awaitTermination()
    return layer.current().read(counts.DAILY_LOCALIZATIONS)


def stream_localization_levels(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the films whose localization level increased because of incoming versions."""
    layer = Layer(spark, target)
    events = read_stream(spark, inbox or source, AKAS_FEED)
    levels.stream_level_changes(
        events, Catalogue.read_unrated(spark, source), layer
    ).awaitTermination()
    return levels.level_changes(layer.current())


def stream_release_waves(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Sessionize each title's incoming versions into release waves, split at gaps of more than one day."""
    layer = Layer(spark, target)
    waves.stream_waves(
        read_stream(spark, inbox or source, AKAS_FEED), layer
    ).awaitTermination()
    return waves.read_release_waves(layer.current())


def stream_next_reading(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Join each incoming version to its title's first rating reading within the following week."""
    layer = Layer(spark, target)
    events, readings = (
        read_stream(spark, inbox or source, table)
        for table in (AKAS_FEED, RATINGS_FEED)
    )
    matches.stream_next_readings(events, readings, layer).awaitTermination()
    return layer.current().read(matches.NEXT_READINGS)
