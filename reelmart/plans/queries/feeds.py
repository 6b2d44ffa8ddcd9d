"""Queries that apply the feeds to stored copies of the source tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.catalogue import Catalogue
from reelmart.operators.merge import join_old_and_new
from reelmart.plans import changes, numbering, snapshots
from reelmart.sources.feeds import Feeds
from reelmart.sources.layer import Layer
from reelmart.sources.raw import (
    AKAS_FEED,
    BASICS_CHANGES,
    RATINGS_FEED,
    TITLE_AKAS,
    TITLE_BASICS,
    TITLE_RATINGS,
    read_table,
)

MONTH_ENDS = (date(2025, 1, 31), date(2025, 2, 28), date(2025, 3, 31))


def assign_version_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Assign surrogate keys, starting at 1, to catalogue versions and then feed versions; return the keyed rows."""
    layer = Layer(spark, target)
    numbering.assign_version_ids(layer, read_table(spark, source, TITLE_AKAS))
    return numbering.assign_version_ids(
        layer, read_table(spark, source, AKAS_FEED).distinct(), append=True
    )


def insert_new_titles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new titles from the change feed, skipping existing ones; return all titles."""
    basics, feed = (
        read_table(spark, source, table) for table in (TITLE_BASICS, BASICS_CHANGES)
    )
    titles = changes.insert_titles(Layer(spark, target), basics, feed)
    return titles.selectExpr(*TITLE_BASICS.columns, "change_id IS NOT NULL AS inserted")


def merge_title_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed's upserts and deletes; return each title with the id of its last applied change."""
    basics, feed = (
        read_table(spark, source, table) for table in (TITLE_BASICS, BASICS_CHANGES)
    )
    return changes.merge_titles(Layer(spark, target), basics, feed).withColumnRenamed(
        "change_id", "last_change_id"
    )


def upsert_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest valid feed records into the ratings; label each row as inserted, updated or kept."""
    ratings, feed = (
        read_table(spark, source, table) for table in (TITLE_RATINGS, RATINGS_FEED)
    )
    merged = changes.merge_ratings(Layer(spark, target), ratings, feed)
    return join_old_and_new(
        ratings, merged, ["tconst"], ["averagerating", "numvotes"]
    ).selectExpr(
        "tconst",
        "new.*",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'kept' ELSE 'updated' END AS outcome",
    )


def title_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return each title's history with validity intervals (SCD Type 2)."""
    basics, feed = (
        read_table(spark, source, table) for table in (TITLE_BASICS, BASICS_CHANGES)
    )
    return changes.write_title_history(Layer(spark, target), basics, feed)


def versions_with_title_state(spark: SparkSession, source: str) -> DataFrame:
    """Join each added version to its title's attributes as of the event time (point-in-time join)."""
    tables = (
        read_table(spark, source, table)
        for table in (AKAS_FEED, TITLE_BASICS, BASICS_CHANGES)
    )
    return changes.with_title_as_of_event(*tables)


def versions_awaiting_titles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report when each version of a late-arriving title became available, and buffer those still pending."""
    tables = (
        read_table(spark, source, table)
        for table in (TITLE_BASICS, AKAS_FEED, BASICS_CHANGES)
    )
    statuses = changes.buffer_early_versions(Layer(spark, target), *tables)
    return statuses.select(
        "event_id", "titleid", "title_received_at", "status", "available_at"
    )


def film_snapshot_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    dates: Iterable[date] = MONTH_ENDS,
) -> DataFrame:
    """Backfill every film's rating and version counts as of the end of each date; return all snapshots."""
    catalogue = Catalogue.read(spark, source)
    feeds = Feeds.read(spark, source)
    return snapshots.backfill_snapshots(catalogue, feeds, dates, Layer(spark, target))
