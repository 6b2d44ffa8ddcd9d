"""Query entry points that run the data quality checks and audits on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.catalogue import Catalogue
from reelmart.model.warehouse import Warehouse
from reelmart.plans.partial import ensure_star
from reelmart.quality import audits, checks, identity
from reelmart.sources.feeds import Feeds
from reelmart.sources.raw import (
    AKAS_FEED,
    RATINGS_FEED,
    TITLE_AKAS,
    TITLE_BASICS,
    TITLE_RATINGS,
    TITLE_REDIRECTS,
    read_table,
)


def audit_warehouse_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Audit unknown members, fact count and orphans in the star schema at ``target``, building it if needed."""
    catalogue = Catalogue.read(spark, source)
    return audits.audit_load(catalogue, ensure_star(Warehouse(spark, target), source))


def audit_title_values(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tconst: str | None = None,
) -> DataFrame:
    """Compare every movie, or only ``tconst``, with the title dimension, building the star schema if needed."""
    catalogue = Catalogue.read(spark, source)
    return audits.audit_titles(
        catalogue, ensure_star(Warehouse(spark, target), source), tconst
    )


def model_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile localized version counts per region between the star schema and the wide model."""
    return audits.reconcile_models(Catalogue.read_unrated(spark, source))


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find violations of the source tables' single-column and composite unique keys."""
    return checks.find_unique_key_violations(Catalogue.read(spark, source))


def check_required_columns(spark: SparkSession, source: str) -> DataFrame:
    """Count versions for each combination of missing title, region, language and year."""
    return checks.count_null_patterns(Catalogue.read_unrated(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find title ids in versions, ratings and their feeds that are missing from the title table."""
    foreign_keys = (
        (TITLE_AKAS, "titleid"),
        (TITLE_RATINGS, "tconst"),
        (AKAS_FEED, "titleid"),
        (RATINGS_FEED, "tconst"),
    )
    child_keys = {
        table.name: read_table(spark, source, table).select(column)
        for table, column in foreign_keys
    }
    return checks.find_orphan_title_ids(
        read_table(spark, source, TITLE_BASICS), child_keys
    )


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, distinct values, null markers, padding and lengths for every source column."""
    return checks.profile_source(Catalogue.read(spark, source))


def code_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find case and padding variants of more frequent codes and genres, which reports would count separately."""
    return checks.find_spelling_variants(Catalogue.read_unrated(spark, source))


def falling_vote_readings(spark: SparkSession, source: str) -> DataFrame:
    """Find rating records that decrease a title's vote count, which the rating merges do not check for."""
    return checks.find_vote_decreases(read_table(spark, source, RATINGS_FEED))


def feed_delivery_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count messages, duplicate deliveries, and late and early arrivals per feed and day."""
    return checks.profile_deliveries(Feeds.read(spark, source))


def resolve_title_redirects(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each merged title id to its final title so that its orphaned versions can be remapped."""
    return identity.resolve_redirects(
        read_table(spark, source, TITLE_REDIRECTS),
        Catalogue.read_unrated(spark, source),
    )


def recoverable_versions(spark: SparkSession, source: str) -> DataFrame:
    """Find versions that staging drops as orphans even though their title id redirects to a film."""
    redirects = read_table(spark, source, TITLE_REDIRECTS)
    return identity.recoverable_versions(
        redirects, Catalogue.read_unrated(spark, source)
    )


def duplicate_film_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group likely duplicate films by matching names and release years."""
    return identity.find_duplicate_groups(Catalogue.read_unrated(spark, source))
