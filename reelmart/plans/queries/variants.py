"""Queries that build and maintain the wide and reserved-key models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.model.catalogue import Catalogue
from reelmart.operators.dimensions import list_members, join_dimensions
from reelmart.plans import changes, maintenance, reserved, wide
from reelmart.sources.layer import Layer, Snapshot
from reelmart.sources.raw import AKAS_FEED, BASICS_CHANGES, MEMBER_REQUESTS, read_table


def _read_wide_facts(tables: Snapshot) -> DataFrame:
    return join_dimensions(
        tables.read(wide.FACT_LOCALIZATION), tables, wide.DIM_REGION, wide.DIM_LANGUAGE
    )


def wide_model_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the wide model; return its facts with their region and language codes."""
    return _read_wide_facts(
        wide.load_wide_model(Catalogue.read(spark, source), Layer(spark, target))
    ).select(
        "fact_id",
        "tconst",
        "region_code",
        "language_code",
        "is_original_title",
        "start_year",
        "average_rating",
        "num_votes",
        "localization_count",
        "num_regions",
        "num_languages",
    )


def wide_model_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load only the wide model's four dimensions; list their members."""
    catalogue = Catalogue.read_unrated(spark, source)
    with Layer(spark, target).release() as release:
        wide.load_dimensions(release, catalogue.movies(), catalogue.movie_codes())
    return list_members(release, wide.DIMENSIONS)


def wide_genre_bridge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the wide model without ratings; return one row per fact and genre."""
    tables = wide.load_wide_model(
        Catalogue.read_unrated(spark, source), Layer(spark, target)
    )
    pairs = join_dimensions(tables.read(wide.FACT_GENRE), tables, wide.DIM_GENRE).join(
        _read_wide_facts(tables), "fact_id"
    )
    return pairs.select(
        "fact_id", "tconst", "region_code", "language_code", "genre_name"
    )


def wide_model_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the wide model, then append the version feed as a second batch; return the facts from both batches."""
    catalogue = Catalogue.read(spark, source)
    layer = Layer(spark, target)
    wide.load_wide_model(catalogue, layer)
    events = read_table(spark, source, AKAS_FEED).dropDuplicates(["event_id"])
    return _read_wide_facts(
        wide.load_wide_model(replace(catalogue, akas=events), layer, append=True)
    ).select(
        "fact_id",
        "batch_no",
        "tconst",
        "region_code",
        "language_code",
        "is_original_title",
        "localization_count",
    )


def reserved_model_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the reserved-key model; return the facts joined to their dimensions."""
    tables = reserved.build_reserved_model(
        Catalogue.read(spark, source), Layer(spark, target)
    )
    dimensions = (reserved.DIM_REGION, reserved.DIM_LANGUAGE, reserved.DIM_TIME)
    return join_dimensions(
        tables.read(reserved.FACT_FILM_VERSION), tables, *dimensions
    ).select(
        "fact_id",
        "tconst",
        *(column for dimension in dimensions for column in dimension.columns),
        "is_original_title",
        "average_rating",
        "num_votes",
    )


def reserved_model_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load only the reserved-key model's four dimensions; list their members."""
    catalogue = Catalogue.read_unrated(spark, source)
    with Layer(spark, target).release() as release:
        reserved.load_dimensions(release, catalogue.movies(), catalogue.movie_codes())
    return reserved.members(release)


def reserved_genre_bridge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the reserved-key model without ratings; return one row per fact and genre."""
    tables = reserved.build_reserved_model(
        Catalogue.read_unrated(spark, source), Layer(spark, target)
    )
    pairs = join_dimensions(
        tables.read(reserved.FACT_GENRE_BRIDGE), tables, reserved.DIM_GENRE
    )
    facts = tables.read(reserved.FACT_FILM_VERSION)
    return pairs.join(facts, "fact_id").select(
        "fact_id", "genre_id", "tconst", "genre_name"
    )


def _ensure_reserved_model(
    spark: SparkSession, source: str, target: str | None
) -> Layer:
    """Return the reserved-key model's layer at ``target``, building the model without ratings if it is missing."""
    layer = Layer(spark, target)
    if not layer.current().is_written(reserved.FACT_FILM_VERSION):
        reserved.build_reserved_model(Catalogue.read_unrated(spark, source), layer)
    return layer


def delete_facts_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cascade title deletes to the fact and bridge tables; return each title's row counts before and after."""
    layer = _ensure_reserved_model(spark, source, target)
    before = maintenance.rows_per_title(layer.current()).toDF(
        "tconst", "facts_before", "bridge_before"
    )
    remaining = maintenance.delete_titles(
        layer, changes.get_deleted_titles(read_table(spark, source, BASICS_CHANGES))
    )
    after = maintenance.rows_per_title(remaining).toDF(
        "tconst", "facts_after", "bridge_after"
    )
    return before.join(after, "tconst", "left").fillna(0)


def delete_members_restrict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested dimension members unless they are still referenced; return each request's outcome."""
    layer = _ensure_reserved_model(spark, source, target)
    requests = read_table(spark, source, MEMBER_REQUESTS)
    outcomes = maintenance.delete_members(layer, requests).read(
        maintenance.DELETE_OUTCOMES
    )
    return outcomes.select(
        "request_id", "dim_name", "member_code", "outcome", "blockers"
    )


def rekey_members_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update member ids as requested and cascade the changes to the facts; return every member's old and new id."""
    layer = _ensure_reserved_model(spark, source, target)
    before = reserved.members(layer.current()).selectExpr(
        *maintenance.MEMBER_KEY, "member_id AS old_id"
    )
    rekeyed = maintenance.rekey_members(
        layer, read_table(spark, source, MEMBER_REQUESTS)
    )
    after = maintenance.member_usage(rekeyed).selectExpr(
        *maintenance.MEMBER_KEY, "member_id AS new_id", "used_by AS facts"
    )
    return before.join(after, maintenance.MEMBER_KEY).filter(
        col("dim_name").isin(*maintenance.REKEYABLE_DIMENSIONS)
    )


def append_facts_with_defaults(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append feed events to the reserved-key model with default language and time keys; return the appended facts."""
    catalogue = Catalogue.read_unrated(spark, source)
    events = read_table(spark, source, AKAS_FEED)
    tables = reserved.append_region_events(
        _ensure_reserved_model(spark, source, target), catalogue, events
    )
    appended = tables.read(reserved.FACT_FILM_VERSION).filter("event_id IS NOT NULL")
    return join_dimensions(appended, tables, reserved.DIM_REGION).select(
        "event_id",
        "fact_id",
        "tconst",
        "region_name",
        "language_id",
        "time_id",
        "is_original_title",
        "average_rating",
        "num_votes",
    )
