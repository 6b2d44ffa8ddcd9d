"""The main full-refresh job: rebuild the star schema from the catalogue and publish its seven tables atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

from reelmart.functions.films import (
    UNKNOWN_CODE,
    UNKNOWN_NAME,
    UNKNOWN_YEAR,
    code_or_unknown,
    decade_or_unknown,
    genre_names,
    has_valid_runtime,
    to_rating_decimal,
    year_or_unknown,
)
from reelmart.model.catalogue import CATALOGUE_TABLES, Catalogue
from reelmart.model.star import (
    APPLIED_EVENTS,
    BRIDGE_TITLE_GENRE,
    DIM_GENRE,
    DIM_LANGUAGE,
    DIM_REGION,
    DIM_TIME,
    DIM_TITLE,
    FACT_FILM_VERSION,
    FILM_CODES,
    STAR_TABLES,
    UNKNOWN_ID,
    Star,
)
from reelmart.model.warehouse import Warehouse
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.dimensions import (
    MemberCandidates,
    add_members,
    append_facts,
    build_bridge_rows,
    with_member_ids,
)
from reelmart.operators.joins import spread_join
from reelmart.operators.keys import with_unique_ids
from reelmart.plans.staging import stage_movies
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.sources.layer import Release, Snapshot
from reelmart.sources.tables import Table

log = logging.getLogger(__name__)


class RefreshStep(StrEnum):
    """The steps of a refresh. Each is passed to the ``on_step`` callback before it starts."""

    STAGING = "staging the movies"
    DIMENSIONS = "building the dimensions"
    FACT = "building the fact and the bridge"
    CHECKS = "checking keys and references"


def log_step(step: RefreshStep) -> None:
    log.info(step)


def code_members(codes: DataFrame) -> list[MemberCandidates]:
    """Return candidate dimension members from the ``regions`` and ``languages`` array columns."""

    def build_candidates(dimension: Table, array_col: str) -> MemberCandidates:
        exploded = codes.select(explode(array_col).alias("code")).select(
            code_or_unknown("code").alias(*dimension.unique)
        )
        return MemberCandidates(dimension, exploded, (UNKNOWN_ID, UNKNOWN_CODE))

    return [
        build_candidates(DIM_REGION, "regions"),
        build_candidates(DIM_LANGUAGE, "languages"),
    ]


def genre_members(movies: DataFrame) -> MemberCandidates:
    return MemberCandidates(
        DIM_GENRE,
        movies.select(explode(genre_names()).alias("genre_name")),
        (UNKNOWN_ID, UNKNOWN_NAME),
    )


def time_members(movies: DataFrame) -> MemberCandidates:
    years = movies.select(
        year_or_unknown().alias("year"),
        decade_or_unknown(col("startyear")).alias("decade"),
    )
    return MemberCandidates(DIM_TIME, years, (UNKNOWN_ID, UNKNOWN_YEAR, UNKNOWN_YEAR))


def small_dimension_members(
    movies: DataFrame, codes: DataFrame
) -> list[MemberCandidates]:
    """Return candidate members of the four small dimensions from all movies, even those that do not qualify as films."""
    return [*code_members(codes), genre_members(movies), time_members(movies)]


def summarize_movies(catalogue: Catalogue) -> DataFrame:
    """Return one row per movie, sufficient to build all five dimensions and the bridge without rejoining on title."""
    summary = catalogue.movie_summary(expr("count(*) AS versions"))
    title_columns = [
        "tconst",
        "titletype",
        "primarytitle",
        "startyear",
        "runtimeminutes",
        "genres",
    ]
    return summary.select(
        *title_columns, "averagerating", "numvotes", "regions", "languages", "versions"
    )


def select_films_with_attributes(movies: DataFrame) -> DataFrame:
    """Filter to films (movies with a valid runtime) and add the dimension attributes derived from the title row."""
    return movies.filter(has_valid_runtime()).withColumns(
        {
            "primary_title": col("primarytitle"),
            "title_type": col("titletype"),
            "runtime_minutes": col("runtimeminutes"),
            "year": year_or_unknown(),
        }
    )


def rating_measures() -> dict[str, Column]:
    return {"average_rating": to_rating_decimal(), "num_votes": col("numvotes")}


def version_measures() -> dict[str, Column]:
    return {
        "localization_count": expr("int(coalesce(versions, 0))"),
        "num_regions": expr("coalesce(array_size(regions), 0)"),
        "num_languages": expr("coalesce(array_size(languages), 0)"),
    }


def build_title_rows(movies: DataFrame) -> DataFrame:
    """Filter summarized movies to films and add the title dimension's attributes."""
    return select_films_with_attributes(movies).withColumns(
        rating_measures() | version_measures()
    )


def assign_title_ids(catalogue: Catalogue, first_id: int = 1) -> DataFrame:
    """Add a ``title_id`` to the movie summary and materialize it so that all downstream tables use the same ids."""
    return materialize(
        with_unique_ids(summarize_movies(catalogue), "title_id", first_id)
    )


def build_genre_bridge_rows(tables: Snapshot, films: DataFrame) -> DataFrame:
    """Build one bridge row per ``title_id`` and genre in its ``genres`` column."""
    return build_bridge_rows(films, "title_id", genre_names(), tables, DIM_GENRE)


def fact_decade() -> Column:
    return decade_or_unknown(col("year")).alias("fact_decade")


def fact_rows(
    tables: Snapshot, titles: DataFrame, versions: DataFrame, counted: bool = False
) -> DataFrame:
    """Build one fact row, without its surrogate key, for each version that matches a row in ``titles``.

    Set ``counted`` if ``localization_count`` was computed from exactly these versions, to skip the skew detection pass.
    """
    versions = versions.selectExpr(
        "titleid AS tconst",
        "region AS region_code",
        "language AS language_code",
        "coalesce(isoriginaltitle, false) AS is_original_title",
        *({"event_id"} & set(versions.columns)),
    )
    counts = (
        titles.selectExpr("tconst", "localization_count AS count") if counted else None
    )
    facts = spread_join(
        versions,
        titles.select("tconst", "title_id", "year"),
        "tconst",
        counts=counts,
        by_hash=True,
    )
    facts = facts.select("*", fact_decade())
    return with_member_ids(
        facts, tables, DIM_REGION, DIM_LANGUAGE, DIM_TIME, unknown_id=UNKNOWN_ID
    )


def add_movies(
    release: Release,
    catalogue: Catalogue,
    on_step: Callable[[RefreshStep], None] = log.debug,
) -> None:
    """Load a catalogue's movies into all seven tables. The movies must not already exist in the star schema.

    Versions are first aggregated for the movie summary, then joined to the films to build the facts.
    """
    on_step(RefreshStep.DIMENSIONS)
    movies = assign_title_ids(catalogue, release.first_free_id(DIM_TITLE))
    films = build_title_rows(movies)
    title_tasks = [
        partial(release.append, table, films) for table in (DIM_TITLE, FILM_CODES)
    ]
    run_in_parallel(
        release.spark,
        [
            partial(add_members, release, small_dimension_members(movies, movies)),
            *title_tasks,
        ],
    )
    on_step(RefreshStep.FACT)
    run_in_parallel(
        release.spark,
        [
            lambda: append_facts(
                release,
                FACT_FILM_VERSION,
                fact_rows(release, films, catalogue.akas, counted=True),
            ),
            lambda: release.append(
                BRIDGE_TITLE_GENRE, build_genre_bridge_rows(release, films)
            ),
        ],
    )


def build_star(
    catalogue: Catalogue,
    warehouse: Warehouse,
    on_step: Callable[[RefreshStep], None] = log_step,
) -> Star:
    """Rebuild the star schema from a staged or unstaged catalogue, keeping the previous release on failure.

    Surrogate keys restart. The record of applied messages is cleared, except for events whose ids are in the
    catalogue, and streams then restart from the beginning.
    """
    warehouse.star.declare(STAR_TABLES)
    with scratch_scope(warehouse.spark), warehouse.star.release(empty=True) as release:
        add_movies(release, catalogue, on_step)
        if "event_id" in catalogue.akas.columns:
            release.append(
                APPLIED_EVENTS, catalogue.akas.filter("event_id IS NOT NULL")
            )
        on_step(RefreshStep.CHECKS)
        enforce_constraints(release, STAR_TABLES)
        release.notes["built_from"] = [
            table.name
            for table in CATALOGUE_TABLES
            if table.name not in catalogue.omitted
        ]
    log.info("published state %d of %s", release.number, warehouse.star.path)
    return Star(release)


def refresh_star(
    source: Catalogue,
    warehouse: Warehouse,
    other_tables: Mapping[str, DataFrame] | None = None,
    on_step: Callable[[RefreshStep], None] = log_step,
) -> Star:
    """Stage the source's movie rows and full copies of any ``other_tables``; rebuild the star schema from staging."""
    on_step(RefreshStep.STAGING)
    return build_star(
        stage_movies(source, warehouse.staging, other_tables), warehouse, on_step
    )
