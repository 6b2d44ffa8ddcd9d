"""Rebuild selected tables of the star schema, or backfill a star that is missing a source table.

Existing rows keep their ids, and previously applied feed messages stay in effect. If a rebuilt table is inconsistent
with the fact table, the star is marked incomplete and is rebuilt by the next job that needs a complete one.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql.functions import coalesce, col

from reelmart.model import star
from reelmart.model.catalogue import CATALOGUE_TABLES, Catalogue
from reelmart.model.star import (
    BRIDGE_TITLE_GENRE,
    DIM_GENRE,
    DIM_TITLE,
    FACT_FILM_VERSION,
    FILM_CODES,
    Star,
)
from reelmart.model.warehouse import Warehouse
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.dimensions import MemberCandidates, add_members
from reelmart.operators.keys import with_unique_ids
from reelmart.operators.merge import diff_tables
from reelmart.plans import refresh
from reelmart.plans.incremental import current_catalogue, move_facts, update_star
from reelmart.plans.redirects import apply_redirects
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.sources.feeds import Feeds
from reelmart.sources.layer import Release
from reelmart.sources.tables import Table

log = logging.getLogger(__name__)


def ensure_star(
    warehouse: Warehouse, source_dir: str, without: Collection[Table] = ()
) -> Star:
    """Return the published star, building it from ``source_dir`` if it is missing a source table not in ``without``.

    Previously applied messages and redirects are replayed after a rebuild.
    """
    existing_star = warehouse.published_star()
    missing_tables = [
        table
        for table in CATALOGUE_TABLES
        if table.name not in existing_star.built_from
    ]
    if all(table in without for table in missing_tables):
        return existing_star
    log.info(
        "building the star, which lacks %s",
        ", ".join(table.name for table in missing_tables),
    )
    catalogue = Catalogue.read(
        warehouse.spark,
        source_dir,
        [table for table in missing_tables if table in without],
    )
    refresh.build_star(catalogue, warehouse)
    state_tables = (star.APPLIED_CHANGES, star.APPLIED_READINGS, star.APPLIED_EVENTS)
    if any(map(existing_star.tables.is_written, state_tables)):
        update_star(
            catalogue, Feeds(*map(existing_star.tables.read, state_tables)), warehouse
        )
    if existing_star.tables.is_written(star.APPLIED_REDIRECTS):
        redirects = existing_star.read(star.APPLIED_REDIRECTS).withColumnRenamed(
            "tconst", "new_tconst"
        )
        apply_redirects(catalogue, redirects, warehouse)
    return warehouse.published_star()


def _delete_unused_members(release: Release, members: MemberCandidates) -> None:
    dimension = members.dimension
    (id_column,), (code_column,) = dimension.key, dimension.unique
    stale_members = release.read(dimension).filter(col(id_column) != star.UNKNOWN_ID)
    stale_members = materialize(
        stale_members.join(
            members.candidates.select(code_column).distinct(), code_column, "left_anti"
        )
    )
    if not stale_members.isEmpty():
        referenced_ids = release.read(
            BRIDGE_TITLE_GENRE if dimension is DIM_GENRE else FACT_FILM_VERSION
        ).select(id_column)
        release.delete(
            dimension,
            materialize(
                stale_members.join(referenced_ids.distinct(), id_column, "left_anti")
            ),
        )


def rebuild_small_dimensions(source: Catalogue, warehouse: Warehouse) -> Star:
    """Sync the four small dimensions with the source, keeping stale members only if they are still referenced."""
    with scratch_scope(warehouse.spark), warehouse.star.release() as release:
        current = current_catalogue(release, source)
        dimensions = refresh.small_dimension_members(
            current.movies(), materialize(current.movie_codes())
        )
        existing = [
            members for members in dimensions if release.is_written(members.dimension)
        ]
        add_members(release, dimensions)
        run_in_parallel(
            release.spark,
            [partial(_delete_unused_members, release, members) for members in existing],
        )
    return Star(release)


def rebuild_titles(source: Catalogue, warehouse: Warehouse) -> Star:
    """Replace the title dimension, cascading film deletions to the fact and bridge tables."""
    with scratch_scope(warehouse.spark), warehouse.star.release() as release:
        existing = release.read(DIM_TITLE)
        has_dependants = release.is_written(BRIDGE_TITLE_GENRE)
        films = refresh.build_title_rows(
            refresh.summarize_movies(current_catalogue(release, source))
        )
        films = films.join(
            existing.selectExpr("tconst", "title_id AS old_id"), "tconst", "left"
        )
        films = with_unique_ids(films, "title_id", release.first_free_id(DIM_TITLE))
        films = materialize(
            films.withColumn("title_id", coalesce("old_id", "title_id"))
        )
        release.replace_all([(DIM_TITLE, films), (FILM_CODES, films)])
        if has_dependants:
            changed = materialize(
                diff_tables(
                    existing, films, ["title_id"], ["year", "localization_count"]
                )
            )
            if not changed.isEmpty():
                deleted = changed.filter("new IS NULL").selectExpr(
                    "title_id",
                    "old.year",
                    "bigint(NULL) AS new_id",
                    "new.year AS new_year",
                )
                move_facts(release, deleted)
                release.delete(BRIDGE_TITLE_GENRE, deleted, on=["title_id"])
                release.notes["built_from"] = []
    return Star(release)


def rebuild_bridge(source: Catalogue, warehouse: Warehouse) -> Star:
    """Replace the bridge table, first inserting any films and genres missing from its two dimensions."""
    with scratch_scope(warehouse.spark), warehouse.star.release() as release:
        current = current_catalogue(release, source)
        films = refresh.select_films_with_attributes(current.movies())
        missing_films = materialize(
            films.join(release.read(DIM_TITLE).select("tconst"), "tconst", "left_anti")
        )
        if not missing_films.isEmpty():
            title_rows = refresh.build_title_rows(
                refresh.summarize_movies(replace(current, basics=missing_films))
            )
            release.append(DIM_TITLE, title_rows, numbered=True)
            release.notes["built_from"] = []
        release.declare(DIM_TITLE)
        add_members(release, [refresh.genre_members(current.movies())])
        title_genres = (
            release.read(DIM_TITLE)
            .select("tconst", "title_id")
            .join(films.select("tconst", "genres"), "tconst")
        )
        release.replace(
            BRIDGE_TITLE_GENRE, refresh.build_genre_bridge_rows(release, title_genres)
        )
        enforce_constraints(release, [BRIDGE_TITLE_GENRE])
    return Star(release)
