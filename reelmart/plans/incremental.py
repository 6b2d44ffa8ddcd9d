"""Incrementally update a published star schema from the feeds. Cost scales with the messages, not the star's size.

Each feed has one step, shared by batch and streaming jobs, and one table in the star that tracks its applied messages.
The steps are therefore idempotent and can run in any order on any subset of their feeds. The result matches a full
rebuild, except for surrogate keys and unreferenced dimension members.

- A rating reading updates only its film's row in the title dimension.
- An event appends a fact and increments its film's counts.
- A title change rewrites that title's rows. The source catalogue is read only when a title becomes a film.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from reelmart.functions.films import is_movie, is_valid_change, is_valid_rating_record
from reelmart.model.catalogue import Catalogue
from reelmart.model.star import (
    APPLIED_CHANGES,
    APPLIED_EVENTS,
    APPLIED_READINGS,
    APPLIED_REDIRECTS,
    BRIDGE_TITLE_GENRE,
    DIM_TIME,
    DIM_TITLE,
    FACT_FILM_VERSION,
    FILM_CODES,
    STAR_TABLES,
    Star,
)
from reelmart.model.warehouse import Warehouse
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.dimensions import add_members, append_facts, with_member_ids
from reelmart.operators.joins import prefilter_by_keys, spread_join
from reelmart.operators.merge import apply_changes, last_per_key
from reelmart.plans import refresh
from reelmart.runtime.frames import union_all
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.sources.feeds import Feeds, log_messages
from reelmart.sources.layer import Release, Snapshot
from reelmart.sources.raw import TITLE_BASICS, TITLE_RATINGS
from reelmart.sources.tables import Table


def read_rows_for_titles(
    snapshot: Snapshot, table: Table, titles: DataFrame
) -> DataFrame:
    """Read the rows whose ``tconst`` is in ``titles``, using file skipping when there are few titles."""
    return prefilter_by_keys(snapshot.read(table), titles, ["tconst"]).join(
        titles.select("tconst"), "tconst", "left_semi"
    )


def get_ingested_versions(snapshot: Snapshot, base: Catalogue) -> DataFrame:
    """Return the union of the catalogue's versions and the applied events, with their original title ids."""
    return (
        APPLIED_EVENTS.conform(base.akas)
        .filter("event_id IS NULL")
        .union(snapshot.read(APPLIED_EVENTS))
    )


def redirect_versions(snapshot: Snapshot, versions: DataFrame) -> DataFrame:
    """Remap merged title ids in ``versions`` to their redirect targets."""
    if not snapshot.is_written(APPLIED_REDIRECTS):
        return versions
    redirects = snapshot.read(APPLIED_REDIRECTS).selectExpr(
        "old_tconst AS titleid", "tconst"
    )
    joined = spread_join(versions, redirects, "titleid", "left")
    return joined.withColumn("titleid", coalesce("tconst", "titleid")).select(
        *versions.columns
    )


def _exclude_merged_titles(snapshot: Snapshot, titles: DataFrame) -> DataFrame:
    return spread_join(
        titles,
        snapshot.read(APPLIED_REDIRECTS).selectExpr("old_tconst AS tconst"),
        "tconst",
        "left_anti",
    )


def current_catalogue(snapshot: Snapshot, base: Catalogue) -> Catalogue:
    """Return ``base`` updated with every message and redirect already applied to the star."""
    changes = snapshot.read(APPLIED_CHANGES)
    readings = snapshot.read(APPLIED_READINGS)
    basics = apply_changes(
        TITLE_BASICS.conform(base.basics),
        changes,
        ["tconst"],
        expr("change_type = 'delete'"),
    )
    ratings = apply_changes(
        TITLE_RATINGS.conform(base.ratings), readings, ["tconst"], lit(False)
    )
    akas = redirect_versions(snapshot, get_ingested_versions(snapshot, base))
    return replace(
        base,
        basics=_exclude_merged_titles(snapshot, basics),
        ratings=ratings,
        akas=akas,
    )


def _upsert_latest_messages(
    release: Release, state_table: Table, messages: DataFrame, order_by: Sequence[str]
) -> DataFrame | None:
    """Upsert and return each title's latest message if it is newer than the stored one. Return None if none are."""
    if messages.isEmpty():
        return None
    existing = prefilter_by_keys(release.read(state_table), messages, ["tconst"])
    existing = existing.select("tconst", struct(*order_by).alias("so_far"))
    latest = last_per_key(state_table.conform(messages), ["tconst"], order_by).join(
        existing, "tconst", "left"
    )
    updates = materialize(
        latest.filter(
            col("so_far").isNull() | (struct(*order_by) > col("so_far"))
        ).drop("so_far")
    )
    if updates.isEmpty():
        return None
    release.update(state_table, updates, updates)
    return updates


def apply_readings(release: Release, readings: DataFrame) -> None:
    """Apply each film's latest valid rating. Ratings of other titles are retained in case they become films."""
    updates = _upsert_latest_messages(
        release,
        APPLIED_READINGS,
        readings.filter(is_valid_rating_record()),
        ["observed_at", "reading_id"],
    )
    if updates is not None:
        titles = prefilter_by_keys(release.read(DIM_TITLE), updates, ["tconst"])
        films = materialize(
            titles.join(updates, "tconst").withColumns(refresh.rating_measures())
        )
        release.update(DIM_TITLE, films, films)


def add_versions(
    release: Release, versions: DataFrame, versions_without_facts: DataFrame
) -> None:
    """Add ``versions`` to the counts of films in the star, and append facts for ``versions_without_facts``."""
    deltas = versions.groupBy(expr("titleid AS tconst")).agg(
        expr("count(*) AS gained"),
        expr("collect_set(region) AS in_regions"),
        expr("collect_set(language) AS in_languages"),
    )
    titles, codes = (
        prefilter_by_keys(release.read(table), deltas, ["tconst"])
        for table in (DIM_TITLE, FILM_CODES)
    )
    totals = {
        "versions": expr("localization_count + gained"),
        "regions": expr("array_union(coalesce(regions, array()), in_regions)"),
        "languages": expr("array_union(coalesce(languages, array()), in_languages)"),
    }
    films = titles.join(deltas, "tconst").join(codes, "tconst")
    films = materialize(
        films.withColumns(totals).withColumns(refresh.version_measures())
    )
    if films.isEmpty():
        return

    def add_facts() -> None:
        add_members(release, refresh.code_members(films))
        append_facts(
            release,
            FACT_FILM_VERSION,
            refresh.fact_rows(release, films, versions_without_facts),
        )

    update_tasks = [
        partial(release.update, table, films, films)
        for table in (DIM_TITLE, FILM_CODES)
    ]
    run_in_parallel(release.spark, [add_facts, *update_tasks])


def apply_events(release: Release, events: DataFrame) -> None:
    """Append a fact for each new film event. Events of other titles are retained in case they become films."""
    events = events.filter("titleid IS NOT NULL")
    if not events.isEmpty():
        new_versions = redirect_versions(
            release, log_messages(release, APPLIED_EVENTS, events)
        )
        add_versions(release, new_versions, new_versions)


def move_facts(release: Release, moves: DataFrame) -> None:
    """Reassign facts from ``title_id`` and ``year`` to ``new_id`` and ``new_year``. A null ``new_id`` deletes them."""
    moves = materialize(
        moves.select(
            "title_id", refresh.fact_decade(), "new_id", expr("new_year AS year")
        )
    )
    if moves.isEmpty():
        return
    release.first_free_id(FACT_FILM_VERSION)
    facts = prefilter_by_keys(
        release.read(FACT_FILM_VERSION), moves, ["fact_decade", "title_id"]
    )
    reassignments = moves.filter("new_id IS NOT NULL")
    moved_facts = spread_join(
        facts.drop("time_id", "fact_decade"), reassignments, "title_id", by_hash=True
    )
    moved_facts = moved_facts.withColumns(
        {"title_id": col("new_id"), "fact_decade": refresh.fact_decade()}
    )
    release.update(
        FACT_FILM_VERSION,
        moves,
        with_member_ids(moved_facts, release, DIM_TIME),
        on=["title_id"],
    )


def _add_films(base: Catalogue, release: Release, films: DataFrame) -> None:
    films = materialize(TITLE_BASICS.conform(films))
    if not films.isEmpty():
        current = current_catalogue(release, base)
        prefiltered = replace(
            current,
            akas=prefilter_by_keys(
                current.akas, films.selectExpr("tconst AS titleid"), ["titleid"]
            ),
        )
        ratings = prefilter_by_keys(current.ratings, films, ["tconst"])
        refresh.add_movies(
            release,
            Catalogue(films, ratings, materialize(prefiltered.versions_of(films))),
        )


def _update_films(release: Release, existing: DataFrame, films: DataFrame) -> None:
    """Update the ``existing`` titles from ``films``, matching on ``tconst``, and delete the unmatched titles."""
    release.first_free_id(DIM_TITLE)
    measures = existing.select(
        "tconst", *(name for name in existing.columns if name not in films.columns)
    )
    updated = materialize(measures.join(films, "tconst"))
    add_members(
        release, [refresh.genre_members(updated), refresh.time_members(updated)]
    )
    title_mapping = existing.join(
        updated.selectExpr("tconst", "title_id AS new_id", "year AS new_year"),
        "tconst",
        "left",
    )
    run_in_parallel(
        release.spark,
        [
            partial(move_facts, release, title_mapping.filter("NOT year <=> new_year")),
            partial(release.update, DIM_TITLE, existing, updated),
            partial(
                release.update,
                BRIDGE_TITLE_GENRE,
                existing,
                refresh.build_genre_bridge_rows(release, updated),
                on=["title_id"],
            ),
            lambda: release.delete(
                FILM_CODES,
                materialize(title_mapping.filter("new_id IS NULL").select("tconst")),
            ),
        ],
    )


def apply_title_changes(base: Catalogue, release: Release, changes: DataFrame) -> None:
    """Insert, update or delete films based on each title's latest change. Changes to merged ids are ignored."""
    valid_changes = _exclude_merged_titles(release, changes.filter(is_valid_change()))
    latest_changes = _upsert_latest_messages(
        release, APPLIED_CHANGES, valid_changes, ["changed_at", "change_id"]
    )
    if latest_changes is None:
        return
    existing = materialize(read_rows_for_titles(release, DIM_TITLE, latest_changes))
    films = refresh.select_films_with_attributes(
        latest_changes.filter(expr("change_type = 'upsert'") & is_movie())
    )
    _add_films(base, release, films.join(existing, "tconst", "left_anti"))
    if not existing.isEmpty():
        _update_films(release, existing, films)


def require_star(snapshot: Snapshot) -> None:
    """Raise if no complete star is published, since messages would be consumed without matching anything."""
    if not Star(snapshot).built_from:
        raise LookupError(
            f"no whole star is published in {snapshot.path}; run a full refresh first"
        )


def apply_feeds(base: Catalogue, release: Release, feeds: Feeds) -> None:
    require_star(release)
    apply_title_changes(base, release, feeds.changes)
    apply_events(release, feeds.events)
    apply_readings(release, feeds.readings)


def _validate_written_rows(release: Release) -> None:
    """Enforce the star's constraints on the files written in this release and the titles they reference."""
    written = {
        table.name: release.written(table)
        for table in (DIM_TITLE, BRIDGE_TITLE_GENRE, FACT_FILM_VERSION)
    }
    referenced_ids = union_all(
        written[table.name].select("title_id")
        for table in (BRIDGE_TITLE_GENRE, FACT_FILM_VERSION)
    )
    lookup_ids = materialize(
        referenced_ids.distinct().join(written[DIM_TITLE.name], "title_id", "left_anti")
    )
    parents = prefilter_by_keys(release.read(DIM_TITLE), lookup_ids, ["title_id"]).join(
        lookup_ids, "title_id", "left_semi"
    )
    enforce_constraints(
        release,
        STAR_TABLES,
        written | {DIM_TITLE.name: written[DIM_TITLE.name].unionByName(parents)},
    )


def update_star(base: Catalogue, feeds: Feeds, warehouse: Warehouse) -> Star:
    """Apply the feeds to the star built from ``base``. Existing rows keep their ids.

    ``feeds`` may be the full history or any new or overlapping subset of it, in any order.
    """
    with scratch_scope(warehouse.spark), warehouse.star.release() as release:
        apply_feeds(base, release, feeds)
        _validate_written_rows(release)
    return Star(release)
