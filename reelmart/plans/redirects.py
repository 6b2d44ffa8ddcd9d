"""Apply title redirects to the published star schema, reassigning each merged id's versions to the surviving film."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelmart.model.catalogue import Catalogue
from reelmart.model.star import (
    APPLIED_REDIRECTS,
    BRIDGE_TITLE_GENRE,
    DIM_TITLE,
    FILM_CODES,
    STAR_TABLES,
    Star,
)
from reelmart.model.warehouse import Warehouse
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.graph import resolve_pointer_chains
from reelmart.operators.joins import spread_join
from reelmart.plans.incremental import (
    add_versions,
    move_facts,
    redirect_versions,
    require_star,
    read_rows_for_titles,
    get_ingested_versions,
)
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.sources.layer import Release


def _resolve_merges(release: Release, redirects: DataFrame) -> DataFrame:
    """Resolve each ``old_tconst`` to the film at the end of its redirect chain.

    Only new or changed mappings are returned; ``earlier`` holds the previously applied target, if any.
    """
    applied = release.read(APPLIED_REDIRECTS)
    pending = redirects.selectExpr("old_tconst", "new_tconst AS tconst").join(
        applied, "old_tconst", "left_anti"
    )
    resolved = resolve_pointer_chains(
        pending.unionByName(applied.drop("versions")), "old_tconst", "tconst"
    )
    films = release.read(DIM_TITLE).selectExpr(
        "tconst", "title_id AS new_id", "year AS new_year"
    )
    previous_targets = applied.withColumnRenamed("tconst", "earlier")
    merges = spread_join(resolved, films, "tconst").join(
        previous_targets, "old_tconst", "left"
    )
    return materialize(merges.filter("NOT earlier <=> tconst"))


def _apply_merges(catalogue: Catalogue, release: Release, merges: DataFrame) -> None:
    new_merges = merges.filter("earlier IS NULL")
    new_merges = new_merges.selectExpr(
        "old_tconst AS tconst", "tconst AS survivor", "new_id", "new_year"
    )
    merged_titles = materialize(
        read_rows_for_titles(release, DIM_TITLE, new_merges).join(new_merges, "tconst")
    )
    id_mapping = new_merges.join(
        merged_titles.select("tconst", "title_id"), "tconst", "left"
    )
    id_mapping = id_mapping.selectExpr(
        "tconst AS titleid", "survivor", "title_id IS NOT NULL AS has_fact"
    )
    # Apply existing redirects first, so versions that a film gained in previous merges are reassigned too.
    versions = redirect_versions(
        release,
        get_ingested_versions(release, catalogue).withColumn(
            "old_tconst", col("titleid")
        ),
    )
    versions = spread_join(versions, materialize(id_mapping), "titleid")
    versions = materialize(versions.withColumn("titleid", col("survivor")))

    merges_with_counts = merges.join(
        versions.groupBy("old_tconst").count(), "old_tconst", "left"
    )
    merges_with_counts = merges_with_counts.withColumn(
        "versions", expr("coalesce(versions, count, 0)")
    )
    release.first_free_id(DIM_TITLE)
    run_in_parallel(
        release.spark,
        [
            partial(move_facts, release, merged_titles),
            partial(release.delete, DIM_TITLE, merged_titles),
            partial(release.delete, FILM_CODES, merged_titles),
            partial(release.delete, BRIDGE_TITLE_GENRE, merged_titles, on=["title_id"]),
            partial(release.merge, APPLIED_REDIRECTS, merges_with_counts),
        ],
    )
    add_versions(release, versions, versions.filter("NOT has_fact"))


def apply_redirects(
    catalogue: Catalogue, redirects: DataFrame, warehouse: Warehouse
) -> Star:
    """Merge each title id whose redirect chain resolves to a film in the star schema built from ``catalogue``.

    A merged film's facts are reassigned with their ids unchanged, and the film is deleted from the title dimension
    and the bridge table. Versions of any other merged id are inserted as new facts. Surviving films keep their own
    rating and genres. Unresolvable redirects (including cycles) and already applied redirects are no-ops. Later
    events for a merged id are routed to the surviving film.
    """
    with scratch_scope(warehouse.spark), warehouse.star.release() as release:
        require_star(release)
        merges = _resolve_merges(release, redirects)
        if not merges.isEmpty():
            _apply_merges(catalogue, release, merges)
            enforce_constraints(release, STAR_TABLES)
    return Star(release)


def films_after_merges(star: Star) -> DataFrame:
    """Return each film with its merge totals (``merged_ids`` and ``gained_versions``) and its row counts."""
    merge_totals = star.tables.read(APPLIED_REDIRECTS).groupBy("tconst")
    merge_totals = merge_totals.agg(
        expr("count(*) AS merged_ids"), expr("sum(versions) AS gained_versions")
    )
    films = star.film_inventory(
        "num_votes", "localization_count", "num_regions", "num_languages"
    )
    joined = films.join(merge_totals, "tconst", "left").fillna(
        0, merge_totals.columns[1:]
    )
    return joined.select("title_id", *merge_totals.columns, *films.columns[2:])
