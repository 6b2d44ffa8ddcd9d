"""Entity resolution for films: resolve merged title ids and detect likely duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelmart.functions.text import folded
from reelmart.model.catalogue import Catalogue
from reelmart.operators.graph import connected_components, resolve_pointer_chains
from reelmart.operators.joins import spread_join
from reelmart.runtime.scratch import materialize


def resolve_redirects(redirects: DataFrame, source: Catalogue) -> DataFrame:
    """Resolve each merged id to its final title and count the ``versions`` that still reference the old id.

    ``status`` is 'listed' if the final title exists, 'unlisted' if it does not, or 'cycle' if the redirects loop.
    """
    resolved = resolve_pointer_chains(redirects, "old_tconst", "new_tconst")
    existing_titles = source.basics.selectExpr("tconst AS new_tconst", "true AS listed")
    counts = source.version_summary(expr("count(*) AS versions")).withColumnRenamed(
        "title_id", "old_tconst"
    )
    return (
        spread_join(resolved, existing_titles, "new_tconst", "left")
        .join(counts, "old_tconst", "left")
        .selectExpr(
            "old_tconst",
            "new_tconst AS final_tconst",
            "hops",
            "CASE WHEN hops IS NULL THEN 'cycle' WHEN listed THEN 'listed' ELSE 'unlisted' END AS status",
            "coalesce(versions, 0) AS versions",
        )
    )


def recoverable_versions(redirects: DataFrame, source: Catalogue) -> DataFrame:
    """Return the orphaned versions whose title id redirects to a film, along with that film's ``tconst``."""
    resolved = resolve_pointer_chains(
        redirects.selectExpr("old_tconst AS titleid", "new_tconst AS tconst"),
        "titleid",
        "tconst",
    )
    orphan_redirects = resolved.join(
        source.basics.selectExpr("tconst AS titleid"), "titleid", "left_anti"
    )
    film_redirects = materialize(
        spread_join(
            orphan_redirects, source.films().select("tconst"), "tconst", "left_semi"
        )
    )
    return spread_join(source.akas, film_redirects, "titleid").select(
        "tconst", *source.akas.columns
    )


def find_duplicate_groups(source: Catalogue) -> DataFrame:
    """Group films that share a release year and any name, directly or transitively.

    Films with the same name and year are linked only to the one with the lowest id. This yields the same
    connected components as linking every pair, with one edge per film regardless of how common the name is.
    """
    films = source.films().filter("year >= 0")
    film_names = films.selectExpr(
        "tconst", "explode(array(primary_title, original_title)) AS name", "year"
    )
    version_names = source.akas.selectExpr("titleid AS tconst", "title AS name")
    version_names = spread_join(version_names, films.select("tconst", "year"), "tconst")
    names = film_names.unionByName(version_names).withColumn(
        "name", folded(col("name"))
    )
    names = materialize(names).filter("name != ''")

    shared_names = names.groupBy("year", "name").agg(
        expr("min(tconst) AS first"), expr("max(tconst) AS last")
    )
    shared_names = materialize(shared_names.filter("first < last").drop("last"))
    edges = spread_join(names, shared_names, ["year", "name"]).select("tconst", "first")
    components = connected_components(edges).toDF("tconst", "group_id")
    group_sizes = components.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return spread_join(components, group_sizes, "group_id").select(
        "tconst", "group_id", "group_size"
    )
