"""Audits of a published star schema against its source. Failures are returned as rows, never raised."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, expr, size

from reelmart.functions.films import (
    UNKNOWN_CODE,
    UNKNOWN_NAME,
    UNKNOWN_YEAR,
    code_or_unknown,
    has_valid_runtime,
    has_year_and_genres,
    is_localized,
)
from reelmart.functions.text import null_marker_to_null
from reelmart.model.catalogue import Catalogue
from reelmart.model.star import (
    DIM_REGION,
    DIM_TITLE,
    FACT_FILM_VERSION,
    SMALL_DIMENSIONS,
    Star,
)
from reelmart.operators.constraints import find_orphan_keys
from reelmart.operators.dimensions import join_dimensions
from reelmart.operators.joins import spread_join
from reelmart.runtime.frames import create_local_df, union_all

UNKNOWN_MEMBERS = {
    "region": UNKNOWN_CODE,
    "language": UNKNOWN_CODE,
    "genre": UNKNOWN_NAME,
    "time": UNKNOWN_YEAR,
}


def audit_load(source: Catalogue, star: Star) -> DataFrame:
    """Check that each unknown member exists once, fact and movie version counts match, and no fact is orphaned.

    Returns one row per check. The fact count is lower than expected whenever a movie with versions was
    excluded for having a negative runtime.
    """

    def to_check_counts(
        df: DataFrame, check_name: str, expected: str = "0L", actual: str = "0L"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{check_name}' AS check_name",
            f"{expected} AS expected",
            f"{actual} AS actual",
        )

    facts = star.read(FACT_FILM_VERSION)
    seed_rows = [
        *((f"unknown_{name}", 1, 0) for name in UNKNOWN_MEMBERS),
        ("fact_rows", 0, 0),
        ("orphan_facts", 0, 0),
    ]
    movies = source.movies().selectExpr("tconst AS title_id")
    movie_versions = source.version_summary(expr("count(*) AS versions")).join(
        movies, "title_id", "left_semi"
    )
    check_counts = [
        create_local_df(
            star.tables.spark,
            seed_rows,
            "check_name string, expected bigint, actual bigint",
        ),
        to_check_counts(movie_versions, "fact_rows", expected="versions"),
        to_check_counts(facts, "fact_rows", actual="1L"),
        to_check_counts(facts.filter("title_id IS NULL"), "orphan_facts", actual="1L"),
        to_check_counts(
            find_orphan_keys(facts, star.read(DIM_TITLE), "title_id"),
            "orphan_facts",
            actual="row_count",
        ),
    ]
    for name, dimension in SMALL_DIMENSIONS.items():
        unknown_members = star.read(dimension).filter(
            col(dimension.unique[0]) == UNKNOWN_MEMBERS[name]
        )
        check_counts.append(
            to_check_counts(unknown_members, f"unknown_{name}", actual="1L")
        )
    totals = (
        union_all(check_counts)
        .groupBy("check_name")
        .sum("expected", "actual")
        .toDF("check_name", "expected", "actual")
    )
    return totals.withColumn("passed", expr("expected = actual"))


def audit_titles(source: Catalogue, star: Star, tconst: str | None = None) -> DataFrame:
    """Compare each movie's rating, version count and region count in the source with the title dimension.

    If ``tconst`` is given, only that title is read and checked. Source ratings are not rounded and null markers
    are not counted as regions, so the audit also flags values that the load changed in those ways.
    """
    dim_title = star.read(DIM_TITLE)
    if tconst is not None:
        source = replace(source, basics=source.basics.filter(col("tconst") == tconst))
        source = source.where_versions(col("titleid") == tconst)
    counts = source.version_summary(
        expr("count(*) AS versions"),
        size(collect_set(null_marker_to_null(col("region")))).alias("regions"),
    )
    comparison = (
        source.movies()
        .join(source.ratings, "tconst", "left")
        .join(counts.withColumnRenamed("title_id", "tconst"), "tconst", "left")
        .join(dim_title, "tconst", "left")
        .selectExpr(
            "tconst",
            "title_id IS NOT NULL AS in_warehouse",
            "averagerating AS expected_rating",
            "average_rating AS actual_rating",
            "coalesce(versions, 0L) AS expected_versions",
            "bigint(localization_count) AS actual_versions",
            "coalesce(regions, 0L) AS expected_regions",
            "bigint(num_regions) AS actual_regions",
        )
    )
    metrics_match = " AND ".join(
        f"expected_{metric} <=> actual_{metric}"
        for metric in ("rating", "versions", "regions")
    )
    return comparison.withColumn("passed", expr(f"in_warehouse AND {metrics_match}"))


def orphans_by_region(star: Star) -> DataFrame:
    """Count orphan facts and the distinct titles missing from the title dimension, per region."""
    per_title = (
        star.read(FACT_FILM_VERSION)
        .groupBy("title_id", "region_id")
        .agg(expr("count(*) AS facts"))
    )
    titles = star.read(DIM_TITLE).selectExpr("title_id", "true AS listed")
    per_region = (
        per_title.join(titles, "title_id", "left")
        .groupBy("region_id")
        .agg(
            expr("sum(facts) AS facts"),
            expr("sum(if(listed, 0, facts)) AS orphan_facts"),
            expr("count_if(listed IS NULL) AS missing_titles"),
        )
    )
    return join_dimensions(per_region, star.tables, DIM_REGION).selectExpr(
        "region_code",
        "facts",
        "orphan_facts",
        "missing_titles",
        "orphan_facts = 0 AS passed",
    )


def reconcile_models(source: Catalogue) -> DataFrame:
    """Reconcile the star and wide models' localized version counts per region, breaking down the difference by cause.

    ``star_count - lacks_year_or_genres - null_flag + negative_runtime = wide_count``.
    """
    movies = source.movies().select(
        expr("tconst AS titleid"),
        has_valid_runtime().alias("is_film"),
        has_year_and_genres().alias("is_kept"),
    )
    versions = source.akas.select(
        "titleid", code_or_unknown("region").alias("region_code"), "isoriginaltitle"
    )
    is_wide_eligible = col("is_kept")
    in_star = col("is_film") & is_localized()
    in_wide = is_wide_eligible & expr("isoriginaltitle <=> false")
    return (
        spread_join(versions, movies, "titleid")
        .groupBy("region_code")
        .agg(
            count_if(in_star).alias("star_count"),
            count_if(in_wide).alias("wide_count"),
            count_if(in_star & ~is_wide_eligible).alias("lacks_year_or_genres"),
            count_if(in_star & is_wide_eligible & ~in_wide).alias("null_flag"),
            count_if(in_wide & ~in_star).alias("negative_runtime"),
        )
    )
