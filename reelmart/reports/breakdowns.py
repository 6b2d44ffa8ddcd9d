"""Additional breakdowns of version counts: cubes, trends, shares and rankings.

Window functions here run on pre-aggregated data (one row per code, genre or year), never at film or version grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    size,
    when,
)

from reelmart.functions.films import (
    MAIN_MARKETS,
    UNKNOWN_CODE,
    UNKNOWN_NAME,
    is_known_code,
)
from reelmart.functions.text import equals_case_folded
from reelmart.model.catalogue import Catalogue
from reelmart.model.view import FilmView
from reelmart.operators.pivot import fill_missing_cells
from reelmart.operators.ranking import top_per_group
from reelmart.reports.headline import genre_counts
from reelmart.runtime.scratch import materialize


def localization_cube(view: FilmView) -> DataFrame:
    """Count versions and distinct films over a cube of region, language and decade, where null means 'all'.

    Each film belongs to one decade, so distinct film counts are additive across decades. Only the two codes
    need to be cubed at film grain, which shuffles four copies of each row instead of eight.
    """
    code_cols = ["region_code", "language_code"]
    film_cols = ["title_id", "decade"]
    per_film = (
        view.film_versions(*film_cols, *code_cols, "is_original_title")
        .groupingSets(
            [
                film_cols + code_cols,
                film_cols + code_cols[:1],
                film_cols + code_cols[1:],
                film_cols,
            ],
            *film_cols,
            *code_cols,
        )
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(NOT is_original_title) AS localized_versions"),
        )
    )
    return per_film.groupingSets(
        [[*code_cols, "decade"], code_cols], *code_cols, "decade"
    ).agg(
        expr("sum(versions) AS versions"),
        expr("sum(localized_versions) AS localized_versions"),
        expr("count(*) AS films"),
    )


def yearly_localization_trend(view: FilmView) -> DataFrame:
    """Count films and localized versions per release year.

    Years without films count as 0 in the year-over-year change and the moving average.
    """
    yearly_totals = (
        view.film_totals()
        .filter("year >= 0")
        .groupBy("year")
        .agg(
            expr("count(*) AS films"),
            expr("count_if(localized_versions > 0) AS localized_films"),
            expr("sum(localized_versions) AS localized_versions"),
        )
    )

    def sum_over_years(start_offset: int, end_offset: int):
        return F.sum("localized_versions").over(
            Window.orderBy("year").rangeBetween(start_offset, end_offset)
        )

    return yearly_totals.withColumns(
        {
            "yearly_change": col("localized_versions")
            - coalesce(sum_over_years(-1, -1), lit(0)),
            "five_year_mean": sum_over_years(-4, 0) / 5,
            "running_total": sum_over_years(Window.unboundedPreceding, 0),
        }
    )


def market_year_matrix(
    view: FilmView, markets: Sequence[str] = MAIN_MARKETS
) -> DataFrame:
    """Pivot localized version counts to a row per release year and a column per market, plus other and unknown regions."""
    region = col("region_code")
    return (
        view.localized_versions("year", "region_code")
        .groupBy("year")
        .agg(
            *(count_if(region == market).alias(market.lower()) for market in markets),
            count_if(~region.isin(UNKNOWN_CODE, *markets)).alias("other_regions"),
            count_if(region == UNKNOWN_CODE).alias("unknown_region"),
        )
    )


def region_language_mix(view: FilmView) -> DataFrame:
    """Return each known region's localized version count across all languages, rank, share and top known language."""
    pair_counts = view.localized_counts(
        "region_code", "language_code", known=["region_code"]
    )
    is_known_language = is_known_code("language_code")
    region_totals = pair_counts.groupBy("region_code").agg(
        expr("sum(localized_count) AS localized_count"),
        count_if(is_known_language).alias("languages"),
        F.sum(when(is_known_language, col("localized_count"))).alias(
            "in_known_languages"
        ),
        F.min(
            when(
                is_known_language,
                expr("struct(-localized_count AS minus_count, language_code)"),
            )
        ).alias("leader"),
    )
    return region_totals.selectExpr(
        "region_code",
        "localized_count",
        "localized_count / sum(localized_count) OVER () AS share",
        "rank() OVER (ORDER BY localized_count DESC) AS region_rank",
        "languages",
        "leader.language_code AS top_language",
        "-leader.minus_count / in_known_languages AS top_language_share",
    )


def top_genres_by_language(view: FilmView, k: int = 3) -> DataFrame:
    """Return the top ``k`` genres by adaptation count for each known language, with their share of its total."""
    share = expr(
        "adaptation_count / sum(adaptation_count) OVER (PARTITION BY language_code)"
    )
    counts = genre_counts(view, "language_code").withColumn("share", share)
    sort_order = [desc("adaptation_count"), asc("genre_name")]
    top_genres = top_per_group(counts, ["language_code"], sort_order, k, "genre_rank")
    return top_genres.select(
        "language_code", "genre_rank", "genre_name", "adaptation_count", "share"
    )


def genre_region_affinity(view: FilmView) -> DataFrame:
    """Compute the observed count, expected count under independence, and lift for each region and genre."""
    counts = materialize(
        genre_counts(view, "region_code").withColumnRenamed(
            "adaptation_count", "observed"
        )
    )
    cells = fill_missing_cells(counts, "region_code", "genre_name", "observed")
    region_total = F.sum("observed").over(Window.partitionBy("region_code"))
    genre_total = F.sum("observed").over(Window.partitionBy("genre_name"))
    cells = cells.withColumn("expected", region_total.cast("double") * genre_total)
    cells = cells.withColumn(
        "expected", col("expected") / counts.agg(F.sum("observed")).scalar()
    )
    return cells.withColumn("lift", expr("observed / expected"))


def weighted_genre_shares(catalogue: Catalogue) -> DataFrame:
    """Allocate each film's localized versions evenly across its genres, so genre shares sum to 1 per decade."""
    genres = when(size("genres") > 0, col("genres")).otherwise(array(lit(UNKNOWN_NAME)))
    films = (
        catalogue.film_totals()
        .filter("localized_versions > 0")
        .withColumn("genres", genres)
    )
    weighted_counts = (
        films.selectExpr(
            "decade",
            "localized_versions AS versions",
            "genres",
            "explode(genres) AS genre_name",
        )
        .groupBy("decade", "genre_name")
        .agg(
            expr("sum(versions) AS versions"),
            expr("sum(versions / size(genres)) AS weighted_versions"),
        )
    )
    return weighted_counts.withColumn(
        "share",
        expr("weighted_versions / sum(weighted_versions) OVER (PARTITION BY decade)"),
    )


def title_adaptation_by_region(catalogue: Catalogue) -> DataFrame:
    """Count how often each known region keeps the original title, changes only its case or padding, or replaces it."""
    localized_title = col("title")
    original_title = col("original_title")
    adaptation_type = (
        when(
            expr("coalesce(title, '') = '' OR coalesce(original_title, '') = ''"),
            "unnamed",
        )
        .when(localized_title == original_title, "kept")
        .when(equals_case_folded(localized_title, original_title), "restyled")
        .otherwise("renamed")
    )
    versions = catalogue.localized_versions(
        "region_code", "title", "original_title", known=["region_code"]
    )
    categories = ("unnamed", "kept", "restyled", "renamed")
    counts = (
        versions.select("region_code", adaptation_type.alias("treatment"))
        .groupBy("region_code")
        .agg(
            *(
                count_if(col("treatment") == category).alias(category)
                for category in categories
            )
        )
    )
    return counts.withColumn(
        "renamed_share", expr("try_divide(renamed, kept + restyled + renamed)")
    )
