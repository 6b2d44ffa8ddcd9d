"""Headline reports. Each runs on any ``FilmView``: a published star schema or the source catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from reelmart.functions.films import (
    MAIN_GENRES,
    MAIN_MARKETS,
    UNKNOWN_NAME,
    localization_level,
)
from reelmart.functions.statistics import pearson
from reelmart.model.view import FilmView
from reelmart.operators.pivot import fill_missing_cells, pivot_in_chunks
from reelmart.runtime.frames import create_local_df
from reelmart.runtime.scratch import materialize
from reelmart.sources.layer import Release
from reelmart.sources.tables import Table

TOP_PAIRS = 20
TOP_REGIONS = 10
TREND_DECADES = (1980, 2020)


def pair_counts(view: FilmView) -> DataFrame:
    """Count localized versions by known region and known language. The name columns contain codes."""
    code_columns = ("region_code", "language_code")
    return view.localized_counts(*code_columns, known=code_columns).toDF(
        "region_name", "language_name", "localized_count"
    )


def select_top_pairs(counts: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    return counts.orderBy(
        desc("localized_count"), "region_name", "language_name"
    ).limit(k)


def top_region_languages(view: FilmView, k: int = TOP_PAIRS) -> DataFrame:
    """Return the top ``k`` region-language pairs by localized version count, breaking ties by ascending code."""
    return select_top_pairs(pair_counts(view), k)


def leading_regions(pairs: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    region_totals = pairs.groupBy("region_name").agg(
        expr("sum(localized_count) AS localized_count")
    )
    return region_totals.orderBy(desc("localized_count"), "region_name").limit(k)


def top_regions(
    view: FilmView, k: int = TOP_REGIONS, pairs: int = TOP_PAIRS
) -> DataFrame:
    """Return the top ``k`` regions. Totals include only the top ``pairs`` region-language pairs."""
    return leading_regions(top_region_languages(view, pairs), k)


def votes_by_localization(view: FilmView) -> DataFrame:
    """Compute mean votes by localization level for films with at least one version and one vote."""
    return (
        view.film_totals()
        .filter("versions > 0 AND num_votes > 0")
        .groupBy(
            localization_level(col("localized_versions")).alias("localization_level")
        )
        .agg(expr("avg(num_votes) AS avg_votes"), expr("count(*) AS film_count"))
        .orderBy(desc("avg_votes"))
    )


def genre_counts(
    view: FilmView, code_column: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``adaptation_count`` by known ``code_column`` and known genre. A version counts once per film genre."""
    counts = view.localized_counts(
        code_column, "genre_name", known=[code_column], regions=regions
    )
    return counts.filter(col("genre_name") != UNKNOWN_NAME).withColumnRenamed(
        "localized_count", "adaptation_count"
    )


def market_genre_counts(
    view: FilmView, regions: Sequence[str] = MAIN_MARKETS
) -> DataFrame:
    return genre_counts(view, "region_code", regions).withColumnRenamed(
        "region_code", "region_name"
    )


def genres_by_region(
    view: FilmView, regions: Sequence[str] = MAIN_MARKETS
) -> DataFrame:
    """Count localized versions per genre in each of ``regions``, sorted by region and descending count."""
    return market_genre_counts(view, regions).orderBy(
        "region_name", desc("adaptation_count"), "genre_name"
    )


def as_matrix(counts: DataFrame) -> DataFrame:
    return fill_missing_cells(counts, "region_name", "genre_name", "adaptation_count")


def genre_region_matrix(
    view: FilmView, regions: Sequence[str] = MAIN_MARKETS
) -> DataFrame:
    """Return the ``genres_by_region`` counts, zero-filling missing combinations of observed regions and genres."""
    return as_matrix(materialize(market_genre_counts(view, regions)))


def write_wide_matrix(release: Release, counts: DataFrame) -> None:
    """Write the matrix pivoted to one column per genre, plus a legend mapping genres to column names.

    Genres that exceed one table's column limit are written to additional tables, numbered from 2.
    """
    (first_chunk, *extra_chunks), genre_to_column = pivot_in_chunks(
        counts, "region_name", "genre_name", "adaptation_count"
    )
    legend = create_local_df(
        release.spark,
        list(genre_to_column.items()),
        "genre_name string, column_name string",
    )
    outputs = {
        "genre_region_matrix_wide": first_chunk,
        "genre_region_matrix_legend": legend,
    }
    outputs |= {
        f"genre_region_matrix_wide_{index}": chunk
        for index, chunk in enumerate(extra_chunks, start=2)
    }
    release.replace_all((Table.like(name, df), df) for name, df in outputs.items())


def _decade_genre_counts(
    view: FilmView, genres: Sequence[str], decades: tuple[int, int]
) -> DataFrame:
    counts = view.narrowed(decades=decades).localized_counts("decade", "genre_name")
    counts = counts.withColumnRenamed("localized_count", "localized_films")
    return counts.filter(
        col("decade").between(*decades) & col("genre_name").isin(*genres)
    )


def genre_trend(
    view: FilmView,
    genres: Sequence[str] = MAIN_GENRES,
    decades: tuple[int, int] = TREND_DECADES,
) -> DataFrame:
    """Count localized versions by decade and genre over the ``decades`` range, including the entire last decade.

    Despite its name, ``localized_films`` counts versions.
    """
    return _decade_genre_counts(view, genres, decades).orderBy(
        "decade", desc("localized_films"), "genre_name"
    )


def as_series(trend: DataFrame) -> DataFrame:
    points = expr("sort_array(collect_list(struct(decade, localized_films))) AS points")
    series = trend.groupBy("genre_name").agg(points)
    return series.selectExpr(
        "genre_name",
        "points.decade AS decades",
        "points.localized_films AS localized_films",
    )


def genre_trend_series(
    view: FilmView,
    genres: Sequence[str] = MAIN_GENRES,
    decades: tuple[int, int] = TREND_DECADES,
) -> DataFrame:
    """Return ``genre_trend`` as two parallel arrays per genre, sorted by decade and omitting empty decades."""
    return as_series(_decade_genre_counts(view, genres, decades))


def fully_rated_films(view: FilmView) -> DataFrame:
    """Return films with a non-null rating and vote count. The vote count may be zero or negative."""
    return view.film_totals().filter(
        "num_votes IS NOT NULL AND average_rating IS NOT NULL"
    )


def localization_correlation(view: FilmView) -> DataFrame:
    """Return one row with the Pearson correlations of version count (including originals) with votes and rating."""
    version_count = col("versions")
    return fully_rated_films(view).agg(
        pearson(version_count, col("num_votes")).alias("corr_votes"),
        pearson(version_count, col("average_rating")).alias("corr_rating"),
    )
