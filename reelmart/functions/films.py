"""Business definitions for the film catalogue, as column expressions over the source tables.

A *movie* is a title of exactly that type; a *film* is a movie whose runtime is null or non-negative.
A *version* is one regional name of a title; it is *localized* unless flagged as the original.
Codes and names are never trimmed or case-folded, so ``'us'``, ``'US '`` and ``''`` are all distinct codes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when

from reelmart.functions.text import NULL_MARKER, distinct_pieces, null_marker_to_null

# Default dimension members for missing values.
UNKNOWN_CODE = "UNK"
UNKNOWN_NAME = "Unknown"
UNKNOWN_YEAR = -1

# Default markets and genres for reports.
MAIN_MARKETS = ("US", "JP", "FR", "BR", "DE")
MAIN_GENRES = ("Drama", "Comedy", "Action", "Animation", "Sci-Fi")

# Labels for films with zero, one and multiple localized versions.
LOCALIZATION_LEVELS = (
    "Not Localized",
    "Localized (1 region)",
    "Highly Localized (2+ regions)",
)


def is_movie() -> Column:
    return expr("titletype = 'movie'")


def has_valid_runtime() -> Column:
    return expr("runtimeminutes IS NULL OR runtimeminutes >= 0")


def has_year_and_genres() -> Column:
    return expr("startyear IS NOT NULL AND genres IS NOT NULL")


def is_localized() -> Column:
    """Return whether a version is localized; a null flag counts as localized. Supports Parquet predicate pushdown."""
    return expr("NOT (isoriginaltitle <=> true)")


def is_valid_rating_record() -> Column:
    is_complete = expr("averagerating IS NOT NULL AND numvotes IS NOT NULL")
    return is_complete & expr("averagerating BETWEEN 1 AND 10 AND numvotes >= 0")


def is_valid_change() -> Column:
    return expr(
        "tconst IS NOT NULL AND change_type IS NOT NULL AND change_type IN ('upsert', 'delete')"
    )


def is_known_code(code_col: str) -> Column:
    """Return whether a region or language code is neither null nor a missing-value placeholder."""
    code = col(code_col)
    return code.isNotNull() & ~code.isin(NULL_MARKER, UNKNOWN_CODE)


def code_or_unknown(code_col: str, default: str = UNKNOWN_CODE) -> Column:
    return coalesce(null_marker_to_null(col(code_col)), lit(default))


def genre_names() -> Column:
    """Return a title's distinct genres, or an empty array if it has none."""
    return distinct_pieces(null_marker_to_null(col("genres")))


def year_or_unknown() -> Column:
    return expr(f"CASE WHEN startyear >= 0 THEN startyear ELSE {UNKNOWN_YEAR} END")


def decade_of(year: Column) -> Column:
    """Truncate a year toward zero to its decade, so 1994 becomes 1990 and -15 becomes -10."""
    return year - year % 10


def decade_or_unknown(year: Column) -> Column:
    return when(year >= 0, decade_of(year)).otherwise(UNKNOWN_YEAR)


def to_rating_decimal(rating_col: str = "averagerating") -> Column:
    """Cast a rating to ``decimal(3,1)``, rounding half up. Overflow fails the job regardless of ANSI mode."""
    value = col(rating_col)
    overflow = raise_error(
        concat(lit("rating does not fit decimal(3,1): "), value.cast("string"))
    )
    return when(value.isNotNull(), coalesce(value.try_cast("decimal(3,1)"), overflow))


def localization_level(localized_count: Column) -> Column:
    none, single, multiple = LOCALIZATION_LEVELS
    return (
        when(localized_count == 0, none)
        .when(localized_count == 1, single)
        .otherwise(multiple)
    )
