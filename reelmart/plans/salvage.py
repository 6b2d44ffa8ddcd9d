"""Permissive parsing to recover titles from files rejected by the strict load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from reelmart.functions.films import UNKNOWN_YEAR, decade_or_unknown, is_movie
from reelmart.functions.text import whole_number
from reelmart.operators.joins import spread_join
from reelmart.operators.merge import first_per_key
from reelmart.plans.loading import LoadPolicy, find_bad_lines
from reelmart.runtime.scratch import materialize
from reelmart.sources import tsv
from reelmart.sources.raw import TITLE_BASICS
from reelmart.sources.tables import Table

UNTYPED_TITLES = Table("untyped_titles", dict.fromkeys(TITLE_BASICS.columns, "string"))


def parse_untyped_films(titles: DataFrame) -> DataFrame:
    """Apply the star schema's rules to string-typed titles, adding ``year``, ``decade`` and ``runtime_minutes``.

    A movie is kept if its runtime is null or all digits. Its year is unknown unless it is all digits after trimming.
    """
    runtime = whole_number(col("runtimeminutes"))
    year = whole_number(trim("startyear"))
    films = titles.filter(
        is_movie() & (col("runtimeminutes").isNull() | runtime.isNotNull())
    )
    return films.withColumns(
        {
            "year": coalesce(year, lit(UNKNOWN_YEAR)),
            "decade": decade_or_unknown(year),
            "runtime_minutes": runtime,
        }
    )


def films_in_refused_files(lines: DataFrame) -> DataFrame:
    """Return the films that appear only in rejected files, using the first line for each title.

    Any line with the expected field count and a non-null key is considered, even if a value cannot be parsed.
    """
    lines = lines.filter("dataset = 'basics'")
    bad_lines = find_bad_lines(lines, ["basics"], LoadPolicy())
    rejected_files = materialize(
        bad_lines.selectExpr("file_name", "true AS refused").distinct()
    )
    flagged_lines = spread_join(lines, rejected_files, "file_name", "left")
    titles = tsv.parse_valid_lines(
        flagged_lines, UNTYPED_TITLES, "refused", "line_id", "file_name", "line_no"
    )
    # Lines from accepted files have a null flag and sort first, so titles in any accepted file are filtered out.
    missing_titles = first_per_key(
        titles.filter("tconst IS NOT NULL"), ["tconst"], ["refused", "line_id"]
    ).filter("refused")
    return parse_untyped_films(missing_titles).selectExpr(
        "tconst",
        "primarytitle AS primary_title",
        "year",
        "decade",
        "runtime_minutes",
        "file_name",
        "line_no",
    )
