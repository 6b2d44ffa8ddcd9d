"""What the feeds would do to the title dimension, without changing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmart.model.catalogue import Catalogue
from reelmart.operators.joins import prefiltered
from reelmart.operators.merge import differences
from reelmart.plans.changes import catalogue_after
from reelmart.plans.refresh import summarize_movies, title_rows
from reelmart.runtime.frames import union_all
from reelmart.runtime.scratch import materialize
from reelmart.sources.feeds import Feeds

COMPARED_COLUMNS = (
    "primary_title",
    "runtime_minutes",
    "average_rating",
    "num_votes",
    "localization_count",
    "num_regions",
    "num_languages",
)


def _touched_titles(feeds: Feeds) -> DataFrame:
    mentions = [
        feeds.changes,
        feeds.readings,
        feeds.events.withColumnRenamed("titleid", "tconst"),
    ]
    return materialize(
        union_all(feed.select("tconst") for feed in mentions).dropna().distinct()
    )


def _versions_near(versions: DataFrame, titles: DataFrame) -> DataFrame:
    """The versions of ``titles``, and those of other titles too if leaving them out would take a shuffle."""
    return prefiltered(versions, titles.selectExpr("tconst AS titleid"), ["titleid"])


def _narrowed(base: Catalogue, titles: DataFrame) -> Catalogue:
    """``base`` with only the given titles. Stray versions do no harm, as they are always matched to their title."""
    basics, ratings = (
        rows.join(titles, "tconst", "left_semi") for rows in (base.basics, base.ratings)
    )
    return Catalogue(basics, ratings, _versions_near(base.akas, titles))


def preview_refresh(base: Catalogue, feeds: Feeds) -> DataFrame:
    """The films that the feeds would add to, remove from or change in the title dimension."""
    before = _narrowed(base, _touched_titles(feeds))
    old, new = (
        title_rows(summarize_movies(state))
        for state in (before, catalogue_after(before, feeds))
    )
    return differences(old, new, ["tconst"], COMPARED_COLUMNS).selectExpr(
        "tconst",
        "difference",
        "changed_columns",
        "old.localization_count AS old_versions",
        "new.localization_count AS new_versions",
    )
