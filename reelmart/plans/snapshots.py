"""Point-in-time snapshots of each film's rating and localization metrics, reconstructed from the feeds."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    to_date,
)

from reelmart.functions.films import (
    is_localized,
    is_movie,
    is_valid_change,
    is_valid_rating_record,
)
from reelmart.model.catalogue import Catalogue
from reelmart.operators.merge import apply_changes, last_per_key
from reelmart.plans.refresh import build_title_rows
from reelmart.runtime.frames import create_local_df
from reelmart.sources.feeds import Feeds
from reelmart.sources.layer import Layer
from reelmart.sources.raw import TITLE_BASICS, TITLE_RATINGS
from reelmart.sources.tables import Table

FILM_SNAPSHOTS = Table(
    "film_snapshots",
    {
        "snapshot_date": "date",
        "tconst": "string",
        "year": "int",
        "average_rating": "decimal(3,1)",
        "num_votes": "int",
        "localization_count": "int",
        "num_regions": "int",
        "num_languages": "int",
        "localized_versions": "int",
    },
    key=("snapshot_date", "tconst"),
    partition_by=("snapshot_date",),
    sort_by=("tconst",),
)
_SNAPSHOT_KEY = list(FILM_SNAPSHOTS.key)


def _aggregate_versions(versions: DataFrame, *group_cols: str) -> DataFrame:
    return versions.groupBy(*group_cols, expr("titleid AS tconst")).agg(
        expr("count(*) AS versions"),
        count_if(is_localized()).alias("localized_versions"),
        expr("collect_set(region) AS regions"),
        expr("collect_set(language) AS languages"),
    )


def film_snapshots(base: Catalogue, feeds: Feeds, dates: Iterable[date]) -> DataFrame:
    """Return one row per date and title that was a film on that date, applying feed messages through end of day.

    All dates are computed in a single pass over each table. The catalogue's versions are aggregated before
    being exploded by snapshot date.
    """
    all_dates = array(*map(lit, sorted(set(dates)))).cast("array<date>")

    def explode_dates(df: DataFrame, time_col: str | None = None) -> DataFrame:
        applicable_dates = (
            F.filter(all_dates, lambda day: day >= to_date(time_col))
            if time_col
            else all_dates
        )
        return df.withColumn("snapshot_date", explode(applicable_dates))

    def get_latest_per_snapshot(
        messages: DataFrame, time_col: str, id_col: str
    ) -> DataFrame:
        return last_per_key(
            explode_dates(messages, time_col), _SNAPSHOT_KEY, [time_col, id_col]
        )

    changes = get_latest_per_snapshot(
        feeds.changes.filter(is_valid_change()), "changed_at", "change_id"
    )
    readings = get_latest_per_snapshot(
        feeds.readings.filter(is_valid_rating_record()), "observed_at", "reading_id"
    )
    titles = apply_changes(
        explode_dates(TITLE_BASICS.conform(base.movies())),
        changes,
        _SNAPSHOT_KEY,
        expr("change_type = 'delete'"),
    )
    ratings = apply_changes(
        explode_dates(TITLE_RATINGS.conform(base.ratings)),
        readings,
        _SNAPSHOT_KEY,
        lit(False),
    )

    events = feeds.events.select(
        "event_id", "added_at", "titleid", "region", "language", "isoriginaltitle"
    ).distinct()
    partial_aggs = explode_dates(_aggregate_versions(base.akas)).unionByName(
        _aggregate_versions(explode_dates(events, "added_at"), "snapshot_date")
    )
    version_stats = partial_aggs.groupBy(*_SNAPSHOT_KEY).agg(
        *(F.sum(name).alias(name) for name in ("versions", "localized_versions")),
        *(
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in ("regions", "languages")
        ),
    )
    movies = (
        titles.filter(is_movie())
        .join(ratings, _SNAPSHOT_KEY, "left")
        .join(version_stats, _SNAPSHOT_KEY, "left")
    )
    return FILM_SNAPSHOTS.conform(
        build_title_rows(movies.fillna(0, ["localized_versions"]))
    )


def backfill_snapshots(
    base: Catalogue, feeds: Feeds, dates: Iterable[date], layer: Layer
) -> DataFrame:
    """Overwrite the ``film_snapshots`` partitions for the given dates and return the full table."""
    dates = sorted(set(dates))
    with layer.release() as release:
        backfill_dates = create_local_df(
            layer.spark, list(zip(dates)), "snapshot_date date"
        )
        release.update(
            FILM_SNAPSHOTS,
            backfill_dates,
            film_snapshots(base, feeds, dates),
            on=["snapshot_date"],
        )
    return release.read(FILM_SNAPSHOTS)
