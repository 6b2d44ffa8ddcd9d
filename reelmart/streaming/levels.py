"""Track films whose localization level increases as new title versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, asc, col, expr
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.films import (
    LOCALIZATION_LEVELS,
    is_localized,
    localization_level,
)
from reelmart.model.view import FilmView
from reelmart.operators.joins import prefilter_by_keys
from reelmart.operators.ranking import top_per_group
from reelmart.sources.feeds import log_messages
from reelmart.sources.layer import Layer, Release, Snapshot
from reelmart.sources.raw import AKAS_FEED
from reelmart.sources.tables import Table
from reelmart.streaming.runner import start

# Number of localized versions needed to reach the highest level.
TOP_LEVEL = len(LOCALIZATION_LEVELS) - 1

LEVEL_EVENTS = AKAS_FEED.narrowed(
    "level_counted_events", "titleid", "added_at"
).sorted_by("event_id")
# Initial counts for films that were below the highest level when the stream started.
STARTING_COUNTS = Table(
    "starting_counts",
    {"tconst": "string", "starting_count": "bigint"},
    key=("tconst",),
    sort_by=("tconst",),
)
LEVEL_CHANGES = Table(
    "level_changes",
    {
        "tconst": "string",
        "old_level": "string",
        "new_level": "string",
        "localized_count": "bigint",
        "reached_at": "timestamp_ntz",
        "earliest_events": "array<timestamp_ntz>",  # event times of level increases; a late event may replace one
    },
    key=("tconst",),
).changed_by("tconst")


def raise_levels(release: Release, events: DataFrame) -> None:
    """Merge a batch into each film's count and earliest event times, the only state needed to track its level."""
    new_events = log_messages(
        release, LEVEL_EVENTS, events.filter(is_localized())
    ).withColumnRenamed("titleid", "tconst")
    earliest_events = top_per_group(
        new_events, ["tconst"], [asc("added_at")], TOP_LEVEL, "position"
    )
    starting_counts = prefilter_by_keys(
        release.read(STARTING_COUNTS), new_events, ["tconst"]
    )
    previous_state = prefilter_by_keys(
        release.read(LEVEL_CHANGES), new_events, ["tconst"]
    )
    films = (
        new_events.groupBy("tconst")
        .agg(expr("count(*) AS added"))
        .join(
            earliest_events.groupBy("tconst").agg(
                expr("collect_list(added_at) AS times")
            ),
            "tconst",
        )
        .join(starting_counts, "tconst")
        .join(
            previous_state.select("tconst", "localized_count", "earliest_events"),
            "tconst",
            "left",
        )
        .withColumn(
            "localized_count", expr("coalesce(localized_count, starting_count) + added")
        )
        .withColumn(
            "times",
            expr("sort_array(concat(times, coalesce(earliest_events, array())))"),
        )
        .withColumn(
            "earliest_events",
            expr(f"slice(times, 1, int({TOP_LEVEL} - starting_count))"),
        )
    )
    level_columns = {
        "old_level": localization_level(col("starting_count")),
        "new_level": localization_level(col("localized_count")),
        "reached_at": array_max("earliest_events"),
    }
    release.merge(LEVEL_CHANGES, films.withColumns(level_columns))


def stream_level_changes(
    events: DataFrame, view: FilmView, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain ``level_changes``: each film whose level increased, with the event time it reached the new level."""
    if not layer.current().is_written(STARTING_COUNTS):
        eligible_films = view.film_totals().filter(
            col("localized_versions") < TOP_LEVEL
        )
        with layer.release() as release:
            release.declare(LEVEL_CHANGES)
            release.replace(
                STARTING_COUNTS,
                eligible_films.selectExpr(
                    "tconst", "localized_versions AS starting_count"
                ),
            )
    return start(events, layer, LEVEL_CHANGES.name, raise_levels, every)


def level_changes(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(LEVEL_CHANGES).drop("earliest_events")
