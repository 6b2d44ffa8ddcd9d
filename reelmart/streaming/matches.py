"""Stream-stream as-of join of each added title version to the title's first rating reading within the next week."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.films import is_valid_rating_record
from reelmart.operators.joins import prefilter_by_keys, spread_join
from reelmart.operators.temporal import asof_join
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize
from reelmart.sources.feeds import log_messages
from reelmart.sources.layer import Layer, Release
from reelmart.sources.raw import AKAS_FEED, RATINGS_FEED
from reelmart.sources.tables import Table
from reelmart.streaming.runner import start

MATCH_WINDOW = timedelta(days=7)

EVENTS = AKAS_FEED.narrowed("matched_events", "titleid", "added_at").sorted_by(
    "titleid"
)
READINGS = RATINGS_FEED.narrowed(
    "valid_readings", "tconst", "observed_at", "numvotes"
).sorted_by("tconst")
NEXT_READINGS = Table(
    "next_readings",
    {
        "event_id": "bigint",
        "titleid": "string",
        "reading_id": "bigint",
        "observed_at": "timestamp_ntz",
        "numvotes": "int",
    },
    key=("event_id",),
).changed_by("titleid")


def _filter_by_time_range(
    df: DataFrame,
    time_column: str,
    reference_df: DataFrame,
    lower_bound: Column,
    upper_bound: Column,
) -> DataFrame:
    """Keep rows with ``time_column`` between their title's min lower bound and max upper bound in ``reference_df``."""
    time_ranges = reference_df.groupBy("titleid").agg(
        F.min(lower_bound).alias("_since"), F.max(upper_bound).alias("_until")
    )
    joined_df = spread_join(
        prefilter_by_keys(df, reference_df, ["titleid"]), time_ranges, "titleid"
    )
    return joined_df.filter(f"{time_column} BETWEEN _since AND _until").select(
        *df.columns
    )


def match_readings(release: Release, messages: DataFrame) -> None:
    """Match the batch's events to readings, and rematch earlier events that its new readings could affect."""
    existing_events = release.read(EVENTS)
    new_events, new_readings = run_in_parallel(
        release.spark,
        [
            partial(
                log_messages, release, EVENTS, messages.filter("titleid IS NOT NULL")
            ),
            partial(
                log_messages,
                release,
                READINGS,
                messages.filter(is_valid_rating_record()),
            ),
        ],
    )
    new_readings = new_readings.withColumnRenamed("tconst", "titleid")
    all_readings = release.read(READINGS).withColumnRenamed("tconst", "titleid")
    added_at = col("added_at")
    observed_at = col("observed_at")
    match_window = lit(MATCH_WINDOW)

    affected_events = _filter_by_time_range(
        existing_events,
        "added_at",
        new_readings,
        observed_at - match_window,
        observed_at,
    )
    events = materialize(new_events.unionByName(affected_events))
    readings = _filter_by_time_range(
        all_readings, "observed_at", events, added_at, added_at + match_window
    )
    matched_df = asof_join(
        events,
        readings,
        "titleid",
        ["observed_at", "reading_id"],
        {"next": added_at},
        forward=True,
    )
    next_in_window = when(
        col("next.observed_at") <= added_at + match_window, col("next")
    )
    release.merge(
        NEXT_READINGS,
        matched_df.withColumn("next", next_in_window).select(
            "event_id", "titleid", "next.*"
        ),
    )


def stream_next_readings(
    events: DataFrame, readings: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain ``next_readings``. Either side may arrive first; a match is updated if an earlier reading arrives."""
    layer.declare([NEXT_READINGS])
    messages = events.unionByName(readings, allowMissingColumns=True)
    return start(messages, layer, NEXT_READINGS.name, match_readings, every)
