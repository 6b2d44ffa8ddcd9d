"""Running counts of localized versions: per day and region, and per region and language."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.films import code_or_unknown, is_localized
from reelmart.model.catalogue import Catalogue
from reelmart.model.star import APPLIED_EVENTS
from reelmart.reports.headline import select_top_pairs, pair_counts
from reelmart.sources.feeds import LATENESS_THRESHOLD, log_messages
from reelmart.sources.layer import Layer, Release
from reelmart.sources.raw import AKAS_FEED
from reelmart.sources.tables import Table
from reelmart.streaming.runner import start

DAILY_EVENTS = AKAS_FEED.narrowed(
    "daily_counted_events", "added_at", "received_at", "region"
).sorted_by("event_id")
DAILY_LOCALIZATIONS = Table(
    "daily_localizations",
    {
        "added_date": "date",
        "region_code": "string",
        "on_time_versions": "bigint",
        "late_versions": "bigint",
    },
    key=("added_date", "region_code"),
)

PAIR_EVENTS = APPLIED_EVENTS.named("pair_counted_events")
PAIR_COUNTS = Table(
    "pair_counts",
    {
        "region_name": "string",
        "language_name": "string",
        "localized_count": "bigint",
        "added_count": "bigint",
    },
    key=("region_name", "language_name"),
    defaults={"added_count": "0"},
)
TOP_PAIRS = PAIR_COUNTS.named("top_region_languages")


def _increment_counts(
    release: Release, table: Table, increments: DataFrame
) -> DataFrame:
    """Add increments to an aggregate table. With only one row per code or date combination, it is fully rewritten."""
    sums = [F.sum(name).alias(name) for name in table.columns if name not in table.key]
    return release.replace(
        table,
        table.conform(increments)
        .union(release.read(table))
        .groupBy(*table.key)
        .agg(*sums),
    )


def count_by_day(release: Release, events: DataFrame) -> None:
    is_late = col("received_at") > col("added_at") + lit(LATENESS_THRESHOLD)
    increments = log_messages(
        release, DAILY_EVENTS, events.filter(is_localized())
    ).select(
        to_date("added_at").alias("added_date"),
        code_or_unknown("region").alias("region_code"),
        (~is_late).cast("int").alias("on_time_versions"),
        is_late.cast("int").alias("late_versions"),
    )
    _increment_counts(release, DAILY_LOCALIZATIONS, increments)


def stream_daily_counts(
    events: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_localizations``: on-time and late localized version counts by date added and region."""
    layer.declare([DAILY_LOCALIZATIONS])
    return start(events, layer, DAILY_LOCALIZATIONS.name, count_by_day, every)


def count_by_pair(catalogue: Catalogue, release: Release, events: DataFrame) -> None:
    new_events = log_messages(release, PAIR_EVENTS, events.filter(is_localized()))
    increments = pair_counts(replace(catalogue, akas=new_events)).withColumn(
        "added_count", col("localized_count")
    )
    release.replace(
        TOP_PAIRS, select_top_pairs(_increment_counts(release, PAIR_COUNTS, increments))
    )


def stream_top_pairs(
    events: DataFrame, catalogue: Catalogue, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Maintain ``top_region_languages``, initialized from the catalogue's counts.

    Counts are kept for all region-language pairs, since any of them may later enter the top ranks.
    """
    if not layer.current().is_written(PAIR_COUNTS):
        with layer.release() as release:
            release.replace(
                TOP_PAIRS,
                select_top_pairs(release.replace(PAIR_COUNTS, pair_counts(catalogue))),
            )
    return start(
        events, layer, TOP_PAIRS.name, partial(count_by_pair, catalogue), every
    )
