"""Streaming updates to the star schema: the whole schema, only title versions, or only ratings.

The three streams share their logic and state with the incremental batch update, so all four can run against the same
star schema in any order. A layer supports a single writer, so only one of them can run at a time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.films import is_valid_rating_record
from reelmart.model.catalogue import Catalogue
from reelmart.model.star import APPLIED_READINGS, DIM_TITLE, Star
from reelmart.model.warehouse import Warehouse
from reelmart.plans.changes import REJECTED_READINGS
from reelmart.plans.incremental import (
    apply_events,
    apply_feeds,
    apply_readings,
    require_star,
)
from reelmart.runtime.frames import union_all
from reelmart.runtime.parallel import run_in_parallel
from reelmart.sources.feeds import FEED_TABLES, Feeds, log_messages
from reelmart.sources.layer import Release
from reelmart.streaming.runner import BatchHandler, start


def _start_star_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    require_star(warehouse.star.current())
    return start(stream, warehouse.star, name, handler, every)


def stream_star(
    catalogue: Catalogue, feeds: Feeds, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream three feeds into the star schema built from ``catalogue``. After each batch it matches a full rebuild."""

    def process_batch(release: Release, messages: DataFrame) -> None:
        apply_feeds(
            catalogue,
            release,
            Feeds(
                *(
                    table.conform(messages.dropna(subset=table.key))
                    for table in FEED_TABLES
                )
            ),
        )

    return _start_star_stream(
        union_all(feeds, pad=True), warehouse, "star", process_batch, every
    )


def stream_facts(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming title versions to the published fact table and update the counts in the title dimension."""
    return _start_star_stream(events, warehouse, "facts", apply_events, every)


def appended_facts(star: Star) -> DataFrame:
    """Return the fact rows ingested from the feed, with their dimension codes and year."""
    facts = star.resolved_facts("event_id IS NOT NULL")
    return facts.select(
        "event_id",
        "tconst",
        "region_code",
        "language_code",
        "year",
        "is_original_title",
    )


def merge_readings(release: Release, readings: DataFrame) -> None:
    """Apply a batch's valid readings and quarantine the invalid ones."""
    quarantine_invalid = partial(
        log_messages,
        release,
        REJECTED_READINGS,
        readings.filter(~is_valid_rating_record()),
    )
    run_in_parallel(
        release.spark, [partial(apply_readings, release, readings), quarantine_invalid]
    )


def stream_ratings(
    readings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ratings and votes in the published title dimension from each film's latest valid reading."""
    return _start_star_stream(readings, warehouse, "ratings", merge_readings, every)


def current_ratings(star: Star) -> DataFrame:
    """Return each film's rating and vote count, with the source reading if there is one."""
    films = star.read(DIM_TITLE).join(
        star.tables.read(APPLIED_READINGS), "tconst", "left"
    )
    return films.select(
        "tconst", "average_rating", "num_votes", "reading_id", "observed_at"
    )
