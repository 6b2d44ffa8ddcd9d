"""Sessionize each title's version events into release waves."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, when
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.films import is_known_code
from reelmart.operators.joins import prefilter_by_keys
from reelmart.operators.temporal import merge_spans, preaggregate_sessions
from reelmart.runtime.scratch import materialize
from reelmart.sources.feeds import log_messages
from reelmart.sources.layer import Layer, Release, Snapshot
from reelmart.sources.raw import AKAS_FEED
from reelmart.sources.tables import Table
from reelmart.streaming.runner import start

# An inactivity gap longer than this ends a wave.
SESSION_GAP = timedelta(hours=24)

WAVE_EVENTS = AKAS_FEED.narrowed(
    "wave_counted_events", "titleid", "added_at", "region"
).sorted_by("event_id")
WAVES = Table(
    "release_waves",
    {
        "titleid": "string",
        "start": "timestamp_ntz",
        "end": "timestamp_ntz",
        "versions": "bigint",
        "regions": "array<string>",
    },
    key=("titleid", "start"),
).changed_by("titleid")


def extend_waves(release: Release, events: DataFrame) -> None:
    """Merge a micro-batch into the stored waves of its titles. A late event may extend a wave or merge two."""
    new_events = log_messages(
        release, WAVE_EVENTS, events.filter("titleid IS NOT NULL")
    )
    known_regions = collect_set(when(is_known_code("region"), col("region"))).alias(
        "regions"
    )
    partial_waves = preaggregate_sessions(
        new_events,
        "titleid",
        "added_at",
        SESSION_GAP,
        expr("count(*) AS versions"),
        known_regions,
    )
    title_ids = new_events.select("titleid").distinct()
    existing_waves = materialize(
        prefilter_by_keys(release.read(WAVES), title_ids, ["titleid"]).join(
            title_ids, "titleid", "left_semi"
        )
    )
    merged_waves = merge_spans(
        partial_waves.unionByName(existing_waves),
        "titleid",
        SESSION_GAP,
        expr("sum(versions) AS versions"),
        expr("array_distinct(flatten(collect_list(regions))) AS regions"),
    )
    release.update(WAVES, existing_waves, merged_waves)


def stream_waves(
    events: DataFrame, layer: Layer, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the ``release_waves`` table, including waves that are still open."""
    layer.declare([WAVES])
    return start(events, layer, WAVES.name, extend_waves, trigger_interval)


def read_release_waves(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(WAVES).selectExpr(
        "titleid",
        "start AS wave_start",
        "end AS wave_end",
        "versions",
        "bigint(size(regions)) AS regions",
    )
