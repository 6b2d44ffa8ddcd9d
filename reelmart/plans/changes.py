"""Apply the change feeds to stored copies of the source tables.

Every job produces the same tables regardless of how its feed is ordered, replayed or split across runs,
except that an insert never overwrites a row from an earlier run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from reelmart.functions.films import is_valid_change, is_valid_rating_record
from reelmart.model.catalogue import Catalogue
from reelmart.operators.joins import spread_join
from reelmart.operators.merge import apply_changes, last_per_key, rows_to_insert
from reelmart.operators.temporal import asof_join, validity_periods
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize
from reelmart.sources.feeds import Feeds, log_messages
from reelmart.sources.layer import Layer, Snapshot
from reelmart.sources.raw import (
    AKAS_FEED,
    BASICS_CHANGES,
    RATINGS_FEED,
    TITLE_BASICS,
    TITLE_RATINGS,
)
from reelmart.sources.tables import Table

# The extra columns identify the feed message that produced each row; they are null for rows from the initial load.
TITLES = TITLE_BASICS.with_columns(change_id="bigint")
RATINGS = TITLE_RATINGS.with_columns(observed_at="timestamp_ntz", reading_id="bigint")
# Latest change per title. Deletes are kept as tombstones so a late-arriving older upsert cannot restore a title.
LATEST_CHANGES = Table("last_title_changes", BASICS_CHANGES.columns, key=("tconst",))

REJECTED_CHANGES = BASICS_CHANGES.named("rejected_changes")
REJECTED_READINGS = RATINGS_FEED.named("rejected_readings")

STATE_COLUMNS = ("titletype", "primarytitle", "startyear", "runtimeminutes", "genres")
TITLE_HISTORY = Table(
    "title_history",
    {
        "tconst": "string",
        "revision": "int",
        **{name: TITLE_BASICS.columns[name] for name in STATE_COLUMNS},
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=("tconst", "revision"),
)

PENDING_VERSIONS = AKAS_FEED.named("held_versions")
EARLY_VERSIONS = AKAS_FEED.named("early_versions").with_columns(
    title_received_at="timestamp_ntz", status="string", available_at="timestamp_ntz"
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid upsert or delete for each title."""
    return last_per_key(
        changes.filter(is_valid_change()), ["tconst"], ["changed_at", "change_id"]
    )


def get_deleted_titles(changes: DataFrame) -> DataFrame:
    return get_latest_changes(changes).filter("change_type = 'delete'").select("tconst")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest row per title by ``observed_at`` and ``reading_id``, treating nulls as oldest."""
    return last_per_key(readings, ["tconst"], ["observed_at", "reading_id"])


def get_updated_ratings(ratings: DataFrame, readings: DataFrame) -> DataFrame:
    return get_latest_readings(
        RATINGS.conform(ratings).unionByName(
            RATINGS.conform(readings.filter(is_valid_rating_record()))
        )
    )


def _get_updated_titles(titles: DataFrame, latest_changes: DataFrame) -> DataFrame:
    return apply_changes(
        TITLES.conform(titles),
        latest_changes,
        ["tconst"],
        expr("change_type = 'delete'"),
    )


def get_updated_catalogue(catalogue: Catalogue, feeds: Feeds) -> Catalogue:
    """Return the catalogue with all three feeds applied."""
    return Catalogue(
        _get_updated_titles(catalogue.basics, get_latest_changes(feeds.changes)).select(
            *TITLE_BASICS.columns
        ),
        get_updated_ratings(catalogue.ratings, feeds.readings).select(
            *TITLE_RATINGS.columns
        ),
        catalogue.with_events(feeds.events).akas,
    )


def _read_or_default(
    snapshot: Snapshot, table: Table, default_df: DataFrame
) -> DataFrame:
    return snapshot.read(table) if snapshot.is_written(table) else default_df


def insert_titles(layer: Layer, initial_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Append upserted titles that are not yet in the stored table, and return the table.

    The table is seeded from ``initial_df``. Existing rows are never updated; new rows are deduplicated
    by keeping the lowest ``change_id``.
    """
    upserts = changes.filter("change_type = 'upsert'")
    with layer.release() as release:

        def insert() -> None:
            existing = (
                release.read(TITLES)
                if release.is_written(TITLES)
                else release.replace(TITLES, initial_df)
            )
            valid_upserts = upserts.filter("tconst IS NOT NULL")
            release.append(
                TITLES,
                rows_to_insert(existing, valid_upserts, ["tconst"], ["change_id"]),
            )

        write_rejected = partial(
            log_messages, release, REJECTED_CHANGES, upserts.filter("tconst IS NULL")
        )
        run_in_parallel(layer.spark, [insert, write_rejected])
    return release.read(TITLES)


def merge_titles(layer: Layer, initial_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each title's latest upsert or delete to the stored table, which is seeded from ``initial_df``."""
    with layer.release() as release:

        def merge() -> None:
            latest = release.replace(
                LATEST_CHANGES,
                get_latest_changes(release.read(LATEST_CHANGES).unionByName(changes)),
            )
            release.replace(
                TITLES,
                _get_updated_titles(
                    _read_or_default(release, TITLES, initial_df), latest
                ),
            )

        write_rejected = partial(
            log_messages, release, REJECTED_CHANGES, changes.filter(~is_valid_change())
        )
        run_in_parallel(layer.spark, [merge, write_rejected])
    return release.read(TITLES)


def merge_ratings(
    layer: Layer, initial_df: DataFrame, readings: DataFrame
) -> DataFrame:
    """Upsert each title's latest valid reading into the stored table, which is seeded from ``initial_df``."""
    with layer.release() as release:
        merge = partial(
            release.replace,
            RATINGS,
            get_updated_ratings(
                _read_or_default(release, RATINGS, initial_df), readings
            ),
        )
        write_rejected = partial(
            log_messages,
            release,
            REJECTED_READINGS,
            readings.filter(~is_valid_rating_record()),
        )
        run_in_parallel(layer.spark, [merge, write_rejected])
    return release.read(RATINGS)


def _changes_with_state(changes: DataFrame) -> DataFrame:
    """Return the valid changes with their resulting ``state``, which is null for deletes."""
    state = when(expr("change_type = 'upsert'"), struct(*STATE_COLUMNS))
    return changes.filter(is_valid_change()).select(
        "tconst", "changed_at", "change_id", state.alias("state")
    )


def with_title_as_of_event(
    events: DataFrame, basics: DataFrame, changes: DataFrame
) -> DataFrame:
    """For each event with a title ID, look up whether the title existed (``listed``) and its state at ``added_at``."""
    title_events = (
        events.selectExpr("event_id", "titleid AS tconst", "added_at")
        .dropna(subset="tconst")
        .distinct()
    )
    joined = asof_join(
        title_events,
        _changes_with_state(changes),
        "tconst",
        ["changed_at", "change_id"],
        {"edit": col("added_at")},
    )
    initial_states = basics.select("tconst", struct(*STATE_COLUMNS).alias("initial"))
    return (
        spread_join(materialize(joined), initial_states, "tconst", "left")
        .withColumn("state", expr("if(edit IS NULL, initial, edit.state)"))
        .selectExpr(
            "event_id",
            "tconst AS titleid",
            "added_at",
            "state IS NOT NULL AS listed",
            "state.*",
        )
    )


def write_title_history(
    layer: Layer, basics: DataFrame, changes: DataFrame
) -> DataFrame:
    """Rebuild the SCD Type 2 title history table from the full change feed."""
    deduplicated = last_per_key(
        _changes_with_state(changes), ["tconst", "changed_at"], ["change_id"]
    ).drop("change_id")
    # Most titles never change. They have a single revision and can skip the validity period computation.
    changed_ids = _changes_with_state(changes).select("tconst").distinct()
    unchanged = basics.join(changed_ids, "tconst", "left_anti").withColumn(
        "revision", lit(1)
    )
    initial_states = basics.join(changed_ids, "tconst", "left_semi").select(
        "tconst", struct(*STATE_COLUMNS).alias("state")
    )
    periods = validity_periods(
        deduplicated.unionByName(initial_states, allowMissingColumns=True),
        "tconst",
        "changed_at",
        "state",
    )
    with layer.release() as release:
        return release.replace(
            TITLE_HISTORY, periods.unionByName(TITLE_HISTORY.conform(unchanged))
        )


def buffer_early_versions(
    layer: Layer, basics: DataFrame, events: DataFrame, changes: DataFrame
) -> DataFrame:
    """Classify events whose title is missing from ``basics``, along with events buffered by earlier runs.

    An event is 'on_time' if an upsert of its title arrived no later than the event, 'released' if one arrived
    afterwards, and otherwise 'waiting' and buffered for the next run. ``changes`` is the full feed since
    the ``basics`` snapshot. A buffered event whose title has since been added to ``basics`` is also released.
    """
    title_arrivals = (
        changes.filter("change_type = 'upsert'")
        .selectExpr("tconst AS titleid", "received_at", "false AS listed")
        .unionByName(
            basics.selectExpr("tconst AS titleid", "true AS listed"),
            allowMissingColumns=True,
        )
        .groupBy("titleid")
        .agg(
            expr("min(received_at) AS title_received_at"), expr("max(listed) AS listed")
        )
    )
    status = expr(
        """CASE WHEN title_received_at <= received_at THEN 'on_time'
                WHEN title_received_at IS NOT NULL OR listed THEN 'released' ELSE 'waiting' END"""
    )
    available_at = when(
        status != "waiting", greatest("received_at", "title_received_at")
    )
    with layer.release() as release:
        pending = release.read(PENDING_VERSIONS).withColumn("held", lit(True))
        candidates = (
            events.filter("titleid IS NOT NULL")
            .withColumn("held", lit(False))
            .unionByName(pending)
        )
        early_events = spread_join(
            candidates, title_arrivals, "titleid", "left"
        ).filter("held OR listed IS NOT TRUE")
        classified = early_events.dropDuplicates(["event_id"]).withColumns(
            {"status": status, "available_at": available_at}
        )
        classified = release.replace(EARLY_VERSIONS, classified)
        release.replace(PENDING_VERSIONS, classified.filter("status = 'waiting'"))
    return classified
