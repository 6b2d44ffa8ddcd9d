"""The three change feeds, and message logs that deduplicate at-least-once delivery for exactly-once processing."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.joins import data_skipping_predicate, prefilter_by_keys
from reelmart.sources.layer import Release, Snapshot
from reelmart.sources.raw import (
    AKAS_FEED,
    BASICS_CHANGES,
    RATINGS_FEED,
    read_stream,
    read_table,
)
from reelmart.sources.tables import Table

FEED_TABLES = (BASICS_CHANGES, RATINGS_FEED, AKAS_FEED)

# A message is late if it arrives more than this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=48)


class Feeds(NamedTuple):
    """Updates since the catalogue snapshot: title changes, rating observations and added versions."""

    changes: DataFrame
    readings: DataFrame
    events: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Feeds:
        return cls(*(read_table(spark, source, table) for table in FEED_TABLES))

    @classmethod
    def stream(
        cls, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> Feeds:
        return cls(
            *(
                read_stream(spark, source, table, files_per_batch)
                for table in FEED_TABLES
            )
        )


def get_new_messages(
    snapshot: Snapshot, table: Table, messages: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate messages by ID and return those not already in ``table``.

    Only stored IDs within the incoming ID range are read, so when IDs increase over time, Parquet
    statistics let the scan skip most of the history.
    """
    deduplicated = messages.dropDuplicates([id_column])
    if not snapshot.is_written(table):
        return deduplicated
    existing_ids = (
        snapshot.read(table)
        .select(id_column)
        .filter(data_skipping_predicate(messages, [id_column]))
    )
    return deduplicated.join(
        prefilter_by_keys(existing_ids, messages, [id_column]), id_column, "left_anti"
    )


def log_messages(release: Release, log: Table, messages: DataFrame) -> DataFrame:
    """Append new messages to a log keyed by message ID, and return only the appended rows as stored."""
    (id_column,) = log.key
    return release.append(
        log, get_new_messages(release, log, messages.select(*log.columns), id_column)
    )
