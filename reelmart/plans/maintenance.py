"""Deletes and key changes on the reserved-key model, each published as one consistent snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.joins import spread_join
from reelmart.operators.merge import last_per_key
from reelmart.operators.referential import delete_cascade, rekey, usage_counts
from reelmart.plans.reserved import (
    DIMENSIONS,
    FACT_FILM_VERSION,
    FACT_GENRE_BRIDGE,
    TABLES,
    members,
)
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.sources.layer import Layer, Snapshot
from reelmart.sources.raw import MEMBER_REQUESTS

MEMBER_KEY = ["dim_name", "member_code"]
# Key changes cascade to the fact table but not to the bridge table, so genres keep their ids.
REKEYABLE_DIMENSIONS = ("region", "language", "time")

DELETE_OUTCOMES = MEMBER_REQUESTS.named("delete_verdicts").with_columns(
    member_id="bigint", outcome="string", blockers="bigint"
)
REKEY_OUTCOMES = MEMBER_REQUESTS.named("rekey_verdicts").with_columns(
    old_id="bigint", outcome="string"
)


def member_usage(snapshot: Snapshot) -> DataFrame:
    """Return every dimension member with ``used_by``, its count of referencing facts (bridge rows for genres)."""
    id_columns = {name: dimension.key[0] for name, dimension in DIMENSIONS.items()}
    fact_counts = usage_counts(
        snapshot.read(FACT_FILM_VERSION),
        {name: id_columns[name] for name in REKEYABLE_DIMENSIONS},
    )
    bridge_counts = usage_counts(
        snapshot.read(FACT_GENRE_BRIDGE), {"genre": id_columns["genre"]}
    )
    counts = fact_counts.union(bridge_counts).toDF("dim_name", "member_id", "used_by")
    return (
        members(snapshot)
        .join(counts, ["dim_name", "member_id"], "left")
        .fillna(0, ["used_by"])
    )


def rows_per_title(snapshot: Snapshot) -> DataFrame:
    """Return the ``facts`` and ``bridge_rows`` counts for each title."""
    bridge_counts = (
        snapshot.read(FACT_GENRE_BRIDGE)
        .groupBy("fact_id")
        .agg(expr("count(*) AS links"))
    )
    facts = snapshot.read(FACT_FILM_VERSION).join(bridge_counts, "fact_id", "left")
    return facts.groupBy("tconst").agg(
        expr("count(*) AS facts"), expr("coalesce(sum(links), 0) AS bridge_rows")
    )


def delete_titles(layer: Layer, titles: DataFrame) -> Snapshot:
    """Delete the facts for ``titles``, cascading to their bridge rows. Other rows keep their ids."""
    with scratch_scope(layer.spark), layer.release() as release:
        delete_cascade(
            release,
            FACT_FILM_VERSION,
            materialize(titles.select("tconst").distinct()),
            TABLES,
        )
    return release


def delete_members(layer: Layer, requests: DataFrame) -> Snapshot:
    """Apply the 'delete' requests for unreferenced dimension members.

    ``delete_verdicts`` records each request's ``outcome``: 'deleted', 'not_found', or 'blocked' with the number of
    referencing rows in ``blockers``. All requests are evaluated before any delete is applied.
    """
    outcome = expr(
        "CASE WHEN used_by IS NULL THEN 'not_found' WHEN used_by > 0 THEN 'blocked' ELSE 'deleted' END"
    )
    with layer.release() as release:
        matched = spread_join(
            requests.filter("request_type = 'delete'"),
            member_usage(release),
            MEMBER_KEY,
            "left",
        )
        outcomes = matched.withColumns(
            {"outcome": outcome, "blockers": expr("coalesce(used_by, 0)")}
        )
        deleted = release.replace(DELETE_OUTCOMES, outcomes).filter(
            "outcome = 'deleted'"
        )

        def get_remaining_members(name: str) -> DataFrame:
            (id_column,) = DIMENSIONS[name].key
            deleted_ids = deleted.filter(col("dim_name") == name).select(
                col("member_id").alias(id_column)
            )
            return release.read(DIMENSIONS[name]).join(
                deleted_ids, id_column, "left_anti"
            )

        release.replace_all(
            (dimension, get_remaining_members(name))
            for name, dimension in DIMENSIONS.items()
        )
    return release


def _validate_rekey_requests(requests: DataFrame, existing: DataFrame) -> DataFrame:
    matched = spread_join(
        requests,
        existing.selectExpr(*MEMBER_KEY, "member_id AS old_id"),
        MEMBER_KEY,
        "left",
    )
    latest_requests = last_per_key(
        matched.filter("old_id IS NOT NULL"), MEMBER_KEY, ["request_id"]
    )
    target_key = ["dim_name", "new_id"]
    id_usage = latest_requests.selectExpr(*target_key, "false AS in_use").union(
        existing.selectExpr("dim_name", "member_id", "true")
    )
    id_usage = id_usage.groupBy(*target_key).agg(
        expr("max(in_use) AS in_use"), expr("count(*) AS claims")
    )
    outcome = expr(
        """CASE WHEN old_id IS NULL THEN 'not_found' WHEN counts IS NULL THEN 'superseded'
                WHEN new_id IS NULL THEN 'no_id' WHEN in_use THEN 'id_in_use'
                WHEN claims > 1 THEN 'id_contested' ELSE 'granted' END"""
    )
    flagged = matched.join(
        latest_requests.selectExpr("request_id", "true AS counts"), "request_id", "left"
    )
    return flagged.join(id_usage, target_key, "left").withColumn("outcome", outcome)


def rekey_members(layer: Layer, requests: DataFrame) -> Snapshot:
    """Apply the 'rekey' requests, updating the ids in both the dimensions and the fact table.

    Only a member's latest request is considered. It is rejected if the new id is in use or requested by another member.
    ``rekey_verdicts`` records each request's ``outcome``.
    """
    with layer.release() as release:
        existing = members(release).filter(col("dim_name").isin(*REKEYABLE_DIMENSIONS))
        outcomes = release.replace(
            REKEY_OUTCOMES,
            _validate_rekey_requests(
                requests.filter("request_type = 'rekey'"), existing
            ),
        )
        facts, replacements = release.read(FACT_FILM_VERSION), []
        for name in REKEYABLE_DIMENSIONS:
            dimension = DIMENSIONS[name]
            granted = outcomes.filter(
                (col("dim_name") == name) & (col("outcome") == "granted")
            )
            replacements.append(
                (dimension, rekey(release.read(dimension), dimension.key[0], granted))
            )
            facts = rekey(facts, dimension.key[0], granted)
        replacements.append((FACT_FILM_VERSION, facts))
        release.replace_all(replacements)
        enforce_constraints(release, [table for table, _ in replacements])
    return release
