"""Operators over per-key timelines: as-of joins, periods of validity and sessions.

None of them puts a hot key in one task. Times are ``timestamp_ntz`` and are never converted to
the session's time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    struct,
)

from reelmart.operators.joins import spread_join
from reelmart.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from reelmart.runtime.scratch import materialize


def asof_join(
    probes: DataFrame,
    readings: DataFrame,
    key: str,
    order_by: Sequence[str],
    lookups: Mapping[str, Column],
    *,
    forward: bool = False,
) -> DataFrame:
    """Attach to each probe the reading of its key that was in force at given times.

    ``lookups`` maps each new column to a non-null time computed from the probe. The column is a struct
    of the last reading at or before that time, or with ``forward`` the first at or after it; it is null
    if there is none. ``order_by`` names the readings' time column and then their tie-breakers.

    Probes and readings are never paired up. They are merged into one timeline with a row per key and
    instant, along which each reading is carried to the instants that follow it.
    """
    values = [name for name in readings.columns if name != key and name not in order_by]
    observed = readings.select(
        key, col(order_by[0]).alias("_at"), struct(*order_by, *values).alias("_reading")
    )
    asked = probes.select(
        key, explode(array(*lookups.values())).alias("_at"), lit(True).alias("_asked")
    )
    carry = (min_after if forward else max_before)(col("_reading"))
    instants = (
        observed.unionByName(asked, allowMissingColumns=True)
        .dropna(subset=[key, "_at"])
        .groupBy(key, "_at")
        .agg(
            carry.aggregate(col("_reading")).alias("_reading"),
            F.max("_asked").alias("_asked"),
        )
    )
    answers = materialize(
        with_running_aggregates(instants, [key], "_at", _carried=carry)
        .filter("_asked")
        .select(
            key,
            "_at",
            carry.combine(col("_reading"), col("_carried")).alias("_reading"),
        )
        .filter("_reading IS NOT NULL")
    )
    for name, time in lookups.items():
        answer = answers.withColumnRenamed("_reading", name)
        probes = spread_join(
            probes.withColumn("_at", time), answer, [key, "_at"], "left"
        ).drop("_at")
    return probes


def validity_periods(events: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Turn one event per key and time into the key's successive states.

    An event's struct ``state`` opens a period unless it equals the open one; a null state only closes.
    A null time is earlier than all others. Returns ``key``, ``revision`` (from 1), the state's fields,
    ``valid_from`` and ``valid_to``, which is null while the period is open.
    """
    chained = with_running_aggregates(
        events, [key], time, _previous=max_before(struct(time, state))
    )
    transitions = chained.filter(f"NOT ({state} <=> _previous.{state})").drop(
        "_previous"
    )
    opens = col(state).isNotNull()
    periods = with_running_aggregates(
        transitions,
        [key],
        time,
        _earlier=sum_before(opens.cast("int")),
        valid_to=min_after(col(time)),
    )
    return periods.filter(opens).selectExpr(
        key,
        "CAST(_earlier + 1 AS INT) AS revision",
        f"{state}.*",
        f"{time} AS valid_from",
        "valid_to",
    )


def preaggregate_sessions(
    events: DataFrame, key: str, time: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Reduce events to spans (``start``, ``end``) that cannot straddle two sessions.

    Events within one stretch as long as the gap always share a session, so a key leaves at most one
    row per stretch, however many events it has.
    """
    seconds = expr(
        f"CAST({time} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18,6))"
    )
    stretches = events.groupBy(
        key, floor(seconds / int(gap.total_seconds())).alias("_stretch")
    )
    return stretches.agg(
        F.min(time).alias("start"), F.max(time).alias("end"), *measures
    ).drop("_stretch")


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Merge each key's spans that overlap or lie at most ``gap`` apart; ``measures`` aggregate the merged rows."""
    in_order = Window.partitionBy(key).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("_opens", col("start") > reached + lit(gap))
        .withColumn("_session", count_if("_opens").over(in_order))
        .groupBy(key, "_session")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *measures)
        .drop("_session")
    )
