"""Difference-in-differences event study of how a title's first localization affects its weekly votes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, floor, lit

from reelmart.functions.films import is_localized, is_valid_rating_record
from reelmart.functions.statistics import Z_95


def _week_index(timestamp_col: str, first_day: date) -> Column:
    return floor(datediff(timestamp_col, lit(first_day)) / 7).cast("int")


def _weekly_vote_gains(readings: DataFrame, first_day: date) -> DataFrame:
    """Return each title's ``gains``, a map from week to ln(1 + new votes).

    A week requires a valid reading in both that week and the previous one.
    """
    weekly_totals = (
        readings.filter(is_valid_rating_record())
        .groupBy("tconst", _week_index("observed_at", first_day).alias("week"))
        .agg(expr("max(struct(observed_at, reading_id, numvotes)).numvotes AS votes"))
    )
    # Aggregation leaves at most one row per title and week, so window partitions stay small even for hot keys.
    prev_week_votes = F.max("votes").over(
        Window.partitionBy("tconst").orderBy("week").rangeBetween(-1, -1)
    )
    gains = weekly_totals.withColumn("gain", col("votes") - prev_week_votes).filter(
        "gain >= 0"
    )
    return gains.groupBy("tconst").agg(
        expr("map_from_entries(collect_list(struct(week, log1p(gain)))) AS gains")
    )


def estimate_launch_effects(
    readings: DataFrame,
    events: DataFrame,
    ratings: DataFrame,
    first_day: date,
    event_window: tuple[int, int] = (-4, 5),
) -> DataFrame:
    """Estimate the ``effect`` of a launch on ln(1 + weekly new votes) for each relative week in ``event_window``.

    A title's launch week is the week of its first localized event, and weeks start on the weekday of ``first_day``.
    Its change from the pre-launch week is compared with the change between the same two weeks in a control group of
    not-yet-launched titles (Callaway and Sant'Anna, 2021). Popular titles are launched more often and gain votes
    faster, so comparisons are stratified by the number of digits in the vote count in ``ratings``. Week -1 is the
    baseline and is omitted. Earlier weeks are placebo tests and should show no effect.
    """
    launches = events.filter(is_localized()).groupBy(expr("titleid AS tconst"))
    launches = launches.agg(F.min(_week_index("added_at", first_day)).alias("launch"))
    strata = ratings.filter("numvotes > 0").selectExpr(
        "tconst", "length(string(numvotes)) AS digits"
    )
    titles = (
        _weekly_vote_gains(readings, first_day)
        .join(launches, "tconst", "left")
        .join(strata, "tconst", "left")
    )

    offsets = lit(
        [week for week in range(event_window[0], event_window[1] + 1) if week != -1]
    )
    changes = (
        titles.select("*", explode("gains").alias("base", "base_gain"))
        .withColumn("weeks_since_launch", explode(offsets))
        .withColumn(
            "change",
            expr("try_element_at(gains, base + 1 + weeks_since_launch) - base_gain"),
        )
    )
    group_filters = {
        "launched": "launch = base + 1",
        "waiting": "launch IS NULL OR launch > base + 1 + greatest(weeks_since_launch, 0)",
    }
    stratum_stats = changes.groupBy("weeks_since_launch", "base", "digits").agg(
        *(
            expr(f"{agg_func}(change) FILTER (WHERE {condition}) AS {group}_{agg_func}")
            for group, condition in group_filters.items()
            for agg_func in ("count", "avg", "variance")
        )
    )
    # Fall back to the control group's variance when the treated group has only one title.
    variance_sql = """launched_count * coalesce(launched_variance, waiting_variance)
                  + pow(launched_count, 2) * waiting_variance / waiting_count"""
    effects = (
        stratum_stats.filter("launched_count > 0 AND waiting_count > 1")
        .groupBy("weeks_since_launch")
        .agg(
            expr("sum(launched_count) AS titles"),
            expr(
                "sum(launched_count * (launched_avg - waiting_avg)) / sum(launched_count) AS effect"
            ),
            expr(f"sqrt(sum({variance_sql})) / sum(launched_count) AS std_error"),
        )
    )
    margin = Z_95 * col("std_error")
    return effects.withColumns(
        {"ci_low": col("effect") - margin, "ci_high": col("effect") + margin}
    )
