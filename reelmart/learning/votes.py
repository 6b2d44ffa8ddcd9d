"""Estimate the association between localization and votes, and the causal effect of localization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, col, expr, log, log1p

from reelmart.functions.films import MAIN_GENRES, is_localized, is_valid_rating_record
from reelmart.functions.statistics import Z_95
from reelmart.model.catalogue import Catalogue
from reelmart.operators.regression import least_squares
from reelmart.runtime.scratch import materialize

# Films with less variation in localization than this after detrending cannot identify the effect and are excluded.
MIN_VARIATION = 1e-9


def votes_regression(
    catalogue: Catalogue,
    genres: Sequence[str] = MAIN_GENRES,
    year_range: tuple[int, int] = (1900, 2029),
) -> DataFrame:
    """Regress log votes on localization, release year, runtime and genre, with classical standard errors."""
    films = catalogue.film_totals().filter(
        "num_votes > 0 AND runtime_minutes IS NOT NULL"
    )
    films = films.filter(col("year").between(*year_range))
    regressors = {
        "localized": log1p("localized_versions"),
        "year": expr("(year - 2000) / 10"),
        "runtime": log1p("runtime_minutes"),
        **{genre: array_contains("genres", genre) for genre in genres},
    }
    return least_squares(films, log("num_votes"), regressors).withColumnRenamed(
        "rows", "films"
    )


def _build_daily_panel(
    catalogue: Catalogue, events: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build a panel with one row per film and day that has a reading.

    ``votes`` is the day's latest vote count, and ``localized`` is the number of localized versions before that day.
    """
    localizations = (
        events.filter(is_localized())
        .select("event_id", "titleid", "added_at")
        .distinct()
    )
    activity = localizations.selectExpr(
        "titleid AS tconst", "unix_date(date(added_at)) AS day", "1 AS added"
    ).unionByName(
        readings.filter(is_valid_rating_record() & (col("numvotes") > 0)).selectExpr(
            "tconst",
            "unix_date(date(observed_at)) AS day",
            "struct(observed_at, reading_id, numvotes) AS reading",
        ),
        allowMissingColumns=True,
    )
    latest_votes = expr("max(reading).numvotes AS votes")
    daily_activity = activity.groupBy("tconst", "day").agg(
        expr("count(added) AS added"), latest_votes
    )
    # Aggregation leaves at most one row per title and day, so window partitions stay small even for hot keys.
    prior_additions = F.sum("added").over(
        Window.partitionBy("tconst").orderBy("day")
    ) - col("added")
    return (
        daily_activity.join(
            catalogue.film_totals().select("tconst", "localized_versions"), "tconst"
        )
        .withColumn("localized", col("localized_versions") + prior_additions)
        .filter("votes IS NOT NULL")
    )


def estimate_localization_effect(
    catalogue: Catalogue, events: DataFrame, readings: DataFrame
) -> DataFrame:
    """Estimate the elasticity of votes to localization, with progressively stricter controls for popularity.

    Each ``method`` regresses ln(votes) on ln(1 + localized versions), over films with readings in the feed:

    - 'catalogue' is a cross-sectional regression on data from before the feeds began. It is confounded because
      popular films are localized more.
    - 'across_films' is the same regression on each film's averages over its readings.
    - 'within_film' uses film fixed effects to control for popularity, but still attributes organic vote growth
      to localization.
    - 'within_film_trend' also removes each film's linear time trend. This is the causal estimate, provided that
      localizations are not timed to coincide with other changes in a film's growth.

    Standard errors are clustered by film. ``votes_per_localization`` is the implied marginal effect of one more
    localized version, averaged over the films that contribute to the estimate.
    """
    panel = _build_daily_panel(catalogue, events, readings).selectExpr(
        "tconst",
        "day",
        "ln(1 + localized) AS x",
        "ln(votes) AS y",
        "votes * ln((2 + localized) / (1 + localized)) AS step",
    )
    film_stats = panel.groupBy("tconst").agg(
        expr("avg(x) AS x"),
        expr("avg(y) AS y"),
        expr("avg(step) AS step"),
        # Sums of squares and cross-products, centered on each film's means.
        expr("regr_sxy(x, x) AS x_x"),
        expr("regr_sxy(x, y) AS x_y"),
        expr("regr_sxy(x, day) AS x_day"),
        expr("regr_sxy(y, day) AS y_day"),
        expr("regr_sxy(day, day) AS day_day"),
    )
    baseline = catalogue.film_totals().filter("num_votes > 0")
    baseline = baseline.selectExpr(
        "tconst", "ln(1 + localized_versions) AS x0", "ln(num_votes) AS y0"
    )
    film_stats = materialize(film_stats.join(baseline, "tconst", "left"))
    means = (
        film_stats.select([avg(name).alias(name) for name in ("x", "y", "x0", "y0")])
        .first()
        .asDict()
    )
    contributions = film_stats.withColumns(
        {name: col(name) - mean for name, mean in means.items()}
    ).selectExpr(
        "step",
        """stack(4,
            'catalogue', x0 * x0, x0 * y0,
            'across_films', x * x, x * y,
            'within_film', x_x, x_y,
            'within_film_trend', x_x - try_divide(x_day * x_day, day_day), x_y - try_divide(x_day * y_day, day_day)
        ) AS (method, xx, xy)""",
    )
    slope = "(sum(xy) / sum(xx))"
    squared_scores = (
        f"sum(xy * xy) - 2 * {slope} * sum(xy * xx) + pow({slope}, 2) * sum(xx * xx)"
    )
    estimates = (
        contributions.filter(col("xx") > MIN_VARIATION)
        .groupBy("method")
        .agg(
            expr("count(*) AS films"),
            expr(f"{slope} AS elasticity"),
            expr(
                f"sqrt(greatest({squared_scores}, 0) * try_divide(count(*), count(*) - 1)) / sum(xx) AS std_error"
            ),
            expr(f"{slope} * avg(step) AS votes_per_localization"),
        )
    )
    margin = Z_95 * col("std_error")
    return estimates.withColumns(
        {"ci_low": col("elasticity") - margin, "ci_high": col("elasticity") + margin}
    )
