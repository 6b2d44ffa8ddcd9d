"""Statistics on how localization relates to votes and ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, log, when

from reelmart.functions.films import is_localized, is_valid_rating_record
from reelmart.functions.statistics import correlation_interval, pearson, welch_test
from reelmart.model.catalogue import Catalogue
from reelmart.model.view import FilmView
from reelmart.operators.ranking import exact_median, rank_correlations
from reelmart.operators.temporal import asof_join
from reelmart.reports.headline import fully_rated_films
from reelmart.runtime.scratch import materialize


def reception_by_reach(catalogue: Catalogue, code_column: str = "region") -> DataFrame:
    """Aggregate votes and ratings for films with votes, bucketed by their number of localized regions or languages."""
    reach = expr("coalesce(array_size(markets), 0)")
    reach_band = (
        when(reach < 2, reach.cast("string"))
        .when(reach < 5, "2-4")
        .when(reach < 10, "5-9")
        .otherwise("10+")
    )
    films = (
        catalogue.rated_films()
        .filter("num_votes > 0")
        .join(catalogue.title_markets(code_column), "title_id", "left")
    )
    vote_histogram = materialize(
        films.groupBy(reach_band.alias("reach_band"), "num_votes").agg(
            expr("count(*) AS films"),
            expr("count(average_rating) AS rated"),
            expr("double(sum(average_rating)) AS rating_sum"),
        )
    )
    means = vote_histogram.groupBy("reach_band").agg(
        expr("sum(films) AS films"),
        expr("sum(double(num_votes) * films) / sum(films) AS avg_votes"),
        expr("try_divide(sum(rating_sum), sum(rated)) AS avg_rating"),
        expr(
            "try_divide(sum(rating_sum * num_votes), sum(double(num_votes) * rated)) AS weighted_rating"
        ),
    )
    return means.join(
        exact_median(vote_histogram, ["reach_band"], "num_votes", "films"), "reach_band"
    ).selectExpr(
        "reach_band",
        "films",
        "avg_votes",
        "median AS median_votes",
        "avg_rating",
        "weighted_rating",
    )


def correlation_significance(view: FilmView) -> DataFrame:
    """Correlate version count with votes and rating, per decade and overall, with 95% confidence intervals."""
    version_count = col("versions")
    correlations = (
        fully_rated_films(view)
        .rollup("decade")
        .agg(
            expr("count(*) AS films"),
            pearson(version_count, col("num_votes")).alias("votes"),
            pearson(version_count, col("average_rating")).alias("rating"),
        )
        .unpivot(["decade", "films"], ["votes", "rating"], "measure", "r")
        .selectExpr("measure", "decade", "films", "if(films >= 4, r, NULL) AS r")
    )
    ci_low, ci_high = correlation_interval(col("r"), col("films"))
    return correlations.withColumns(
        {
            "ci_low": ci_low,
            "ci_high": ci_high,
            "significant": (ci_low > 0) | (ci_high < 0),
        }
    )


def localization_rank_correlation(view: FilmView) -> DataFrame:
    """Return one row with the Spearman correlations of version count with votes and rating."""
    films = fully_rated_films(view).selectExpr(
        "versions", "num_votes AS votes", "average_rating AS rating"
    )
    return rank_correlations(films, "versions", ["votes", "rating"]).toDF(
        "films", "rho_votes", "rho_rating"
    )


def localized_votes_test(view: FilmView) -> DataFrame:
    """Run Welch's t-test on log vote counts per decade to check whether localized films get more votes than others."""
    log_votes = log("num_votes")
    has_localized = col("localized_versions") > 0
    films = (
        view.film_totals()
        .filter("versions > 0 AND num_votes > 0")
        .select(
            "decade",
            when(has_localized, log_votes).alias("localized"),
            when(~has_localized, log_votes).alias("other"),
        )
    )
    t_value, degrees_of_freedom = welch_test(col("localized"), col("other"))
    return films.groupBy("decade").agg(
        expr("count(localized) AS localized_films"),
        expr("count(other) AS other_films"),
        expr("avg(localized) AS localized_mean"),
        expr("avg(other) AS other_mean"),
        t_value.alias("t_value"),
        degrees_of_freedom.alias("degrees_of_freedom"),
    )


def vote_growth_after_localization(
    events: DataFrame, rating_events: DataFrame, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """For each localized version in the feed, return its title's votes as of ``added_at`` and ``horizon`` later."""
    localizations = (
        events.filter(is_localized())
        .select("event_id", "titleid", "region", "added_at")
        .dropna(subset="titleid")
    )
    votes = rating_events.filter(is_valid_rating_record()).selectExpr(
        "tconst AS titleid", "observed_at", "reading_id", "numvotes"
    )
    asof_times = {"before": col("added_at"), "after": col("added_at") + lit(horizon)}
    return asof_join(
        localizations.distinct(),
        votes,
        "titleid",
        ["observed_at", "reading_id"],
        asof_times,
    ).selectExpr(
        "event_id",
        "titleid",
        "region",
        "before.numvotes AS votes_before",
        "after.numvotes AS votes_after",
        "after.numvotes - before.numvotes AS vote_gain",
    )
