"""Report queries that run directly on a directory of source tables, without a published star schema.

Queries that also write a table publish it to ``target``, or to scratch space if no target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.catalogue import Catalogue
from reelmart.operators.profile import heavy_hitters
from reelmart.reports import breakdowns, estimates, headline, markets, reception
from reelmart.sources.layer import Layer
from reelmart.sources.raw import AKAS_FEED, RATINGS_FEED, TITLE_AKAS, read_table
from reelmart.sources.tables import Table


def top_region_languages(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 region-language pairs by localized film version count."""
    return headline.top_region_languages(Catalogue.read_unrated(spark, source))


def top_regions(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 regions within the top 20 region-language pairs."""
    return headline.top_regions(Catalogue.read_unrated(spark, source))


def votes_by_localization(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean votes for films with zero, one and multiple localized versions."""
    return headline.votes_by_localization(Catalogue.read(spark, source))


def genres_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Count localized versions per genre in the five main markets."""
    return headline.genres_by_region(Catalogue.read_unrated(spark, source))


def genre_region_matrix(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the zero-filled matrix of main markets by genre in wide format and return it in long format."""
    counts = headline.market_genre_counts(Catalogue.read_unrated(spark, source))
    with Layer(spark, target).release() as release:
        counts = release.replace(Table.like("genres_by_region", counts), counts)
        headline.write_wide_matrix(release, counts)
    return headline.as_matrix(counts)


def genre_trend(spark: SparkSession, source: str) -> DataFrame:
    """Count localized versions per decade for the five main genres, from the 1980s to the 2020s."""
    return headline.genre_trend(Catalogue.read_unrated(spark, source))


def genre_trend_series(spark: SparkSession, source: str) -> DataFrame:
    """Return ``genre_trend`` as one series per genre for charting."""
    return headline.genre_trend_series(Catalogue.read_unrated(spark, source))


def localization_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the Pearson correlations of a film's version count with its votes and rating."""
    return headline.localization_correlation(Catalogue.read(spark, source))


def localization_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return version and film counts by region, language and decade at every aggregation level."""
    cube = breakdowns.localization_cube(Catalogue.read_unrated(spark, source))
    with Layer(spark, target).release() as release:
        return release.replace(Table.like("localization_cube", cube), cube)


def yearly_localization_trend(spark: SparkSession, source: str) -> DataFrame:
    """Count localized versions per release year, with the yearly change, five-year mean and running total."""
    return breakdowns.yearly_localization_trend(Catalogue.read_unrated(spark, source))


def market_year_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot localized version counts to one row per release year and one column per main market."""
    return breakdowns.market_year_matrix(Catalogue.read_unrated(spark, source))


def region_language_mix(spark: SparkSession, source: str) -> DataFrame:
    """Rank all regions by localized version count and report each region's top language."""
    return breakdowns.region_language_mix(Catalogue.read_unrated(spark, source))


def top_genres_by_language(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three genres per language by localized version count."""
    return breakdowns.top_genres_by_language(Catalogue.read_unrated(spark, source))


def genre_region_affinity(spark: SparkSession, source: str) -> DataFrame:
    """Measure how over- or underrepresented each genre is in each region's localized versions."""
    return breakdowns.genre_region_affinity(Catalogue.read_unrated(spark, source))


def weighted_genre_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute genre shares of each decade's localized versions, weighted to avoid double counting."""
    return breakdowns.weighted_genre_shares(Catalogue.read_unrated(spark, source))


def title_adaptation_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each region keeps, restyles or replaces a film's original title."""
    return breakdowns.title_adaptation_by_region(Catalogue.read_unrated(spark, source))


def top_films_per_region(spark: SparkSession, source: str) -> DataFrame:
    """Return the 10 most-voted films localized for each region."""
    return markets.top_films_per_region(Catalogue.read(spark, source))


def market_gaps(spark: SparkSession, source: str) -> DataFrame:
    """For each main market, return the 100 most-voted films with no version in that market."""
    return markets.market_gaps(Catalogue.read(spark, source))


def market_entry_lag(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each region is a film's first market, and its median lag behind the first market."""
    return markets.market_entry_lag(
        Catalogue.read_unrated(spark, source), read_table(spark, source, AKAS_FEED)
    )


def region_pair_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure the overlap in localized films between pairs of regions."""
    return markets.region_pair_overlap(Catalogue.read_unrated(spark, source))


def frequent_market_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two to four markets with at least 2% support among localized films."""
    return markets.frequent_market_sets(Catalogue.read_unrated(spark, source))


def market_affinity_walk(spark: SparkSession, source: str) -> DataFrame:
    """Score film and region affinity to the Japanese market using personalized PageRank over localizations."""
    return markets.market_affinity_walk(Catalogue.read_unrated(spark, source))


def approx_comparable_films(spark: SparkSession, source: str) -> DataFrame:
    """Find the approximate nearest neighbor by market set for each film with five or more markets."""
    return markets.comparable_films(Catalogue.read_unrated(spark, source))


def reception_by_region_reach(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate votes and ratings by the number of markets a film was localized for."""
    return reception.reception_by_reach(Catalogue.read(spark, source), "region")


def reception_by_language_reach(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate votes and ratings by the number of languages a film was localized into."""
    return reception.reception_by_reach(Catalogue.read(spark, source), "language")


def correlation_significance(spark: SparkSession, source: str) -> DataFrame:
    """Test whether version count correlates significantly with votes and rating, per decade and overall."""
    return reception.correlation_significance(Catalogue.read(spark, source))


def localization_rank_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate version count with votes and rating using Spearman's rho, which is robust to outliers."""
    return reception.localization_rank_correlation(Catalogue.read(spark, source))


def localized_votes_test(spark: SparkSession, source: str) -> DataFrame:
    """Test whether localized films get more votes than other films in each decade."""
    return reception.localized_votes_test(Catalogue.read(spark, source))


def vote_growth_after_localization(spark: SparkSession, source: str) -> DataFrame:
    """Return a title's vote count when each localized version was added and two weeks later."""
    events, rating_events = (
        read_table(spark, source, table) for table in (AKAS_FEED, RATINGS_FEED)
    )
    return reception.vote_growth_after_localization(events, rating_events)


def approx_films_per_market(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write film sketches per region and language, and use them to estimate distinct film counts at each level."""
    sketches = estimates.write_film_sketches(
        Catalogue.read_unrated(spark, source), Layer(spark, target)
    )
    return estimates.films_per_market(sketches)


def approx_vote_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of votes per genre, for localized and other films."""
    return estimates.vote_quantiles(Catalogue.read(spark, source))


def approx_heavy_titles(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter titles that account for at least ``share`` of all versions, without counting every title."""
    frequent_titles = heavy_hitters(
        read_table(spark, source, TITLE_AKAS), "titleid", share
    )
    return frequent_titles.toDF("titleid", "approx_versions", "total_versions")
