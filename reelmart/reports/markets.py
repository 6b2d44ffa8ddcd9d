"""Market coverage reports. A film's markets are the known regions of its localized versions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    size,
    when,
)

from reelmart.functions.films import MAIN_MARKETS, is_known_code, is_localized
from reelmart.model.catalogue import Catalogue
from reelmart.operators.baskets import co_occurrence, find_frequent_itemsets
from reelmart.operators.graph import personalized_pagerank
from reelmart.operators.ranking import exact_median, top_per_group
from reelmart.operators.similarity import SearchConfig, find_nearest_sets
from reelmart.runtime.scratch import materialize


def _order_by_votes_desc() -> list[Column]:
    return [desc("num_votes"), asc("tconst")]


def top_films_per_region(catalogue: Catalogue, k: int = 10) -> DataFrame:
    """Return the ``k`` most-voted films localized for each known region, with their version counts in that region."""
    version_counts = (
        catalogue.akas.filter(is_localized() & is_known_code("region"))
        .groupBy(expr("titleid AS title_id"), expr("region AS region_code"))
        .agg(expr("count(*) AS local_versions"))
    )
    films = version_counts.join(
        catalogue.rated_films().filter("num_votes > 0"), "title_id"
    )
    top_films = top_per_group(
        films, ["region_code"], _order_by_votes_desc(), k, "film_rank"
    )
    return top_films.select(
        "region_code",
        "film_rank",
        "tconst",
        "primary_title",
        "num_votes",
        "local_versions",
    )


def market_gaps(
    catalogue: Catalogue, markets: Sequence[str] = MAIN_MARKETS, k: int = 100
) -> DataFrame:
    """For each of ``markets``, return the ``k`` most-voted films with no localized or original version there."""
    region = col("region")
    coverage = catalogue.version_summary(
        collect_set(when(region.isin(*markets), region)).alias("served"),
        size(collect_set(when(is_localized() & is_known_code("region"), region))).alias(
            "other_regions"
        ),
    )
    missing_markets = array_except(lit(list(markets)), coalesce("served", array()))
    gaps = (
        catalogue.rated_films()
        .filter("num_votes > 0")
        .join(coverage, "title_id", "left")
        .select(
            explode(missing_markets).alias("region_code"),
            "tconst",
            "num_votes",
            "other_regions",
        )
    )
    return top_per_group(
        gaps, ["region_code"], _order_by_votes_desc(), k, "gap_rank"
    ).selectExpr(
        "region_code",
        "gap_rank",
        "tconst",
        "num_votes",
        "coalesce(other_regions, 0L) AS other_regions",
    )


def market_entry_lag(catalogue: Catalogue, events: DataFrame) -> DataFrame:
    """Compute each market's first-entry count and median entry lag, over films with multiple markets in the feed.

    A film enters a market with its first localized version there. Lag is measured in whole minutes since the
    film's earliest entry into any market.
    """
    entries = (
        events.filter(is_localized() & is_known_code("region"))
        .groupBy(expr("titleid AS title_id"), expr("region AS region_code"))
        .agg(expr("min(added_at) AS entered_at"))
        .join(catalogue.films(), "title_id", "left_semi")
    )
    # The aggregation leaves one row per film and market, so window partitions stay small even for skewed titles.
    film_window = Window.partitionBy("title_id")
    lags = (
        entries.withColumns(
            {
                "first_entry": F.min("entered_at").over(film_window),
                "markets": count("*").over(film_window),
            }
        )
        .filter("markets > 1")
        .withColumn("lag", expr("(entered_at - first_entry) DIV INTERVAL '1' MINUTE"))
    )
    lag_counts = materialize(
        lags.groupBy("region_code", "lag").agg(expr("count(*) AS films"))
    )
    totals = lag_counts.groupBy("region_code").agg(
        expr("sum(films) AS films"), expr("sum(if(lag = 0, films, 0)) AS first_entries")
    )
    medians = exact_median(lag_counts, ["region_code"], "lag", "films")
    return totals.join(
        medians.withColumnRenamed("median", "median_lag_minutes"), "region_code"
    )


def region_pair_overlap(catalogue: Catalogue) -> DataFrame:
    """Compute per-market and shared film counts and the Jaccard index for each pair of markets sharing a film."""
    co_occurrences = co_occurrence(catalogue.film_markets(), "markets")
    counts = materialize(co_occurrences).toDF("region_a", "region_b", "shared_films")
    market_sizes = counts.filter("region_a = region_b").select(
        "region_a", "shared_films"
    )
    return (
        counts.filter("region_a < region_b")
        .join(market_sizes.toDF("region_a", "films_a"), "region_a")
        .join(market_sizes.toDF("region_b", "films_b"), "region_b")
        .selectExpr(
            "region_a",
            "region_b",
            "films_a",
            "films_b",
            "shared_films",
            "shared_films / (films_a + films_b - shared_films) AS jaccard",
        )
    )


def frequent_market_sets(
    catalogue: Catalogue, min_support: Fraction = Fraction(1, 50), max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` markets with at least ``min_support`` among localized films."""
    itemsets = find_frequent_itemsets(
        catalogue.film_markets(), "markets", min_support, max_size
    )
    return itemsets.selectExpr(
        "items AS regions", "size(items) AS set_size", "baskets AS films", "support"
    )


def market_affinity_walk(
    catalogue: Catalogue,
    seed_market: str = "JP",
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score every localized film and every market by personalized PageRank from ``seed_market``."""
    film_markets = materialize(catalogue.film_markets())
    film_scores, region_scores = personalized_pagerank(
        film_markets, "tconst", "markets", seed_market, iterations, damping
    )
    return film_scores.selectExpr(
        "'film' AS node_type", "tconst AS node_id", "score"
    ).union(region_scores.selectExpr("'region'", "item", "score"))


def comparable_films(
    catalogue: Catalogue,
    min_markets: int = 5,
    search_config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Among films with at least ``min_markets`` markets, find each one's approximate nearest neighbor by market set."""
    films = materialize(catalogue.film_markets().filter(size("markets") >= min_markets))
    return find_nearest_sets(films, "tconst", "markets", search_config).selectExpr(
        "tconst",
        "size(markets) AS markets",
        "partner AS comparable_tconst",
        "similarity",
    )
