"""Approximate reports built from sketches whose size is bounded regardless of data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from reelmart.model.catalogue import Catalogue
from reelmart.model.view import FilmView
from reelmart.sources.layer import Layer
from reelmart.sources.tables import Table

PAIR_KEY = ("region_code", "language_code")
FILM_SKETCHES = Table(
    "film_sketches",
    {**dict.fromkeys(PAIR_KEY, "string"), "sketch": "binary"},
    key=PAIR_KEY,
)

# HyperLogLog with 2**14 registers: at most 16 kB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def write_film_sketches(view: FilmView, layer: Layer) -> DataFrame:
    """Write a HyperLogLog sketch of the localized films for each region and language pair."""
    versions = view.localized_versions("title_id", *PAIR_KEY)
    sketch = hll_sketch_agg(xxhash64("title_id"), SKETCH_PRECISION).alias("sketch")
    with layer.release() as release:
        return release.replace(FILM_SKETCHES, versions.groupBy(*PAIR_KEY).agg(sketch))


def films_per_market(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct films per region-language pair, region, language and overall."""
    return sketches.cube(*PAIR_KEY).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_films")
    )


def vote_quantiles(
    catalogue: Catalogue, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate vote count quantiles by genre and localization status, excluding films without votes."""
    films = (
        catalogue.film_totals()
        .filter("num_votes > 0")
        .selectExpr(
            "explode(genres) AS genre_name",
            "localized_versions > 0 AS is_localized",
            "num_votes",
        )
    )
    quantiles = percentile_approx(
        "num_votes", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    group_stats = films.groupBy("genre_name", "is_localized").agg(
        expr("count(*) AS films"), quantiles.alias("quantiles")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("pct", "approx_votes")
    return group_stats.select("*", exploded_quantiles).select(
        "genre_name", "is_localized", "pct", "films", "approx_votes"
    )
