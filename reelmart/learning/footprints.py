"""Recommendation and clustering models based on a film's footprint, the set of markets it was localized for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelmart.functions.films import is_localized
from reelmart.model.catalogue import Catalogue
from reelmart.operators.baskets import MAX_CELLS, co_occurrence, incidence_matrix
from reelmart.operators.regression import symmetric_inverse
from reelmart.runtime.frames import create_local_df
from reelmart.runtime.scratch import materialize
from reelmart.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

# The recommender's ridge penalty scales with the number of films and has a lower bound.
L2_PENALTY_PER_FILM = 0.03
MIN_L2_PENALTY = 10.0


def _fit_market_weights(
    pair_counts: DataFrame, markets: list[str], num_films: int
) -> np.ndarray:
    """Fit a ridge regression of each market on all the others, using their co-occurrence counts.

    The closed-form solution is from Steck, "Embarrassingly Shallow Autoencoders for Sparse Data" (2019).
    """
    market_index = create_local_df(
        pair_counts.sparkSession,
        list(enumerate(markets)),
        "position int, market string",
    )
    entries = pair_counts.join(market_index.toDF("a", "item_a"), "item_a").join(
        market_index.toDF("b", "item_b"), "item_b"
    )
    a, b, counts = (
        column.to_numpy()
        for column in entries.select("a", "b", "together").toArrow().columns
    )
    gram = np.zeros((len(markets), len(markets)))
    gram[a, b] = gram[b, a] = counts
    precision = symmetric_inverse(
        gram
        + max(L2_PENALTY_PER_FILM * num_films, MIN_L2_PENALTY) * np.eye(len(markets))
    )
    return np.eye(len(markets)) - precision / np.diag(precision)


def recommend_markets(catalogue: Catalogue, k: int = 3) -> DataFrame:
    """Recommend the top ``k`` new markets for each localized film, based on films with similar footprints.

    Every market is both a feature and a candidate, so the model has one weight per pair of regions.
    Ties are broken in favor of the market with more films.
    """
    films = materialize(catalogue.film_markets())
    pair_counts = materialize(co_occurrence(films, "markets"))
    markets = [
        row.item_a
        for row in pair_counts.filter("item_a = item_b")
        .orderBy(desc("together"), "item_a")
        .collect()
    ]
    weights = films.sparkSession.sparkContext.broadcast(
        _fit_market_weights(pair_counts, markets, films.count())
    )
    chunk_size = MAX_CELLS // (len(markets) + 1) + 1

    def recommend_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        market_codes = pa.array(markets, pa.string())
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            in_market = incidence_matrix(chunk["markets"], market_codes)
            top_k = np.argsort(
                np.where(in_market, np.inf, -(in_market @ weights.value)),
                axis=1,
                kind="stable",
            )[:, :k]
            film_idx, rank = np.nonzero(~np.take_along_axis(in_market, top_k, axis=1))
            columns = [
                chunk["tconst"].take(film_idx),
                (rank + 1).astype(np.int32),
                market_codes.take(top_k[film_idx, rank]),
            ]
            yield pa.record_batch(columns, ["tconst", "choice_rank", "region_code"])

    return films.mapInArrow(
        recommend_top_k, "tconst string, choice_rank int, region_code string"
    )


def with_hits(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``hit`` column indicating whether the feed later added a localized version for that film and market."""
    actuals = events.filter(is_localized()).selectExpr(
        "titleid AS tconst", "region AS region_code", "true AS hit"
    )
    joined = recommendations.join(actuals.distinct(), ["tconst", "region_code"], "left")
    return joined.fillna(False, ["hit"]).select(*recommendations.columns, "hit")


def cluster_films_by_markets(
    catalogue: Catalogue, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster localized films by footprint with k-means. Identical footprints form one weighted training point."""
    films = materialize(catalogue.film_markets())
    if films.isEmpty():
        return films.selectExpr("tconst", "0 AS markets", "0 AS segment")
    vectorizer = CountVectorizer(
        inputCol="markets", outputCol="features", binary=True
    ).fit(films)
    footprints = vectorizer.transform(films.groupBy("markets").count())
    k_means = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        seed=seed,
        maxIter=50,
        tol=0.01,
    )
    model = k_means.fit(footprints)
    return model.transform(vectorizer.transform(films)).selectExpr(
        "tconst", "size(markets) AS markets", "segment"
    )
