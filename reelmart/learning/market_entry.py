"""Predict whether a film is localized for a market, excluding its versions in that market from the features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from reelmart.functions.films import MAIN_MARKETS
from reelmart.learning.holdout import is_held_out
from reelmart.model.catalogue import Catalogue
from reelmart.runtime.scratch import materialize

# Number of hash buckets for categorical features. Bounds the model size regardless of cardinality.
NUM_HASHED_FEATURES = 2**13
REG_PARAM = 3e-4
MAX_ITERATIONS = 20

# Numeric features, shared by all markets. Missing values are imputed as 0 and flagged by a categorical indicator.
NUMERIC_FEATURES = {
    "log_votes": "ln(1 + double(greatest(num_votes, 0)))",
    "rating": "coalesce(double(average_rating) - 6, 0)",
    "recency": "if(year BETWEEN 1880 AND 2100, (year - 2000) / 25, 0)",
    "log_runtime": "coalesce(ln(1 + double(runtime_minutes)) - 4.5, 0)",
    "log_other_markets": "ln(1 + other_markets)",
}
# Hashed categorical features of a film. Each gets a separate weight per market.
CATEGORICAL_FEATURES_SQL = """concat(
    array(hash('any'), hash('rated', num_votes IS NOT NULL), hash('timed', runtime_minutes IS NOT NULL)),
    transform(genres, genre -> hash('genre', genre)),
    transform(markets, market -> hash('market', market)))"""
# Remove the target market's feature to prevent label leakage, and add the number of other markets.
OTHER_MARKET_FEATURES_SQL = """array_append(
    array_remove(traits, hash('market', region_code)), hash('reach', least(other_markets, 12)))"""


def _build_labeled_examples(catalogue: Catalogue, markets: Sequence[str]) -> DataFrame:
    examples = (
        catalogue.rated_films()
        .join(catalogue.title_markets(), "title_id", "left")
        .withColumn("markets", expr("coalesce(markets, array())"))
        .withColumns(
            {
                "traits": expr(CATEGORICAL_FEATURES_SQL),
                "held_out": is_held_out("tconst"),
            }
        )
        .withColumn("region_code", explode(lit(list(markets))))
        .withColumn("label", expr("int(array_contains(markets, region_code))"))
        .withColumn("other_markets", expr("size(markets) - label"))
        .withColumn(
            "traits",
            expr(
                f"transform({OTHER_MARKET_FEATURES_SQL}, trait -> hash(trait, region_code))"
            ),
        )
        .withColumns(
            {name: expr(expression) for name, expression in NUMERIC_FEATURES.items()}
        )
    )
    hashed = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=NUM_HASHED_FEATURES
    ).transform(examples)
    assembled = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "hashed"], outputCol="features"
    ).transform(hashed)
    return assembled.select("tconst", "region_code", "held_out", "label", "features")


def predict_market_entry(
    catalogue: Catalogue, markets: Sequence[str] = MAIN_MARKETS
) -> DataFrame:
    """Return the ``is_localized`` label and its predicted ``probability`` for each film and market.

    A single logistic regression covers all markets, so they share each pass over the data. Holdout films are
    excluded from training.
    """
    examples = materialize(_build_labeled_examples(catalogue, markets))
    train_df = examples.filter("NOT held_out")
    if train_df.isEmpty():
        scored = examples.withColumn("probability", lit(0.5))
    else:
        estimator = LogisticRegression(
            family="binomial",
            regParam=REG_PARAM,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        scored = (
            estimator.fit(train_df)
            .transform(examples)
            .withColumn("probability", vector_to_array("probability")[1])
        )
    return scored.selectExpr(
        "tconst", "region_code", "held_out", "label = 1 AS is_localized", "probability"
    )
