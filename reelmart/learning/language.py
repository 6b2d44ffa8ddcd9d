"""Predict a version's language from its name and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reelmart.functions.films import is_known_code, is_localized
from reelmart.learning.holdout import is_held_out
from reelmart.model.catalogue import Catalogue
from reelmart.operators.bayes import fit_text_classifier
from reelmart.runtime.scratch import materialize


def impute_language(catalogue: Catalogue) -> DataFrame:
    """Return each localized film version with its ``known_language``, if any, and a ``predicted_language``.

    The model is trained on versions with a known language, excluding holdout titles.
    """
    localized = catalogue.where_versions(is_localized()).versions_of(
        catalogue.films(), "title", "region", "language"
    )
    versions = materialize(
        localized.select(
            "titleid",
            "title",
            "region",
            when(is_known_code("language"), col("language")).alias("known_language"),
            is_held_out("titleid").alias("held_out"),
        )
    )
    train_df = versions.filter("known_language IS NOT NULL AND NOT held_out")
    model = fit_text_classifier(train_df, "title", "region", "known_language")
    return model.predict(versions, "title", "region", "predicted_language")
