"""Naive Bayes classification from a text column and a categorical column.

Tasks extract character bigrams a batch at a time with NumPy, and Spark sums the partial counts. MLlib's feature
transformers build several vectors per row, which makes them several times slower. The model is sparse: it stores
only observed (label, feature) pairs, so it can cover every label and category.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8

from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.tasks import PortableBroadcast, register_module_by_value

register_module_by_value(__name__)

NUM_BIGRAM_BUCKETS = 8_191
SMOOTHING = 1e-4


def _extract_features(
    batch: pa.RecordBatch, categories: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened bigram hashes, the bigram count per ``text`` and the feature index per ``category``.

    Each text is padded with a space on both sides, so even an empty or null text has one bigram.
    """
    texts = pc.utf8_lower(batch["text"].fill_null(""))
    code_points = np.frombuffer(
        f" {' '.join(texts.to_pylist())} ".encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    bigrams = (code_points[:-1] * 0x110000 + code_points[1:]) % NUM_BIGRAM_BUCKETS
    category_idx = (
        pc.index_in(batch["category"], categories).fill_null(len(categories)).to_numpy()
    )
    return (
        bigrams,
        pc.utf8_length(texts).to_numpy() + 1,
        NUM_BIGRAM_BUCKETS + category_idx,
    )


@dataclass(frozen=True)
class TextClassifier:
    """A sparse Naive Bayes model, with sorted flat indices in ``cells`` and their weighted counts in ``totals``.

    A flat index is ``label_index * width + feature_index``. Features are ordered as the hashed bigrams, then the
    categories, then one bucket for unseen categories.
    """

    labels: pa.Array
    categories: pa.Array
    cells: np.ndarray
    totals: np.ndarray

    @property
    def width(self) -> int:
        return NUM_BIGRAM_BUCKETS + len(self.categories) + 1

    def weights(self, label_idx: int) -> np.ndarray:
        """Return a label's log weights. Bigrams are normalized by the label total; categories include the prior."""
        label_slice = slice(
            *np.searchsorted(
                self.cells, [label_idx * self.width, (label_idx + 1) * self.width]
            )
        )
        weights = np.full(self.width, np.log(SMOOTHING))
        weights[self.cells[label_slice] % self.width] = np.log(
            self.totals[label_slice] + SMOOTHING
        )
        weights[:NUM_BIGRAM_BUCKETS] -= np.log(
            self.totals[label_slice].sum() + SMOOTHING * self.width
        )
        return weights

    def likeliest(self, batch: pa.RecordBatch) -> pa.Array:
        bigrams, lengths, category_features = _extract_features(batch, self.categories)
        offsets = np.cumsum(lengths) - lengths
        best_labels = np.zeros(len(batch), np.int64)
        best_scores = np.full(len(batch), -np.inf)
        for label_idx in range(len(self.labels)):
            weights = self.weights(label_idx)
            scores = (
                np.add.reduceat(weights[bigrams], offsets) / lengths
                + weights[category_features]
            )
            best_labels[scores > best_scores] = label_idx
            best_scores = np.maximum(best_scores, scores)
        return self.labels.take(best_labels)

    def predict(
        self, rows: DataFrame, text_col: str, category_col: str, label_col: str
    ) -> DataFrame:
        """Add the predicted label as ``label_col``, which is null only if the training set was empty."""
        if not len(self.labels):
            return rows.withColumn(label_col, lit(None).cast("string"))
        broadcast_model = PortableBroadcast(rows.sparkSession, self)

        @arrow_udf("string")
        def predict_label(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return broadcast_model.value.likeliest(
                pa.record_batch({"text": texts, "category": categories})
            )

        return rows.withColumn(
            label_col, predict_label(make_valid_utf8(text_col), category_col)
        )


def _values_by_frequency(rows: DataFrame, column: str) -> pa.Array:
    counts = rows.groupBy(column).count().toArrow()
    return counts.sort_by([("count", "descending"), (column, "ascending")])[
        column
    ].combine_chunks()


def fit_text_classifier(
    rows: DataFrame, text_col: str, category_col: str, label_col: str
) -> TextClassifier:
    """Fit a classifier on text bigrams and a category. Text and category may be null, but the label must not be.

    The bigrams of a text have the same total weight as its category. Otherwise a long text would outweigh a
    highly predictive category.
    """
    train_df = rows.select(make_valid_utf8(text_col), category_col, label_col).toDF(
        "text", "category", "label"
    )
    vocab_jobs = [
        partial(_values_by_frequency, train_df, column)
        for column in ("label", "category")
    ]
    untrained = TextClassifier(
        *run_in_parallel(rows.sparkSession, vocab_jobs),
        np.zeros(0, np.int64),
        np.zeros(0),
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams, lengths, category_features = _extract_features(
                batch, untrained.categories
            )
            label_offsets = (
                pc.index_in(batch["label"], untrained.labels)
                .to_numpy()
                .astype(np.int64)
                * untrained.width
            )
            flat_indices = np.append(
                np.repeat(label_offsets, lengths) + bigrams,
                label_offsets + category_features,
            )
            cells, inverse = np.unique(flat_indices, return_inverse=True)
            totals = np.bincount(
                inverse, np.append(np.repeat(1 / lengths, lengths), np.ones(len(batch)))
            )
            yield pa.record_batch({"cell": cells, "total": totals})

    feature_counts = (
        train_df.mapInArrow(count_features, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    cells, totals = (
        column.to_numpy() for column in feature_counts.toArrow().sort_by("cell").columns
    )
    return replace(untrained, cells=cells, totals=totals)
