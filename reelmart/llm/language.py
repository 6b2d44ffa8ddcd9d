"""Language identification with unigram models marginalized over segmentations.

Each language is a distribution over the subword pieces of one fixed, public vocabulary. The likelihood of a text is
the sum, over all segmentations, of the product of the piece probabilities, and expectation-maximization (EM) fits the
probabilities to that same objective. Texts are lowercased and each word is prefixed with one space. Pieces never cross
word boundaries, so the likelihood factorizes over words and each distinct word is scored only once per chunk.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    row_number,
    xxhash64,
)

from reelmart.llm.documents import chunk_batches, chunk_slices, sanitize_utf8
from reelmart.llm.lattice import Lattice, Vocabulary, arc_weights
from reelmart.runtime.scratch import materialize
from reelmart.runtime.tasks import PortableBroadcast

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Smoothing weight of the background distribution shared by all languages, so that no piece has zero probability.
BACKGROUND_WEIGHT = 0.01
# The prior probability that a text is in none of the trained languages.
OTHER_PRIOR = 1e-3
# Caps the size of the broadcast model. With 50,000 pieces this allows over a thousand languages.
MAX_MODEL_BYTES = 1 << 29

_LETTER = r"\p{L}"
# Larger chunks gain more from deduplicating words. A lattice has one cell per byte and language.
_CHUNK_BYTES = 1 << 23
_LATTICE_CELLS = 1 << 21


def has_letter(text_column: str) -> Column:
    """Return whether the text contains a Unicode letter, or null for null text."""
    return col(text_column).rlike(_LETTER)


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words and their row indices. Leading or trailing whitespace yields an empty word."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    return (
        word_lists.flatten().dictionary_encode(),
        word_lists.value_parent_indices().to_numpy(),
    )


def _iter_lattices(
    vocabulary: Vocabulary, words: pa.Array, num_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    for word_slice in chunk_slices(words, _LATTICE_CELLS // max(num_languages, 4)):
        prefixed = pc.binary_join_element_wise(
            "", words[word_slice].cast(pa.string()), " "
        )
        lengths = pc.binary_length(prefixed).to_numpy().astype(np.int64)
        yield word_slice, Lattice(
            vocabulary,
            np.frombuffer(prefixed.buffers()[2], np.uint8, lengths.sum()),
            lengths,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model with one prior and one column of piece ``probabilities`` per language."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language log-likelihood matrix, plus a last column for a uniform "other language" model."""
        uniform = np.full(len(self.probabilities), 1 / len(self.probabilities))
        weights = arc_weights(
            self.vocabulary, np.column_stack([self.probabilities, uniform])
        )
        num_columns = weights.shape[1]
        totals = np.zeros((len(texts), num_columns))
        for chunk in chunk_slices(texts, _CHUNK_BYTES * 16 // max(num_columns, 16)):
            words, row_ids = _split_words(texts[chunk])
            scores = np.zeros((num_columns, len(words.dictionary)))
            for word_slice, lattice in _iter_lattices(
                self.vocabulary, words.dictionary, num_columns
            ):
                scores[:, word_slice] = lattice.log_likelihoods(weights).T
            scores[:, pc.binary_length(words.dictionary).to_numpy() == 0] = 0.0
            for lang_idx, word_scores in enumerate(scores):
                text_scores = np.bincount(
                    row_ids,
                    word_scores.take(words.indices.to_numpy()),
                    chunk.stop - chunk.start,
                )
                totals[chunk, lang_idx] = text_scores
        return totals

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most probable ``lang`` and its posterior as ``score``. Ties go to the first language."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            letter_mask = (
                pc.match_substring_regex(texts, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            log_joint = self.log_likelihoods(texts)[letter_mask] + np.log(
                [*self.priors, OTHER_PRIOR]
            )
            best_idx[letter_mask] = log_joint[:, :-1].argmax(axis=1)
            score[letter_mask] = np.exp(
                log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, pa.array(score)], ["lang", "score"])


def _sample_per_language(
    labelled: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample the ``limit`` lowest-hash distinct texts per language. A loose prefilter avoids sorting every text."""
    fractions = (
        x
        for lang, count in distinct_counts.items()
        for x in (lang, (1.3 * limit + 50) / max(count, 1))
    )
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    candidates = labelled.filter(
        sample_key <= create_map(*map(lit, fractions))[col("lang")]
    ).distinct()
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    )
    return ranked.filter(col("rank") <= limit).drop("rank")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _CHUNK_BYTES // 2):
        words, row_ids = _split_words(chunk["text"])
        pairs = pa.table(
            {"lang": chunk["lang"].take(row_ids), "word": words.dictionary_decode()}
        )
        counts = pairs.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.select(["lang", "word", "count_all"]).to_batches()


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts (the E-step). The data collected to the driver is bounded by the model size."""
    broadcast_model = PortableBroadcast(word_counts.sparkSession, model)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        weights = arc_weights(
            local_model.vocabulary, local_model.probabilities
        ).T.copy()
        counts = np.zeros_like(local_model.probabilities)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                idx = local_model.languages.index(lang)
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for word_slice, lattice in _iter_lattices(
                    local_model.vocabulary, lang_batch["word"], 1
                ):
                    counts[:, idx] += lattice.expected_counts(
                        weights[idx], lang_batch["count"][word_slice].to_numpy()
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    # Sum as decimals so the result does not depend on task completion order.
    total = F.sum(col("count").cast("decimal(30,9)")).cast("double").alias("count")
    summed = (
        word_counts.mapInArrow(compute_partition_counts, "cell long, count double")
        .groupBy("cell")
        .agg(total)
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model.probabilities)
    counts.flat[summed["cell"].to_numpy()] = summed["count"].to_numpy()
    return counts


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize and smooth counts (the M-step). The background is half the cross-language mean and half uniform."""
    probabilities = counts / counts.sum(axis=0)
    background = (
        probabilities.mean(axis=1, keepdims=True) + 1 / len(probabilities)
    ) / 2
    return (1 - BACKGROUND_WEIGHT) * probabilities + BACKGROUND_WEIGHT * background


def fit_languages(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_texts_per_language: int = 2000,
    iterations: int = 4,
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on rows that have a label and at least one letter. With no such rows, the model has no languages.

    Piece probabilities are fitted on a sample of at most ``max_texts_per_language`` distinct full texts per language,
    and priors are computed from all eligible rows. ``vocabulary_path`` is a tiktoken rank file and defaults to the
    multilingual one in the directory set by the ``TOKENIZER_DIR`` environment variable. Only the driver reads it.
    """
    if max_texts_per_language < 1:
        raise ValueError("max_texts_per_language must be positive")
    vocabulary = Vocabulary.read(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    labelled = docs.select(
        sanitize_utf8(label_column).alias("lang"),
        sanitize_utf8(text_column).alias("text"),
    )
    labelled = labelled.filter(col("lang").isNotNull() & has_letter("text"))
    lang_stats = sorted(
        labelled.groupBy("lang")
        .agg(F.count("*"), approx_count_distinct("text"))
        .collect()
    )
    languages = [lang for lang, _, _ in lang_stats]
    row_counts = np.array([count for _, count, _ in lang_stats])
    if 8 * len(vocabulary.pieces) * len(languages) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{label_column} has {len(languages)} values, which is too many to be languages"
        )
    uniform = np.full(
        (len(vocabulary.pieces), len(languages)), 1 / len(vocabulary.pieces)
    )
    model = LanguageModel(
        vocabulary, languages, row_counts / max(row_counts.sum(), 1), uniform
    )
    if not languages:
        return model

    sample = _sample_per_language(
        labelled, {lang: count for lang, _, count in lang_stats}, max_texts_per_language
    )
    partial_counts = sample.mapInArrow(
        _count_words, "lang string, word string, count_all long"
    ).filter("word != ''")
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("count_all").alias("count"))
    )
    for _ in range(iterations):
        model = LanguageModel(
            vocabulary,
            languages,
            model.priors,
            _smooth_counts(_expected_counts(word_counts, model)),
        )
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    into: str = "language",
) -> DataFrame:
    """Add the predicted ``lang`` of each full text and its posterior as ``score``. Only ``text_column`` is read.

    A text that matches none of the trained languages gets the closest one, with a score near 0.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return docs.withColumn(into, predict(sanitize_utf8(text_column)))
