"""Tests for the segmentation lattice and language identification."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.language import fit_languages, identify_languages
from reelmart.llm.lattice import Lattice, Vocabulary, arc_weights
from tests.llm.corpora import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_texts,
    generate_text,
)

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b" a", b"abab", b"bbbb", "é".encode()])
WORDS = [b" ababa", b"b", " éabbbba".encode(), b"abababab"]
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, piece in prefixes
            for rest in enumerate_segmentations(word[len(piece) :])
        ]
        if word
        else [[]]
    )


def build_lattice(words: list[bytes]) -> Lattice:
    return Lattice(
        VOCABULARY,
        np.frombuffer(b"".join(words), np.uint8),
        np.array([len(word) for word in words]),
    )


@pytest.fixture(scope="module")
def probabilities() -> np.ndarray:
    return np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    expected = [
        np.log(
            sum(
                probabilities[segmentation].prod(axis=0)
                for segmentation in enumerate_segmentations(word)
            )
        )
        for word in WORDS
    ]
    assert build_lattice(WORDS).log_likelihoods(
        arc_weights(VOCABULARY, probabilities)
    ) == pytest.approx(np.array(expected))


def test_expected_counts_are_weighted_by_segmentation_probability(probabilities):
    counts = np.array([3, 1, 2, 5])
    expected = np.zeros(len(VOCABULARY.pieces))
    for word, count in zip(WORDS, counts):
        segmentation_probs = [
            probabilities[segmentation, 0].prod()
            for segmentation in enumerate_segmentations(word)
        ]
        for segmentation, prob in zip(
            enumerate_segmentations(word), segmentation_probs
        ):
            np.add.at(expected, segmentation, count * prob / sum(segmentation_probs))
    weights = arc_weights(VOCABULARY, probabilities)[:, 0]
    assert build_lattice(WORDS).expected_counts(weights, counts) == pytest.approx(
        expected
    )


def test_scores_every_byte_of_very_long_word(probabilities):
    (scores,) = build_lattice([b"z" * 100_001]).log_likelihoods(
        arc_weights(VOCABULARY, probabilities)
    )
    assert scores == pytest.approx(
        100_001 * np.log(probabilities[VOCABULARY.pieces.index(b"z")])
    )


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rows = [
        (n, generate_text(1000 + n, 80, lang), lang)
        for n in range(12)
        for lang in SYLLABLES
    ]
    return [
        *rows,
        *rows[:3],
        (None, None, "xa"),
        (1, "123", "digits"),
        (2, generate_text(1, 50), None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_languages(
        documents(spark, training, LABELLED_DOCS_SCHEMA),
        max_texts_per_language=8,
        iterations=2,
    )


def test_training_increases_likelihood_and_ignores_texts_without_letters(
    spark, training, model
):
    single_iteration_model = fit_languages(
        documents(spark, training, LABELLED_DOCS_SCHEMA),
        max_texts_per_language=8,
        iterations=1,
    )
    held_out = pa.array([generate_text(7, 500, lang) for lang in SYLLABLES])
    assert model.languages == list(SYLLABLES)
    assert model.probabilities.sum(axis=0) == pytest.approx(1)
    assert (
        model.log_likelihoods(held_out).diagonal()
        > single_iteration_model.log_likelihoods(held_out).diagonal()
    ).all()


def test_unknown_language_scores_near_zero(model):
    known, unknown = model.predict(
        pa.array([generate_text(5, 20), "これは学習していない言語の文章です"])
    ).to_pylist()
    assert unknown["lang"] in model.languages
    assert unknown["score"] < 0.01 < 0.99 < known["score"]


def test_edge_case_rows(spark, model):
    mixed_language_row = (
        50,
        f"{generate_text(1, 3000, 'xa')} {generate_text(1, 30_000, 'xb')}",
    )
    rows = [*make_edge_case_texts(), mixed_language_row]
    result_df = identify_languages(documents(spark, rows), model)
    actual = [(row.doc_id, *row.language) for row in result_df.collect()]
    assert Counter(doc_id for doc_id, _, _ in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sorted(
        (doc_id, score) for doc_id, lang, score in actual if lang == "und"
    ) == [(0, 0), (1, 0), (2, 0), (3, 0)]
    assert {
        (8, "xa"),
        (10, "xb"),
        (12, "xb"),
        (2**62, "xc"),
        (None, "xa"),
        (50, "xb"),
    } <= {row[:2] for row in actual}
    assert all(0 <= score <= 1 and not math.isnan(score) for _, _, score in actual)
    assert_colliding_columns_preserved(result_df)


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_languages(documents(spark, [], LABELLED_DOCS_SCHEMA))
    assert tuple(
        identify_languages(documents(spark, [(1, "kati")]), empty_model)
        .first()
        .language
    ) == ("und", 0.0)
