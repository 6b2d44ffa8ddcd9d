"""Tests comparing models with exact fits, known synthetic effects and holdout baselines."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, sin

from reelmart.functions.films import MAIN_GENRES, MAIN_MARKETS
from reelmart.learning import footprints, queries
from reelmart.model.catalogue import Catalogue
from reelmart.operators.bayes import fit_text_classifier
from reelmart.operators.regression import least_squares
from reelmart.runtime.frames import create_local_df
from tests.samples import make_event, make_edge_case_tables, make_rating_reading
from tests.support import to_multiset, fetch_rows, write_source

MODELS = [
    queries.localization_causal_effect,
    queries.launch_event_study,
    queries.predict_market_entry,
    queries.impute_version_language,
    queries.recommend_markets,
    queries.film_footprint_segments,
]


def fetch_markets_by_film(source: str) -> dict[str, set[str]]:
    rows = fetch_rows(
        source, "SELECT tconst, list(region_code) FROM markets GROUP BY tconst"
    )
    return {film: set(codes) for film, codes in rows}


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_and_single_film_inputs(
    spark, empty_source, tmp_path, model
):
    assert model(spark, empty_source).collect() == []
    single_film_tables = {
        "title_basics": [{"tconst": "tt2", "titletype": "movie"}],
        "title_akas": [{"titleid": "tt2", "region": "US", "language": "en"}],
    }
    assert all(
        row[-1] is not None
        for row in model(spark, write_source(tmp_path, single_film_tables)).collect()
    )


def test_votes_regression_matches_numpy_least_squares(spark, odd_source):
    genre_flags = ", ".join(
        f"coalesce(list_contains(string_split(genres, ','), '{genre}'), false)"
        for genre in MAIN_GENRES
    )
    query = f"""
        SELECT ln(num_votes), 1, ln(1 + localized_versions), (year - 2000) / 10, ln(1 + runtimeminutes), {genre_flags}
        FROM film_totals WHERE num_votes > 0 AND year BETWEEN 1900 AND 2029 AND runtimeminutes IS NOT NULL"""
    observations = np.array(fetch_rows(odd_source, query), dtype=float)
    outcome = observations[:, 0]
    design_matrix = observations[:, 1:]
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, outcome)
    std_errors = np.sqrt(
        rss
        / (len(observations) - 9)
        * np.diag(np.linalg.pinv(design_matrix.T @ design_matrix))
    )

    fit_pdf = queries.votes_regression(spark, odd_source).toPandas()
    assert list(fit_pdf.term) == [
        "intercept",
        "localized",
        "year",
        "runtime",
        *MAIN_GENRES,
    ]
    assert list(fit_pdf.coefficient) == pytest.approx(coefficients, rel=1e-9)
    assert list(fit_pdf.std_error) == pytest.approx(std_errors, rel=1e-9)
    assert set(fit_pdf.films) == {len(observations)}


@pytest.mark.parametrize(
    ("rows", "second_term"),
    [(0, "id * id"), (3, "id * id"), (50, "0.1"), (50, "3 - 0.7 * id")],
)
def test_least_squares_is_null_with_collinear_terms_or_no_degrees_of_freedom(
    spark, rows, second_term
):
    fit_df = least_squares(
        spark.range(rows), sin("id"), {"a": col("id"), "b": expr(second_term)}
    )
    assert fit_df.collect() == [
        (term, None, None, rows) for term in ("intercept", "a", "b")
    ]


def test_causal_estimate_recovers_true_effect_and_naive_methods_overestimate(
    spark, tmp_path
):
    rng, true_effect = Random(6), 0.2
    tables = {"title_basics": [], "title_akas": [], "akas_feed": [], "ratings_feed": []}
    for index in range(300):
        film, popularity = f"tt{index}", rng.randrange(6)
        growth = rng.uniform(0, 0.02)
        day_added = rng.randrange(10, 50)
        tables["title_basics"].append({"tconst": film, "titletype": "movie"})
        tables["title_akas"] += [{"titleid": film}] * popularity
        tables["akas_feed"] += [make_event(index, film, 24 * day_added)] * 2
        for day in range(0, 60, 6):
            log_votes = (
                8
                + popularity
                + growth * day
                + true_effect * math.log(1 + popularity + (day > day_added))
            )
            votes = int(math.exp(log_votes + rng.gauss(0, 0.01)))
            tables["ratings_feed"].append(
                make_rating_reading(100 * index + day, film, 24 * day, "7", votes)
            )
    source = write_source(tmp_path, tables)
    fits = {
        row.method: row
        for row in queries.localization_causal_effect(spark, source).collect()
    }
    causal_fit = fits["within_film_trend"]
    assert abs(causal_fit.elasticity - true_effect) < 3 * causal_fit.std_error < 0.02
    assert fits["across_films"].ci_low > fits["within_film"].ci_low > causal_fit.ci_high


def test_event_study_recovers_true_effects_from_synthetic_panel(spark, data_dir):
    true_effects = {
        -4: 0,
        -3: 0,
        -2: 0,
        0: 0.15,
        1: 0.40,
        2: 0.30,
        3: 0.20,
        4: 0.20,
        5: 0.20,
    }
    rows = queries.launch_event_study(spark, str(data_dir / "sf0.1")).collect()
    assert [row.weeks_since_launch for row in rows] == list(true_effects)
    for row in rows:
        assert (
            abs(row.effect - true_effects[row.weeks_since_launch])
            < 3 * row.std_error
            < 0.15
        ), row


def test_market_entry_meets_auc_threshold_on_held_out_films(spark, data_dir):
    source = str(data_dir / "sf0.01")
    predictions_pdf = queries.predict_market_entry(spark, source).toPandas()
    markets = fetch_markets_by_film(source)
    films = [film for (film,) in fetch_rows(source, "SELECT tconst FROM films")]
    expected = [
        (film, code, film[-1] in "01", code in markets.get(film, ()))
        for film in films
        for code in MAIN_MARKETS
    ]
    assert sorted(
        predictions_pdf.iloc[:, :4].itertuples(index=False, name=None)
    ) == sorted(expected)
    assert predictions_pdf.probability.between(0, 1).all()

    def compute_roc_auc(pdf: pd.DataFrame) -> float:
        positives = pdf.is_localized.sum()
        return (
            pdf.probability.rank()[pdf.is_localized].mean() - (positives + 1) / 2
        ) / (len(pdf) - positives)

    assert (
        np.mean(
            [
                compute_roc_auc(pdf)
                for _, pdf in predictions_pdf[predictions_pdf.held_out].groupby(
                    "region_code"
                )
            ]
        )
        >= 0.7
    )


def test_market_entry_has_no_target_or_holdout_leakage(spark, odd_source, tmp_path):
    tables = make_edge_case_tables()
    tables["title_akas"] += [
        {"titleid": f"tt{index}", "region": "JP"} for index in range(0, 300, 10)
    ]

    def predict_japan_probabilities(source: str) -> dict[str, float]:
        japan_df = queries.predict_market_entry(spark, source).where(
            "region_code = 'JP'"
        )
        return dict(japan_df.select("tconst", "probability").collect())

    assert predict_japan_probabilities(write_source(tmp_path, tables)) == pytest.approx(
        predict_japan_probabilities(odd_source), abs=1e-6
    )


def test_language_imputation_beats_region_mode_baseline(spark, data_dir):
    source = str(data_dir / "sf0.01")
    imputed_pdf = queries.impute_version_language(spark, source).toPandas()
    assert [(len(imputed_pdf),)] == fetch_rows(source, "SELECT count(*) FROM localized")
    assert (
        imputed_pdf.groupby(["title", "region"], dropna=False)
        .predicted_language.nunique()
        .max()
        == 1
    )
    labelled_pdf = imputed_pdf.dropna(subset="known_language").fillna(
        {"region": "(none)"}
    )
    train_pdf = labelled_pdf[~labelled_pdf.held_out]
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    assert set(imputed_pdf.predicted_language) <= set(train_pdf.known_language)
    mode_by_region = train_pdf.groupby("region").known_language.agg(
        lambda codes: codes.mode()[0]
    )
    baseline_accuracy = (
        test_pdf.region.map(mode_by_region) == test_pdf.known_language
    ).mean()
    assert (
        test_pdf.predicted_language == test_pdf.known_language
    ).mean() > baseline_accuracy + 0.03


def test_language_imputation_preserves_edge_case_rows_and_has_no_holdout_leakage(
    spark, odd_source, tmp_path
):
    imputed_df = queries.impute_version_language(spark, odd_source)
    query = """SELECT titleid, title, region, nullif(nullif(language, '\\N'), 'UNK'), titleid[-1] IN ('0', '1')
                   FROM title_akas SEMI JOIN films ON titleid = tconst WHERE isoriginaltitle IS NOT TRUE"""
    assert to_multiset(imputed_df.drop("predicted_language")) == Counter(
        fetch_rows(odd_source, query)
    )

    tables = make_edge_case_tables()
    for version in tables["title_akas"]:
        if (version["titleid"] or "").endswith(("0", "1")):
            version["language"] = "leaked"
    predictions = to_multiset(
        queries.impute_version_language(spark, write_source(tmp_path, tables)),
        "predicted_language",
    )
    assert set(predictions) <= {("Unknown",), ("",), ("en",), ("fr",)}


def test_classifier_uses_full_text_and_falls_back_to_category(spark):
    schema = "name string, place string, script string"
    examples = [
        ("abab", None, "latin"),
        ("αβαβ", None, "greek"),
        ("", "GR", "greek"),
        (None, "US", "latin"),
    ] * 3
    model = fit_text_classifier(
        create_local_df(spark, examples, schema), "name", "place", "script"
    )
    cases = [
        ("ΑΒΑΒ🎬", None, "greek"),
        ("ABAB", "unseen", "latin"),
        ("ab" * 2000 + "αβ" * 3000, None, "greek"),
        (None, "GR", "greek"),
        ("", "US", "latin"),
    ]
    predictions = model.predict(
        create_local_df(spark, cases, schema), "name", "place", "guess"
    ).collect()
    assert [row.guess for row in predictions] == [script for *_, script in cases]


def test_classifier_learns_rare_label_and_category_at_high_cardinality(spark):
    examples = [
        ("name", f"region{n}", f"language{n % 599}") for n in range(2499)
    ] * 2 + [("name", "zz", "rarest")]
    train_df = create_local_df(
        spark, examples, "name string, place string, language string"
    )
    predictions_df = fit_text_classifier(train_df, "name", "place", "language").predict(
        train_df, "name", "place", "guess"
    )
    assert to_multiset(predictions_df, "place", "guess") == to_multiset(
        train_df, "place", "language"
    )


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    source = str(data_dir / "sf0.1")
    markets = fetch_markets_by_film(source)
    market_entries = set(
        fetch_rows(
            source,
            "SELECT titleid, region FROM akas_feed WHERE isoriginaltitle IS NOT TRUE",
        )
    )
    market_sizes = Counter(code for codes in markets.values() for code in codes)
    ranked_markets = sorted(market_sizes, key=lambda code: (-market_sizes[code], code))
    candidates = {
        film: [code for code in ranked_markets if code not in film_markets]
        for film, film_markets in markets.items()
    }
    baseline_hits = sum(
        (film, code) in market_entries
        for film, codes in candidates.items()
        for code in codes[:3]
    )
    rows = queries.recommend_markets(spark, source).collect()
    assert all(
        row.hit == ((row.tconst, row.region_code) in market_entries) for row in rows
    )
    assert sum(row.hit for row in rows) > baseline_hits


def test_recommender_uses_long_tail_markets_as_signals_and_candidates(spark, tmp_path):
    markets = {f"large{n}-{copy}": [f"L{n}"] for n in range(600) for copy in range(4)}
    markets |= {
        "both-1": ["tiny", "twin"],
        "both-2": ["tiny", "twin"],
        "lacking": ["tiny"],
    }
    tables = {
        "title_basics": [{"tconst": film, "titletype": "movie"} for film in markets],
        "title_akas": [
            {"titleid": film, "region": code}
            for film, codes in markets.items()
            for code in codes
        ],
    }
    recommendations_df = footprints.recommend_markets(
        Catalogue.read(spark, write_source(tmp_path, tables))
    )
    assert (
        recommendations_df.where("tconst = 'lacking' AND choice_rank = 1")
        .first()
        .region_code
        == "twin"
    )


def test_recommends_up_to_three_new_markets_per_film(spark, odd_source):
    markets = fetch_markets_by_film(odd_source)
    all_markets = set().union(*markets.values())
    rows = footprints.recommend_markets(Catalogue.read(spark, odd_source)).collect()
    expected_ranks = [
        (film, rank + 1)
        for film, film_markets in markets.items()
        for rank in range(min(3, len(all_markets - film_markets)))
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_ranks)
    assert len(
        {(film, code) for film, _, code in rows if code in all_markets - markets[film]}
    ) == len(rows)


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_stable(spark, data_dir, odd_source, tables):
    source = odd_source if tables == "odd" else str(data_dir / tables)
    markets = fetch_markets_by_film(source)
    rows = queries.film_footprint_segments(spark, source).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (film, len(film_markets)) for film, film_markets in markets.items()
    )
    segment_assignments = {
        (frozenset(markets[row.tconst]), row.segment) for row in rows
    }
    assert len(segment_assignments) == len(set(map(frozenset, markets.values())))

    codes = sorted(set().union(*markets.values()))
    points = np.array(
        [[code in markets[row.tconst] for code in codes] for row in rows], dtype=float
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(8))
    distances = np.stack(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(8)
        ],
        axis=1,
    )
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert (
        distances[np.arange(len(rows)), segments].sum()
        <= 0.88 * ((points - points.mean(axis=0)) ** 2).sum()
    )
