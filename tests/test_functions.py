from __future__ import annotations

import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from reelmart.functions.films import decade_of, decade_or_unknown, to_rating_decimal
from reelmart.functions.statistics import pearson, welch_test
from reelmart.functions.text import (
    distinct_pieces,
    equals_case_folded,
    folded,
    unescaped,
    whole_number,
)
from reelmart.runtime.frames import create_local_df
from tests.support import settings


def evaluate_expression(spark, expression, data_type: str, values) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_unescaping_matches_left_to_right_scan(spark):
    control_chars = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("\\tsn\n", repeat=length)
    ] + [r"\b\f\r\v\$1\🎬"]
    expected = [
        re.sub(r"(?s)\\(.)", lambda match: control_chars.get(match[1], match[1]), text)
        for text in texts
    ]
    assert evaluate_expression(spark, unescaped, "string", texts) == expected


def test_escape_unescape_round_trip(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("\\t\t\n\rN", repeat=length)
    ]
    escaped = [text.encode("unicode_escape").decode() for text in texts]
    assert evaluate_expression(spark, unescaped, "string", escaped) == texts


def test_equals_case_folded_handles_length_changes_from_lowercasing(spark):
    names = [
        "",
        " ",
        "Éclair",
        " éCLAIR ",
        "éclairs",
        "İz",
        "i\u0307z",
        "iz",
        "ΟΔΟΣ",
        "οδος",
    ]
    pairs_df = create_local_df(
        spark, list(product(names, repeat=2)), "a string, b string"
    )
    for a, b, is_equal in pairs_df.withColumn(
        "alike", equals_case_folded(col("a"), col("b"))
    ).collect():
        assert is_equal == (a.strip(" ").lower() == b.strip(" ").lower())


@pytest.mark.parametrize(
    ("expression", "kind", "cases"),
    [
        (
            distinct_pieces,
            "string",
            {
                None: [],
                "": [],
                "a,a": ["a"],
                "a, b": ["a", " b"],
                "a,,b,": ["a", "", "b"],
            },
        ),
        (
            whole_number,
            "string",
            {
                "007": 7,
                "-5": None,
                " 5": None,
                "5\n": None,
                "": None,
                "٣": None,
                "9" * 11: None,
            },
        ),
        (folded, "string", {" ÉCLAIR ": "éclair", "\tA\u00a0": "\ta\u00a0"}),
        (
            decade_of,
            "int",
            {1994: 1990, -15: -10, 0: 0, 2**31 - 1: 2147483640, None: None},
        ),
        (decade_or_unknown, "int", {1994: 1990, -15: -1, 0: 0, None: -1}),
    ],
)
def test_scalar_expressions(spark, expression, kind, cases):
    assert evaluate_expression(spark, expression, kind, cases) == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_rating_decimal_rounds_half_up_and_raises_on_overflow(spark, ansi):
    def cast_ratings(*values):
        return evaluate_expression(
            spark, lambda _: to_rating_decimal("x"), "decimal(38,18)", values
        )

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert cast_ratings(Decimal("7.25"), Decimal("7.249"), None) == [
            Decimal("7.3"),
            Decimal("7.2"),
            None,
        ]
        with pytest.raises(PySparkException, match="does not fit"):
            cast_ratings(Decimal("99.95"))


def test_correlation_is_null_for_constant_column_and_skips_incomplete_pairs(spark):
    x = col("id") % 11
    constant_corr, corr_with_nulls = (
        spark.range(0, 343, 1, 7)
        .agg(pearson(x, lit(7.1)), pearson(x, when(x < 5, -2 * x)))
        .first()
    )
    assert constant_corr is None
    assert corr_with_nulls == pytest.approx(-1)


def test_welch_test(spark):
    def run_welch_test(*rows):
        return tuple(
            create_local_df(spark, rows, "a double, b double")
            .agg(*welch_test(col("a"), col("b")))
            .first()
        )

    assert run_welch_test((1, 5), (3, 5), (None, 5)) == pytest.approx((-3, 1))
    assert run_welch_test((0.1, 5), (0.1, 5), (0.1, 5)) == (None, None)
    assert run_welch_test((1, 5), (3, None)) == (None, None)
