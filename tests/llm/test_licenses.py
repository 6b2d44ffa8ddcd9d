"""Tests for patience diff alignment and license detection."""

from __future__ import annotations

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.license_templates import TEMPLATES
from reelmart.llm.licenses import LicenseScanner, find_licenses
from reelmart.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)

SCANNER = LicenseScanner()
LICENSE_TEXT = TEMPLATES[0].text


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert tuple(subsequence) in combinations(values, len(subsequence))
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None, database=None)
@given(st.text("abcdefgh", max_size=20), st.text("abcdefgh", max_size=20))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )


def test_repeated_words_align_between_anchors():
    assert align("x A x B x x C".split(), "q x A y x z B x x C".split()) == [
        (0, 1),
        (1, 2),
        (2, 4),
        (3, 6),
        (4, 7),
        (5, 8),
        (6, 9),
    ]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        matches = SCANNER(
            f"the {generate_text(1, 30)} of the\n{template.text}\nthe {generate_text(2, 30)}"
        )
        assert [match[:3] for match in matches] == [
            (template.license, template.category, 1.0)
        ], template.text


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            apply_random_edits(LICENSE_TEXT, 3, edits=6).upper().replace(" ", "\n# "),
            ["MIT"],
        ),
        (LICENSE_TEXT.replace("copy", "new copy"), ["MIT"]),
        (
            "Released under the MIT Licence. Licensed under the GPLv3. All rights reserved.",
            ["MIT", "GPL-3.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("Released under the MIT License. " * 3, ["MIT"] * 3),
        ("Distributed under the terms of the MIT license.", ["MIT"]),
        (" ".join(reversed(LICENSE_TEXT.split())), []),
        (LICENSE_TEXT[: len(LICENSE_TEXT) // 2], []),
        ("Er kam mit der Bahn. The driving license was released under the table.", []),
        ("All seats are reserved, and so are the rights.", []),
        ("Licensed under the GNU General Public License, version 7.", []),
    ],
)
def test_tolerates_edits_without_false_positives(text, licenses):
    assert [match[0] for match in SCANNER(text)] == licenses


@pytest.mark.parametrize(
    "license", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense"]
)
def test_detects_license_after_any_single_word_substitution(license):
    words = next(
        template.text for template in TEMPLATES if template.license == license
    ).split()
    for i, word in enumerate(words):
        text = " ".join([*words[:i], "smudge", *words[i + 1 :]])
        assert [match[0] for match in SCANNER(text)] == [license], word


def test_edge_case_rows(spark):
    prefix = f"🎬 İ {generate_text(1, 50_000)} "
    result_df = find_licenses(
        documents(
            spark,
            [
                *make_edge_case_texts(),
                *[(40, f"{prefix}Licensed under CC BY-NC 4.0.")] * 2,
            ],
        )
    )
    actual = [
        (row.doc_id, *match) for row in result_df.collect() for match in row.licenses
    ]
    assert (
        actual
        == [(40, "CC-BY-NC-4.0", "restricted", 1.0, len(prefix), len(prefix) + 27)] * 2
    )
    assert result_df.count() == len(make_edge_case_texts()) + 2
    assert_colliding_columns_preserved(result_df)
    assert find_licenses(documents(spark, [])).collect() == []
