"""Tests for greedy string tiling and benchmark contamination detection. The benchmark items are synthetic."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import decontamination
from reelmart.llm.arrays import hash_uint64
from reelmart.llm.decontamination import find_contamination, normalize_text
from reelmart.llm.tiling import greedy_tiles
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)

WORD_IDS_STRATEGY = st.lists(st.integers(1, 3), max_size=25)
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_greedy_tiling(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(map(str, item)), list(map(str, doc)), []
    while True:
        matches = (
            (-len(commonprefix([item[i:], doc[j:]])), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        item[i : i - neg_length], doc[j : j - neg_length] = ["in item"] * -neg_length, [
            "in document"
        ] * -neg_length
        tiles.append((i, j, -neg_length))


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    hashed = (hash_uint64(np.array(words, np.uint64)) for words in (item, doc))
    assert greedy_tiles(*hashed, min_match) == brute_force_greedy_tiling(
        item, doc, min_match
    )


def test_normalizes_case_punctuation_and_character_width():
    assert normalize_text("“Straße”—ＡＢ, it's 東京!").decode().split() == [
        "strasse",
        "ab",
        "it",
        "s",
        "東",
        "京",
    ]


@pytest.mark.parametrize(
    "bitmap_bits", [1 << 20, 64], ids=["sparse bitmap", "saturated bitmap"]
)
def test_detects_injected_items_without_false_positives(
    spark, as_if_large, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    words = [f"w{n}" for n in range(40)]
    item = " ".join(words)
    other_item = generate_text(50, 20, "xc")
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    expected_leaks = {
        (500, f"{generate_text(3, 30_000)} {item}"): [(1, 1.0, 1)],
        (501, item.upper().replace(" ", "!! ")): [(1, 1.0, 1)],
        (502, " filler ".join(reversed(chunks))): [(1, 1.0, 8)],
        (503, f"{apply_random_edits(item, 1)} {other_item}"): [
            (2, 1.0, 1),
            (1, 39 / 40, 2),
        ],
        (504, " ".join(words[:20])): [(1, 0.5, 1)],
        (504, " ".join(words[:19] * 3)): [],
        (505, " ".join(reversed(words))): [],
        (None, other_item): [(2, 1.0, 1)],
    }
    rows = [*make_edge_case_texts(), *expected_leaks, (None, other_item)]
    benchmark_df = documents(
        spark,
        [
            (1, item),
            (7, item),
            (2, other_item),
            (2, other_item),
            (3, None),
            (4, "la la"),
            (None, ""),
        ],
        ITEMS_SCHEMA,
    )
    result_df = find_contamination(documents(spark, rows), benchmark_df)
    actual = Counter(
        (
            row.doc_id,
            row.text,
            *(
                (item_id, coverage, len(tiles))
                for item_id, coverage, tiles in row.leaks
            ),
        )
        for row in result_df.collect()
    )
    assert actual == Counter((*row, *expected_leaks.get(row, ())) for row in rows)
    assert_colliding_columns_preserved(result_df)


def test_common_phrase_counts_towards_coverage_but_is_not_flagged_alone(spark):
    items = [
        (n, f"which of the following {' '.join(f'i{n}w{word}' for word in range(12))}")
        for n in range(30)
    ]
    rows = [
        (1, "tell me which of the following"),
        (2, "i7w3 i7w4 i7w5 i7w6, which of the following?"),
        (3, "i7w3 i7w4 i7w5 i7w6"),
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert dict(result_df.select("doc_id", "leaks.item_id").collect()) == {
        1: [],
        2: [7],
        3: [],
    }


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert [row.leaks for row in result_df.collect()] == [[]] * len(rows)
