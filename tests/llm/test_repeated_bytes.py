"""Tests for Burrows-Wheeler transform (BWT) merging and byte-level substring deduplication."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import bwt
from reelmart.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import documents, make_edge_case_texts, generate_text

BYTES_STRATEGY = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=30).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(BYTES_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    strings = [string for shard in shards for string in shard]
    index = bwt.ShardedBWT.of([bwt.transform(shard) for shard in shards])
    rows = index.rows_in_text_order(np.array([len(string) for string in strings]))
    suffix_by_row = dict(
        zip(
            rows.tolist(),
            (
                string[offset:]
                for string in strings
                for offset in range(len(string) + 1)
            ),
            strict=True,
        )
    )
    order, lcp = index.interleave(depth)
    merged = [suffix_by_row[row][:depth] for row in order.tolist()]
    assert merged == sorted(suffix[:depth] for suffix in suffix_by_row.values())
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def test_bwt_matches_textbook_example():
    assert (
        bytes(
            symbol - 1 if symbol else ord("$")
            for symbol in bwt.transform([b"banana"]).tolist()
        )
        == b"annb$aa"
    )


def assert_matches_brute_force(spark, rows, width, **options) -> None:
    actual = remove_repeated_bytes(documents(spark, rows), width, **options).collect()
    actual = Counter(
        (doc_id, bytes(deduplicated), tuple(map(tuple, spans)))
        for doc_id, deduplicated, spans in actual
    )
    assert actual == Counter(without_repeated_bytes(rows, width))


def test_edge_cases_match_brute_force(spark):
    window_text = generate_text(9, 100)[:400]
    boundary_rows = [
        (20, f"<{window_text}>"),
        (21, f"[{window_text}]"),
        (22, f"({window_text[:-1]})"),
        (23, window_text[:200]),
        (24, window_text[200:]),
    ]
    assert_matches_brute_force(spark, make_edge_case_texts() + boundary_rows, 400)


def test_finds_all_duplicates_when_buckets_exceed_merge_size(spark):
    random, passage = Random(0), generate_text(1, 12)

    def generate_padding() -> str:
        return "".join(random.choices("abé", k=random.randrange(25)))

    assert_matches_brute_force(
        spark,
        [(n, generate_padding() + passage + generate_padding()) for n in range(150)],
        40,
        merge_bytes=2000,
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_rejects_window_too_large_for_merge_size(spark):
    with pytest.raises(ValueError, match="quarter"):
        remove_repeated_bytes(documents(spark, []), 400, merge_bytes=1000)
