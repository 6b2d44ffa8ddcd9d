"""Tests for recompression, packed record shuffling and word-level substring deduplication."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import parcels, recompression
from reelmart.llm.arrays import hash_uint64, word_hashes
from reelmart.llm.repeated_words import remove_repeated_words
from tests.llm.brute_force import without_repeated_words
from tests.llm.corpora import documents, make_edge_case_texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"aaaaaab\0\x1c \n"), max_size=60).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = word_hashes(texts)
    words = [word for text in texts for word in text.split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist())))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(1, 9)), min_size=15, max_size=80),
    st.integers(1, 15),
    st.integers(0, 99),
)
def test_window_signatures_are_context_independent_and_collision_free(
    runs, width, alphabet_seed
):
    words = hash_uint64(
        np.array(
            [4 * alphabet_seed + word for word, count in runs for _ in range(count)],
            np.uint64,
        )
    )
    starts = np.arange(len(words) - width + 1)
    windows = [words[start : start + width].tobytes() for start in starts]
    signatures = list(zip(*recompression.window_signatures(words, starts, width)))
    core_symbols = recompression.window_core_symbols(words, starts, width)
    assert (
        len(set(windows))
        == len(set(signatures))
        == len(set(zip(windows, signatures, core_symbols)))
    )


def test_recompression_converges_to_single_symbol():
    symbols = hash_uint64(
        np.array([7] * 5000 + [1, 2] * 3000 + list(range(2000)), np.uint64)
    )
    for round_number in range(1, 100):
        symbols, _, _ = recompression.compress(symbols, round_number)
    assert len(symbols) == 1


def test_multistage_shuffle_routes_each_bucket_to_one_task(spark):
    shuffler = parcels.RecordShuffler(
        np.dtype([("bucket", "i4"), ("value", "i8")]), buckets=20, fan_out=3
    )

    def pack_batches(batches):
        return shuffler.pack(
            np.array(
                [(value % 20, value) for value in batch["id"].to_pylist()],
                shuffler.record,
            )
            for batch in batches
        )

    def sum_buckets(buckets):
        return (
            pa.record_batch(
                {"total": [sum(int(chunk["value"].sum()) for chunk in bucket)]}
            )
            for bucket in buckets
        )

    totals_df = shuffler.deliver(
        spark.range(0, 1000, 1, 4).mapInArrow(pack_batches, parcels.SCHEMA),
        sum_buckets,
        "total long",
    )
    assert sorted(total for (total,) in totals_df.collect()) == [
        sum(range(bucket, 1000, 20)) for bucket in range(20)
    ]


def assert_matches_brute_force(spark, rows, width, **options) -> None:
    actual = remove_repeated_words(documents(spark, rows), width, **options).collect()
    actual = Counter((*row[:3], tuple(map(tuple, row.removed))) for row in actual)
    assert actual == Counter(without_repeated_words(rows, width))


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_texts(), 13, bucket_bytes=50_000)


@pytest.mark.parametrize("width", [1, 9])
def test_small_vocabulary_with_mostly_shared_symbols(spark, as_if_large, width):
    random = Random(0)
    rows = [
        (n, " ".join(random.choices("aab", k=random.randrange(40)))) for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, width, bucket_bytes=300)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_input_without_complete_window(spark, rows):
    assert_matches_brute_force(spark, rows, 13)
