"""Tests for mixing data sources according to target weights."""

from __future__ import annotations

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from reelmart.llm.mixing import mix_sources, named_weights, cyclic_weights
from reelmart.llm.queries import build_training_mix
from tests.llm.brute_force import WORD_PATTERN, allocate_budget
from tests.llm.corpora import assert_colliding_columns_preserved, documents
from tests.support import to_multiset, written_plans

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def make_corpus() -> list[tuple]:
    rng = Random(0)
    sources = [*["hot"] * 4, "B", "a", "", "Ａ", "🎬", None]
    rows = [
        (n, "word\xa0word\x0b" * rng.randint(1, 20), rng.choice(sources))
        for n in range(600)
    ]
    return [
        *rows,
        *rows[:5],
        (None, "no id", "a"),
        (700, None, "a"),
        (701, " ", "wordless"),
    ]


def test_sampled_sizes_match_source_targets(spark, groups_either_way):
    rows = make_corpus()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(WORD_PATTERN.findall(text or ""))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([5, 2, 1]),
        )
    )
    targets = allocate_budget(source_sizes, weights, 1.5 * source_sizes.total(), 2)

    with written_plans() as plans:
        usage_df = build_training_mix(documents(spark, rows, DOCUMENTS_SCHEMA)).usage()
        usage_df.write.format("noop").mode("append").save()
    assert not any(
        operator in plan for plan in plans for operator in ("Python", "Arrow", "Pandas")
    )
    actual = usage_df.collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    for row in actual:
        assert (row.mix.size, row.mix.source_size) == (
            len(WORD_PATTERN.findall(row.text or "")),
            source_sizes[row.source],
        )
        assert row.mix.target == pytest.approx(targets[row.source])
        assert row.mix.taken in (0, row.mix.size, 2 * row.mix.size)
        sampled_sizes[row.source] += row.mix.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 20 + 0.01 * target
        for source, target in targets.items()
    )
    assert abs(sampled_sizes.total() - 1.5 * source_sizes.total()) <= 10
    assert_colliding_columns_preserved(usage_df)


def test_stream_is_deterministic_and_every_prefix_matches_weights(spark):
    docs_df = documents(
        spark, [(n, "one two", "abc"[n % 3]) for n in range(300)], DOCUMENTS_SCHEMA
    )
    stream_df, rerun_df, reseeded_df = (
        mix_sources(df, named_weights({"a": 3, "b": 1}), 2 / 3, 2, seed=seed).stream()
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    samples = stream_df.select("mix.*", "source").orderBy("position").collect()
    assert [sample.position for sample in samples] == list(range(200))
    assert all(
        abs(sum(sample.source == "a" for sample in samples[:end]) - 0.75 * end) <= 1
        for end in range(200)
    )
    assert [sample.epoch for sample in samples if sample.source == "a"] == [0] * 100 + [
        1
    ] * 50
    assert to_multiset(stream_df) == to_multiset(rerun_df) != to_multiset(reseeded_df)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None)], [(1, "word " * 300_000, "a")]],
    ids=["empty", "wordless", "long"],
)
def test_oversized_budget_is_capped_at_max_epochs(spark, rows):
    usage_df = mix_sources(
        documents(spark, rows, DOCUMENTS_SCHEMA),
        cyclic_weights([1]),
        budget_share=9,
        max_epochs=2,
    ).usage()
    assert [row.mix.taken for row in usage_df.collect()] == [
        2 * len((text or "").split()) for _, text, _ in rows
    ]
