"""Tests comparing graph and basket operators with brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, combinations_with_replacement, pairwise
from random import Random

import pytest

from reelmart.operators import baskets
from reelmart.operators.graph import (
    connected_components,
    resolve_pointer_chains,
    personalized_pagerank,
)
from reelmart.operators.similarity import SearchConfig, find_nearest_sets
from reelmart.runtime.frames import create_local_df
from tests.support import to_multiset

ITEMS = ["", " ", "A", "a", "é", "\uff21", "🎬", *"bcdefghij"]


def generate_baskets(num_baskets: int, largest: int = 7) -> dict[str, list[str]]:
    rng = Random(num_baskets)
    return {
        f"n{index}": sorted(rng.sample(ITEMS, rng.randint(1, largest)))
        for index in range(num_baskets)
    }


def make_baskets_df(spark, baskets_by_name):
    return create_local_df(
        spark, list(baskets_by_name.items()), "name string, basket array<string>"
    )


def test_resolve_pointer_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = Random(4)
    pointers = {f"c{n}": f"c{n + 1}" for n in range(70)} | {
        f"r{n}": f"r{rng.randrange(105)}" for n in range(100)
    }
    pointers |= {"self": "self", "in": "x", "x": "y", "y": "z", "z": "x"}

    def resolve_chain(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    resolved_df = resolve_pointer_chains(
        create_local_df(spark, list(pointers.items()), "old string, new string"),
        "old",
        "new",
    )
    assert to_multiset(resolved_df) == Counter(
        (node, *resolve_chain(node)) for node in pointers
    )


@pytest.mark.parametrize("block_size", [5, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, block_size):
    rng = Random(5)
    chain, star = (
        rng.sample([f"{prefix}{n}" for n in range(60)], 60) for prefix in "cs"
    )
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        ("🎬", "\uff21"),
        ("\uff21", "🎬"),
        ("lone", "lone"),
    ]
    edges_df = create_local_df(
        spark, rng.sample(edges, len(edges)), "a string, b string"
    )
    components_df = connected_components(edges_df, block_size)
    assert to_multiset(components_df) == Counter(
        (node, min(component))
        for component in (chain, star, ["🎬", "\uff21"])
        for node in component
    )


@pytest.mark.parametrize("max_cells", [40, baskets.MAX_CELLS])
def test_co_occurrence(spark, monkeypatch, max_cells):
    monkeypatch.setattr(baskets, "MAX_CELLS", max_cells)
    baskets_by_name = generate_baskets(150)
    expected = Counter(
        pair
        for basket in baskets_by_name.values()
        for pair in combinations_with_replacement(basket, 2)
    )
    actual = baskets.co_occurrence(
        make_baskets_df(spark, baskets_by_name), "basket"
    ).collect()
    assert {(a, b): n for a, b, n in actual} == expected


def test_finds_all_frequent_itemsets_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(baskets, "MAX_CELLS", 200)
    monkeypatch.setattr(baskets, "SETS_PER_PASS", 100)
    baskets_by_name = generate_baskets(200, largest=8)
    counts = Counter(
        itemset
        for basket in baskets_by_name.values()
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    actual = baskets.find_frequent_itemsets(
        make_baskets_df(spark, baskets_by_name), "basket", Fraction(3, 100), 4
    ).collect()
    expected = [(itemset, n) for itemset, n in counts.items() if n >= 6]
    assert sorted((tuple(itemset), n) for itemset, n, _ in actual) == sorted(expected)


@pytest.mark.parametrize(("target", "steps"), [("a", 4), ("a", 5), ("absent", 2)])
def test_personalized_pagerank_matches_power_iteration(spark, target, steps):
    baskets_by_name = generate_baskets(30) | {"island": ["far"]}
    adjacency = defaultdict(list, baskets_by_name)
    for name, basket in baskets_by_name.items():
        for item in basket:
            adjacency[item].append(name)
    scores = {node: float(node == target) for node in adjacency}
    for _ in range(steps):
        scores = {
            node: 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            + 0.15 * (node == target)
            for node, neighbours in adjacency.items()
        }
    basket_scores_df, item_scores_df = personalized_pagerank(
        make_baskets_df(spark, baskets_by_name), "name", "basket", target, steps, 0.85
    )
    assert dict(basket_scores_df.union(item_scores_df).collect()) == pytest.approx(
        scores
    )


def test_find_nearest_sets_stays_accurate_with_small_blocks(spark):
    baskets_by_name = generate_baskets(600, largest=10) | {
        "island": ["far"],
        "twin1": ["x", "y"],
        "twin2": ["x", "y"],
    }
    sets = {name: set(basket) for name, basket in baskets_by_name.items()}

    def jaccard(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    config = SearchConfig(block_size=4, orderings_per_pass=5)
    matches = {
        row.name: row
        for row in find_nearest_sets(
            make_baskets_df(spark, baskets_by_name), "name", "basket", config
        ).collect()
    }
    assert matches.keys() == sets.keys()
    assert matches.pop("island")[2:] == (None, None)
    assert (matches["twin1"].partner, matches["twin2"].partner) == ("twin2", "twin1")
    assert all(
        row.partner != name and row.similarity == jaccard(name, row.partner)
        for name, row in matches.items()
    )
    max_similarity = {
        name: max(jaccard(name, other) for other in sets if other != name)
        for name in matches
    }
    within_tolerance = [
        matches[name].similarity >= 0.8 * value
        for name, value in max_similarity.items()
        if value >= 0.5
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
