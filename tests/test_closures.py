"""Test closed itemsets, maximal itemsets and minimal generators against a brute-force reference."""

import pytest

from cartloom import mine_baskets
from cartloom.functions.thresholds import min_count
from cartloom.operators import condensed
from cartloom.operators.closures import mine_closures
from tests.helpers import (
    make_baskets_df,
    counts,
    collect_as_dict,
    random_baskets,
    list_subsets,
    brute_force_supports,
)


def with_implied_items(baskets):
    """Add three items: one present in every basket, one implied by a single item, and one implied by a pair."""
    antecedents = {50: set(), 51: {7}, 52: {2, 0}}
    return {
        n: items | {item for item in antecedents if antecedents[item] <= items}
        for n, items in baskets.items()
    }


def brute_force_closures(baskets, min_support):
    frequent = brute_force_supports(baskets, min_count(len(baskets), min_support))
    closure = {
        x: tuple(
            sorted(set.intersection(*(b for b in baskets.values() if b >= set(x))))
        )
        for x in frequent
    }
    closed = {x: n for x, n in frequent.items() if closure[x] == x}
    maximal = {
        x: n for x, n in closed.items() if not any(set(x) < set(y) for y in closed)
    }
    generators = [
        x
        for x, n in frequent.items()
        if all(frequent[y] > n for y in list_subsets(x) if y != x)
    ]
    return closed, maximal, {x: (frequent[x], closure[x]) for x in generators}


def collect_closure_results(closed, maximal, generators):
    return (
        counts(closed),
        counts(maximal),
        collect_as_dict(generators, "items", "support_count", "closure"),
    )


@pytest.mark.parametrize("n_baskets", [8, 40])
def test_mine_closures_matches_brute_force(spark, every_mode, n_baskets):
    baskets = with_implied_items(random_baskets(seed=n_baskets, n_baskets=n_baskets))
    result = mine_closures(make_baskets_df(spark, baskets), 0.12)
    assert collect_closure_results(
        result.closed(), result.maximal(), result.generators()
    ) == brute_force_closures(baskets, 0.12)


def test_condensing_frequent_itemsets_matches_brute_force(spark):
    baskets = with_implied_items(random_baskets(seed=1, n_baskets=30))
    frequent = mine_baskets(make_baskets_df(spark, baskets), 0.15).itemsets
    transforms = (
        condensed.closed_itemsets,
        condensed.maximal_itemsets,
        condensed.minimal_generators,
    )
    assert collect_closure_results(
        *(transform(frequent) for transform in transforms)
    ) == brute_force_closures(baskets, 0.15)


def test_identical_wide_baskets_avoid_subset_enumeration(spark, every_mode):
    items = tuple(range(40))
    result = mine_closures(
        make_baskets_df(spark, {n: set(items) for n in range(5)}), 0.003
    )
    expected = ({items: 5}, {items: 5}, {(item,): (5, items) for item in items})
    assert (
        collect_closure_results(result.closed(), result.maximal(), result.generators())
        == expected
    )
