"""Tests for pair significance, global ranking and the co-purchase graph."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql.functions import desc

from cartloom.operators.graph import connected_components, compute_copurchase_pagerank
from cartloom.operators.pairs import (
    _pairs_with_min_count_product,
    apply_benjamini_hochberg,
    find_significant_pairs,
)
from cartloom.operators.ranking import with_global_row_number
from cartloom.settings import configured
from tests.helpers import (
    make_baskets_df,
    frame,
    collect_as_dict,
    random_baskets,
    brute_force_supports,
)


def test_significant_pairs(spark):
    baskets = random_baskets(seed=15, n_baskets=300)
    for basket_id, items in baskets.items():
        items.update({50, 51 if 10 in items else 52}, {53} if basket_id < 4 else ())
    n = len(baskets)
    supports = brute_force_supports(baskets, sizes=[1, 2])
    pair_tests = []
    for x, y in combinations(sorted(set.union(*baskets.values())), 2):
        a, b, both = supports[x,], supports[y,], supports.get((x, y), 0)
        if a < n and b < n and a * b >= n:
            observed_counts = [both, a - both, b - both, n - a - b + both]
            expected_counts = [
                row * column / n for row in (a, n - a) for column in (b, n - b)
            ]
            chi_square = sum(
                (observed - expected) ** 2 / expected
                for observed, expected in zip(observed_counts, expected_counts)
            )
            metrics = (
                both,
                pytest.approx(chi_square),
                "together" if both * n > a * b else "apart",
            )
            pair_tests.append((math.erfc(math.sqrt(chi_square / 2)), (x, y), metrics))
    cutoff = max(
        p
        for rank, (p, _, _) in enumerate(sorted(pair_tests), 1)
        if p <= 0.2 * rank / len(pair_tests)
    )

    result = find_significant_pairs(make_baskets_df(spark, baskets), 0.003, 0.2)
    result = collect_as_dict(
        result, "item_a item_b", "support_count", "chi_square", "direction"
    )
    assert result == {pair: metrics for p, pair, metrics in pair_tests if p <= cutoff}
    assert result[51, 52][0] == 0


@pytest.mark.parametrize("min_product", [0, 36, Fraction(73, 2), 144, 10**40])
def test_generates_candidate_pairs_without_collecting_items_to_driver(
    spark, min_product
):
    supports = {item: 1 + item * 7 % 12 for item in range(-10, 30)}
    items = frame(
        spark,
        "items array<bigint>, support_count bigint",
        [([item], n) for item, n in supports.items()],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        with patch.object(
            type(items),
            "collect",
            side_effect=AssertionError("the items were collected"),
        ):
            pairs = _pairs_with_min_count_product(items, Fraction(min_product))
    expected = [
        [a, b]
        for a, b in combinations(supports, 2)
        if supports[a] * supports[b] >= min_product
    ]
    assert sorted(pair for (pair,) in pairs.collect()) == expected


@pytest.mark.parametrize(
    ("p_values", "n_kept"),
    [
        ([0.03, 0.03, 0.035, 0.9], 3),
        ([0.02, 0.03, 0.04, 0.9], 0),
        ([0.0, 0.0], 2),
        ([], 0),
    ],
)
def test_benjamini_hochberg_keeps_rows_up_to_largest_passing_rank(
    spark, p_values, n_kept
):
    assert (
        apply_benjamini_hochberg(
            frame(spark, "p_value double", [(p,) for p in p_values]), 0.05
        ).count()
        == n_kept
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert collect_as_dict(
            with_global_row_number(spark.range(1000), desc("id")), "id", "place"
        ) == {n: 1000 - n for n in range(1000)}


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(range(-5, 295)),
        *pairwise(shuffled),
        *((5000, n) for n in range(4000, 4100)),
        (9001, 9000),
    ]
    components = connected_components(
        frame(spark, "item_a bigint, item_b bigint", edges)
    )
    actual = collect_as_dict(components, "item_id", "group_id", "group_size")
    expected_components = [
        range(-5, 295),
        shuffled,
        [*range(4000, 4100), 5000],
        [9000, 9001],
    ]
    assert actual == {
        item: (min(component), len(component))
        for component in expected_components
        for item in component
    }


def test_pagerank_sums_to_one_and_ranks_hub_highest(spark, every_mode):
    baskets = {n: {0, 1 + n % 4} for n in range(12)}
    scores = collect_as_dict(
        compute_copurchase_pagerank(make_baskets_df(spark, baskets), 3, iterations=1),
        "item_id",
        "score",
    )
    assert scores == pytest.approx(
        {0: 0.71, 1: 0.0725, 2: 0.0725, 3: 0.0725, 4: 0.0725}
    )
