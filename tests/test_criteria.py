"""Tests for mining with criteria other than a single minimum support, checked against brute force."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, when

from cartloom.functions.thresholds import min_count
from cartloom.operators import criteria
from cartloom.operators.sequences import VISITS_PER_SALT_BUCKET, mine_purchase_sequences
from tests.helpers import (
    ITEMS,
    make_baskets_df,
    frame,
    collect_as_dict,
    random_baskets,
    list_subsets,
    brute_force_supports,
)

VISITS_SCHEMA = "shopper_id bigint, paid_at timestamp_ntz, items array<bigint>"


def test_per_item_support(spark, every_mode):
    baskets = random_baskets(seed=10)
    supports = brute_force_supports(baskets)
    min_counts = {
        x: min(min_count(supports[item,], 0.4, 4) for item in x) for x in supports
    }
    expected = {
        x: (n, min_counts[x])
        for x, n in supports.items()
        if len(x) > 1 and n >= min_counts[x]
    }
    result = criteria.mine_multiple_support_itemsets(
        make_baskets_df(spark, baskets), 0.001, 0.4, floor=4
    )
    assert collect_as_dict(result, "items", "support_count", "min_count") == expected


def test_all_confidence_itemsets(spark, every_mode):
    baskets = random_baskets(seed=11) | {n: {2, 71, 72, 73} for n in range(100, 103)}
    supports = brute_force_supports(baskets)
    all_confidence = {
        x: n / max(supports[item,] for item in x)
        for x, n in supports.items()
        if len(x) > 1 and n >= 3
    }
    actual = collect_as_dict(
        criteria.mine_all_confidence_itemsets(make_baskets_df(spark, baskets), 0.25, 3),
        "items",
        "all_confidence",
    )
    assert actual == {
        x: confidence for x, confidence in all_confidence.items() if confidence >= 0.25
    }
    assert actual[71, 72, 73] == 1


def test_high_revenue_itemsets(spark, every_mode):
    rng = random.Random(1)
    baskets = random_baskets(seed=12)
    rows = [
        (n, x, rng.choice([None, -40, 0, 100, 100, 2500]))
        for n, items in baskets.items()
        for x in items
    ]
    rows += rows[::4]
    amounts = Counter()
    for basket_id, item, amount in rows:
        amounts[basket_id, item] += max(amount or 0, 0)
    revenue = Counter()
    for basket_id, items in baskets.items():
        revenue.update(
            {
                x: sum(amounts[basket_id, item] for item in x)
                for x in list_subsets(items)
            }
        )
    expected = {
        x: (n, revenue[x])
        for x, n in brute_force_supports(baskets, 5).items()
        if 8 * revenue[x] >= amounts.total()
    }

    rows += [(None, 2, 10**9), (1, None, 10**9)]
    df = frame(spark, "basket_id bigint, item_id bigint, amount_cents bigint", rows)
    assert (
        collect_as_dict(
            criteria.mine_high_revenue_itemsets(df, 0.125, 5),
            "items",
            "support_count",
            "revenue_cents",
        )
        == expected
    )
    assert any((item,) not in expected for x in expected for item in x)


def test_constrained_itemsets(spark, every_mode):
    baskets = random_baskets(seed=14)
    item_attrs = {item: (i % 5, 150 * (1 + i % 4)) for i, item in enumerate(ITEMS[:-3])}
    products = [(item, None, *attrs) for item, attrs in item_attrs.items()]
    products += [(ITEMS[-3], None, None, 100), (ITEMS[-2], None, 9, 0)]
    candidates = [
        x
        for x in list_subsets(item_attrs, range(2, 6))
        if len({item_attrs[item][0] for item in x}) == len(x)
    ]
    totals = {x: sum(item_attrs[item][1] for item in x) for x in candidates}
    expected = {
        x: (n, totals[x])
        for x, n in brute_force_supports(baskets, 3).items()
        if 450 <= totals.get(x, 0) <= 1200
    }
    products_df = frame(spark, "products", products)
    result = criteria.mine_constrained_itemsets(
        make_baskets_df(spark, baskets), products_df, 0.05, 450, 1200
    )
    assert collect_as_dict(result, "items", "support_count", "total_cents") == expected
    assert max(map(len, expected)) > 3


@pytest.mark.parametrize(
    ("n_categories", "price"), [(1, 10), (40, 1001)], ids=["one_category", "too_dear"]
)
def test_prunes_itemsets_that_violate_constraints(spark, n_categories, price):
    baskets = make_baskets_df(spark, {n: set(range(40)) for n in range(5)})
    products = frame(
        spark,
        "products",
        [(item, None, item % n_categories, price) for item in range(40)],
    )
    assert criteria.mine_constrained_itemsets(
        baskets, products, 0.001, 10, 2000, floor=5
    ).isEmpty()


def test_prunes_itemsets_that_cannot_reach_revenue_threshold(spark):
    rows = [(basket_id, item, 100) for basket_id in range(5) for item in range(40)]
    df = frame(spark, "basket_id bigint, item_id bigint, amount_cents bigint", rows)
    result = criteria.mine_high_revenue_itemsets(df, 0.95, 5)
    assert collect_as_dict(result.groupBy("k").count(), "k", "count") == {
        38: 780,
        39: 40,
        40: 1,
    }


def test_shopper_support(spark, every_mode):
    baskets = random_baskets(seed=13)
    shopper_col = when(col("basket_id") < 20, 0).when(
        col("basket_id") < 55, col("basket_id") % 16
    )
    purchase_counts = defaultdict(Counter)
    for basket_id, items in baskets.items():
        for x in list_subsets(items) if basket_id < 55 else []:
            purchase_counts[x][0 if basket_id < 20 else basket_id % 16] += 1
    expected = {
        x: (
            len(by_shopper),
            sum(n > 1 for n in by_shopper.values()),
            by_shopper.total(),
        )
        for x, by_shopper in purchase_counts.items()
        if len(by_shopper) >= 4
    }
    result = criteria.mine_shopper_supported_itemsets(
        make_baskets_df(spark, baskets).withColumn("shopper_id", shopper_col), 0.25
    )
    assert (
        collect_as_dict(
            result, "items", "n_shoppers", "repeat_shoppers", "support_count"
        )
        == expected
    )


def test_prunes_itemsets_repeated_by_a_single_shopper(spark):
    rows = [(n, 1, list(range(60))) for n in range(200)] + [(200, 2, [1, 2])]
    baskets = frame(spark, "basket_id int, shopper_id int, items array<int>", rows)
    result = criteria.mine_shopper_supported_itemsets(baskets, 1)
    assert collect_as_dict(result, "items", "n_shoppers") == {
        (1,): 2,
        (2,): 2,
        (1, 2): 2,
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_purchase_sequences(spark, seed):
    rng = random.Random(seed)
    rows = [
        (
            rng.randrange(15),
            datetime(2025, 1, rng.randint(1, 6)),
            sorted(rng.sample(ITEMS[:7], rng.randint(1, 3))),
        )
        for _ in range(70)
    ]
    visits = defaultdict(lambda: defaultdict(set))
    for shopper, paid_at, items in rows:
        visits[shopper][paid_at].update(items)
    shopper_counts = Counter()
    for history in visits.values():
        visit_subsets = [
            list_subsets(history[paid_at], [1, 2]) for paid_at in sorted(history)
        ]
        sequences = (
            seq
            for n in (2, 3)
            for selected in combinations(visit_subsets, n)
            for seq in product(*selected)
        )
        patterns = {seq for seq in sequences if sum(map(len, seq)) <= 3}
        shopper_counts.update(
            ">".join(",".join(map(str, itemset)) for itemset in pattern)
            for pattern in patterns
        )

    baskets = frame(
        spark,
        VISITS_SCHEMA,
        [*rows, (None, datetime(2025, 1, 1), [2]), (99, None, [2])],
    )
    expected = {
        pattern: n for pattern, n in shopper_counts.items() if 5 * n >= len(visits)
    }
    assert (
        collect_as_dict(mine_purchase_sequences(baskets, 0.2), "pattern", "n_shoppers")
        == expected
    )


def test_shopper_split_across_salt_buckets_counts_once(spark):
    n_visits = 4 * VISITS_PER_SALT_BUCKET
    rows = [
        (1, datetime(2025, 1, 1) + timedelta(minutes=n), [1 if n < n_visits - 1 else 2])
        for n in range(n_visits)
    ]
    result = mine_purchase_sequences(frame(spark, VISITS_SCHEMA, rows), 1)
    assert collect_as_dict(result, "pattern", "n_shoppers") == {
        "1>1": 1,
        "1>2": 1,
        "1>1>1": 1,
        "1>1>2": 1,
    }
