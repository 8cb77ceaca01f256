"""Tests for top-k itemset mining and greedy set cover against brute-force results."""

from itertools import combinations, islice
from unittest.mock import patch

import pytest

from cartloom.functions.thresholds import min_count
from cartloom.operators import selection
from cartloom.operators.baskets import deduplicate_baskets
from cartloom.operators.selection import select_covering_itemsets, mine_top_itemsets
from tests.helpers import (
    TEXTBOOK_BASKETS,
    make_baskets_df,
    frame,
    collect_as_dict,
    random_baskets,
    brute_force_supports,
)


@pytest.mark.parametrize(
    ("baskets", "limit"),
    [
        (random_baskets(seed=7), 40),
        (random_baskets(seed=8, n_baskets=5), 60),
        ({n: set(range(6)) for n in range(3)}, 30),
        ({1: set(range(5)), 2: set(range(4))}, 12),
        (TEXTBOOK_BASKETS, 300),
        ({}, 5),
    ],
    ids=[
        "many",
        "ties_at_one_basket",
        "larger_sets_tie",
        "few_triples",
        "fewer_than_asked",
        "empty",
    ],
)
def test_top_itemsets(spark, baskets, limit):
    ranked = sorted(
        (-n, len(items), items)
        for items, n in brute_force_supports(baskets).items()
        if len(items) >= 3
    )
    expected = {
        rank: (items, -n) for rank, (n, _, items) in enumerate(ranked[:limit], 1)
    }
    assert (
        collect_as_dict(
            mine_top_itemsets(make_baskets_df(spark, baskets), limit, 3),
            "rank",
            "items",
            "support_count",
        )
        == expected
    )


def test_top_itemsets_with_single_large_basket(spark):
    top_df = mine_top_itemsets(make_baskets_df(spark, {1: set(range(20_000))}), 50, 3)
    assert collect_as_dict(top_df, "rank", "items") == dict(
        enumerate(islice(combinations(range(20_000), 3), 50), 1)
    )


def test_top_itemsets_with_duplicate_large_baskets_and_single_item_baskets(spark):
    baskets = {-1: set(range(1000)), -2: set(range(1000))} | {
        n: {n % 1000} for n in range(1500)
    }
    top_df = mine_top_itemsets(make_baskets_df(spark, baskets), 300, 3)
    assert collect_as_dict(top_df, "rank", "items", "support_count") == {
        n: ((0, 1, n + 1), 2) for n in range(1, 301)
    }


@pytest.mark.parametrize("min_size", [1, 2, 4])
def test_top_itemsets_respects_min_size(spark, min_size):
    baskets = random_baskets(seed=6, n_baskets=25)
    ranked = sorted(
        (-n, len(items), items)
        for items, n in brute_force_supports(baskets).items()
        if len(items) >= min_size
    )
    top_df = mine_top_itemsets(make_baskets_df(spark, baskets), 9, min_size)
    assert collect_as_dict(top_df, "rank", "items") == {
        rank: items for rank, (_, _, items) in enumerate(ranked[:9], 1)
    }


def test_top_itemsets_prunes_rare_items_and_mines_only_relevant_baskets(spark):
    basket_items = (
        [{1, 2, 3, 4, 100 + n} for n in range(30)]
        + [{5, 6, 7}] * 10
        + [{1, 2, 8 + n} for n in range(8)] * 2
    )
    with (
        patch.object(selection, "stage", wraps=selection.stage) as stage_spy,
        patch.object(
            selection, "checkpoint", wraps=selection.checkpoint
        ) as checkpoint_spy,
        patch.object(
            selection, "grow_itemsets", wraps=selection.grow_itemsets
        ) as grow_itemsets_spy,
    ):
        top_df = mine_top_itemsets(
            make_baskets_df(spark, dict(enumerate(basket_items))), 6, 3
        )
    expected = [*combinations((1, 2, 3, 4), 3), (1, 2, 3, 4), (5, 6, 7)]
    assert collect_as_dict(top_df, "rank", "items") == dict(enumerate(expected, 1))
    mined_baskets_df = grow_itemsets_spy.call_args.args[0]
    assert collect_as_dict(mined_baskets_df, "basket_id", "items") == {
        n: (1, 2, 3, 4, 100 + n) for n in range(30)
    }
    materialized_dfs = [
        call.args[0]
        for call in stage_spy.call_args_list + checkpoint_spy.call_args_list
        if "k" in call.args[0].columns
    ]
    assert (
        max(
            row["items"][-1]
            for itemsets_df in materialized_dfs
            for row in itemsets_df.filter("k > 1").collect()
        )
        < 100
    )


@pytest.mark.parametrize(
    "rare", [(-9, -8), (-9, 500), (500, 501)], ids=["first", "around", "last"]
)
@pytest.mark.parametrize("n_rivals", [1, 2], ids=["ahead", "tied"])
def test_top_itemsets_includes_rare_items_when_frequent_items_seldom_cooccur(
    spark, rare, n_rivals
):
    basket_items = [
        {item, 1000 + 10 * item + n, 2000 + 10 * item + n}
        for item in range(10)
        for n in range(3 + item // 2)
    ]
    basket_items += [{9, *rare}] * 2 + [{7, 8, 9}] * n_rivals + [{8, 9, 600}] * 2
    baskets = dict(enumerate(basket_items))
    ranked = sorted(
        (-n, items) for items, n in brute_force_supports(baskets, sizes=[3]).items()
    )
    top_df = mine_top_itemsets(
        deduplicate_baskets(make_baskets_df(spark, baskets)), 2, 3
    )
    assert collect_as_dict(top_df, "items", "support_count") == {
        items: -n for n, items in ranked[:2]
    }


def test_top_itemsets_handles_string_items_and_empty_or_null_baskets(spark):
    rows = [
        (1, list("abcd")),
        (2, list("abcd")),
        (3, ["", "a", "b"]),
        (4, []),
        (5, None),
        (6, ["a"]),
    ]
    top_df = mine_top_itemsets(
        frame(spark, "basket_id bigint, items array<string>", rows), 6, 3
    )
    assert top_df.columns == ["items", "k", "support_count", "rank"]
    assert collect_as_dict(top_df, "rank", "items") == dict(
        enumerate([*combinations("abcd", 3), tuple("abcd"), ("", "a", "b")], 1)
    )


@pytest.mark.parametrize(
    "baskets",
    [random_baskets(seed=9), TEXTBOOK_BASKETS, {}],
    ids=["many", "ends_early", "empty"],
)
def test_covering_itemsets(spark, baskets):
    purchases = {
        itemset: {
            (basket_id, item)
            for basket_id, items in baskets.items()
            if items.issuperset(itemset)
            for item in itemset
        }
        for itemset in brute_force_supports(baskets, min_count(len(baskets), 0.1))
        if len(itemset) > 1
    }
    expected, covered = {}, set()
    for pick_no in range(1, 7):
        best = min(
            purchases,
            key=lambda itemset: (
                -len(purchases[itemset] - covered),
                len(itemset),
                itemset,
            ),
            default=None,
        )
        if best and purchases[best] - covered:
            expected[pick_no] = (
                best,
                len(purchases[best]) // len(best),
                len(purchases[best] - covered),
            )
            covered |= purchases[best]
    selected_df = select_covering_itemsets(make_baskets_df(spark, baskets), 0.1, 6)
    assert (
        collect_as_dict(
            selected_df, "pick_no", "items", "support_count", "newly_covered"
        )
        == expected
    )
