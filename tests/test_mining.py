"""Tests that all mining methods and execution modes match brute-force subset enumeration."""

import math
import re
from itertools import islice
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from cartloom import frequent_itemsets
from cartloom.functions.thresholds import min_count
from cartloom.operators.branches import finish_branches
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.mining import METHODS
from cartloom.operators.searches import SupportSearch
from cartloom.operators.segments import mine_contrast_itemsets, mine_segments
from cartloom.settings import TASK_CELLS, configured
from cartloom.staging import stage
from tests.helpers import (
    TEXTBOOK_BASKETS,
    make_baskets_df,
    counts,
    frame,
    make_basket_items_df,
    collect_as_dict,
    random_baskets,
    brute_force_supports,
)

parametrize_methods = pytest.mark.parametrize("method", METHODS)


@parametrize_methods
def test_textbook_example(spark, method):
    assert counts(
        frequent_itemsets(
            make_basket_items_df(spark, TEXTBOOK_BASKETS), 0.5, method=method
        )
    ) == {
        (1,): 2,
        (2,): 3,
        (3,): 3,
        (5,): 3,
        (1, 3): 2,
        (2, 3): 2,
        (2, 5): 3,
        (3, 5): 2,
        (2, 3, 5): 2,
    }


@parametrize_methods
def test_random_baskets(spark, method):
    baskets = random_baskets(seed=1)
    result = frequent_itemsets(make_basket_items_df(spark, baskets), 0.1, method=method)
    assert counts(result) == brute_force_supports(baskets, min_count(len(baskets), 0.1))
    assert result.dtypes == [
        ("items", "array<bigint>"),
        ("k", "int"),
        ("support_count", "bigint"),
    ]


@parametrize_methods
def test_preaggregating_identical_baskets_preserves_counts(spark, method):
    baskets = random_baskets(seed=1, items=[2, 10, -8, 7])
    result = frequent_itemsets(
        make_basket_items_df(spark, baskets), 0.1, method=method, few_items=True
    )
    assert counts(result) == brute_force_supports(baskets, min_count(len(baskets), 0.1))


@parametrize_methods
def test_support_threshold_is_inclusive(spark, method):
    baskets = {n: {1} if n < 7 else {3} if n < 13 else {2} for n in range(100)}
    assert counts(
        frequent_itemsets(make_basket_items_df(spark, baskets), 0.07, method=method)
    ) == {(1,): 7, (2,): 87}


@parametrize_methods
def test_returns_no_rows_when_no_itemset_is_frequent(spark, method):
    assert (
        counts(frequent_itemsets(make_basket_items_df(spark, {}), 0.5, method=method))
        == {}
    )
    assert (
        counts(
            frequent_itemsets(
                make_basket_items_df(spark, TEXTBOOK_BASKETS), 1, method=method
            )
        )
        == {}
    )
    assert (
        counts(
            frequent_itemsets(
                make_basket_items_df(spark, {1: {1}}), 0.5, floor=2, method=method
            )
        )
        == {}
    )


@parametrize_methods
def test_max_size_limits_itemset_length(spark, method):
    result = frequent_itemsets(
        make_basket_items_df(spark, TEXTBOOK_BASKETS), 0.25, max_size=2, method=method
    )
    assert counts(result) == brute_force_supports(TEXTBOOK_BASKETS, sizes=[1, 2])


@pytest.mark.parametrize(
    "arguments", [{"min_support": 0}, {"method": "guessing"}, {"max_size": 0}]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        frequent_itemsets(
            make_basket_items_df(spark, TEXTBOOK_BASKETS),
            **{"min_support": 0.5, **arguments}
        )


@pytest.mark.parametrize("max_size", [None, 3])
def test_execution_modes_agree(spark, every_mode, max_size):
    baskets = random_baskets(seed=2)
    result = grow_itemsets(make_baskets_df(spark, baskets), 5, max_size=max_size)
    assert counts(result) == brute_force_supports(
        baskets, 5, max_size and range(1, max_size + 1)
    )


def test_string_item_ids(spark, every_mode):
    baskets = random_baskets(seed=3, items=["view", "Äpfel", "", "a,b", "zoo", "Zoo"])
    df = frame(
        spark,
        "basket_id bigint, item_id string",
        [(n, x) for n, items in baskets.items() for x in items],
    )
    assert counts(frequent_itemsets(df, 0.1)) == brute_force_supports(
        baskets, min_count(len(baskets), 0.1)
    )


def test_does_not_enumerate_subsets_of_huge_basket(spark):
    baskets = {n: {n, n + 1, -1} for n in range(3000)}
    expected = {
        items: count + 1 for items, count in brute_force_supports(baskets).items()
    }
    assert (
        counts(
            grow_itemsets(
                make_baskets_df(spark, {**baskets, -1: set(range(-1, 3001))}), 2
            )
        )
        == expected
    )


def test_handles_output_much_larger_than_input(spark):
    result = grow_itemsets(
        make_baskets_df(spark, {n: set(range(19)) for n in range(3)}), 3
    )
    counts_by_size = result.distinct().groupBy("k", "support_count").count()
    assert collect_as_dict(counts_by_size, "k", "support_count", "count") == {
        k: (3, math.comb(19, k)) for k in range(1, 20)
    }


def test_task_streams_batches_before_search_completes():
    items = list(range(60))
    branch = pa.table(
        {
            "shard": [0],
            "branch": [0],
            "own_count": [1],
            "min_count": [1],
            "items": [[0]],
        }
    )
    basket = pa.table({"items": [items], "branches": [items], "support_count": [1]})
    first_batches = list(
        islice(finish_branches(branch, basket, SupportSearch(), math.inf), 20)
    )
    assert len(first_batches) == 20
    assert max(batch.nbytes for batch in first_batches) < 2**26


def test_task_input_stays_near_limit_under_item_skew(spark):
    limit = 1500

    def finish_with_size_check(branches, baskets, search, max_size):
        assert sum(map(len, baskets["items"].to_pylist())) <= 2 * limit
        return finish_branches(branches, baskets, search, max_size)

    baskets = {n: {0, 1 + n % 7, 10 + n % 11, 30 + n % 53} for n in range(3000)}
    settings = {
        TASK_CELLS.key: limit,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
    }
    with configured(spark, settings), patch(
        "cartloom.operators.growth.finish_branches", finish_with_size_check
    ):
        result = grow_itemsets(
            make_baskets_df(spark, baskets), 30, commonest_first=True
        )
    assert counts(result) == brute_force_supports(baskets, 30)


def test_support_threshold_is_computed_per_segment(spark, every_mode):
    baskets = random_baskets(seed=4, n_baskets=90)
    store_col = when(col("basket_id") < 60, "large").when(
        col("basket_id") < 80, "small"
    )
    result = mine_segments(
        make_baskets_df(spark, baskets).withColumn("store", store_col), "store", 0.2
    )
    expected = {}
    for name, ids in {"large": range(60), "small": range(60, 80)}.items():
        segment = {n: items for n, items in baskets.items() if n in ids}
        expected |= {
            (name, items): (n, len(segment))
            for items, n in brute_force_supports(
                segment, min_count(len(segment), 0.2)
            ).items()
        }
    assert (
        collect_as_dict(result, "store items", "support_count", "scope_baskets")
        == expected
    )


def test_segment_counts_use_one_scan_and_filter_infrequent_items_before_shuffle(spark):
    def stage_and_capture_plan(branches, **totals):
        plans.append(branches._jdf.queryExecution().executedPlan().toString())
        return stage(branches, **totals)

    plans = []
    baskets = make_baskets_df(spark, TEXTBOOK_BASKETS).withColumn(
        "store", col("basket_id") % 200
    )
    with patch("cartloom.operators.growth.stage", stage_and_capture_plan):
        mine_segments(baskets, "store", 0.6)
    assert plans[0].count("InMemoryTableScan") == 1
    assert not re.search(r"hashpartitioning\(store#\w+, \d+\)", plans[0])
    assert re.search(
        r"Exchange .*BroadcastHashJoin [^\n]*support_count#\w+ >=", plans[0], re.DOTALL
    )


def test_empty_baskets_count_toward_segment_size(spark, every_mode):
    rows = [
        (1, [7, 8], "a"),
        (2, [7], "a"),
        (3, [], "a"),
        (4, None, "a"),
        (1, [8], "b"),
        (5, [], "c"),
        (6, [7], None),
    ]
    baskets = frame(spark, "basket_id bigint, items array<bigint>, store string", rows)
    actual = collect_as_dict(
        mine_segments(baskets, "store", 0.5),
        "store items",
        "support_count",
        "scope_baskets",
    )
    assert actual == {("a", (7,)): (2, 4), ("b", (8,)): (1, 1)}
    assert mine_segments(baskets.filter("store IS NULL"), "store", 0.5).count() == 0


def test_contrast_reports_other_group_counts_below_threshold(spark, every_mode):
    baskets = random_baskets(seed=5)
    result = mine_contrast_itemsets(
        make_baskets_df(spark, baskets), col("basket_id") < 50, 0.01, floor=6
    )
    other_counts = brute_force_supports(
        {n: items for n, items in baskets.items() if n >= 50}
    )
    target_counts = brute_force_supports(
        {n: items for n, items in baskets.items() if n < 50}, 6
    )
    assert collect_as_dict(result, "items", "target_count", "other_count") == {
        x: (n, other_counts.get(x, 0)) for x, n in target_counts.items()
    }
