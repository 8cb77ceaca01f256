"""Tests that estimates stay within their error bounds on inputs large enough to trigger approximation."""

import pytest
from pyspark.sql.functions import col, explode, lit

from cartloom import build_baskets, count_itemsets, frequent_itemsets
from cartloom.operators import estimates
from cartloom.operators.bundles import build_bundles
from cartloom.plans.estimates import approx_distinct_counts, approx_similar_items
from cartloom.plans.sql import build_basket_ctes
from tests.helpers import (
    TEXTBOOK_BASKETS,
    counts,
    frame,
    make_basket_items_df,
    collect_as_dict,
    run_sql,
    brute_force_supports,
)

N_BASKETS = 120_000


@pytest.fixture(scope="module")
def multiples(spark):
    """Return basket-item rows where each basket contains the item IDs, from a fixed list, that divide its ID."""
    df = (
        spark.range(N_BASKETS)
        .toDF("basket_id")
        .withColumn("item_id", explode(lit([2, 3, 4, 6, 7, 1000, 3000])))
    )
    return df.filter("basket_id % item_id = 0").withColumn(
        "item_id", col("item_id").cast("long")
    )


def test_small_input_is_not_sampled(spark):
    result = estimates.mine_sampled_itemsets(
        make_basket_items_df(spark, TEXTBOOK_BASKETS), 0.5
    )
    assert collect_as_dict(result, "items", "estimated_count") == brute_force_supports(
        TEXTBOOK_BASKETS, 2
    )


def test_sampled_counts_are_within_tolerance_and_deterministic(multiples):
    n_baskets = multiples.select("basket_id").distinct().count()
    assert estimates.required_sample_size(0.1, 0.2, 1e-9) < n_baskets / 3
    exact = counts(frequent_itemsets(multiples, 0.08))
    actual = collect_as_dict(
        estimates.mine_sampled_itemsets(multiples, 0.1), "items", "estimated_count"
    )
    assert (
        {items for items, n in exact.items() if n >= 0.12 * n_baskets}
        <= actual.keys()
        <= exact.keys()
    )
    assert all(
        estimate == pytest.approx(exact[items], rel=0.2)
        for items, estimate in actual.items()
    )
    rerun = estimates.mine_sampled_itemsets(
        multiples.union(multiples).repartition(7), 0.1
    )
    assert collect_as_dict(rerun, "items", "estimated_count") == actual


def test_distinct_counts_from_daily_sketches(spark, sample_dir):
    _, exact = run_sql(
        sample_dir("0.1"),
        """SELECT coalesce(strftime(received_at, '%Y-%m'), 'all'), count(DISTINCT basket_id), count(DISTINCT item_id)
        FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY ROLLUP (strftime(received_at, '%Y-%m'))""",
    )
    actual = collect_as_dict(
        approx_distinct_counts(spark, sample_dir("0.1")),
        "period",
        "approx_baskets",
        "approx_items",
    )
    assert actual == {
        period: pytest.approx(tuple(distinct_counts), rel=0.05, abs=2)
        for period, *distinct_counts in exact
    }


def test_bundle_support_from_item_sketches(spark, multiples):
    bundle_items = [
        [2],
        [3],
        [2, 3],
        [2, 4],
        [2, 3, 7],
        [2, 1000],
        [1000, 3000],
        [2, 555],
        [555],
    ]
    bundles = build_bundles(
        frame(
            spark,
            "bundle_items",
            [(n, x) for n, items in enumerate(bundle_items) for x in items],
        )
    )
    exact = collect_as_dict(
        count_itemsets(build_baskets(multiples), bundles), "bundle_id", "support_count"
    )

    def estimate_support(df):
        sketches = estimates.build_item_sketches(df)
        return collect_as_dict(
            estimates.estimate_bundle_support(sketches, bundles),
            "bundle_id",
            "estimated_count",
        )

    actual = estimate_support(multiples)
    for bundle_id, items in enumerate(bundle_items):
        assert abs(actual[bundle_id] - exact[bundle_id]) <= 0.1 * exact[
            bundle_id
        ] + 0.002 * N_BASKETS / min(items)
        assert (
            0
            <= actual[bundle_id]
            <= min(
                0 if item == 555 else len(range(0, N_BASKETS, item)) for item in items
            )
        )
    assert estimate_support(multiples.union(multiples).repartition(7)) == actual


def test_similar_items_have_exact_scores_and_high_recall(spark, sample_dir):
    _, exact = run_sql(
        sample_dir("0.01"),
        f"""{build_basket_ctes()}
        SELECT item_a, item_b, support_count, support_count / (count_a + count_b - support_count) FROM pairs
        WHERE least(count_a, count_b) >= 5 AND support_count >= 0.3 * (count_a + count_b - support_count)""",
    )
    actual = {
        tuple(row) for row in approx_similar_items(spark, sample_dir("0.01")).collect()
    }
    assert {row for row in exact if row[3] >= 0.9} <= actual <= set(exact)
    assert len(actual) >= 0.99 * len(exact)


def test_similar_items_when_support_far_exceeds_sketch_size(multiples):
    actual = collect_as_dict(
        estimates.find_similar_items(build_baskets(multiples), 0.3, 5),
        "item_a item_b",
        "support_count",
    )
    assert actual == {(2, 4): 30_000, (2, 6): 20_000, (3, 6): 20_000, (1000, 3000): 40}
