"""Approximate results from samples and sketches. All are hash-based, so they are deterministic."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    xxhash64,
)

from cartloom.functions.thresholds import (
    FractionLike,
    checked_support,
    to_fraction,
    min_count,
    min_count_column,
)
from cartloom.operators.baskets import (
    explode_baskets,
    build_baskets,
    drop_incomplete_rows,
    item_supports,
)
from cartloom.operators.candidates import find_frequent_candidates
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.mining import frequent_itemsets
from cartloom.operators.pairs import with_item_counts, filter_by_similarity
from cartloom.staging import cached, checkpoint, lookup, choose_parallelism, stage

HASH_RANGE = 2**52
HLL_PRECISION = 14
THETA_PRECISION = 15


def required_sample_size(
    min_support: FractionLike, tolerance: float, failure_prob: float
) -> int:
    """Return the number of baskets needed to estimate an itemset's support within ``tolerance``.

    By the Chernoff bound, the relative error exceeds the tolerance with probability at most ``failure_prob``.
    """
    support_lower_bound = float(checked_support(min_support)) * (1 - tolerance)
    return math.ceil(
        3 * math.log(2 / failure_prob) / (tolerance**2 * support_lower_bound)
    )


def mine_sampled_itemsets(
    basket_items: DataFrame,
    min_support: FractionLike,
    tolerance: float = 0.2,
    failure_prob: float = 1e-9,
) -> DataFrame:
    """Mine frequent itemsets from a random sample of whole baskets, scaling supports to an ``estimated_count``.

    The sample size depends on the requested accuracy, not on the input size, and sampling happens before
    the shuffle. An input smaller than the sample size is used in full.
    """
    sample_size = required_sample_size(min_support, tolerance, failure_prob)
    valid_rows = drop_incomplete_rows(basket_items)
    n_baskets = valid_rows.agg(approx_count_distinct("basket_id")).first()[0]
    sample_rate = min(1.0, sample_size / max(n_baskets, 1))
    sample = valid_rows.filter(_hash_to_unit_interval("basket_id") < sample_rate)
    estimate = F.round(col("support_count") / sample_rate).cast("long")
    return frequent_itemsets(sample, min_support).select(
        "items", "k", estimate.alias("estimated_count")
    )


def build_daily_sketches(basket_items: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches (at most 16 KiB each) of baskets and items per ``day`` of ``received_at``."""
    return (
        drop_incomplete_rows(basket_items)
        .groupBy(to_date("received_at").alias("day"))
        .agg(
            hll_sketch_agg("basket_id", HLL_PRECISION).alias("baskets"),
            hll_sketch_agg("item_id", HLL_PRECISION).alias("items"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame, *periods: Column) -> DataFrame:
    """Estimate distinct baskets and items by ``periods`` (expressions over ``day``), or overall if none are given."""
    estimates = [
        coalesce(hll_sketch_estimate(hll_union_agg(name)), lit(0)).alias(
            f"approx_{name}"
        )
        for name in ("baskets", "items")
    ]
    return sketches.groupBy(*periods).agg(*estimates)


def build_item_sketches(
    basket_items: DataFrame, precision: int = THETA_PRECISION
) -> DataFrame:
    """Return each item's ``support_count`` and a theta sketch of its ``2 ** precision`` lowest basket hashes."""
    purchases = (
        drop_incomplete_rows(basket_items).select("basket_id", "item_id").distinct()
    )
    return purchases.groupBy("item_id").agg(
        count("*").alias("support_count"),
        theta_sketch_agg("basket_id", precision).alias("baskets"),
    )


def estimate_bundle_support(sketches: DataFrame, bundles: DataFrame) -> DataFrame:
    """Estimate each bundle's support as ``estimated_count`` by intersecting the sketches of its items.

    Estimates are capped at the exact support of the bundle's least frequent item.
    """
    bundle_items = bundles.select("bundle_id", "k", explode("items").alias("item_id"))
    sketch_lookup = lookup(sketches.join(bundle_items, "item_id", "left_semi"))
    estimate = least(
        theta_sketch_estimate(theta_intersection_agg("baskets")), F.min("support_count")
    )
    estimates = (
        bundle_items.repartition(choose_parallelism(bundles.sparkSession), "bundle_id")
        .join(sketch_lookup, "item_id")
        .groupBy("bundle_id", "k")
        .agg(estimate.alias("estimated_count"), count("*").alias("n_sold"))
        .filter(col("n_sold") == col("k"))
        .select("bundle_id", "estimated_count")
    )
    return (
        bundles.select("bundle_id", "k")
        .join(estimates, "bundle_id", "left")
        .fillna(0, ["estimated_count"])
    )


def find_similar_items(
    baskets: DataFrame,
    min_similarity: FractionLike,
    floor: int,
    failure_prob: float = 1e-3,
) -> DataFrame:
    """Find pairs of items, each in at least ``floor`` baskets, with Jaccard ``similarity`` >= ``min_similarity``.

    Each item is sketched by its few baskets with the lowest hashes (Broder, 1997), so candidate generation
    scales with the number of items rather than baskets. The sketches of similar items largely overlap.
    Candidates are then counted against all baskets, so every returned row is exact. False negatives occur
    with probability at most ``failure_prob`` at the minimum similarity, and far less often above it.
    """
    # By the Chernoff bound, a count with this mean falls below half of it with probability at most failure_prob.
    expected_overlap = 8 * math.log(1 / failure_prob)
    sketch_size = expected_overlap / float(checked_support(min_similarity))
    min_overlap = min_count(
        2 * floor, to_fraction(min_similarity) / (1 + to_fraction(min_similarity))
    )
    overlap_threshold = least(
        min_count_column("support_count", min_similarity, min_overlap),
        lit(math.ceil(expected_overlap / 2)),
    )
    with cached(baskets):
        supports = stage(item_supports(baskets).filter(col("support_count") >= floor))
        basket_items = explode_baskets(baskets).join(supports.lookup(), "item_id")
        sampled_baskets = build_baskets(
            basket_items.filter(
                _hash_to_unit_interval("basket_id") * col("support_count") < sketch_size
            )
        )
        with cached(sampled_baskets):
            candidates = grow_itemsets(
                sampled_baskets, overlap_threshold, max_size=2, commonest_first=True
            ).filter("k = 2")
        singletons = supports.frame.select(
            array("item_id").alias("items"), "support_count"
        )
        pairs = with_item_counts(
            find_frequent_candidates(baskets, candidates, 1), singletons
        )
        return checkpoint(
            filter_by_similarity(pairs, min_similarity).drop("count_a", "count_b")
        )


def _hash_to_unit_interval(key: str) -> Column:
    """Hash the ``key`` column to a deterministic pseudorandom value in [0, 1)."""
    return pmod(xxhash64(key), lit(HASH_RANGE)) / HASH_RANGE
