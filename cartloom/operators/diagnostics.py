"""Diagnostics for choosing a minimum support and estimating the cost of mining at it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    size,
    when,
)

from cartloom.functions.aggregates import weighted_basket_count, sum_columns
from cartloom.functions.itemsets import itemset_prefix
from cartloom.functions.thresholds import (
    FractionLike,
    checked_support,
    min_count,
    support_threshold_array,
)
from cartloom.operators.baskets import item_supports, deduplicate_baskets
from cartloom.operators.candidates import generate_candidates
from cartloom.operators.containment import match_itemsets
from cartloom.operators.mining import mine_baskets
from cartloom.staging import cached, checkpoint, stage


def level_statistics(baskets: DataFrame, min_support: FractionLike) -> DataFrame:
    """Compute Apriori workload statistics per level ``k``, up to the first level with no frequent itemsets.

    ``n_joined``, ``n_candidates`` and ``n_frequent`` count the itemsets after the join, prune and support
    filter steps. ``n_eligible`` counts the baskets large enough to contain a candidate.
    """
    with cached(baskets):
        frequent = mine_baskets(baskets, min_support).itemsets
        last_level = (frequent.agg(F.max("k")).first()[0] or 0) + 1

        n_items = count("*")
        first_level_counts = item_supports(baskets).select(
            lit(1).alias("k"), n_items.alias("n_joined"), n_items.alias("n_candidates")
        )
        # Derive the join cardinality from the prefix group sizes. Pruning never removes candidates at k = 2.
        joined_counts = (
            frequent.groupBy((col("k") + 1).alias("k"), itemset_prefix("items"))
            .agg(count("*").alias("n"))
            .groupBy("k")
            .agg(F.sum(expr("n * (n - 1) div 2")).alias("n_joined"))
            .withColumn("n_candidates", when(col("k") == 2, col("n_joined")))
        )
        candidate_counts = (
            generate_candidates(frequent.filter("k > 1"))
            .groupBy("k")
            .agg(count("*").alias("n_candidates"))
        )
        frequent_counts = frequent.groupBy("k").agg(count("*").alias("n_frequent"))
        eligible_counts = (
            baskets.groupBy(least(size("items"), lit(last_level)).alias("size"))
            .count()
            .select(
                explode(sequence(lit(1), "size")).alias("k"),
                col("count").alias("n_eligible"),
            )
        )
        metrics = _union_with_zero_fill(
            [
                first_level_counts,
                joined_counts,
                candidate_counts,
                frequent_counts,
                eligible_counts,
            ]
        )
        levels = metrics.groupBy("k").agg(
            *sum_columns("n_joined", "n_candidates", "n_frequent", "n_eligible")
        )
        n_eligible = when(col("n_candidates") > 0, col("n_eligible")).otherwise(0)
        return checkpoint(levels.withColumn("n_eligible", n_eligible))


def support_sweep(
    baskets: DataFrame, min_supports: Sequence[FractionLike]
) -> DataFrame:
    """Compute itemset counts, maximum itemset size and multi-item basket coverage for each minimum support.

    Mines once at the lowest support, since the results at higher supports are subsets of that result.
    """
    with cached(baskets):
        result = mine_baskets(baskets, min(map(checked_support, min_supports)))
        thresholds = support_threshold_array(result.n_baskets, min_supports)
        itemset_stats = result.itemsets.groupBy("support_count").agg(
            count("*").alias("n_itemsets"),
            count_if(col("k") == 1).alias("n_items"),
            F.max("k").alias("max_k"),
        )
        # A basket contains a frequent multi-item itemset if and only if its highest-support pair is frequent.
        coverage = (
            match_itemsets(baskets, result.level(2))
            .groupBy("basket_id")
            .agg(F.max("support_count").alias("support_count"))
            .groupBy("support_count")
            .agg(count("*").alias("covered_baskets"))
        )
        # The sentinel row passes every threshold, so thresholds with no frequent itemsets still get an output row.
        sentinel = baskets.sparkSession.range(1).select(
            lit(result.n_baskets + 1).alias("support_count")
        )
        return checkpoint(
            _union_with_zero_fill([itemset_stats, coverage, sentinel])
            .select("*", inline(thresholds))
            .filter(col("support_count") >= col("min_count"))
            .groupBy("min_support", "min_count")
            .agg(
                *sum_columns("n_itemsets", "n_items"),
                F.max("max_k").alias("max_k"),
                *sum_columns("covered_baskets"),
            )
        )


def _union_with_zero_fill(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by name, filling missing numeric values with 0."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    ).fillna(0)


def find_repeated_baskets(
    baskets: DataFrame, min_support: FractionLike, max_itemsets: int
) -> DataFrame:
    """Find duplicated baskets whose copies alone would make more than ``max_itemsets`` itemsets frequent.

    Each row includes ``n_copies``, ``first_basket_id`` and the ``support_count`` over all baskets containing its items.
    """
    checked_support(min_support)
    if max_itemsets < 0:
        raise ValueError(
            f"the allowed number of itemsets must not be negative, got {max_itemsets}"
        )
    distinct_baskets = stage(deduplicate_baskets(baskets), n_baskets=F.sum("n_copies"))
    threshold = min_count(distinct_baskets.totals["n_baskets"] or 0, min_support, 2)
    # The bit length is the smallest basket size with more than max_itemsets non-empty subsets.
    wide_baskets = distinct_baskets.frame.filter(
        size("items") >= (max_itemsets + 1).bit_length()
    )
    repeated = wide_baskets.filter(col("n_copies") >= threshold).toDF(
        "items", "first_basket_id", "own_copies"
    )
    matches = match_itemsets(wide_baskets, repeated)
    supports = matches.groupBy(*repeated.columns).agg(
        weighted_basket_count(matches).alias("support_count")
    )
    return supports.selectExpr(
        "items",
        "size(items) AS basket_size",
        "own_copies AS n_copies",
        "support_count",
        "first_basket_id",
    )
