"""Enumeration and counting of basket subsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
)

from cartloom.functions.aggregates import weighted_basket_count
from cartloom.staging import choose_parallelism, stage

SUBSETS_PER_STRIPE = 100_000


def stripe_wide_baskets(
    baskets: DataFrame, k: int, longest: float = math.inf
) -> DataFrame:
    """Add ``stripe`` and ``n_stripes`` columns, replicating and repartitioning wide baskets to avoid skew.

    A wide basket has too many ``k``-item subsets for a single task. Each of its stripes covers the subsets
    that start at every ``n_stripes``-th item. Other baskets are not shuffled. Wide baskets are measured first
    so that the task count scales with their number of subsets. That pass is skipped if ``longest``, an upper
    bound on basket size, rules out wide baskets.
    """
    size = F.size("items")
    # A basket of n items has about n^k / k! subsets.
    max_narrow_size = max(
        k, int(math.exp((math.log(SUBSETS_PER_STRIPE) + math.lgamma(k + 1)) / k))
    )
    narrow_baskets = baskets.filter(size <= max_narrow_size).withColumns(
        {"n_stripes": lit(1), "stripe": lit(0)}
    )
    if longest <= max_narrow_size:
        return narrow_baskets
    n_stripes = ceil(least(F.pow(size / max_narrow_size, k), size)).cast("int")
    wide_baskets = stage(
        baskets.filter(size > max_narrow_size).withColumn("n_stripes", n_stripes),
        n_stripes=F.sum("n_stripes"),
    )
    if not wide_baskets.n_rows:
        return narrow_baskets
    n_partitions = choose_parallelism(
        baskets.sparkSession, wide_baskets.totals["n_stripes"] * SUBSETS_PER_STRIPE
    )
    last_stripe = col("n_stripes") - 1
    # Shuffle one copy per partition, then explode it into stripes. Stripes are kept small as Spark buffers their rows.
    striped_baskets = (
        wide_baskets.frame.withColumn(
            "stripe",
            explode(sequence(lit(0), least(last_stripe, lit(n_partitions - 1)))),
        )
        .repartitionById(
            n_partitions, pmod(F.hash("basket_id"), lit(n_partitions)) + col("stripe")
        )
        .withColumn(
            "stripe", explode(sequence("stripe", last_stripe, lit(n_partitions)))
        )
    )
    return narrow_baskets.unionByName(striped_baskets)


def explode_basket_subsets(
    baskets: DataFrame, k: int, longest: float = math.inf
) -> DataFrame:
    """Explode each basket into one row per ``k``-item subset, preserving its other columns."""
    if k < 1:
        raise ValueError(f"a subset has at least one item, got a size of {k}")
    size = F.size("items")
    subsets = stripe_wide_baskets(baskets, k, longest).filter(col("stripe") <= size - k)

    index_cols = [f"place_{i}" for i in range(k)]
    subsets = subsets.withColumn(
        index_cols[0], explode(sequence("stripe", size - k, "n_stripes"))
    )
    for i in range(1, k):
        subsets = subsets.withColumn(
            index_cols[i], explode(sequence(col(index_cols[i - 1]) + 1, size - k + i))
        )
    items = array(*(get("items", index_col) for index_col in index_cols))
    return subsets.select(
        *baskets.drop("items", "k").columns, items.alias("items"), lit(k).alias("k")
    )


def count_frequent_subsets(subsets: DataFrame, min_count: int) -> DataFrame:
    """Count the rows from :func:`explode_basket_subsets` per itemset and keep the itemsets that meet ``min_count``."""
    counts = subsets.groupBy("items", "k").agg(
        weighted_basket_count(subsets).alias("support_count")
    )
    return counts.filter(col("support_count") >= min_count)
