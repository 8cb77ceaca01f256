"""Support counting for bundles, the itemsets proposed by merchandisers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from cartloom.functions.itemsets import collect_itemset
from cartloom.functions.thresholds import FractionLike, min_count
from cartloom.operators.candidates import leave_one_out
from cartloom.operators.containment import count_itemsets
from cartloom.staging import cached, checkpoint


def build_bundles(bundle_items: DataFrame) -> DataFrame:
    """Build one itemset per ``bundle_id`` that has at least one non-null item."""
    return (
        bundle_items.filter(col("item_id").isNotNull())
        .groupBy("bundle_id")
        .agg(collect_itemset("item_id").alias("items"))
        .withColumn("k", size("items"))
    )


def compute_bundle_support(
    baskets: DataFrame, bundles: DataFrame, min_support: FractionLike
) -> DataFrame:
    """Add ``support_count``, ``near_miss_count`` (baskets missing exactly one item) and ``is_frequent`` to bundles.

    A near miss contains one of a bundle's ``k`` subsets of size ``k - 1``, and a full match contains all of them.
    The near-miss count is therefore the sum of the subset supports minus ``k`` times the bundle's support.
    """
    with cached(baskets):
        n_baskets = baskets.count()
        threshold = min_count(n_baskets, min_support)
        bundles = checkpoint(bundles)
        subsets = leave_one_out(bundles).select(
            "bundle_id", col("subset").alias("items"), "k"
        )
        itemset_counts = count_itemsets(
            baskets, subsets.unionByName(bundles.select(*subsets.columns)), "n"
        )

        support_count = when(size("items") == 0, n_baskets).otherwise(col("n"))
        is_full_bundle = size("items") == col("k")
        bundle_counts = itemset_counts.groupBy("bundle_id").agg(
            F.sum(when(is_full_bundle, support_count)).alias("support_count"),
            F.sum(
                when(is_full_bundle, -col("k") * support_count).otherwise(support_count)
            ).alias("near_miss_count"),
        )
        bundle_support = bundles.join(bundle_counts, "bundle_id")
        return checkpoint(
            bundle_support.withColumn("is_frequent", col("support_count") >= threshold)
        )
