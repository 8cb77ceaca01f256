"""Fast approximate queries based on sampling and persisted sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, year

from cartloom.operators import estimates
from cartloom.plans.common import read_baskets, read_bundles, format_itemset_columns
from cartloom.sources.sinks import write_table
from cartloom.sources.tables import read_table
from cartloom.staging import new_work_folder


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets from a sample at roughly 1% minimum support, estimating counts to within 20%."""
    return format_itemset_columns(
        estimates.mine_sampled_itemsets(
            read_table(spark, data_dir, "basket_items"), 0.01
        )
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct baskets and items per ingestion month and overall (``all``) from persisted daily sketches."""
    sketches = estimates.build_daily_sketches(
        read_table(spark, data_dir, "basket_items")
    )
    stored_sketches = write_table(
        sketches, output or new_work_folder(spark, "daily-sketches")
    )
    month = format_string("%04d-%02d", year("day"), F.month("day")).alias("period")
    overall_counts = estimates.estimate_distinct_counts(stored_sketches).withColumn(
        "period", lit("all")
    )
    return estimates.estimate_distinct_counts(stored_sketches, month).unionByName(
        overall_counts
    )


def approx_bundle_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the support count of each proposed bundle from persisted item sketches."""
    sketches = estimates.build_item_sketches(
        read_table(spark, data_dir, "basket_items")
    )
    stored_sketches = write_table(
        sketches, output or new_work_folder(spark, "item-sketches")
    )
    return estimates.estimate_bundle_support(
        stored_sketches, read_bundles(spark, data_dir)
    )


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with Jaccard similarity of at least 0.3, among items in five or more baskets.

    The search is approximate and may miss a few qualifying pairs.
    """
    return estimates.find_similar_items(read_baskets(spark, data_dir), 0.3, floor=5)
