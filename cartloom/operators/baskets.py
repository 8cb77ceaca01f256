"""Aggregate basket items into baskets and compute the base counts for itemset mining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    sort_array,
)

from cartloom.functions.aggregates import weighted_basket_count
from cartloom.functions.itemsets import collect_itemset
from cartloom.functions.thresholds import (
    FractionLike,
    support_threshold_array,
    multiply_counts,
)


def drop_incomplete_rows(basket_items: DataFrame) -> DataFrame:
    """Drop rows with a null ``basket_id`` or ``item_id``."""
    return basket_items.filter(
        col("basket_id").isNotNull() & col("item_id").isNotNull()
    )


def build_baskets(
    basket_items: DataFrame, group_cols: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Aggregate items into one row per ``group_cols`` and ``basket_id``, with any additional aggregates.

    Items are deduplicated before the shuffle, so a group never exceeds the number of distinct items,
    no matter how many rows share a basket id.
    """
    valid_rows = drop_incomplete_rows(basket_items)
    return valid_rows.groupBy(*group_cols, "basket_id").agg(
        collect_itemset("item_id").alias("items"), *aggregates
    )


def build_baskets_with_sizes(basket_items: DataFrame) -> DataFrame:
    """Build baskets with their distinct item count (``basket_size``) and row count (``n_rows``)."""
    baskets = build_baskets(basket_items, (), count("*").alias("n_rows"))
    return baskets.select(
        "basket_id", "items", F.size("items").alias("basket_size"), "n_rows"
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per basket and item, preserving the other columns."""
    return baskets.withColumn("item_id", explode("items")).drop("items")


def keep_items(baskets: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter each basket's items to the ``item_id`` values in ``wanted``. Baskets left empty are dropped."""
    return (
        explode_baskets(baskets)
        .join(wanted, "item_id", "left_semi")
        .groupBy(*baskets.drop("items").columns)
        .agg(sort_array(collect_list("item_id")).alias("items"))
    )


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets by ``items``, keeping the smallest ``basket_id`` and the basket count in ``n_copies``."""
    return baskets.groupBy("items").agg(
        F.min("basket_id").alias("basket_id"),
        weighted_basket_count(baskets).alias("n_copies"),
    )


def item_counts(basket_items: DataFrame) -> DataFrame:
    """Count the rows (``occurrences``) and distinct baskets (``support_count``) for each item."""
    return (
        drop_incomplete_rows(basket_items)
        .groupBy("item_id")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("basket_id").alias("support_count"),
        )
    )


def item_supports(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each item."""
    return (
        explode_baskets(baskets)
        .groupBy("item_id")
        .agg(weighted_basket_count(baskets).alias("support_count"))
    )


def frequent_items(counts: DataFrame, min_count: int) -> DataFrame:
    """Return the items with a ``support_count`` of at least ``min_count``, as itemsets of size one."""
    return counts.filter(col("support_count") >= min_count).select(
        array("item_id").alias("items"), lit(1).alias("k"), "support_count"
    )


def basket_count(basket_items: DataFrame) -> DataFrame:
    """Return a single row with ``n_baskets``, the denominator for all support values."""
    return drop_incomplete_rows(basket_items).agg(
        count_distinct("basket_id").alias("n_baskets")
    )


def distinct_item_count(basket_items: DataFrame) -> DataFrame:
    """Return a single row with ``n_items``, an upper bound on itemset size."""
    return drop_incomplete_rows(basket_items).agg(
        count_distinct("item_id").alias("n_items")
    )


def support_thresholds(
    basket_items: DataFrame, min_supports: Sequence[FractionLike]
) -> DataFrame:
    """Return one row per minimum support, with ``n_baskets``, ``n_items`` and the equivalent ``min_count``."""
    return (
        drop_incomplete_rows(basket_items)
        .agg(
            count_distinct("basket_id").alias("n_baskets"),
            count_distinct("item_id").alias("n_items"),
        )
        .select("*", inline(support_threshold_array("n_baskets", min_supports)))
        .select("min_support", "n_baskets", "n_items", "min_count")
    )


def basket_size_profile(baskets: DataFrame) -> DataFrame:
    """For each size, count the baskets of that size, their item pairs and triples, and baskets at least as large."""
    size = col("basket_size")
    ordered_pairs = multiply_counts(multiply_counts("n_baskets", size), size - 1)
    # An unpartitioned window is safe: it has one row per size, and n basket items give fewer than sqrt(2n) sizes.
    size_desc_window = Window.orderBy(size.desc())
    return (
        baskets.groupBy(F.size("items").alias("basket_size"))
        .agg(count("*").alias("n_baskets"))
        .select(
            "*",
            F.sum("n_baskets").over(size_desc_window).alias("baskets_at_least"),
            (ordered_pairs / 2).cast("long").alias("n_pairs"),
            (multiply_counts(ordered_pairs, size - 2) / 6)
            .cast("long")
            .alias("n_triples"),
        )
    )


def join_receipts(baskets: DataFrame, receipts: DataFrame, *columns: str) -> DataFrame:
    """Inner join baskets to the given receipt columns. Receipts are deduplicated by ``basket_id`` first."""
    unique_receipts = receipts.groupBy("basket_id").agg(
        *(F.max(name).alias(name) for name in columns)
    )
    return baskets.join(unique_receipts.hint("merge"), "basket_id")
