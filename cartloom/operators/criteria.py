"""Itemset mining with criteria other than a single minimum support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, get, greatest, lit, struct

from cartloom.functions.thresholds import FractionLike, min_count, min_count_column
from cartloom.operators.baskets import explode_baskets, drop_incomplete_rows
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.searches import OfferSearch, RevenueSearch, ShopperSearch
from cartloom.staging import cached, stage


def _with_item_support_bounds(itemsets: DataFrame) -> DataFrame:
    """Return multi-item itemsets with their minimum (``rarest``) and maximum (``commonest``) item support."""
    item_counts = itemsets.filter("k = 1").select(
        get("items", 0).alias("item_id"), col("support_count").alias("own")
    )
    return (
        itemsets.filter("k > 1")
        .withColumn("item_id", explode("items"))
        .join(item_counts, "item_id")
        .groupBy(*itemsets.columns)
        .agg(F.min("own").alias("rarest"), F.max("own").alias("commonest"))
    )


def mine_multiple_support_itemsets(
    baskets: DataFrame,
    min_support: FractionLike,
    item_share: FractionLike,
    floor: int = 1,
) -> DataFrame:
    """Mine multi-item itemsets that meet the lowest of their items' minimum supports, returned as ``min_count``.

    An item's minimum support is ``item_share`` of its own support, but at least ``min_support`` of all
    baskets and at least ``floor`` (Liu, Hsu and Ma, 1999).
    """
    with cached(baskets):
        global_min_count = min_count(baskets.count(), min_support, floor)
        itemsets = grow_itemsets(
            baskets, min_count_column("support_count", item_share, global_min_count)
        )
    itemset_min_count = min_count_column("rarest", item_share, global_min_count)
    return _with_item_support_bounds(itemsets).select(
        *itemsets.columns, itemset_min_count.alias("min_count")
    )


def mine_all_confidence_itemsets(
    baskets: DataFrame, min_all_confidence: FractionLike, floor: int
) -> DataFrame:
    """Mine multi-item itemsets that occur in at least ``floor`` baskets and meet ``min_all_confidence``.

    ``all_confidence`` is an itemset's support divided by that of its most frequent item (Omiecinski, 2003). Growing
    from that item fixes each branch's threshold at its root, so rare itemsets are found without a candidate explosion.
    """
    with cached(baskets):
        threshold = min_count_column("support_count", min_all_confidence, floor)
        itemsets = grow_itemsets(baskets, threshold, commonest_first=True)
    all_confidence = col("support_count") / col("commonest")
    return _with_item_support_bounds(itemsets).select(
        *itemsets.columns, all_confidence.alias("all_confidence")
    )


def mine_high_revenue_itemsets(
    basket_items: DataFrame, min_revenue_share: FractionLike, floor: int
) -> DataFrame:
    """Mine itemsets in at least ``floor`` baskets whose items earn ``min_revenue_share`` of all revenue in them.

    Requires ``amount_cents``. Duplicate rows are summed, and null or negative amounts count as 0.
    """
    purchases = (
        drop_incomplete_rows(basket_items)
        .groupBy("basket_id", "item_id")
        .agg(F.sum(greatest("amount_cents", lit(0))).alias("amount"))
    )
    baskets = (
        purchases.groupBy("basket_id")
        .agg(
            collect_list(struct("item_id", "amount")).alias("cells"),
            F.sum("amount").alias("total"),
        )
        .select(
            "basket_id",
            col("cells.item_id").alias("items"),
            col("cells.amount").alias("amounts"),
            "total",
        )
    )
    with cached(baskets):
        min_revenue = min_count(
            baskets.agg(F.sum("total")).first()[0] or 0, min_revenue_share
        )
        itemsets = grow_itemsets(baskets, floor, search=RevenueSearch(min_revenue))
    return itemsets.filter(col("revenue_cents") >= min_revenue)


def mine_constrained_itemsets(
    baskets: DataFrame,
    products: DataFrame,
    min_support: FractionLike,
    min_cents: int,
    max_cents: int,
    floor: int = 1,
) -> DataFrame:
    """Mine frequent multi-item itemsets of priced items from distinct categories, with ``total_cents`` in a range.

    The category and maximum price constraints are pushed into the search, so itemsets that violate them are
    never explored. Baskets with no eligible items still count toward the basket total.
    """
    eligible_products = stage(
        products.filter(
            col("category_id").isNotNull() & col("price_cents").between(1, max_cents)
        ).select("item_id", "category_id", "price_cents")
    )
    priced_baskets = (
        explode_baskets(baskets)
        .join(eligible_products.lookup(), "item_id")
        .groupBy("basket_id")
        .agg(
            collect_list(struct("item_id", "price_cents", "category_id")).alias("cells")
        )
        .select(
            "basket_id",
            "cells.item_id",
            "cells.price_cents",
            "cells.category_id",
            lit(max_cents).cast("long"),
        )
        .toDF("basket_id", "items", "prices", "categories", "budget")
    )
    with cached(baskets), cached(priced_baskets):
        itemsets = grow_itemsets(
            priced_baskets,
            min_count(baskets.count(), min_support, floor),
            search=OfferSearch(),
        )
    return (
        itemsets.filter("k > 1")
        .withColumn("item_id", explode("items"))
        .join(eligible_products.lookup(), "item_id")
        .groupBy(*itemsets.columns)
        .agg(F.sum("price_cents").alias("total_cents"))
        .filter(col("total_cents") >= min_cents)
    )


def mine_shopper_supported_itemsets(
    baskets: DataFrame, min_support: FractionLike, floor: int = 1
) -> DataFrame:
    """Mine itemsets bought in a single basket by at least ``min_support`` of shoppers. Requires ``shopper_id``.

    The search prunes on distinct shoppers rather than baskets, so one shopper's repeat purchases do not expand it.
    """
    with cached(baskets.filter(col("shopper_id").isNotNull())) as shopper_baskets:
        n_shoppers = shopper_baskets.select("shopper_id").distinct().count()
        return grow_itemsets(
            shopper_baskets,
            min_count(n_shoppers, min_support, floor),
            search=ShopperSearch(),
        )
