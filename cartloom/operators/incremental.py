"""Incremental updates of a mining result from changed baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from cartloom.functions.thresholds import FractionLike, min_count
from cartloom.operators.baskets import explode_baskets, keep_items
from cartloom.operators.candidates import generate_candidates
from cartloom.operators.containment import match_itemsets
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.mining import Mined
from cartloom.operators.pairs import count_pairs
from cartloom.operators.searches import SupportSearch
from cartloom.staging import cached, checkpoint, lookup, stage


def update_itemsets(
    stored: Mined, baskets: DataFrame, changes: DataFrame, min_support: FractionLike
) -> Mined:
    """Return every itemset frequent before or after the changes, with ``old_count``, ``new_count`` and ``status``.

    :param stored: the frequent itemsets of ``baskets``.
    :param changes: one row per changed basket, with its ``previous_items`` and ``items``; either may be empty.

    Stored counts are updated from the changed baskets alone. An itemset can become frequent only if the
    support of some itemset on the negative border of the stored result rose by more than the threshold did
    (Cheung et al., 1996). Only baskets containing such a border itemset are re-mined; if there is none, the
    old baskets are not read at all. If the threshold has decreased, any itemset may become frequent, so all
    baskets are re-mined. That also recounts the itemsets that remain frequent, so deltas are then applied
    only to those that drop out.
    """
    # If the baskets are also partitioned by basket_id, the miner can read both inputs without another shuffle.
    with cached(
        changes.select("basket_id", "previous_items", "items").repartition("basket_id")
    ) as changes:
        n_created, n_deleted = changes.agg(
            count_if(size("previous_items") == 0), count_if(size("items") == 0)
        ).first()
        n_baskets = stored.n_baskets + n_created - n_deleted
        threshold = min_count(n_baskets, min_support)

        search = SupportSearch("new_count", "old_count")
        delta_rows = _build_delta_rows(changes)
        weighted_baskets = baskets.select(
            "basket_id", *_weighted_item_columns("items", old=1, new=1)
        ).union(delta_rows)
        needed_gain = threshold - stored.min_count + 1
        if needed_gain < 1:
            with cached(baskets):
                mined_itemsets = grow_itemsets(
                    weighted_baskets, threshold, search=search
                )
            dropped_itemsets = checkpoint(
                stored.itemsets.join(
                    lookup(mined_itemsets.select("items")), "items", "left_anti"
                )
            )
            counts = _apply_support_deltas(
                dropped_itemsets,
                _compute_support_deltas(delta_rows, dropped_itemsets.filter("k > 1")),
            ).unionByName(mined_itemsets)
        else:
            support_deltas = checkpoint(
                _compute_support_deltas(
                    delta_rows, select_tracked_itemsets(stored, changes, needed_gain)
                )
            )
            border_candidates = stage(
                support_deltas.filter(col("gain") >= needed_gain).join(
                    stored.itemsets, "items", "left_anti"
                )
            )
            counts = _apply_support_deltas(stored.itemsets, support_deltas)
            if border_candidates.n_rows:
                with cached(
                    _filter_baskets_containing_any(
                        weighted_baskets, border_candidates.frame
                    )
                ) as matching_baskets:
                    mined_itemsets = grow_itemsets(
                        matching_baskets, threshold, search=search
                    )
                counts = counts.unionByName(
                    mined_itemsets.join(stored.itemsets, "items", "left_anti")
                )

        status = (
            when(col("old_count") < stored.min_count, "entered")
            .when(col("new_count") < threshold, "left")
            .otherwise("stayed")
        )
        return Mined(
            checkpoint(counts.withColumn("status", status)), n_baskets, threshold
        )


def select_tracked_itemsets(
    stored: Mined, changes: DataFrame, needed_gain: int
) -> DataFrame:
    """Return the ``items`` of stored itemsets with ``k > 1`` and of negative-border itemsets that may be frequent now.

    Every pair of frequent items is either stored or on the negative border, which is too many to enumerate.
    However, a pair's support cannot rise by more than the number of changed baskets that now contain it, so
    candidate pairs are mined from those baskets.
    """
    frequent_items = lookup(stored.level(1).select(get("items", 0).alias("item_id")))
    candidate_pairs = count_pairs(
        keep_items(changes.select("basket_id", "items"), frequent_items), needed_gain
    )
    pairs = candidate_pairs.select(array("item_a", "item_b").alias("items")).union(
        stored.level(2).select("items")
    )
    return pairs.distinct().union(
        generate_candidates(stored.itemsets.filter("k > 1")).select("items")
    )


def _weighted_item_columns(items_column: str, old: int, new: int) -> list[Column]:
    """Return ``items`` with its ``old_count`` and ``new_count`` weights, which also distinguish a basket's rows."""
    return [
        col(items_column).alias("items"),
        lit(old).alias("old_count"),
        lit(new).alias("new_count"),
    ]


def _build_delta_rows(changes: DataFrame) -> DataFrame:
    """Emit two rows per change: one retracts the previous items from the new counts, one adds the current items."""
    delta_structs = struct(
        *_weighted_item_columns("previous_items", old=0, new=-1)
    ), struct(*_weighted_item_columns("items", old=0, new=1))
    return changes.select("basket_id", inline(array(*delta_structs)))


def _apply_support_deltas(itemsets: DataFrame, support_deltas: DataFrame) -> DataFrame:
    """Return the itemsets with their stored support as ``old_count`` and that support plus ``gain`` as ``new_count``."""
    return itemsets.join(support_deltas, "items", "left").select(
        "items",
        "k",
        col("support_count").alias("old_count"),
        (col("support_count") + coalesce("gain", lit(0))).alias("new_count"),
    )


def _compute_support_deltas(delta_rows: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Compute the net change in support of single items and of the given multi-item itemsets."""
    item_deltas = explode_baskets(delta_rows).select(
        array("item_id").alias("items"), "new_count"
    )
    itemset_deltas = match_itemsets(delta_rows, itemsets.select("items")).select(
        "items", "new_count"
    )
    return (
        item_deltas.union(itemset_deltas)
        .groupBy("items")
        .agg(F.sum("new_count").alias("gain"))
    )


def _filter_baskets_containing_any(
    baskets: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Return the baskets that contain at least one of the itemsets. Other baskets are scanned but not shuffled."""
    matches = match_itemsets(
        baskets.withColumn("content", col("items")), itemsets.select("items")
    )
    return matches.drop("items").withColumnRenamed("content", "items").distinct()
