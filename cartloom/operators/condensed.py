"""Condensed representations of a complete set of frequent itemsets.

Support is anti-monotone, so each itemset only needs to be compared with those one item larger or smaller.
This allows an equi-join instead of a quadratic comparison against all supersets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, concat, sort_array

from cartloom.functions.thresholds import FractionLike
from cartloom.operators.baskets import frequent_items, item_supports
from cartloom.operators.candidates import generate_candidates, leave_one_out
from cartloom.operators.containment import count_itemsets
from cartloom.operators.mining import mine_baskets
from cartloom.staging import cached, checkpoint

_CLOSURE_JOIN_KEYS = ["items", "support_count"]


def _frequent_extensions(frequent: DataFrame) -> DataFrame:
    """Return each frequent one-item extension as the base ``items``, the ``added`` item and the extension's support."""
    return leave_one_out(frequent.filter("k > 1")).select(
        col("subset").alias("items"), col("left_out").alias("added"), "support_count"
    )


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Return the itemsets with no superset of equal support. All other supports can be derived from these."""
    return frequent.join(
        _frequent_extensions(frequent), _CLOSURE_JOIN_KEYS, "left_anti"
    ).select(*frequent.columns)


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Return the itemsets with no frequent superset."""
    return frequent.join(_frequent_extensions(frequent), "items", "left_anti")


def minimal_generators(frequent: DataFrame) -> DataFrame:
    """Return the itemsets with lower support than all their proper subsets, along with their ``closure``."""
    subset_supports = frequent.select(col("items").alias("subset"), "support_count")
    redundant = leave_one_out(frequent.filter("k > 1")).join(
        subset_supports, ["subset", "support_count"], "left_semi"
    )
    implied = (
        _frequent_extensions(frequent)
        .groupBy(*_CLOSURE_JOIN_KEYS)
        .agg(collect_list("added").alias("implied"))
    )
    return (
        frequent.join(redundant, "items", "left_anti")
        .join(implied, _CLOSURE_JOIN_KEYS, "left")
        .select(
            *frequent.columns,
            coalesce(sort_array(concat("items", "implied")), "items").alias("closure"),
        )
    )


def negative_border(baskets: DataFrame, min_support: FractionLike) -> DataFrame:
    """Return the infrequent itemsets whose proper subsets are all frequent, with their support (possibly 0).

    No other itemset can become frequent before one of these does.
    """
    with cached(baskets):
        result = mine_baskets(baskets, min_support)
        infrequent_items = frequent_items(item_supports(baskets), 1).filter(
            col("support_count") < result.min_count
        )
        infrequent_candidates = checkpoint(
            generate_candidates(result.itemsets).join(
                result.itemsets, "items", "left_anti"
            )
        )
        return checkpoint(
            infrequent_items.unionByName(count_itemsets(baskets, infrequent_candidates))
        )
