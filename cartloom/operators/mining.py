"""Frequent itemset mining with a relative minimum support."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, sort_array

from cartloom.functions.aggregates import weighted_basket_count
from cartloom.functions.thresholds import FractionLike, checked_support, min_count
from cartloom.operators.baskets import build_baskets, deduplicate_baskets
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.levels import mine_levels
from cartloom.staging import cached, checkpoint


class Mined(NamedTuple):
    """Frequent itemsets with the total basket count and the minimum support count used to mine them."""

    itemsets: DataFrame
    n_baskets: int
    min_count: int

    def level(self, k: int) -> DataFrame:
        """Return the itemsets of exactly ``k`` items."""
        return self.itemsets.filter(col("k") == k)


def _mllib_fp_growth(
    baskets: DataFrame, threshold: int, *, max_size: int | None
) -> DataFrame:
    # MLlib converts minSupport back to a count in floating point; subtracting 0.5 makes it round up to the exact threshold.
    min_support = (threshold - 0.5) / max(baskets.count(), threshold)
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets)
    itemsets = model.freqItemsets.filter(col("freq") >= threshold).select(
        sort_array("items").alias("items"),
        size("items").alias("k"),
        col("freq").alias("support_count"),
    )
    return checkpoint(itemsets.filter(col("k") <= max_size) if max_size else itemsets)


METHODS = {
    "growth": grow_itemsets,
    "levelwise": mine_levels,
    "fpgrowth": _mllib_fp_growth,
}


def mine_baskets(
    baskets: DataFrame,
    min_support: FractionLike,
    *,
    floor: int = 1,
    max_size: int | None = None,
    method: str = "growth",
    few_items: bool = False,
) -> Mined:
    """Mine the itemsets that occur in at least ``min_support`` of the baskets and in at least ``floor`` baskets.

    All methods return the same rows:

    * ``growth`` bounds the work per task and needs the fewest passes;
    * ``levelwise`` is Apriori, which needs no Python on the executors but makes one pass per itemset size;
    * ``fpgrowth`` is MLlib's FP-Growth, which builds the tree of all baskets with a given item in a single task.

    Set ``few_items`` for low-cardinality items, such as brands or departments, where most baskets are duplicates.
    Duplicates are then merged first, as MLlib's FP-trees already do, which greatly reduces the data to mine.
    """
    checked_support(min_support)
    if max_size is not None and max_size < 1:
        raise ValueError(f"an itemset has at least one item, got a size of {max_size}")
    if method not in METHODS:
        raise ValueError(
            f"the method must be one of {', '.join(METHODS)}, got {method!r}"
        )
    if few_items and method != "fpgrowth":
        baskets = deduplicate_baskets(baskets)
    with cached(baskets):
        n_baskets = baskets.agg(weighted_basket_count(baskets)).first()[0]
        threshold = min_count(n_baskets, min_support, floor)
        return Mined(
            METHODS[method](baskets, threshold, max_size=max_size), n_baskets, threshold
        )


def frequent_itemsets(
    basket_items: DataFrame, min_support: FractionLike, **options
) -> DataFrame:
    """Mine frequent itemsets from any DataFrame with a ``basket_id`` and an integer or string ``item_id``.

    ``options`` are passed to :func:`mine_baskets`.
    """
    return mine_baskets(build_baskets(basket_items), min_support, **options).itemsets
