"""Level-wise (Apriori) mining of frequent itemsets, one itemset size at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    size,
    when,
)

from cartloom.operators.baskets import (
    frequent_items,
    item_supports,
    keep_items,
    deduplicate_baskets,
)
from cartloom.operators.candidates import find_frequent_candidates, generate_candidates
from cartloom.operators.subsets import explode_basket_subsets, count_frequent_subsets
from cartloom.staging import StagedFrame, checkpoint, stage


def mine_levels(
    baskets: DataFrame,
    min_count: int,
    *,
    max_size: int | None = None,
    finished: Sequence[DataFrame] = (),
    save: Callable[[DataFrame], DataFrame] = lambda level: level,
) -> DataFrame:
    """Mine all frequent itemsets with Apriori, using only built-in operators. Stops at the first empty level.

    Items that are no longer in any frequent itemset are pruned from the baskets and the resulting duplicate
    baskets are merged, so later levels read only a small part of the input.

    :param finished: previously computed levels of sizes 1, 2, ..., which are not mined again.
    :param save: callback that persists each new level for later runs and returns the persisted DataFrame.
    """
    if finished:
        levels = list(finished)
        n_items = None
        last_level = _checkpoint_with_item_count(finished[-1], len(finished))
    else:
        supports = stage(
            item_supports(baskets),
            n_items=count(when(col("support_count") >= min_count, 1)),
        )
        last_level = replace(supports, frame=frequent_items(supports.frame, min_count))
        levels = [save(last_level.frame)]
        n_items = supports.n_rows
    while len(levels) != max_size and last_level.totals["n_items"]:
        k = len(levels) + 1
        baskets = baskets.filter(size("items") >= k)
        if last_level.totals["n_items"] != n_items:
            remaining_items = last_level.lookup(
                last_level.frame.select(explode("items").alias("item_id")).distinct()
            )
            baskets = checkpoint(
                deduplicate_baskets(
                    keep_items(baskets, remaining_items).filter(size("items") >= k)
                )
            )
            n_items = last_level.totals["n_items"]
        if k == 2:
            # Every pair of frequent items is a candidate, so candidate generation would prune nothing.
            level = count_frequent_subsets(
                explode_basket_subsets(baskets, k, longest=n_items), min_count
            )
        else:
            level = find_frequent_candidates(
                baskets,
                generate_candidates(last_level.frame),
                min_count,
                longest=n_items,
            )
        last_level = _checkpoint_with_item_count(level, k)
        levels.append(save(last_level.frame))
    return reduce(DataFrame.unionByName, levels)


def _checkpoint_with_item_count(level: DataFrame, k: int) -> StagedFrame:
    """Checkpoint a level and count its distinct items in the same pass."""
    items_by_position = [collect_set(get("items", position)) for position in range(k)]
    return stage(level, n_items=size(array_distinct(concat(*items_by_position))))
