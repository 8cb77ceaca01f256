"""Itemset comparisons across basket segments such as stores, months, contexts and labels."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from cartloom.functions.thresholds import (
    FractionLike,
    min_count,
    min_count_column,
    ratio_at_least,
    multiply_counts,
)
from cartloom.operators.containment import match_itemsets
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.mining import mine_baskets
from cartloom.operators.searches import SupportSearch
from cartloom.staging import cached, checkpoint


def mine_segments(
    baskets: DataFrame,
    segment_col: str,
    min_support: FractionLike,
    floor: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Mine frequent itemsets for each value of ``segment_col``; ``scope_baskets`` is the segment's basket count.

    All segments are mined in a single run. Work is partitioned by segment and item, so a large segment is
    distributed across the cluster. Baskets with a null segment are ignored.
    """
    threshold = min_count_column("scope_baskets", min_support, floor)
    with cached(baskets):
        return grow_itemsets(
            baskets.filter(col(segment_col).isNotNull()),
            threshold,
            by=[segment_col],
            max_size=max_size,
        )


def mine_local_itemsets(
    baskets: DataFrame, segment_col: str, min_support: FractionLike, floor: int = 1
) -> DataFrame:
    """Run :func:`mine_segments` and flag itemsets that are infrequent over all segments combined as ``local_only``."""
    with cached(baskets.filter(col(segment_col).isNotNull())) as segmented_baskets:
        local_itemsets = mine_segments(
            segmented_baskets, segment_col, min_support, floor
        )
        global_itemsets = mine_baskets(
            segmented_baskets, min_support, floor=floor
        ).itemsets
    global_flags = global_itemsets.select("items", lit(False).alias("local_only"))
    return local_itemsets.join(global_flags, "items", "left").fillna(
        True, ["local_only"]
    )


def compute_itemset_trends(
    baskets: DataFrame, period_col: str, min_support: FractionLike, floor: int = 1
) -> DataFrame:
    """Compute support in every non-empty period for each itemset that is frequent in at least one period."""
    with cached(
        baskets.filter(col(period_col).isNotNull()).select(
            "basket_id", "items", period_col
        )
    ) as dated_baskets:
        tracked_itemsets = (
            mine_segments(dated_baskets, period_col, min_support, floor)
            .select("items", "k")
            .distinct()
        )
        counts = (
            match_itemsets(dated_baskets, tracked_itemsets)
            .groupBy(period_col, "items")
            .agg(count("*").alias("support_count"))
        )
        # The collected list has one entry per period, so it does not grow with data volume.
        period_sizes = (
            dated_baskets.groupBy(period_col)
            .agg(count("*").alias("scope_baskets"))
            .select(collect_list(struct("*")))
        )
        itemset_periods = tracked_itemsets.withColumn(
            "calendar", period_sizes.scalar()
        ).select("items", "k", inline("calendar"))
        trends = itemset_periods.join(counts, [period_col, "items"], "left").fillna(
            0, ["support_count"]
        )
        threshold = min_count_column("scope_baskets", min_support, floor)
        return checkpoint(
            trends.withColumn("is_frequent", col("support_count") >= threshold)
        )


def mine_contrast_itemsets(
    baskets: DataFrame,
    is_target: Column,
    min_support: FractionLike,
    floor: int = 1,
    *,
    of_all: bool = False,
) -> DataFrame:
    """Mine itemsets that are frequent in the target baskets, counting them in the other baskets in the same run.

    The result has ``target_count`` and ``other_count``, plus the group sizes ``n_target`` and ``n_other``.
    ``min_support`` is relative to the target baskets, or to both groups if ``of_all`` is set.
    Baskets for which ``is_target`` is null are excluded from both groups.
    """
    weights = [
        is_target.cast("long").alias("target_count"),
        (~is_target).cast("long").alias("other_count"),
    ]
    labelled_baskets = baskets.filter(is_target.isNotNull()).select(
        "basket_id", "items", *weights
    )
    with cached(labelled_baskets):
        n_total, n_target = labelled_baskets.agg(
            count("*"), count_if(col("target_count") == 1)
        ).first()
        threshold = min_count(n_total if of_all else n_target, min_support, floor)
        itemsets = grow_itemsets(
            labelled_baskets,
            threshold,
            search=SupportSearch("target_count", "other_count"),
        )
    return itemsets.withColumns(
        {"n_target": lit(n_target), "n_other": lit(n_total - n_target)}
    )


def mine_emerging_itemsets(
    baskets: DataFrame,
    is_new: Column,
    min_support: FractionLike,
    min_growth: FractionLike,
    floor: int = 1,
) -> DataFrame:
    """Mine itemsets frequent in the new baskets whose relative support is at least ``min_growth`` times the old one.

    ``growth`` is null for itemsets that do not occur in any old basket (Dong and Li, 1999).
    """
    scaled_new_support = multiply_counts("target_count", "n_other")
    scaled_old_support = multiply_counts("other_count", "n_target")
    return (
        mine_contrast_itemsets(baskets, is_new, min_support, floor)
        .filter(ratio_at_least(scaled_new_support, scaled_old_support, min_growth))
        .select(
            "items",
            "k",
            col("other_count").alias("old_count"),
            col("target_count").alias("new_count"),
            try_divide(scaled_new_support.cast("double"), scaled_old_support).alias(
                "growth"
            ),
        )
    )


def mine_return_rules(
    baskets: DataFrame,
    min_support: FractionLike,
    min_lift: FractionLike,
    floor: int = 1,
) -> DataFrame:
    """Mine itemsets whose baskets are ``returned`` at ``min_lift`` or more times the rate of all labelled baskets.

    Returned baskets containing the itemset must account for at least ``min_support`` of all labelled baskets.
    """
    support = col("target_count") + col("other_count")
    n_baskets = col("n_target").cast("long") + col("n_other")
    observed = multiply_counts("target_count", n_baskets)
    expected = multiply_counts(support, "n_target")
    return (
        mine_contrast_itemsets(
            baskets, col("returned"), min_support, floor, of_all=True
        )
        .filter(ratio_at_least(observed, expected, min_lift))
        .select(
            "items",
            "k",
            support.alias("support_count"),
            col("target_count").alias("returned_count"),
            (col("target_count") / support).alias("confidence"),
            (observed.cast("double") / expected).alias("lift"),
        )
    )


def mine_context_rules(
    baskets: DataFrame,
    attribute_cols: Sequence[str],
    min_support: FractionLike,
    min_lift: FractionLike,
    floor: int = 1,
) -> DataFrame:
    """Mine itemsets whose relative support in a context is at least ``min_lift`` times their overall support.

    A context is a combination of values for one or more attribute columns, e.g. ``channel=web;time=morning``. Its
    baskets containing the itemset must account for at least ``min_support`` of all baskets with no null attributes.
    """
    with cached(
        baskets.dropna(subset=list(attribute_cols)).select(
            "basket_id", "items", *attribute_cols
        )
    ) as valid_baskets:
        mined = mine_baskets(valid_baskets, min_support, floor=floor)
        global_itemsets = mined.itemsets.withColumnRenamed(
            "support_count", "overall_count"
        )
        counts = _count_by_context(
            match_itemsets(valid_baskets, global_itemsets),
            attribute_cols,
            global_itemsets.columns,
            "support_count",
        )
        context_sizes = _count_by_context(
            valid_baskets, attribute_cols, [], "context_baskets"
        )
        observed = multiply_counts("support_count", mined.n_baskets)
        expected = multiply_counts("context_baskets", "overall_count")
        return checkpoint(
            counts.filter(col("support_count") >= mined.min_count)
            .join(context_sizes, ["values", "context"])
            .filter(ratio_at_least(observed, expected, min_lift))
            .select(
                "context",
                "items",
                "k",
                "support_count",
                (observed.cast("double") / expected).alias("lift"),
            )
        )


def _count_by_context(
    df: DataFrame, attribute_cols: Sequence[str], keys: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows by key and context, pre-aggregating at the finest grain so grouping sets expand only the counts."""
    grouping_sets = [
        [*keys, *context_cols]
        for n in range(len(attribute_cols))
        for context_cols in combinations(attribute_cols, n + 1)
    ]
    context = concat_ws(
        ";", *(concat(lit(f"{attribute}="), attribute) for attribute in attribute_cols)
    )
    return (
        df.groupBy(*keys, *attribute_cols)
        .count()
        .groupingSets(grouping_sets, *keys, *attribute_cols)
        .agg(F.sum("count").alias(count_col))
        .select(
            *keys,
            struct(*attribute_cols).alias("values"),
            context.alias("context"),
            count_col,
        )
    )
