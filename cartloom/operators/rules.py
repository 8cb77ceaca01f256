"""Association rule generation from frequent itemsets, plus rule pruning, backtesting and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bit_get,
    bool_and,
    call_function,
    col,
    desc,
    explode,
    get,
    lit,
    sequence,
    size,
    try_divide,
)

from cartloom.functions.thresholds import (
    FractionLike,
    validate_confidence,
    ratio_at_least,
    multiply_counts,
)
from cartloom.operators.candidates import leave_one_out
from cartloom.operators.containment import match_itemsets
from cartloom.operators.mining import Mined
from cartloom.operators.ranking import top_n_per_group
from cartloom.operators.segments import mine_contrast_itemsets


def _explode_proper_subsets(
    df: DataFrame, items_col: str, output_col: str
) -> DataFrame:
    """Explode each row into one row per non-empty proper subset of its frequent itemset.

    Every subset of a frequent itemset is also frequent, so the subsets of a row never outnumber the mined itemsets.
    """
    max_mask = call_function("shiftleft", lit(1).cast("long"), size(items_col)) - 2
    return (
        df.filter(size(items_col) > 1)
        .withColumn("mask", explode(sequence(lit(1), max_mask)))
        .withColumn(
            output_col,
            F.filter(items_col, lambda _, index: bit_get("mask", index) == 1),
        )
        .drop("mask")
    )


def _alias_supports(itemsets: DataFrame, side: str) -> DataFrame:
    return itemsets.select(
        col("items").alias(side), col("support_count").alias(f"{side}_count")
    )


def association_rules(mined: Mined, min_confidence: FractionLike) -> DataFrame:
    """Return every ``antecedent``/``consequent`` split of a frequent itemset that meets ``min_confidence``.

    ``conviction`` is null for rules with a confidence of 1.
    """
    validate_confidence(min_confidence)
    confidence = col("support_count") / col("antecedent_count")
    failure_rate = (col("antecedent_count") - col("support_count")) / col(
        "antecedent_count"
    )
    base_rate = col("consequent_count") / mined.n_baskets
    return (
        _explode_proper_subsets(mined.itemsets, "items", "antecedent")
        .join(_alias_supports(mined.itemsets, "antecedent"), "antecedent")
        .filter(ratio_at_least("support_count", "antecedent_count", min_confidence))
        .withColumn("consequent", array_except("items", "antecedent"))
        .join(_alias_supports(mined.itemsets, "consequent"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "support_count",
            confidence.alias("confidence"),
            (confidence / base_rate).alias("lift"),
            try_divide(1 - base_rate, failure_rate).alias("conviction"),
        )
    )


def generate_single_item_rules(
    mined: Mined, min_confidence: FractionLike = 0, min_lift: FractionLike = 0
) -> DataFrame:
    """Return rules from an ``antecedent`` to one ``item_id``, with support counts for the rule and for each side."""
    validate_confidence(min_confidence)
    item_counts = mined.level(1).select(
        get("items", 0).alias("item_id"), col("support_count").alias("item_count")
    )
    observed = multiply_counts("support_count", mined.n_baskets)
    expected = multiply_counts("antecedent_count", "item_count")
    return (
        leave_one_out(mined.itemsets.filter("k > 1"))
        .select(
            col("subset").alias("antecedent"),
            col("left_out").alias("item_id"),
            "support_count",
        )
        .join(_alias_supports(mined.itemsets, "antecedent"), "antecedent")
        .filter(ratio_at_least("support_count", "antecedent_count", min_confidence))
        .join(item_counts, "item_id")
        .filter(ratio_at_least(observed, expected, min_lift))
        .withColumn("confidence", col("support_count") / col("antecedent_count"))
    )


def find_productive_rules(mined: Mined, min_improvement: FractionLike) -> DataFrame:
    """Return rules whose confidence exceeds that of every sub-rule by at least ``min_improvement``.

    A sub-rule predicts the same item from a proper subset of the antecedent. This includes the empty
    antecedent, whose confidence is the item's relative support (Bayardo, Agrawal and Gunopulos, 1999).
    """

    def improves_on(baseline_support: str, baseline_total: str | int) -> Column:
        scaled_improvement = multiply_counts(
            "support_count", baseline_total
        ) - multiply_counts(baseline_support, "antecedent_count")
        return ratio_at_least(
            scaled_improvement,
            multiply_counts("antecedent_count", baseline_total),
            min_improvement,
        )

    rules = generate_single_item_rules(mined)
    sub_rules = rules.select(
        "item_id",
        col("antecedent").alias("simpler"),
        col("support_count").alias("hits"),
        col("antecedent_count").alias("tries"),
    )
    candidates = rules.filter(improves_on("item_count", mined.n_baskets))
    comparisons = (
        _explode_proper_subsets(candidates, "antecedent", "simpler")
        .join(sub_rules, ["item_id", "simpler"])
        .drop("simpler")
        .unionByName(
            candidates.withColumns(
                {"hits": col("item_count"), "tries": lit(mined.n_baskets)}
            )
        )
    )
    return (
        comparisons.groupBy("antecedent", "item_id", "support_count", "confidence")
        .agg(
            F.min(col("confidence") - col("hits") / col("tries")).alias("improvement"),
            bool_and(improves_on("hits", "tries")).alias("is_productive"),
        )
        .filter("is_productive")
        .drop("is_productive")
    )


def backtest_rules(
    baskets: DataFrame,
    is_training: Column,
    min_support: FractionLike,
    min_confidence: FractionLike,
    floor: int = 1,
) -> DataFrame:
    """Mine single-item rules from the training baskets and count how often they fire and hit in the test baskets."""
    validate_confidence(min_confidence)
    itemsets = mine_contrast_itemsets(baskets, is_training, min_support, floor)
    antecedents = itemsets.select(
        col("items").alias("subset"),
        col("target_count").alias("train_fired"),
        col("other_count").alias("test_fired"),
    )
    return (
        leave_one_out(itemsets.filter("k > 1"))
        .join(antecedents, "subset")
        .filter(ratio_at_least("target_count", "train_fired", min_confidence))
        .select(
            col("subset").alias("antecedent"),
            col("left_out").alias("item_id"),
            col("target_count").alias("train_count"),
            (col("target_count") / col("train_fired")).alias("train_confidence"),
            "test_fired",
            col("other_count").alias("test_hits"),
            try_divide("other_count", "test_fired").alias("test_confidence"),
        )
    )


def suggest_items(baskets: DataFrame, rules: DataFrame, limit: int) -> DataFrame:
    """Recommend up to ``limit`` items not already in each basket, ranked by single-item rule confidence."""
    antecedents = rules.select(
        col("antecedent").alias("items"), "item_id", "confidence"
    )
    is_missing = ~array_contains("basket", col("item_id"))
    suggestions = (
        match_itemsets(baskets.select("basket_id", "items"), antecedents, is_missing)
        .groupBy("basket_id", "item_id")
        .agg(F.max("confidence").alias("confidence"))
    )
    top_suggestions = top_n_per_group(
        suggestions, "basket_id", limit, desc("confidence"), "item_id"
    )
    return top_suggestions.select("basket_id", "rank", "item_id", "confidence")
