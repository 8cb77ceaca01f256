"""Co-occurrence counts, similarity and independence tests for item pairs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    reflect,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from cartloom.functions.thresholds import (
    FractionLike,
    to_fraction,
    min_count,
    ratio_at_least,
    ratio_at_most,
    multiply_counts,
)
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.mining import Mined
from cartloom.operators.ranking import top_n_per_group, with_global_row_number
from cartloom.staging import cached, choose_parallelism, stage


def count_pairs(
    baskets: DataFrame, threshold: int | Column, *, commonest_first: bool = False
) -> DataFrame:
    """Count the pairs ``item_a < item_b`` that reach ``threshold``, adding item supports ``count_a`` and ``count_b``.

    Pairs are counted per branch, as in :func:`grow_itemsets`, so the many pairs below the threshold are
    never materialized as rows.
    """
    with cached(baskets):
        itemsets = grow_itemsets(
            baskets, threshold, max_size=2, commonest_first=commonest_first
        )
    return with_item_counts(itemsets.filter("k = 2"), itemsets.filter("k = 1"))


def with_item_counts(pairs: DataFrame, singletons: DataFrame) -> DataFrame:
    """Flatten 2-itemsets into ``item_a``, ``item_b`` and ``support_count``, and join each item's support count."""
    item_counts = stage(
        singletons.select(get("items", 0).alias("item"), "support_count")
    )
    flat_pairs = pairs.select(
        get("items", 0).alias("item_a"),
        get("items", 1).alias("item_b"),
        "support_count",
    )
    for side in "ab":
        flat_pairs = flat_pairs.join(
            item_counts.lookup(item_counts.frame.toDF(f"item_{side}", f"count_{side}")),
            f"item_{side}",
        )
    return flat_pairs.select("item_a", "item_b", "support_count", "count_a", "count_b")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``item_id``, ``partner_id``, ``item_count`` and ``partner_count``."""
    directions = [
        struct(
            col(f"item_{side}").alias("item_id"),
            col(f"item_{partner_side}").alias("partner_id"),
            col(f"count_{side}").alias("item_count"),
            col(f"count_{partner_side}").alias("partner_count"),
        )
        for side, partner_side in ("ab", "ba")
    ]
    return pairs.select(inline(array(*directions)), "*").drop(
        "item_a", "item_b", "count_a", "count_b"
    )


def filter_by_similarity(
    pairs: DataFrame, min_similarity: FractionLike = 0
) -> DataFrame:
    """Keep the pairs whose Jaccard similarity is at least ``min_similarity``, adding it as ``similarity``."""
    union_count = col("count_a") + col("count_b") - col("support_count")
    similar_pairs = pairs.filter(
        ratio_at_least("support_count", union_count, min_similarity)
    )
    return similar_pairs.withColumn("similarity", col("support_count") / union_count)


def find_bought_together(baskets: DataFrame, min_shared: int, limit: int) -> DataFrame:
    """Return each item's ``limit`` most similar items among those sharing at least ``min_shared`` baskets with it."""
    partners = symmetrize_pairs(filter_by_similarity(count_pairs(baskets, min_shared)))
    top_partners = top_n_per_group(
        partners,
        "item_id",
        limit,
        desc("similarity"),
        desc("support_count"),
        "partner_id",
    )
    return top_partners.select(
        "item_id", "rank", "partner_id", "support_count", "similarity"
    )


def mine_frequent_item_pairs(
    baskets: DataFrame, min_support: FractionLike, floor: int = 1
) -> Mined:
    """Mine the frequent items and all pairs of them that co-occur in at least one basket.

    The number of frequent items is at most the mean basket size divided by ``min_support``, regardless of
    the number of baskets.
    """
    with cached(baskets):
        n_baskets = baskets.count()
        threshold = min_count(n_baskets, min_support, floor)
        # A frequent item's branch needs only one basket per pair; an infrequent item fails its own threshold.
        item_threshold = when(col("support_count") >= threshold, 1).otherwise(threshold)
        return Mined(
            grow_itemsets(baskets, item_threshold, max_size=2), n_baskets, threshold
        )


def _pairs_with_min_expected_count(
    baskets: DataFrame, min_support: FractionLike, min_expected: FractionLike
) -> DataFrame:
    """Return pairs of frequent items whose expected count under independence is at least ``min_expected``.

    Includes pairs that never co-occur.
    """
    mined = mine_frequent_item_pairs(baskets, min_support)
    candidate_pairs = _pairs_with_min_count_product(
        mined.level(1), to_fraction(min_expected) * mined.n_baskets
    )
    pairs = candidate_pairs.join(mined.level(2), "items", "left").fillna(
        0, ["support_count"]
    )
    expected_count = (
        multiply_counts("count_a", "count_b").cast("double") / mined.n_baskets
    )
    pair_counts = with_item_counts(pairs, mined.level(1))
    return pair_counts.withColumns(
        {"n_baskets": lit(mined.n_baskets), "expected_count": expected_count}
    )


def _pairs_with_min_count_product(
    frequent_items: DataFrame, min_product: Fraction
) -> DataFrame:
    """Return the pairs whose product of item counts is at least ``min_product``, without a cross join.

    With items sorted by count, an item's qualifying partners form a suffix of that order. The start of the
    suffix is found by sorting each item's required partner count together with the actual item counts.
    """
    spark = frequent_items.sparkSession
    count = col("support_count")
    ranked_items = stage(
        with_global_row_number(frequent_items.select(count, "items"), count, "items"),
        most=F.max(count),
    )
    # No product exceeds the square of the largest count, so capping the minimum does not change the result.
    capped_product = min(
        math.ceil(min_product), (ranked_items.totals["most"] or 0) ** 2 + 1
    )
    required_count = call_function(
        "div", multiply_counts(capped_product, 1) + count - 1, count
    )
    entries = (
        struct(n.alias("n"), lit(is_own).alias("is_own"))
        for n, is_own in ((required_count, False), (count, True))
    )
    count_entries = ranked_items.frame.select(
        col("items").alias("own"), col("place").alias("rank"), inline(array(*entries))
    )
    # Required counts decrease as rank increases, so an item's required count sorts after those of all later
    # items and after the actual counts that fall below it.
    start_rank = greatest(
        col("rank") + 1, col("place") - (ranked_items.n_rows - col("rank"))
    ).alias("first")
    start_ranks = (
        with_global_row_number(count_entries, "n", "is_own", desc("rank"))
        .filter(~col("is_own"))
        .select("own", "rank", start_rank)
    )
    partner_ranges = stage(
        start_ranks.filter(col("first") <= ranked_items.n_rows),
        n_pairs=F.sum(ranked_items.n_rows + 1 - col("first")),
    )
    return (
        partner_ranges.frame.repartition(
            choose_parallelism(spark, partner_ranges.totals["n_pairs"] or 0), "rank"
        )
        .select(
            "own", explode(sequence("first", lit(ranked_items.n_rows))).alias("place")
        )
        .join(ranked_items.lookup(), "place")
        .select(sort_array(concat("own", "items")).alias("items"))
    )


def find_substitute_pairs(
    baskets: DataFrame,
    min_support: FractionLike,
    min_expected: FractionLike,
    max_lift: FractionLike,
) -> DataFrame:
    """Find pairs of frequent items that co-occur at most ``max_lift`` times as often as expected under independence."""
    lift = col("support_count") / col("expected_count")
    return (
        _pairs_with_min_expected_count(baskets, min_support, min_expected)
        .filter(
            ratio_at_most(
                multiply_counts("support_count", "n_baskets"),
                multiply_counts("count_a", "count_b"),
                max_lift,
            )
        )
        .select(
            "item_a", "item_b", "support_count", "expected_count", lift.alias("lift")
        )
    )


def find_significant_pairs(
    baskets: DataFrame, min_support: FractionLike, false_discovery_rate: FractionLike
) -> DataFrame:
    """Find pairs of frequent items bought significantly ``together`` or ``apart``, by Pearson's chi-square test.

    Pairs with an expected count below one, and items that occur in every basket, are not tested.
    """
    n = col("n_baskets")
    a = col("count_a")
    b = col("count_b")
    scaled_residual = multiply_counts("support_count", n) - multiply_counts(a, b)
    chi_square = (
        n
        * scaled_residual.cast("double") ** 2
        / (
            multiply_counts(a, n - a).cast("double")
            * multiply_counts(b, n - b).cast("double")
        )
    )
    test_results = (
        _pairs_with_min_expected_count(baskets, min_support, 1)
        .filter((a < n) & (b < n))
        .select(
            "item_a",
            "item_b",
            "support_count",
            "expected_count",
            chi_square.alias("chi_square"),
            when(scaled_residual > 0, "together").otherwise("apart").alias("direction"),
        )
    )
    # Spark SQL has no erfc function, so use the one in Commons Math, which ships with Spark.
    erfc = reflect(
        lit("org.apache.commons.math3.special.Erf"),
        lit("erfc"),
        sqrt(col("chi_square") / 2),
    )
    return apply_benjamini_hochberg(
        test_results.withColumn("p_value", erfc.cast("double")), false_discovery_rate
    ).drop("p_value")


def apply_benjamini_hochberg(
    test_results: DataFrame, false_discovery_rate: FractionLike
) -> DataFrame:
    """Keep the rows whose ``p_value`` is significant under the Benjamini-Hochberg (1995) procedure."""
    fdr = float(to_fraction(false_discovery_rate))
    if not 0 < fdr <= 1:
        raise ValueError(
            f"the false discovery rate must lie in (0, 1], got {false_discovery_rate}"
        )
    staged = stage(test_results)
    ranked_p_values = with_global_row_number(
        staged.frame.select("p_value").filter(col("p_value") <= fdr), "p_value"
    )
    cutoff = ranked_p_values.filter(
        col("p_value") * staged.n_rows <= fdr * col("place")
    ).select(F.max("p_value"))
    return staged.frame.filter(col("p_value") <= cutoff.scalar())
