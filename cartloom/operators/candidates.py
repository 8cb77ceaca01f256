"""Level-wise candidate generation, pruning and counting for Apriori (Agrawal and Srikant, 1994)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    col,
    concat,
    element_at,
    explode,
    lit,
    size,
)

from cartloom.functions.itemsets import itemset_prefix
from cartloom.operators.containment import match_itemsets
from cartloom.operators.subsets import count_frequent_subsets
from cartloom.operators.tiles import tiled_self_join


def leave_one_out(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per item, with that item in ``left_out`` and the rest in ``subset``."""
    return itemsets.withColumn("left_out", explode("items")).withColumn(
        "subset", array_remove("items", col("left_out"))
    )


def join_candidates(frequent: DataFrame) -> DataFrame:
    """Return the union of each pair of itemsets that differ only in their last item. Input sizes may be mixed."""
    keyed_itemsets = frequent.select(
        itemset_prefix("items").alias("prefix"), element_at("items", -1).alias("last")
    )
    items = concat("prefix", array("smaller", "larger"))
    return tiled_self_join(keyed_itemsets, ["prefix"], "last").select(
        items.alias("items"), size(items).alias("k")
    )


def prune_candidates(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the distinct candidates whose subsets of size ``k - 1`` are all frequent or empty."""
    frequent_subsets = frequent.select(
        col("items").alias("subset"), lit(True).alias("is_frequent")
    )
    return (
        leave_one_out(candidates.select("items"))
        .join(frequent_subsets, "subset", "left")
        .groupBy("items")
        .agg(
            bool_and(col("is_frequent").isNotNull() | (size("subset") == 0)).alias(
                "survives"
            )
        )
        .filter("survives")
        .select("items", size("items").alias("k"))
    )


def generate_candidates(frequent: DataFrame) -> DataFrame:
    """Generate candidates of size ``k + 1`` from frequent itemsets using the Apriori join and prune steps."""
    return prune_candidates(join_candidates(frequent), frequent)


def filter_eligible_baskets(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the baskets large enough to contain a candidate, adding the smallest candidate size as ``k``."""
    min_size = candidates.agg(F.min("k")).first()[0]
    return baskets.withColumn("k", lit(min_size).cast("int")).filter(
        size("items") >= col("k")
    )


def find_frequent_candidates(
    baskets: DataFrame, candidates: DataFrame, min_count: int, longest: float = math.inf
) -> DataFrame:
    """Return the distinct candidates contained in at least ``min_count`` baskets, with their ``support_count``."""
    distinct_candidates = (
        candidates.select("items").distinct().withColumn("k", size("items"))
    )
    return count_frequent_subsets(
        match_itemsets(baskets.drop("k"), distinct_candidates, longest=longest),
        min_count,
    )
