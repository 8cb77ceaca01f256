"""Mine closed itemsets, maximal itemsets and minimal generators without enumerating all frequent itemsets.

The search does not branch on items implied by an itemset (see :class:`ClosureSearch`), so baskets sharing 40
items produce 40 nodes rather than 2^40. Nodes contained in the same baskets have the same closure. They are grouped
by their *signature*: the support count plus sums of basket ID hashes, which together provide over 100 bits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    flatten,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
    xxhash64,
)

from cartloom.functions.aggregates import weighted_basket_count
from cartloom.functions.itemsets import itemset_prefix
from cartloom.functions.thresholds import FractionLike, checked_support, min_count
from cartloom.operators.candidates import leave_one_out
from cartloom.operators.containment import match_itemsets
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.searches import ClosureSearch
from cartloom.staging import cached, checkpoint

_HASH_SUM_COLUMNS = ("hash_sum_0", "hash_sum_1", "hash_sum_2")
# The hashes are signed, so their sums grow with the square root of the count and fit in 64 bits for 2^44 baskets.
_HASH_BITS = 38


class Closures(NamedTuple):
    """Result of a closure search: the search tree nodes and the minimum support count."""

    nodes: DataFrame
    """Columns: ``items``, ``signature``, ``support_count``, ``span`` (items plus implied items) and ``is_leaf``."""

    min_count: int

    def closed(self) -> DataFrame:
        """Return frequent itemsets with no superset of equal support. All other supports can be derived from these."""
        return _select_itemset_columns(self._classes())

    def maximal(self) -> DataFrame:
        """Return frequent itemsets with no frequent superset: the leaf closures not contained in any other leaf."""
        leaves = checkpoint(_select_itemset_columns(self._classes().filter("is_leaf")))
        leaf_baskets = leaves.select(xxhash64("items").alias("basket_id"), "items")
        subsumed = match_itemsets(
            leaf_baskets, leaves.select("items"), size("basket") > size("items")
        )
        return leaves.join(subsumed.select("items").distinct(), "items", "left_anti")

    def generators(self) -> DataFrame:
        """Return frequent itemsets with lower support than all their proper subsets, along with their ``closure``.

        Generators and their subsets are all nodes, so a node qualifies if each (k-1)-subset is a higher-support node.
        """
        nodes = self.nodes.select(
            "items", size("items").alias("k"), "support_count", "signature"
        )
        subset_supports = nodes.select(
            col("items").alias("subset"), col("support_count").alias("subset_count")
        )
        multi_item_generators = (
            leave_one_out(nodes.filter("k > 1"))
            .join(subset_supports, "subset")
            .filter(col("subset_count") > col("support_count"))
            .groupBy(*nodes.columns)
            .count()
            .filter(col("count") == col("k"))
        )
        closures = self._classes().select("signature", col("items").alias("closure"))
        return (
            nodes.filter("k = 1")
            .union(multi_item_generators.drop("count"))
            .join(closures, "signature")
            .drop("signature")
        )

    def _classes(self) -> DataFrame:
        """Return one equivalence class per signature, with its closure (the longest node span) in ``items``."""
        return self.nodes.groupBy("signature", "support_count").agg(
            max_by("span", size("span")).alias("items"),
            bool_and("is_leaf").alias("is_leaf"),
        )


def mine_closures(
    baskets: DataFrame, min_support: FractionLike, floor: int = 1
) -> Closures:
    """Run the closure search. The result exposes closed itemsets, maximal itemsets and minimal generators."""
    checked_support(min_support)
    hashes = [
        shiftright(xxhash64(lit(name), "basket_id"), 64 - _HASH_BITS)
        for name in _HASH_SUM_COLUMNS
    ]
    with cached(baskets):
        threshold = min_count(
            baskets.agg(weighted_basket_count(baskets)).first()[0], min_support, floor
        )
        hashed_baskets = baskets.withColumns(dict(zip(_HASH_SUM_COLUMNS, hashes)))
        paths = grow_itemsets(
            hashed_baskets,
            threshold,
            search=ClosureSearch(*_HASH_SUM_COLUMNS),
            as_paths=True,
        )

    is_implied = col("support_count") == col("parent_count")
    children = paths.groupBy(itemset_prefix("items").alias("ancestor")).agg(
        collect_list(when(is_implied, element_at("items", -1))).alias("implied"),
        bool_or(~is_implied).alias("goes_on"),
    )
    nodes = (
        paths.filter(~is_implied)
        .withColumn("depth", explode(sequence(lit(1), "k")))
        .withColumn("ancestor", F.slice("items", 1, col("depth")))
        .join(children, "ancestor", "left")
        .groupBy(
            "items",
            "support_count",
            array("support_count", *_HASH_SUM_COLUMNS).alias("signature"),
        )
        .agg(
            flatten(collect_list("implied")).alias("implied"),
            (count_if(col("goes_on") & (col("depth") == col("k"))) == 0).alias(
                "is_leaf"
            ),
        )
        .withColumns(
            {
                "items": sort_array("items"),
                "span": sort_array(concat("items", "implied")),
            }
        )
    )
    return Closures(checkpoint(nodes.drop("implied")), threshold)


def _select_itemset_columns(df: DataFrame) -> DataFrame:
    return df.select("items", size("items").alias("k"), "support_count")
