"""Item-to-item model (Deshpande and Karypis, 2004) for basket completion and shopper recommendations."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
)

from cartloom.functions.thresholds import min_count_column
from cartloom.operators.baskets import explode_baskets, item_supports
from cartloom.operators.pairs import symmetrize_pairs, count_pairs
from cartloom.operators.ranking import top_n_per_group, with_global_row_number
from cartloom.sources.versions import VersionedTable
from cartloom.staging import cached, lookup, choose_parallelism, stage

POPULARITY_WEIGHT = 0.25
SCORES_PER_TASK = 500_000


@dataclass(frozen=True)
class CoPurchaseModel:
    """Conditional co-purchase probabilities for item pairs, and marginal purchase probabilities for items."""

    links: DataFrame
    """``item_id``, ``partner_id`` and the probability (``chance``) that a basket with the item contains the partner."""

    popularity: DataFrame
    """``item_id``, the probability (``chance``) that a basket contains it, and its one-based rank (``place``)."""

    @classmethod
    def fit(
        cls,
        baskets: DataFrame,
        min_confidence: float = 0.05,
        min_pair_count: int = 3,
        shrinkage: int = 10,
    ) -> CoPurchaseModel:
        """Fit the model on baskets. ``shrinkage`` is added to each item's count to damp estimates for rare items."""
        with cached(baskets):
            popularity = with_global_row_number(
                item_supports(baskets), desc("support_count"), "item_id"
            ).select(
                "item_id",
                (col("support_count") / baskets.count()).alias("chance"),
                "place",
            )
            pairs = count_pairs(
                baskets,
                min_count_column("support_count", min_confidence, min_pair_count),
            )
        confidence = col("support_count") / (col("item_count") + shrinkage)
        links = (
            symmetrize_pairs(pairs)
            .filter(confidence >= min_confidence)
            .select("item_id", "partner_id", confidence.alias("chance"))
        )
        return cls(links, popularity)

    def save(self, path: str) -> None:
        """Save the model as a new version at ``path``."""
        VersionedTable(self.links.sparkSession, path).commit(
            {"links": self.links, "popularity": self.popularity}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CoPurchaseModel:
        """Load the latest model version from ``path``."""
        table = VersionedTable(spark, path)
        version = table.latest()
        return cls(table.read("links", version), table.read("popularity", version))

    def complete(self, baskets: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` items missing from each basket, ranked by their strongest link from its items."""
        interactions = explode_baskets(baskets.select("basket_id", "items")).withColumn(
            "weight", lit(1)
        )
        return self._best_items(
            interactions, "basket_id", limit, F.max, popularity_weight=lit(1.0)
        )

    def recommend(self, baskets: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` new items per ``shopper_id``, ranked by link scores summed over their purchases."""
        purchases = explode_baskets(baskets.filter(col("shopper_id").isNotNull()))
        interactions = purchases.groupBy("shopper_id", "item_id").agg(
            count("*").alias("weight")
        )
        return self._best_items(
            interactions,
            "shopper_id",
            limit,
            F.sum,
            POPULARITY_WEIGHT * F.sum("weight"),
        )

    def _best_items(
        self,
        interactions: DataFrame,
        key_col: str,
        limit: int,
        agg_fn: Callable[[str], Column],
        popularity_weight: Column,
    ) -> DataFrame:
        """Rank the unseen items for each ``key_col`` value without scoring the full catalog.

        Unlinked items are scored by popularity alone. For a key with n items, an unlinked item can therefore
        only make the top ``limit`` if it is among the n + ``limit`` most popular.

        Score rows far outnumber interactions, so their count is estimated first and used to set the partition count.
        """
        links = stage(self.links)
        link_counts = links.lookup(
            links.frame.groupBy("item_id").agg(count("*").alias("n_links"))
        )
        # In addition to its links, each interaction adds one popular candidate and one row marking it as seen.
        n_scores = F.sum(
            coalesce("n_links", lit(0)) + 2
        ) + limit * approx_count_distinct(key_col)
        n_scores = (
            interactions.join(link_counts, "item_id", "left").agg(n_scores).first()[0]
            or 0
        )
        n_partitions = max(
            choose_parallelism(interactions.sparkSession),
            math.ceil(n_scores / SCORES_PER_TASK),
        )

        interactions = interactions.repartition(n_partitions, key_col)
        link_scores = interactions.join(links.lookup(), "item_id").select(
            key_col,
            col("partner_id").alias("item_id"),
            (col("weight") * col("chance")).alias("score"),
        )
        popularity_scores = (
            interactions.groupBy(key_col)
            .agg(count("*").alias("n_held"), popularity_weight.alias("weight"))
            .withColumn("place", explode(sequence(lit(1), col("n_held") + limit)))
            .join(lookup(self.popularity), "place")
            .select(key_col, "item_id", col("weight") * col("chance"))
        )
        seen_items = interactions.select(key_col, "item_id", lit(None))
        scores = (
            link_scores.union(popularity_scores)
            .union(seen_items)
            .repartition(n_partitions, key_col)
            .groupBy(key_col, "item_id")
            .agg(
                agg_fn("score").alias("score"),
                bool_or(col("score").isNull()).alias("is_held"),
            )
            .filter(~col("is_held"))
        )
        top_items = top_n_per_group(scores, key_col, limit, desc("score"), "item_id")
        return top_items.select(key_col, "rank", "item_id", "score")


def hold_out_one_item(baskets: DataFrame) -> DataFrame:
    """Keep baskets with two or more items and move one item, selected by ``basket_id``, to ``hidden``."""
    holdout_index = pmod("basket_id", size("items")).cast("int")
    return (
        baskets.filter(size("items") > 1)
        .withColumn("hidden", get("items", holdout_index))
        .withColumn("items", array_remove("items", col("hidden")))
    )
