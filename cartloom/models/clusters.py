"""Segment shopping trips by running k-means on the frequent items in each basket."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    get,
    lit,
    sort_array,
    when,
)

from cartloom.functions.thresholds import FractionLike
from cartloom.operators.baskets import explode_baskets
from cartloom.operators.mining import mine_baskets
from cartloom.staging import cached, checkpoint, lookup


def cluster_baskets(
    baskets: DataFrame, min_support: FractionLike, n_clusters: int, n_init: int = 2
) -> DataFrame:
    """Return each basket with its frequent ``items`` (possibly empty) and a zero-based ``cluster_no``.

    K-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is used.
    """
    with cached(baskets):
        frequent = mine_baskets(baskets, min_support, max_size=1).itemsets
        frequent_lookup = lookup(
            frequent.select(
                get("items", 0).alias("item_id"), lit(True).alias("is_frequent")
            )
        )
        filtered_baskets = checkpoint(
            explode_baskets(baskets)
            .join(frequent_lookup, "item_id", "left")
            .groupBy("basket_id")
            .agg(
                sort_array(
                    collect_list(when(col("is_frequent"), col("item_id")))
                ).alias("items")
            )
        )
    n_items = frequent.count()
    if not n_items:
        return filtered_baskets.withColumn("cluster_no", lit(0))

    tokenized = filtered_baskets.withColumn("words", col("items").cast("array<string>"))
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=n_items
    ).fit(tokenized)
    with cached(vectorizer.transform(tokenized)) as vectors:
        # MLlib's block solver fails when there are fewer distinct baskets than clusters.
        k_means = KMeans(k=n_clusters, predictionCol="cluster_no", solver="row")
        models = [k_means.fit(vectors, {k_means.seed: seed}) for seed in range(n_init)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return checkpoint(
            best_model.transform(vectors).select("basket_id", "items", "cluster_no")
        )


def profile_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and the ``share`` of its baskets containing each item.

    A null ``item_id`` represents baskets with no frequent items.
    """
    sizes = clustered.groupBy("cluster_no").agg(count("*").alias("cluster_size"))
    grouped = clustered.select(
        "cluster_no", explode_outer("items").alias("item_id")
    ).groupBy("cluster_no", "item_id")
    return (
        grouped.count()
        .join(sizes, "cluster_no")
        .select(
            "cluster_no",
            "cluster_size",
            "item_id",
            (col("count") / col("cluster_size")).alias("share"),
        )
    )
