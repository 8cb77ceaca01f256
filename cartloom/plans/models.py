"""Queries that train each model on the basket data and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, transform

from cartloom.functions.itemsets import format_itemset
from cartloom.models import clusters, compression, vectors, zones
from cartloom.models.copurchase import CoPurchaseModel, hold_out_one_item
from cartloom.models.returns import ReturnModel
from cartloom.plans.common import is_before_day, read_baskets, format_itemset_columns
from cartloom.sources.sinks import write_table
from cartloom.staging import cached, checkpoint, new_work_folder

HELD_OUT_FROM = "2025-06-01"


def basket_completion_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train and save a co-purchase model, then return its top five predictions for each test basket's held-out item.

    Baskets paid before ``held_out_from`` form the training set, and the rest form the test set.
    """
    model_path = output or new_work_folder(spark, "completion-model")
    is_train = is_before_day("paid_at", held_out_from)
    with cached(read_baskets(spark, data_dir, "paid_at")) as baskets:
        CoPurchaseModel.fit(baskets.filter(is_train)).save(model_path)
        test_baskets = checkpoint(hold_out_one_item(baskets.filter(~is_train)))
    predictions = CoPurchaseModel.load(spark, model_path).complete(
        test_baskets, limit=5
    )
    is_hit = col("item_id") == col("hidden")
    return predictions.join(test_baskets, "basket_id").select(
        "basket_id", "rank", "item_id", is_hit.alias("is_hit")
    )


def shopper_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Recommend ten items that each shopper had not bought before ``held_out_from`` and write them to Parquet."""
    baskets = read_baskets(spark, data_dir, "shopper_id", "paid_at")
    with cached(
        baskets.filter(
            is_before_day("paid_at", held_out_from) & col("shopper_id").isNotNull()
        )
    ) as train_baskets:
        recommendations = CoPurchaseModel.fit(train_baskets).recommend(
            train_baskets, limit=10
        )
        return write_table(
            recommendations, output or new_work_folder(spark, "recommendations")
        )


def item_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train 32-dimensional embeddings for items with at least 0.1% support and write them to Parquet."""
    embeddings = vectors.train_item_embeddings(
        read_baskets(spark, data_dir), 0.001, floor=5
    )
    return write_table(embeddings, output or new_work_folder(spark, "item-vectors"))


def basket_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each basket to one of twelve shopping trip clusters and write the cluster profiles to Parquet."""
    clustered = clusters.cluster_baskets(
        read_baskets(spark, data_dir), 0.003, n_clusters=12
    )
    write_table(
        clusters.profile_clusters(clustered),
        output or new_work_folder(spark, "cluster-profiles"),
    )
    return clustered.select(
        "basket_id", size("items").alias("n_frequent_items"), "cluster_no"
    )


def return_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Train and save a return classifier, then predict the return probability of each test basket.

    Baskets paid before ``held_out_from`` form the training set, and the rest form the test set.
    """
    model_path = output or new_work_folder(spark, "return-model")
    is_train = is_before_day("paid_at", held_out_from)
    with cached(
        read_baskets(spark, data_dir, "paid_at", "channel", "returned")
    ) as baskets:
        ReturnModel.fit(baskets.filter(is_train), 0.002).save(model_path)
        return checkpoint(
            ReturnModel.load(spark, model_path).score(
                baskets.filter(~is_train).drop("returned")
            )
        )


def compression_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-item itemsets that best compress the baskets, with usage counts and code lengths in bits."""
    return format_itemset_columns(
        compression.compress_baskets(read_baskets(spark, data_dir), 0.001).codes.filter(
            "k > 1"
        )
    )


def compressing_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each basket's encoded length under a learned code table, and write the code table to Parquet."""
    compression_result = compression.compress_baskets(
        read_baskets(spark, data_dir), 0.001
    )
    write_table(
        compression_result.codes, output or new_work_folder(spark, "code-table")
    )
    formatted_itemsets = array_join(
        transform("itemsets", lambda items: format_itemset(items)), ";"
    )
    return compression.detect_outlier_baskets(compression_result).withColumn(
        "itemsets", formatted_itemsets
    )


def picking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item to one of eight load-balanced warehouse zones, reducing the zones visited per order."""
    return zones.assign_picking_zones(read_baskets(spark, data_dir), n_zones=8)
