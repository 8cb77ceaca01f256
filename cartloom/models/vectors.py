"""Learn item embeddings from co-occurrence using iterative random projection (Chen et al., 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from cartloom.functions.thresholds import FractionLike, multiply_counts
from cartloom.operators.pairs import (
    symmetrize_pairs,
    mine_frequent_item_pairs,
    with_item_counts,
)
from cartloom.staging import checkpoint, lookup


def train_item_embeddings(
    baskets: DataFrame,
    min_support: FractionLike,
    floor: int = 1,
    dimensions: int = 32,
    n_iterations: int = 2,
) -> DataFrame:
    """Return a unit-length ``vector`` per frequent item. Items with similar co-occurrences get similar vectors.

    Vectors are initialized randomly. Each iteration adds the vectors of positively correlated items,
    weighted by their correlation. Correlation corrects for chance co-occurrence, so an item that appears
    in most baskets does not dominate the other embeddings.
    """
    mined = mine_frequent_item_pairs(baskets, min_support, floor)
    items = mined.level(1).select(get("items", 0).alias("item_id"), "support_count")

    n = mined.n_baskets
    n_item = col("item_count")
    n_partner = col("partner_count")
    scaled_covariance = (
        multiply_counts("support_count", n) - multiply_counts(n_item, n_partner)
    ).cast("double")
    normalizer = sqrt(multiply_counts(n_item, n - n_item)) * sqrt(
        multiply_counts(n_partner, n - n_partner)
    )
    edges = checkpoint(
        symmetrize_pairs(with_item_counts(mined.level(2), mined.level(1)))
        .filter(scaled_covariance > 0)
        .select(
            "item_id", "partner_id", (scaled_covariance / normalizer).alias("weight")
        )
        .union(items.select("item_id", "item_id", lit(1.0)))
    )

    axes = sequence(lit(1), lit(dimensions))
    vectors = items.select(
        "item_id",
        _l2_normalize(
            transform(axes, lambda axis: xxhash64("item_id", axis) / 2.0**63)
        ),
    )
    for _ in range(n_iterations):
        vectors = (
            edges.join(lookup(vectors.toDF("partner_id", "vector")), "partner_id")
            .select("item_id", "weight", posexplode("vector").alias("axis", "value"))
            .groupBy("item_id", "axis")
            .agg(F.sum(col("weight") * col("value")).alias("value"))
            .groupBy("item_id")
            .agg(
                _l2_normalize(
                    sort_array(collect_list(struct("axis", "value")))["value"]
                )
            )
        )
    return items.join(vectors, "item_id").withColumn(
        "vector", col("vector").cast("array<float>")
    )


def _l2_normalize(vector: Column) -> Column:
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    norms = array_repeat(norm, size(vector))
    return zip_with(vector, norms, lambda x, divisor: x / divisor).alias("vector")
