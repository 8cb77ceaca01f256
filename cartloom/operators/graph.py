"""Connected components and PageRank on the item co-purchase graph."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cartloom.functions.thresholds import FractionLike, min_count_column
from cartloom.operators.pairs import symmetrize_pairs, count_pairs, filter_by_similarity
from cartloom.staging import cached, checkpoint, stage

ITERATIONS_PER_CHECKPOINT = 5


def find_copurchase_groups(
    baskets: DataFrame, min_shared: int, min_similarity: FractionLike
) -> DataFrame:
    """Group items into connected components of similar pairs, returning each item's ``group_id`` and ``group_size``."""
    # A qualifying pair occurs in at least a min_similarity fraction of its more frequent item's baskets.
    threshold = min_count_column("support_count", min_similarity, min_shared)
    edges = filter_by_similarity(
        count_pairs(baskets, threshold, commonest_first=True), min_similarity
    )
    return connected_components(edges.select("item_a", "item_b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``item_id`` in ``edges`` with the smallest item of its component and the component's size.

    Uses randomized contraction: each vertex merges into the vertex with the lowest hash among itself and its
    neighbours. Reseeding the hash on each pass shrinks the graph by a constant fraction regardless of topology,
    so even a long chain takes only a logarithmic number of passes (Bögeholz, Brand and Todor, 2020).
    """
    remaining_edges = stage(edges.select("item_a", "item_b"))
    root_mappings = []
    while remaining_edges.n_rows or not root_mappings:
        a, b, seed = col("item_a"), col("item_b"), lit(len(root_mappings))
        min_hash_vertex = least(
            *(
                struct(xxhash64(vertex, seed).alias("hash"), vertex.alias("item"))
                for vertex in (a, b)
            )
        )
        root_mapping = stage(
            remaining_edges.frame.select(
                explode(array(a, b)).alias("item_id"), min_hash_vertex.alias("lower")
            )
            .groupBy("item_id")
            .agg(F.min("lower")["item"].alias("root"))
        )
        contracted = remaining_edges.frame
        for side in "ab":
            contracted = contracted.join(
                root_mapping.lookup(
                    root_mapping.frame.toDF(f"item_{side}", f"root_{side}")
                ),
                f"item_{side}",
            )
        contracted = contracted.filter("root_a != root_b").select(
            least("root_a", "root_b").alias("item_a"),
            greatest("root_a", "root_b").alias("item_b"),
        )
        remaining_edges = stage(contracted.distinct())
        root_mappings.append(root_mapping)

    labels = root_mappings[-1].frame
    for later, earlier in itertools.pairwise(reversed(root_mappings)):
        joined = earlier.frame.join(
            later.lookup(labels.toDF("root", "later_root")), "root", "left"
        )
        labels = joined.select("item_id", coalesce("later_root", "root").alias("root"))
    labels = checkpoint(labels)
    components = labels.groupBy("root").agg(
        F.min("item_id").alias("group_id"), count("*").alias("group_size")
    )
    return labels.join(components, "root").select("item_id", "group_id", "group_size")


def compute_copurchase_pagerank(
    baskets: DataFrame, min_shared: int, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over items sharing at least ``min_shared`` baskets, weighting edges by co-occurrence count.

    Edges are partitioned once by destination item, so each iteration only has to redistribute the scores.
    """
    edges = symmetrize_pairs(count_pairs(baskets, min_shared)).select(
        "item_id", "partner_id", "support_count"
    )
    with cached(edges.repartition("item_id")) as edges:
        degree_aggs = [
            count("*").alias("n_links"),
            F.sum("support_count").alias("total_weight"),
        ]
        vertices = stage(edges.groupBy("item_id").agg(*degree_aggs))
        uniform_score = 1 / max(vertices.n_rows, 1)
        scores = vertices.frame.withColumn("score", lit(uniform_score))
        for iteration in range(1, iterations + 1):
            contributions = scores.select(
                col("item_id").alias("partner_id"),
                (col("score") / col("total_weight")).alias("per_weight"),
            )
            score = (1 - damping) * uniform_score + damping * F.sum(
                col("per_weight") * col("support_count")
            )
            incoming = edges.join(vertices.lookup(contributions), "partner_id")
            scores = incoming.groupBy("item_id").agg(*degree_aggs, score.alias("score"))
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores.select("item_id", "n_links", "score")
