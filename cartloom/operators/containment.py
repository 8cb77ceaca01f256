"""Set containment join: match baskets to the itemsets they contain."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from cartloom.functions.itemsets import contains_all
from cartloom.operators.subsets import stripe_wide_baskets
from cartloom.settings import ITEMSET_CHUNK_BYTES
from cartloom.staging import checkpoint, stage

MAX_PREFIX_LENGTH = 4

# A basket's cost is bounded by its size times the number of prefixes, so up to this count even wide baskets are cheap.
SMALL_ITEMSET_COUNT = 1000


def match_itemsets(
    baskets: DataFrame,
    itemsets: DataFrame,
    condition: Column | bool = True,
    longest: float = math.inf,
) -> DataFrame:
    """Join each basket to every row of ``itemsets`` whose non-empty ``items`` it contains.

    The result has the columns of both inputs except the basket's own items, which are only visible to the
    extra join ``condition``, as ``basket``. ``longest`` is an upper bound on basket size, if known.

    A basket's subsets are extended one item at a time and pruned unless they are a prefix of some itemset.
    Cost therefore scales with the number of matches, not with baskets times itemsets or the subsets of a large
    basket. Itemsets longer than ``MAX_PREFIX_LENGTH`` are joined on their prefix and then checked in full.

    The itemsets are broadcast to avoid shuffling the baskets, which are many times larger once exploded.
    If their measured size is too large for one broadcast, they are split into chunks, with one pass per chunk.
    """
    staged_itemsets = stage(
        itemsets.filter(size("items") > 0), longest=F.max(size("items"))
    )
    prefix_length = min(staged_itemsets.totals["longest"] or 1, MAX_PREFIX_LENGTH)
    if staged_itemsets.n_rows > SMALL_ITEMSET_COUNT:
        striped_baskets = stripe_wide_baskets(baskets, 2, longest)
    else:
        striped_baskets = baskets.withColumns({"stripe": lit(0), "n_stripes": lit(1)})
    striped_baskets = striped_baskets.filter(size("items") > 0).withColumnRenamed(
        "items", "basket"
    )

    n_chunks = min(
        staged_itemsets.n_rows,
        math.ceil(
            staged_itemsets.n_bytes / ITEMSET_CHUNK_BYTES.of(baskets.sparkSession)
        ),
    )
    if n_chunks <= 1:
        return _match_chunk(
            striped_baskets, staged_itemsets.frame, prefix_length, condition
        )
    partitioned = checkpoint(
        staged_itemsets.frame.repartitionByRange(n_chunks, "items").withColumn(
            "chunk", spark_partition_id()
        )
    )
    chunks = (
        partitioned.filter(col("chunk") == chunk_id).drop("chunk")
        for chunk_id in range(n_chunks)
    )
    return reduce(
        DataFrame.union,
        (
            checkpoint(_match_chunk(striped_baskets, chunk, prefix_length, condition))
            for chunk in chunks
        ),
    )


def _match_chunk(
    striped_baskets: DataFrame,
    chunk: DataFrame,
    prefix_length: int,
    condition: Column | bool,
) -> DataFrame:
    # The join key has one column per prefix item. Shorter itemsets are padded by repeating their last item.
    prefix_cols = [f"prefix_{i}" for i in range(prefix_length)]
    padded_items = [
        get("items", least(lit(i), size("items") - 1)) for i in range(prefix_length)
    ]
    keyed_itemsets = chunk.withColumns(dict(zip(prefix_cols, padded_items)))
    prefix_hashes = [
        xxhash64(*prefix_cols[:length]) for length in range(1, prefix_length)
    ]
    prefix_lookup = (
        keyed_itemsets.select(
            "items", posexplode(array(*prefix_hashes)).alias("last", "beginning")
        )
        .groupBy("beginning")
        .agg(bool_or(size("items") > col("last") + 1).alias("goes_on"))
    )

    last_position = size("basket") - 1
    exploded = striped_baskets
    positions = sequence("stripe", last_position, "n_stripes")
    for i, name in enumerate(prefix_cols):
        exploded = (
            exploded.withColumn("place", explode(positions))
            .withColumn(name, get("basket", "place"))
            .drop("goes_on")
        )
        if i < prefix_length - 1:
            exploded = exploded.withColumn("beginning", prefix_hashes[i]).join(
                broadcast(prefix_lookup), "beginning"
            )
            positions = sequence(
                "place", when(col("goes_on"), last_position).otherwise(col("place"))
            )
    return (
        exploded.join(broadcast(keyed_itemsets), prefix_cols)
        .filter((size("items") <= prefix_length) | contains_all("basket", "items"))
        .filter(lit(condition))
        .drop(*prefix_cols, "basket", "beginning", "place", "stripe", "n_stripes")
    )


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, output_col: str = "support_count"
) -> DataFrame:
    """Add ``output_col`` to ``itemsets`` with the number of baskets containing each itemset (possibly 0)."""
    matches = match_itemsets(
        baskets.select("basket_id", "items"), itemsets.select("items").distinct()
    )
    counts = matches.groupBy("items").agg(count("*").alias(output_col))
    return itemsets.join(counts, "items", "left").fillna(0, [output_col])
