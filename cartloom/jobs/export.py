"""Export frequent itemsets as CSV for merchandisers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
)

from cartloom.functions.itemsets import format_itemset
from cartloom.operators.mining import Mined
from cartloom.sources.sinks import write_csv


def export_named_itemsets(
    mining_result: Mined, products: DataFrame, path: str
) -> DataFrame:
    """Write itemsets of two or more items as CSV, with product names and support.

    Items with no name fall back to ``#<item_id>``. Returns the written rows.
    """
    display_name = coalesce(
        "item_name", concat(lit("#"), col("item_id").cast("string"))
    )
    export_df = (
        mining_result.itemsets.filter("k > 1")
        .withColumn("item_id", explode("items"))
        .join(products.select("item_id", "item_name"), "item_id", "left")
        .groupBy("items", "k", "support_count")
        .agg(
            sort_array(
                collect_list(struct("item_id", display_name.alias("name")))
            ).alias("members")
        )
        .select(
            format_itemset("items").alias("itemset"),
            "k",
            "support_count",
            array_join("members.name", " + ").alias("item_names"),
            (col("support_count") / mining_result.n_baskets).alias("support"),
        )
    )
    return write_csv(export_df, path)
