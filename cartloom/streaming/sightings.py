"""Stateful aggregation shared by jobs that deduplicate basket items across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    current_timestamp,
    sort_array,
    struct,
    unix_micros,
)


def track_baskets(scans: DataFrame) -> DataFrame:
    """Return the cumulative ``items`` and the ``new_items`` of each basket in a micro-batch, in update mode.

    State is one row per basket, with one entry for each item and batch it appeared in. Unlike
    ``dropDuplicates``, an aggregation combines a batch's duplicates before the shuffle, so a basket that is
    sent a million times causes no skew.
    """
    batch_timestamp = unix_micros(current_timestamp())
    baskets = (
        scans.withColumn("batch", batch_timestamp)
        .groupBy("basket_id")
        .agg(
            collect_set(struct("item_id", "batch")).alias("sightings"),
            F.max("batch").alias("batch"),
        )
    )
    items = sort_array(array_distinct("sightings.item_id"))
    previous_items = F.filter("sightings", lambda entry: entry["batch"] < col("batch"))[
        "item_id"
    ]
    return baskets.select(
        "basket_id",
        items.alias("items"),
        array_except(items, previous_items).alias("new_items"),
    )
