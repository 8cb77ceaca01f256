"""Frequent pair mining over sliding windows of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    collect_list,
    explode,
    flatten,
    get,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from cartloom.functions.thresholds import FractionLike, min_count_column
from cartloom.operators.baskets import explode_baskets, keep_items
from cartloom.operators.subsets import explode_basket_subsets
from cartloom.staging import cached, checkpoint, lookup


def mine_sliding_window_pairs(
    daily_baskets: DataFrame,
    window_days: int,
    window_filter: Column,
    min_support: FractionLike,
    floor: int,
) -> DataFrame:
    """Mine the frequent pairs in each window of ``window_days`` days whose ``start`` satisfies ``window_filter``.

    ``daily_baskets`` holds each basket's items per integer ``day``. Most baskets have the same items in all their
    windows, so they are counted once per range of windows and only the counts are exploded to individual windows.
    """

    def count_per_window(
        df: DataFrame, keys: Sequence[str], count_col: str
    ) -> DataFrame:
        return (
            df.groupBy("first_start", "last_start", *keys)
            .count()
            .withColumn("start", explode(sequence("first_start", "last_start")))
            .filter(window_filter)
            .groupBy("start", *keys)
            .agg(F.sum("count").alias(count_col))
        )

    def find_frequent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        counts = count_per_window(df, keys, "support_count").join(
            window_thresholds, "start"
        )
        return counts.filter(col("support_count") >= col("min_count")).drop("min_count")

    with cached(_build_window_ranges(daily_baskets, window_days)) as window_ranges:
        basket_counts = count_per_window(window_ranges, [], "window_baskets")
        window_thresholds = lookup(
            basket_counts.withColumn(
                "min_count", min_count_column("window_baskets", min_support, floor)
            )
        )
        frequent_items = lookup(
            find_frequent(explode_baskets(window_ranges), ["item_id"])
            .select("item_id")
            .distinct()
        )
        pairs = explode_basket_subsets(
            checkpoint(keep_items(window_ranges, frequent_items)), 2
        )
        pairs = pairs.withColumns(
            {"item_a": get("items", 0), "item_b": get("items", 1)}
        )
        return checkpoint(find_frequent(pairs, ["item_a", "item_b"]))


def _build_window_ranges(daily_baskets: DataFrame, window_days: int) -> DataFrame:
    """Return one row per basket and range of windows (``first_start`` to ``last_start``) with constant ``items``.

    A basket's items change only when one of its days enters or leaves the window.
    """
    entry_starts = transform("days", lambda record: record["day"] - window_days + 1)
    exit_starts = transform("days", lambda record: record["day"] + 1)
    window_start = col("first_start")
    days_in_window = F.filter(
        "days",
        lambda record: record["day"].between(
            window_start, window_start + window_days - 1
        ),
    )
    return (
        daily_baskets.groupBy("basket_id")
        .agg(collect_list(struct("day", "items")).alias("days"))
        .withColumn("turns", sort_array(array_union(entry_starts, exit_starts)))
        .select(
            "*",
            posexplode(F.slice("turns", 1, size("turns") - 1)).alias(
                "turn", "first_start"
            ),
        )
        .select(
            "basket_id",
            "first_start",
            (get("turns", col("turn") + 1) - 1).alias("last_start"),
            array_distinct(flatten(days_in_window["items"])).alias("items"),
        )
        .filter(size("items") > 0)
    )
