"""Sequential pattern mining across shopper visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from cartloom.functions.itemsets import collect_itemset
from cartloom.functions.thresholds import FractionLike, min_count
from cartloom.operators.baskets import explode_baskets
from cartloom.operators.subsets import explode_basket_subsets
from cartloom.staging import StagedFrame, cached, checkpoint, lookup, stage

VISITS_PER_SALT_BUCKET = 256


def mine_purchase_sequences(
    baskets: DataFrame, min_support: FractionLike, floor: int = 1
) -> DataFrame:
    """Mine patterns of up to three items over two or three visits, followed by at least ``min_support`` of shoppers.

    A visit is identified by ``shopper_id`` and ``paid_at``. Each ``pattern`` has the form ``a>b``,
    ``a>b>c``, ``a,b>c`` or ``a>b,c``, and ``n_shoppers`` is the number of shoppers who follow it.

    Visits are never self-joined. Each shopper's history is reduced to the first and last purchase time of
    each frequent item. That is enough to tell whether an item was bought before or after a given time,
    and it stays small even for a loyalty card with a million visits.
    """
    with cached(
        baskets.dropna(subset=["shopper_id", "paid_at"]).select(
            "shopper_id", "paid_at", "items"
        )
    ) as valid_baskets:
        threshold = min_count(
            valid_baskets.select("shopper_id").distinct().count(), min_support, floor
        )
        item_spans = checkpoint(
            _aggregate_time_spans(explode_baskets(valid_baskets), "item_id")
        )
        frequent_items = lookup(_filter_frequent(item_spans, threshold, "item_id"))
        visits = checkpoint(
            explode_baskets(valid_baskets)
            .join(frequent_items, "item_id", "left_semi")
            .groupBy("shopper_id", "paid_at")
            .agg(collect_itemset("item_id").alias("items"))
        )
    histories = checkpoint(
        item_spans.join(frequent_items, "item_id", "left_semi")
        .groupBy("shopper_id")
        .agg(collect_list(struct("item_id", "first_at", "last_at")).alias("spans"))
        .select("shopper_id", "spans.item_id", "spans.first_at", "spans.last_at")
        .toDF("shopper_id", "bought", "firsts", "lasts")
    )

    first_purchases = histories.select(
        "*", inline(arrays_zip("bought", "firsts")).alias("a", "first_at")
    )
    frequent_steps = stage(
        _filter_frequent(
            _explode_later_items(first_purchases, "b"), threshold, "a", "b"
        )
    )

    def join_history(spans: DataFrame) -> DataFrame:
        return spans.join(histories.hint("merge"), "shopper_id")

    visits_with_prior_item = _explode_earlier_items(
        _salted_join_histories(visits, histories).withColumn("last_at", col("paid_at")),
        "a",
    )
    step_spans = _aggregate_time_spans(
        _prune_infrequent_steps(
            visits_with_prior_item.withColumn("b", explode("items")),
            frequent_steps,
            "ab",
        ),
        "a",
        "b",
    )
    pair_spans = join_history(_frequent_pair_spans(visits, threshold))
    suffix_pairs = pair_spans.withColumnRenamed("b", "c").withColumnRenamed("a", "b")
    triples = {
        "%s>%s>%s": _prune_infrequent_steps(
            _explode_later_items(join_history(step_spans), "c"),
            frequent_steps,
            "ac",
            "bc",
        ),
        "%s,%s>%s": _prune_infrequent_steps(
            _explode_later_items(pair_spans, "c"), frequent_steps, "ac", "bc"
        ),
        "%s>%s,%s": _prune_infrequent_steps(
            _explode_earlier_items(suffix_pairs, "a"), frequent_steps, "ab", "ac"
        ),
    }
    patterns = [
        frequent_steps.frame.select(
            format_string("%s>%s", "a", "b").alias("pattern"), "n_shoppers"
        )
    ]
    for pattern_format, occurrences in triples.items():
        counts = _filter_frequent(occurrences, threshold, "a", "b", "c")
        patterns.append(
            counts.select(format_string(pattern_format, "a", "b", "c"), "n_shoppers")
        )
    return reduce(DataFrame.union, patterns)


def _aggregate_time_spans(occurrences: DataFrame, *item_cols: str) -> DataFrame:
    """Return the first and last purchase time per shopper and item combination."""
    return occurrences.groupBy("shopper_id", *item_cols).agg(
        F.min("paid_at").alias("first_at"), F.max("paid_at").alias("last_at")
    )


def _filter_frequent(
    occurrences: DataFrame, threshold: int, *item_cols: str
) -> DataFrame:
    """Return item combinations with at least ``threshold`` shoppers. Expects one row per shopper and combination."""
    return (
        occurrences.groupBy(*item_cols)
        .agg(count("*").alias("n_shoppers"))
        .filter(col("n_shoppers") >= threshold)
    )


def _frequent_pair_spans(visits: DataFrame, threshold: int) -> DataFrame:
    """Return the time spans of item pairs ``a < b`` that at least ``threshold`` shoppers buy in a single visit."""
    pairs = explode_basket_subsets(
        visits.withColumn("basket_id", struct("shopper_id", "paid_at")), 2
    )
    spans = checkpoint(
        _aggregate_time_spans(
            pairs.withColumns({"a": get("items", 0), "b": get("items", 1)}), "a", "b"
        )
    )
    return spans.join(
        lookup(_filter_frequent(spans, threshold, "a", "b")), ["a", "b"], "left_semi"
    )


def _explode_later_items(df: DataFrame, output_col: str) -> DataFrame:
    """Explode each row into one row per item in its history that was bought after its ``first_at``."""
    exploded = df.select("*", posexplode("lasts").alias("place", "other_at"))
    return exploded.filter(col("other_at") > col("first_at")).withColumn(
        output_col, get("bought", "place")
    )


def _explode_earlier_items(df: DataFrame, output_col: str) -> DataFrame:
    """Explode each row into one row per item in its history that was bought before its ``last_at``."""
    exploded = df.select("*", posexplode("firsts").alias("place", "other_at"))
    return exploded.filter(col("other_at") < col("last_at")).withColumn(
        output_col, get("bought", "place")
    )


def _prune_infrequent_steps(
    occurrences: DataFrame, frequent_steps: StagedFrame, *required_steps: str
) -> DataFrame:
    """Drop the patterns in which a required step, such as ``"ac"`` for ``a>c``, is not frequent.

    Steps are joined by hash. Collisions are harmless: a false positive is counted and then dropped as infrequent.
    """
    step_hashes = frequent_steps.lookup(
        frequent_steps.frame.select(xxhash64("a", "b").alias("step"))
    )
    for earlier_col, later_col in required_steps:
        occurrences = occurrences.join(
            step_hashes, xxhash64(earlier_col, later_col) == col("step"), "left_semi"
        )
    return occurrences


def _salted_join_histories(visits: DataFrame, histories: DataFrame) -> DataFrame:
    """Join visits to their shopper's history, salting the join key of shoppers with many visits to avoid skew."""
    bucket_counts = visits.groupBy("shopper_id").agg(
        ceil(count("*") / VISITS_PER_SALT_BUCKET).alias("n_lanes")
    )
    skewed_shoppers = lookup(bucket_counts.filter("n_lanes > 1"))
    n_buckets = coalesce("n_lanes", lit(1))
    visits = visits.join(skewed_shoppers, "shopper_id", "left").withColumn(
        "lane", pmod(xxhash64("paid_at"), n_buckets)
    )
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    histories = histories.join(skewed_shoppers, "shopper_id", "left").withColumn(
        "lane", all_salts
    )
    return visits.join(histories.hint("merge"), ["shopper_id", "lane"]).drop(
        "lane", "n_lanes"
    )
