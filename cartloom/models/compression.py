"""Select the itemsets that best compress the baskets, and flag baskets that compress poorly as outliers.

Each basket is encoded as non-overlapping itemsets plus singletons for the remaining items. More frequently
used itemsets get shorter codes. An itemset stays in the code table only while it saves more bits than its
entry costs (minimum description length, based on Vreeken, van Leeuwen and Siebes, 2011).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    lit,
    log2,
    percentile,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from cartloom.functions.thresholds import FractionLike
from cartloom.operators.baskets import item_supports
from cartloom.operators.closures import mine_closures
from cartloom.operators.containment import match_itemsets
from cartloom.staging import StagedFrame, cached, checkpoint, lookup, stage


class CompressionResult(NamedTuple):
    """A code table and the baskets encoded with it."""

    codes: DataFrame
    """One row per itemset: ``items``, its size ``k``, its ``usage`` count and its code length in ``bits``."""

    baskets: DataFrame
    """``basket_id`` and its ``parts``: disjoint itemsets from ``codes`` that exactly cover the basket."""


def compress_baskets(
    baskets: DataFrame, min_support: FractionLike, floor: int = 5
) -> CompressionResult:
    """Build a code table from closed itemsets, each used in at least ``min_support`` of the baskets.

    Each iteration encodes all baskets with the remaining candidates, recomputes code lengths from their usage,
    and prunes those with no net saving, until none are pruned. Candidates are evaluated together, not one per pass.
    """
    with cached(baskets):
        mined = mine_closures(baskets, min_support, floor)
        singletons = stage(
            item_supports(baskets), n_cells=coalesce(F.sum("support_count"), lit(0))
        )
        n_occurrences = singletons.totals["n_cells"]
        candidates = (
            mined.closed()
            .filter("k > 1")
            .select(
                "items",
                col("support_count").alias("usage"),
                explode("items").alias("item_id"),
            )
            .join(singletons.lookup(), "item_id")
            .groupBy("items", "usage")
            .agg(F.sum(log2(n_occurrences / col("support_count"))).alias("plain_bits"))
        )

        def prune_candidates(itemsets: DataFrame) -> StagedFrame:
            bits = log2(n_occurrences / col("usage"))
            saving = F.round(col("plain_bits") - bits, 6)
            should_keep = (col("usage") >= mined.min_count) & (
                col("usage") * saving > col("plain_bits") + bits
            )
            return stage(
                itemsets.filter(should_keep).select(
                    "items", "plain_bits", saving.alias("saving")
                )
            )

        code_table = prune_candidates(candidates)
        with cached(
            match_itemsets(baskets, code_table.frame).select("basket_id", "items")
        ) as matches:
            while True:
                pruned = prune_candidates(
                    _count_code_usage(_cover_baskets(matches, code_table)).join(
                        code_table.lookup(), "items"
                    )
                )
                if pruned.n_rows == code_table.n_rows:
                    break
                code_table = pruned
            covered = baskets.join(
                _cover_baskets(matches, code_table), "basket_id", "left"
            )
            cover = coalesce("parts", array())
            uncovered = transform(
                array_except("items", flatten(cover)), lambda item: array(item)
            )
            encoded = stage(
                covered.select("basket_id", concat(cover, uncovered).alias("parts")),
                n_parts=F.sum(F.size("parts")),
            )
    bits = log2(lit(encoded.totals["n_parts"]) / col("usage"))
    codes = _count_code_usage(encoded.frame).select(
        "items", F.size("items").alias("k"), "usage", bits.alias("bits")
    )
    return CompressionResult(checkpoint(codes), encoded.frame)


def _cover_baskets(matches: DataFrame, code_table: StagedFrame) -> DataFrame:
    """Greedily select non-overlapping matching itemsets as each basket's ``parts``, in descending order of saving."""

    def append_if_disjoint(acc: Column, items: Column) -> Column:
        return when(arrays_overlap(flatten(acc), items), acc).otherwise(
            array_append(acc, items)
        )

    empty_cover = array().cast(
        f"array<{matches.schema['items'].dataType.simpleString()}>"
    )
    candidates = sort_array(collect_list(struct("saving", "items")), asc=False)["items"]
    with_savings = matches.join(code_table.lookup(), "items")
    return with_savings.groupBy("basket_id").agg(
        aggregate(candidates, empty_cover, append_if_disjoint).alias("parts")
    )


def _count_code_usage(encoded: DataFrame) -> DataFrame:
    return (
        encoded.select(explode("parts").alias("items"))
        .groupBy("items")
        .agg(count("*").alias("usage"))
    )


def detect_outlier_baskets(
    compression: CompressionResult, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return each basket's learned ``itemsets``, its encoded length in ``bits`` and an ``is_unusual`` flag.

    ``surprise`` is the encoded length minus the expected length for that basket size, divided by the square root
    of the size so that different sizes are comparable. A basket is flagged if its score exceeds
    ``Q3 + iqr_multiplier * IQR``, with the IQR floored at one bit. Between none and a quarter of baskets are flagged.
    """
    lengths = stage(
        compression.baskets.select("basket_id", explode("parts").alias("items"))
        .join(lookup(compression.codes), "items")
        .groupBy("basket_id")
        .agg(
            F.sum("k").cast("int").alias("basket_size"),
            sort_array(collect_list(when(col("k") > 1, col("items")))).alias(
                "itemsets"
            ),
            F.sum("bits").alias("bits"),
        ),
        bits_per_item=F.sum("bits") / F.sum("basket_size"),
    )
    size = col("basket_size")
    # Round to two decimals to limit cardinality, which bounds the memory used by the exact percentile.
    outlier_score = F.round(
        (col("bits") - size * lit(lengths.totals["bits_per_item"])) / sqrt(size), 2
    )
    scored = lengths.frame.withColumns(
        {"bits_per_item": col("bits") / size, "surprise": outlier_score}
    )
    q1, q3 = (percentile("surprise", quantile) for quantile in (0.25, 0.75))
    cutoff = scored.select(q3 + iqr_multiplier * greatest(q3 - q1, lit(1.0))).scalar()
    return scored.withColumn("is_unusual", col("surprise") > cutoff)
