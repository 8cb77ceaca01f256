"""Selection of representative itemsets: top-N by support and greedy maximum coverage of purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    asc,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lit,
    row_number,
    size,
    struct,
    when,
)

from cartloom.functions.aggregates import weighted_basket_count
from cartloom.functions.thresholds import FractionLike
from cartloom.operators.baskets import (
    frequent_items,
    item_supports,
    keep_items,
    deduplicate_baskets,
)
from cartloom.operators.containment import match_itemsets
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.mining import mine_baskets
from cartloom.sources.tables import create_small_table
from cartloom.staging import StagedFrame, cached, checkpoint, lookup, stage

BATCH_GROWTH_FACTOR = 4
MAX_BATCH_SIZE = 100_000


def mine_top_itemsets(baskets: DataFrame, limit: int, min_size: int) -> DataFrame:
    """Return the ``limit`` most frequent itemsets with at least ``min_size`` items, along with their ``rank``.

    Ties are broken by itemset size, then by items, both ascending. An itemset therefore ranks below its subsets,
    so the cutoff support can be derived from itemsets of exactly ``min_size`` items. Larger itemsets must exceed
    the cutoff, so they are mined only from baskets with enough items from the itemsets that exceed it.
    """
    if limit < 1 or min_size < 1:
        raise ValueError(
            f"the limit and the size must be at least 1, got {limit} and {min_size}"
        )
    with cached(baskets.filter(size("items") >= min_size)) as baskets:
        top_itemsets = _mine_top_of_size(baskets, limit, min_size)
        cutoff_support = _get_cutoff_support(top_itemsets, limit)
        candidate_baskets = _filter_candidate_baskets(
            baskets,
            top_itemsets.frame.filter(col("support_count") > cutoff_support),
            min_size,
        )
        larger_itemsets = grow_itemsets(candidate_baskets, cutoff_support + 1).filter(
            col("k") > min_size
        )
    overall_top = (
        top_itemsets.frame.drop("postponed")
        .unionByName(larger_itemsets)
        .orderBy(*_rank_order())
        .limit(limit)
    )
    return overall_top.withColumn(
        "rank", row_number().over(Window.orderBy(*_rank_order()))
    )


def _rank_order() -> list[Column]:
    return [desc("support_count"), asc("k"), asc("items")]


def _get_cutoff_support(top_itemsets: StagedFrame, limit: int) -> int:
    """Return the support of the lowest-ranked top itemset, or 0 if there are fewer than ``limit``."""
    return -top_itemsets.totals["last"].fewer if top_itemsets.n_rows == limit else 0


def _filter_candidate_baskets(
    baskets: DataFrame, top_itemsets: DataFrame, k: int
) -> DataFrame:
    """Keep the baskets that may contain a larger itemset whose ``k``-item subsets are all in ``top_itemsets``.

    Each item of such an itemset occurs in at least ``k`` top itemsets, so the collected items never outnumber
    the top itemsets. Baskets are not trimmed: the miner sizes its tasks by basket length, so shorter baskets
    would mean more rows per task.
    """
    candidate_items = item_supports(top_itemsets.select("items")).filter(
        col("support_count") >= k
    )
    candidate_item_ids = [row.item_id for row in candidate_items.collect()]
    return baskets.filter(
        size(F.filter("items", lambda item: item.isin(candidate_item_ids))) > k
    )


def _mine_top_of_size(baskets: DataFrame, limit: int, k: int) -> StagedFrame:
    """Find the ``limit`` most frequent ``k``-itemsets by best-first search, with the cutoff rank in ``last``.

    An itemset is extended only with larger items, so it ranks above all its extensions, even on ties. Each
    iteration extends the best of the shorter itemsets that still rank above the cutoff.

    Up to ``limit * k`` of the most frequent items are treated as *common*, and the long tail as *rare*. An itemset
    more frequent than every rare item is first extended with common items only. It is then requeued as ``postponed``
    with the maximum rare-item support, and is extended with rare items only if that can still beat the cutoff.
    """
    rank = struct((-col("support_count")).alias("fewer"), "items")

    def stage_top_n(itemsets: DataFrame, n: int) -> StagedFrame:
        return stage(
            itemsets.orderBy(desc("support_count"), "items").limit(n),
            last=F.max(rank),
            longest=F.max("k"),
        )

    supports = checkpoint(item_supports(baskets))
    common_items, max_rare_support = _get_most_frequent_items(supports, limit * k)
    # Spark's optimizer fails on the union below unless all its arrays have non-nullable elements.
    singletons = frequent_items(supports, 1).withColumn("items", array_compact("items"))
    candidates = singletons.withColumn("postponed", lit(False))
    batch_size = limit
    top_itemsets = stage_top_n(candidates.filter(col("k") == k), limit)
    while True:
        beats_cutoff = (
            rank < _rank_literal(top_itemsets.totals["last"])
            if top_itemsets.n_rows == limit
            else lit(True)
        )
        frontier = candidates.filter((col("k") < k) & beats_cutoff)
        batch = stage_top_n(frontier, batch_size)
        if not batch.n_rows:
            return top_itemsets
        pending = frontier.filter(rank > _rank_literal(batch.totals["last"]))
        postponed = (
            batch.frame.filter(col("support_count") > max_rare_support)
            .withColumns(
                {"support_count": lit(max_rare_support), "postponed": lit(True)}
            )
            .filter("support_count > 0")
        )
        extensions = _count_extensions(
            baskets, batch.frame, k, common_items, max_rare_support
        ).withColumn("postponed", lit(False))
        staged_candidates = stage(
            extensions.filter(beats_cutoff)
            .union(postponed)
            .union(pending)
            .union(top_itemsets.frame),
            most_unfinished=F.max(when(col("k") < k, col("support_count"))),
        )
        candidates = staged_candidates.frame
        if batch.totals["longest"] == k - 1:
            top_itemsets = stage_top_n(candidates.filter(col("k") == k), limit)
        if (staged_candidates.totals["most_unfinished"] or 0) < _get_cutoff_support(
            top_itemsets, limit
        ):
            return top_itemsets
        batch_size = min(batch_size * BATCH_GROWTH_FACTOR, max(limit, MAX_BATCH_SIZE))


def _get_most_frequent_items(supports: DataFrame, n: int) -> tuple[DataFrame, int]:
    """Return a lookup of up to ``n`` items strictly more frequent than the rest, and the rest's maximum support."""
    top_items = stage(
        supports.orderBy(desc("support_count")).limit(n + 1),
        least=F.min("support_count"),
    )
    max_rare_support = top_items.totals["least"] if top_items.n_rows > n else 0
    common_items = top_items.frame.filter(col("support_count") > max_rare_support)
    return (
        top_items.lookup(common_items.select(col("item_id").alias("common_item"))),
        max_rare_support,
    )


def _rank_literal(rank: Row) -> Column:
    return struct(lit(rank["fewer"]).alias("fewer"), lit(rank["items"]).alias("items"))


def _count_extensions(
    baskets: DataFrame,
    itemsets: DataFrame,
    k: int,
    common_items: DataFrame,
    max_rare_support: int,
) -> DataFrame:
    """Extend each itemset by one larger item and count support in the baskets where it can still reach ``k`` items.

    Itemsets with support above ``max_rare_support`` are extended only with ``common_items``, postponed itemsets
    only with rare items, and all others with both.
    """
    extension_flags = [
        (~col("postponed")).alias("takes_common"),
        (col("support_count") <= max_rare_support).alias("takes_rare"),
    ]
    matches = match_itemsets(
        baskets.withColumn("held", col("items")),
        itemsets.select("items", "k", *extension_flags),
    )
    last_position = array_position("held", element_at("items", -1)).cast("int")
    n_extensions = greatest(size("held") - last_position - (k - col("k") - 1), lit(0))
    # Group by one column per item so that Spark can use its fastest aggregation path.
    item_cols = [get("items", index).alias(f"item_{index}") for index in range(k - 1)]
    counts = (
        matches.withColumn(
            "added", explode(F.slice("held", last_position + 1, n_extensions))
        )
        .join(common_items, col("added") == col("common_item"), "left")
        .filter(
            when(col("common_item").isNotNull(), col("takes_common")).otherwise(
                col("takes_rare")
            )
        )
        .groupBy(*item_cols, "added")
        .agg(weighted_basket_count(matches).alias("support_count"))
    )
    items = array_compact(array(*counts.columns[:-1]))
    return counts.select(items.alias("items"), size(items).alias("k"), "support_count")


def select_covering_itemsets(
    baskets: DataFrame, min_support: FractionLike, n_picks: int
) -> DataFrame:
    """Greedily select frequent multi-item itemsets, each maximizing the number of newly covered purchases.

    A purchase is one (basket, item) pair, and an itemset covers its items in every basket that contains it.
    Ties are broken by itemset size, then by items, both ascending. Stops early if no itemset adds coverage.
    """
    with cached(baskets):
        candidates = mine_baskets(baskets, min_support).itemsets.filter("k > 1")
        candidate_items = lookup(
            candidates.select(explode("items").alias("item_id")).distinct()
        )
        basket_matches = checkpoint(
            match_itemsets(
                deduplicate_baskets(keep_items(baskets, candidate_items)), candidates
            )
            .groupBy("basket_id", "n_copies")
            .agg(collect_list("items").alias("held"))
        )

    selected_rows = []
    selected_itemsets = F.slice("held", 1, 0)
    while len(selected_rows) < n_picks:
        marginal_gain = F.sum(size(array_except("items", "covered")) * col("n_copies"))
        best_row = (
            basket_matches.withColumn(
                "covered", flatten(array_intersect(selected_itemsets, "held"))
            )
            .withColumn("items", explode("held"))
            .groupBy("items", size("items").alias("k"))
            .agg(
                F.sum("n_copies").alias("support_count"),
                marginal_gain.alias("newly_covered"),
            )
            .filter("newly_covered > 0")
            .orderBy(desc("newly_covered"), "k", "items")
            .first()
        )
        if best_row is None:
            break
        selected_rows.append((len(selected_rows) + 1, *best_row))
        selected_itemsets = array(*(lit(items) for _, items, *_ in selected_rows))
    itemset_type = baskets.schema["items"].dataType.simpleString()
    schema = f"pick_no int, items {itemset_type}, k int, support_count bigint, newly_covered bigint"
    return create_small_table(baskets.sparkSession, schema, selected_rows)
