"""Distributed pattern growth, the mining algorithm used by most jobs.

Every itemset that survives pruning defines a *branch*, or projected database: the baskets that contain
it, restricted to the items that can still extend it. Each pass:

1. counts the items that extend each active branch, using a partial aggregation;
2. prunes the other items from the baskets and sorts the rest, least frequent first, so that the most
   frequent items have the shortest suffixes;
3. assigns each new branch known to fit in a task to one, which mines a few at a time to completion;
4. keeps the larger branches in Spark, merges their duplicate baskets, and splits them in the next pass.

Data per task is therefore bounded regardless of skew by item, store or month, and no candidates are
generated. Small inputs finish in one pass regardless of itemset size. Steps 3 and 4 are the base case
and the recursive case of the same search: the larger the input, the more passes a branch spends in
step 4 before its sub-branches reach step 3.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from cartloom.functions.aggregates import basket_weight, sum_columns
from cartloom.functions.itemsets import slice_after
from cartloom.operators.branches import BRANCH_COLUMNS, finish_branches, collect_baskets
from cartloom.operators.searches import SupportSearch
from cartloom.operators.subsets import stripe_wide_baskets
from cartloom.settings import TASK_CELLS
from cartloom.staging import (
    StagedFrame,
    cached,
    checkpoint,
    lookup,
    choose_parallelism,
    stage,
)

SHARDS_PER_TASK = 16

_STAYS_IN_SPARK, _ENDS_HERE = -1, -2


def grow_itemsets(
    baskets: DataFrame,
    min_count: int | Column,
    *,
    search: SupportSearch = SupportSearch(),
    by: Sequence[str] = (),
    max_size: int | None = None,
    commonest_first: bool = False,
    as_paths: bool = False,
) -> DataFrame:
    """Mine all itemsets that pass ``search.promising``, returning ``items``, ``k`` and the search's measures.

    The baskets are read twice, so they should be cached. The result is checkpointed.

    :param min_count: a number, or an expression over the measures of a single item. With an expression, an
        itemset must reach the threshold of its least frequent item (most frequent with ``commonest_first``).
    :param by: non-null grouping columns; each group (scope) is mined independently. These columns and the
        group size, ``scope_baskets``, are included in the result and can be referenced by ``min_count``.
    :param max_size: the maximum itemset size, or ``None`` for no limit.
    :param as_paths: keep ``items`` in insertion order instead of sorting them.
    """
    rank = col(search.measures[0]) * (-1 if commonest_first else 1)
    max_size = math.inf if max_size is None else max_size
    task_cells = TASK_CELLS.of(baskets.sparkSession)
    baskets = _select_search_columns(baskets, by, search)
    scope_columns = [*by, "scope_baskets"] if by else []
    keys = list(by)
    extensions = _aggregate_first_level(baskets, by, min_count, search)
    results = []
    with ExitStack() as caches:
        for size in itertools.count(1):
            promising = extensions.filter(
                search.promising(extensions, col("min_count"))
            )
            if size >= max_size:
                results.append(promising)
                break
            branch_metadata = {
                "rank": rank,
                "own_count": col(search.measures[0]),
                "goes_on": lit(search.goes_on(extensions)),
            }
            branches, n_tasks = _assign_shards(
                promising.withColumns(branch_metadata), task_cells
            )
            results.append(branches.frame)

            pruned_baskets = _prune_baskets(
                baskets, branches.lookup(branches.frame.filter("goes_on")), keys, search
            )
            has_large_branches = branches.totals["n_large"] > 0
            if has_large_branches:
                caches.enter_context(cached(pruned_baskets))
            if n_tasks:
                results.append(
                    _mine_shards(
                        branches.frame,
                        pruned_baskets,
                        n_tasks,
                        scope_columns,
                        search,
                        max_size,
                    )
                )
            if not has_large_branches:
                break

            baskets, keys = _project_large_branches(pruned_baskets, search), ["parent"]
            # The last level is only counted, so its suffixes are aggregated map-side and never shuffled.
            if size + 1 < max_size:
                baskets = checkpoint(_merge_duplicate_suffixes(baskets, search))
            parent_columns = [
                col("branch").alias("parent"),
                col("own_count").alias("parent_count"),
            ]
            parents = branches.frame.select(
                *parent_columns, *scope_columns, "items", "min_count"
            )
            extensions = _aggregate_extensions(baskets, keys, search).join(
                branches.lookup(parents), "parent"
            )
            extensions = extensions.withColumn(
                "items", array_append("items", col("item"))
            )

        items = col("items") if as_paths else sort_array("items").alias("items")
        output_columns = [
            *scope_columns,
            items,
            F.size("items").alias("k"),
            *search.measures,
        ]
        return checkpoint(
            reduce(DataFrame.union, (df.select(*output_columns) for df in results))
        )


def _select_search_columns(
    baskets: DataFrame, by: Sequence[str], search: SupportSearch
) -> DataFrame:
    defaults = dict.fromkeys(search.weights, 0) | {
        search.weights[0]: basket_weight(baskets)
    }
    baskets = baskets.withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name not in baskets.columns
        }
    )
    weights = [col(name).cast("long") for name in search.weights]
    return baskets.select(
        *by,
        "basket_id",
        "items",
        *search.cell_columns,
        *search.basket_columns,
        *weights,
    )


def _aggregate_extensions(
    baskets: DataFrame, keys: Sequence[str], search: SupportSearch
) -> DataFrame:
    """Aggregate the measures of each one-item extension. ``load`` is an upper bound on its branch's cell count."""
    return search.tally(baskets.withColumn("load", F.size("items")), keys)


def _aggregate_first_level(
    baskets: DataFrame,
    by: Sequence[str],
    min_count: int | Column,
    search: SupportSearch,
) -> DataFrame:
    item_stats = _aggregate_extensions(baskets, by, search)
    if by:
        # Computing the scope sizes in the same plan as the item aggregation would populate the basket cache twice.
        scope_sizes = lookup(
            baskets.groupBy(*by).agg(F.sum(search.weights[0]).alias("scope_baskets"))
        )
        # Only items that survive pruning reach this shuffle; they are then sorted without the aggregation in memory.
        item_stats = item_stats.join(scope_sizes, list(by)).repartition("item")
    count_columns = {
        "min_count": lit(min_count).cast("long"),
        "parent_count": lit(0).cast("long"),
    }
    return item_stats.withColumns({"items": array("item"), **count_columns})


def _assign_shards(promising: DataFrame, task_cells: int) -> tuple[StagedFrame, int]:
    """Assign branch IDs and pack the small branches into shards; return the branches and the number of tasks.

    Small branches are distributed round-robin over one bucket per core. A bucket starts a new shard whenever
    its cumulative load crosses a multiple of ``task_cells / SHARDS_PER_TASK``, so a shard's load is less than
    that amount plus its last branch. Python holds one shard in memory at a time; the rest stay in Spark's
    sort, which can spill to disk.
    """
    n_buckets = choose_parallelism(promising.sparkSession)
    fits_in_task = col("goes_on") & (col("load") <= task_cells)
    small_load = when(fits_in_task, col("load"))
    metrics = {
        "n_small": count(small_load),
        "n_large": count(when(col("shard") == _STAYS_IN_SPARK, 1)),
        "small_load": F.sum(small_load),
        "last_task": F.max(_shard_task_id(n_buckets)),
    }

    def stage_with_shard(branches: DataFrame, shard: Column) -> StagedFrame:
        shard_id = (
            when(fits_in_task, shard)
            .when(col("goes_on"), _STAYS_IN_SPARK)
            .otherwise(_ENDS_HERE)
        )
        return stage(branches.withColumn("shard", shard_id.cast("int")), **metrics)

    numbered = promising.sortWithinPartitions("load").withColumn(
        "branch", monotonically_increasing_id()
    )
    branches = stage_with_shard(
        numbered, pmod(F.hash(spark_partition_id()) + col("branch"), lit(n_buckets))
    )
    if not branches.totals["n_small"]:
        return branches, 0
    if branches.totals["small_load"] * SHARDS_PER_TASK > task_cells:
        preceding_load = (
            F.sum(small_load).over(Window.partitionBy("shard").orderBy("branch"))
            - small_load
        )
        index_in_bucket = floor(preceding_load * SHARDS_PER_TASK / task_cells)
        branches = stage_with_shard(
            branches.frame, col("shard") + n_buckets * index_in_bucket
        )
    return branches, branches.totals["last_task"] + 1


def _shard_task_id(n_buckets: int) -> Column:
    """Map each shard to a task ID.

    Consecutive shards of a bucket share a task, whose load stays below twice the task limit.
    """
    shard = col("shard")
    return (
        shard % n_buckets + n_buckets * floor(shard / (n_buckets * SHARDS_PER_TASK))
    ).cast("int")


def _prune_baskets(
    baskets: DataFrame, branches: DataFrame, keys: Sequence[str], search: SupportSearch
) -> DataFrame:
    """Keep only the cells that start a branch, sorted by rank and tagged with that branch's ID and shard."""
    cell = struct("rank", "item", "branch", "shard", *search.cell_columns)
    basket_columns = [*search.basket_columns, *search.weights]
    return (
        search.cells(baskets.filter(F.size("items") > 1))
        .join(
            branches.select(*keys, "item", "rank", "branch", "shard"), [*keys, "item"]
        )
        .groupBy(*keys, "basket_id", *basket_columns)
        .agg(sort_array(collect_list(cell)).alias("cells"))
        .filter(F.size("cells") > 1)
        .select(
            "basket_id",
            *basket_columns,
            col("cells.item").alias("items"),
            col("cells.branch").alias("branches"),
            # The last cell has an empty suffix, so its branch does not need this basket.
            F.slice("cells.shard", 1, F.size("cells") - 1).alias("shards"),
            *(col(f"cells.{name}").alias(name) for name in search.cell_columns),
        )
    )


def _mine_shards(
    branches: DataFrame,
    pruned_baskets: DataFrame,
    n_tasks: int,
    scope_columns: list[str],
    search: SupportSearch,
    max_size: float,
) -> DataFrame:
    """Replicate each basket once to every shard that owns one of its branches, then mine each shard."""
    last_skipped_index = array_position("shards", col("shard")).cast("int") - 2
    baskets = (
        pruned_baskets.withColumn("shard", explode(array_distinct("shards")))
        .filter(col("shard") != _STAYS_IN_SPARK)
        .select(
            "shard",
            *search.basket_columns,
            *search.weights,
            *(
                slice_after(name, last_skipped_index).alias(name)
                for name in ("items", "branches", *search.cell_columns)
            ),
        )
    )
    small_branches = branches.filter(col("shard") >= 0).select(
        *scope_columns, *BRANCH_COLUMNS
    )
    output_template = small_branches.select(
        *scope_columns,
        "items",
        *(lit(0).cast("long").alias(name) for name in search.measures),
    )
    basket_columns = baskets.drop("shard").columns

    def mine_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branch_batches = []

        def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            branch_batches.append(
                batch.select([*scope_columns, *BRANCH_COLUMNS]).filter(
                    batch["branch"].is_valid()
                )
            )
            return batch.select(basket_columns).filter(batch["branch"].is_null())

        basket_rows = collect_baskets(map(split_batch, batches), search)
        yield from finish_branches(
            pa.Table.from_batches(branch_batches), basket_rows, search, max_size
        )

    task_id = _shard_task_id(choose_parallelism(branches.sparkSession))
    shards = small_branches.unionByName(baskets, allowMissingColumns=True).withColumn(
        "task", task_id
    )
    shards = shards.repartitionById(n_tasks, "task").groupBy("shard", "task")
    return shards.applyInArrow(mine_shard, output_template.schema.toNullable())


def _project_large_branches(
    pruned_baskets: DataFrame, search: SupportSearch
) -> DataFrame:
    """Build the projected baskets of the branches that stay in Spark, with the branch ID as ``parent``.

    The suffixes of a wide basket are far larger in total than the basket, so it is striped across many tasks.
    """
    array_columns = ["items", *search.cell_columns]
    position = col("position")
    suffixes = (
        stripe_wide_baskets(pruned_baskets, 2)
        .withColumn(
            "position", explode(sequence("stripe", F.size("items") - 1, "n_stripes"))
        )
        .filter(get("shards", position) == _STAYS_IN_SPARK)
        .select(
            get("branches", position).alias("parent"),
            struct(*(get(name, position).alias(name) for name in array_columns)).alias(
                "head"
            ),
            *(slice_after(name, position).alias(name) for name in array_columns),
            *search.basket_columns,
            *search.weights,
        )
    )
    return search.descend(suffixes).select(
        "parent", *array_columns, *search.basket_columns, *search.weights
    )


def _merge_duplicate_suffixes(suffixes: DataFrame, search: SupportSearch) -> DataFrame:
    merged = suffixes.groupBy(*suffixes.drop(*search.weights).columns).agg(
        *sum_columns(*search.weights)
    )
    return merged.withColumn("basket_id", monotonically_increasing_id())
