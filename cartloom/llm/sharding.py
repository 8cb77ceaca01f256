"""Assign documents to size-balanced shards with longest-processing-time (LPT) scheduling (Graham, 1969).

LPT assigns groups, largest first, to the least-loaded shard. The algorithm is sequential, but groups of equal
size are interchangeable, so the heap only needs a histogram of group sizes to compute how many groups of each size
a shard gets. Spark then ranks and assigns the groups. A corpus of b bytes has fewer than sqrt(2b) distinct sizes.

Each heap schedules one *lane* of up to 64 shards. With more shards, the ranked groups are distributed round-robin
across lanes, each scheduled by its own task. Within a lane, the shard loads match sequential LPT exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from cartloom.llm.joins import unique_column_name
from cartloom.llm.texts import coalesce_text, text_digest
from cartloom.operators.ranking import with_global_row_number
from cartloom.staging import checkpoint

SHARDS_PER_LANE = 64
POSITIONS_PER_BLOCK = 1024
STEPS_PER_BATCH = 2**16


def stored_size_bytes(column: str = "text") -> Column:
    """Return the UTF-8 size of a text in bytes, plus one for a separator. Null is treated as empty."""
    return octet_length(coalesce_text(column)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` column and a zero-based, contiguous ``slot`` (position within the shard).

    Rows with the same ``group`` (by default, the same text) share a shard and get consecutive slots ordered by
    ``doc_id``, nulls first. Groups are ordered by hash. ``size`` is an integer column that defaults to
    :func:`stored_size_bytes`. No shard exceeds the least-loaded one in its lane by more than its own smallest group.

    Null is a valid group, and null and empty texts are equal. Null or negative sizes count as zero. Ties in load
    go to the lowest shard number. Duplicate rows each add to the load and get their own slot. Empty input returns
    no rows, and some shards stay empty if there are fewer groups than shards. No task has to hold an entire group
    or shard in memory.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    group = struct((text_digest() if group is None else group).alias("value"))
    size = greatest(
        (stored_size_bytes() if size is None else size).cast("long"), lit(0)
    )
    row_id_col = unique_column_name(docs, "row")
    assignment_col = unique_column_name(docs, "found")
    # Checkpoint so that the row IDs that distinguish duplicate rows are stable across retries.
    docs_with_id = checkpoint(
        docs.withColumn(row_id_col, monotonically_increasing_id())
    )
    members = checkpoint(
        docs_with_id.select(
            col(row_id_col).alias("row"),
            "doc_id",
            group.alias("group"),
            size.alias("size"),
        )
    )

    group_shards = _assign_group_shards(
        members.groupBy("group").agg(F.sum("size").alias("size")), n_shards
    )
    # Groups and slots grow with the corpus, so never broadcast them. AQE splits skewed groups.
    members = members.drop("size").join(group_shards.hint("merge"), "group")
    ranked = with_global_row_number(
        members, "shard", xxhash64("group"), "group", "doc_id", "row"
    )
    shard_offsets = ranked.groupBy("shard").agg(F.min("place").alias("first"))
    slots = ranked.join(broadcast(shard_offsets), "shard").select(
        col("row").alias(row_id_col),
        struct("shard", (col("place") - col("first")).alias("slot")).alias(
            assignment_col
        ),
    )
    joined = docs_with_id.join(slots.hint("merge"), row_id_col)
    return joined.withColumns(
        {name: col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(row_id_col, assignment_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files by name gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def schedule_shards(
    sizes: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (size, shard, group count) assignments for (size, group count) pairs sorted by descending size."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, n_groups in sizes:
        assigned = Counter()
        if size == 0:
            assigned[heap[0][1]] = n_groups
        elif n_groups > n_shards:
            # Water-filling: compute the load reached if groups were divisible, then bulk-assign all that fit under it.
            cumulative_loads = accumulate(load for load, _ in sorted(heap))
            target_load = min(
                (total + size * n_groups) // n
                for n, total in enumerate(cumulative_loads, 1)
            )
            assigned.update(
                {
                    shard: (target_load - load) // size
                    for load, shard in heap
                    if target_load - load >= size
                }
            )
            heap = sorted(
                (load + size * assigned[shard], shard) for load, shard in heap
            )
        for _ in range(n_groups - assigned.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            assigned[shard] += 1
        yield from ((size, shard, count) for shard, count in assigned.items())


def _assign_group_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Map each ``group`` to a ``shard``. Each step of a lane's schedule covers the next range of its ranked groups."""
    n_lanes = math.ceil(n_shards / SHARDS_PER_LANE)
    cycle_expr = f"((place - 1) div {n_shards})"
    offset_expr = f"((place - 1) % {n_shards})"
    lane_width_expr = f"ceil(({n_shards} - lane) / {n_lanes})"
    ranked = (
        with_global_row_number(groups, desc("size"), "group")
        .withColumn("lane", expr(f"{offset_expr} % {n_lanes}"))
        .withColumn(
            "place",
            expr(f"{cycle_expr} * {lane_width_expr} + {offset_expr} div {n_lanes}"),
        )
    )

    def schedule_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = pa.Table.from_batches(batches).sort_by([("size", "descending")])
        lane, n_assigned = histogram["lane"][0].as_py(), 0
        shards = np.arange(lane, n_shards, n_lanes, dtype=np.int32)
        steps = schedule_shards(
            zip(histogram["size"].to_pylist(), histogram["count"].to_pylist()),
            len(shards),
        )
        while step_batch := list(islice(steps, STEPS_PER_BATCH)):
            size, shard, count = np.array(step_batch).T
            stop = n_assigned + np.cumsum(count)
            n_assigned = stop[-1]
            ranges = {
                "lane": np.full(len(step_batch), lane),
                "size": size,
                "start": stop - count,
                "stop": stop,
            }
            yield pa.record_batch({**ranges, "shard": shards[shard]})

    histograms = ranked.groupBy("lane", "size").count().groupBy("lane")
    schedules = histograms.applyInArrow(
        schedule_lane, "lane bigint, size bigint, start bigint, stop bigint, shard int"
    )
    # Add the position block to the join key to avoid skew when many groups have the same size.
    blocks = expr(
        f"explode(sequence(start div {POSITIONS_PER_BLOCK}, stop div {POSITIONS_PER_BLOCK}))"
    )
    ranked = ranked.withColumn("block", expr(f"place div {POSITIONS_PER_BLOCK}"))
    joined = ranked.join(
        schedules.withColumn("block", blocks).hint("merge"), ["lane", "size", "block"]
    )
    return joined.filter("start <= place AND place < stop").select("group", "shard")
