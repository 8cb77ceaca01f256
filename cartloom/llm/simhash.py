"""Near-duplicate detection with SimHash (Charikar, 2002), using BK-trees to find similar fingerprints.

Only distinct fingerprints are searched, so exact duplicates add no search cost. A single BK-tree prunes poorly
at 64 bits, so fingerprints are bucketed under several keys, chosen so that any two similar fingerprints share
at least one (Manku, Jain and Das Sarma, 2007). A separate tree is built for each key.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartloom.llm.bk_trees import HASH_BITS, BKForest
from cartloom.llm.joins import unique_column_name, join_lookup
from cartloom.llm.texts import map_texts, coalesce_text
from cartloom.operators.graph import connected_components
from cartloom.staging import StagedFrame, checkpoint, lookup, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
NODES_PER_SHARD = 4096
MAX_SHARD_SPLITS = 16
EXPECTED_TREE_NODES = 64
MAX_KEYS = 128
TREE_BROADCAST_BYTES = 10 * 2**20


def simhash(shingle_words: int = SHINGLE_WORDS, column: str = "text") -> Column:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed with XXH64.
    A fingerprint bit is set if it is set in more than half of the hashes. A text with fewer words forms a single
    shingle. A text that is null or has no words gets fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, k, None) for k in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, HASH_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_fingerprint, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        )

    return map_texts(compute_fingerprints, "bigint", column)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate group's ``component_id`` for each input row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. The
    ``component_id`` is the group's smallest ``doc_id``, or null if all its IDs are null. Null, empty and blank
    texts all have fingerprint zero and therefore share a group. Texts are hashed without truncation, duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    groups = _min_rank_per_group(
        fingerprints, col("doc_id"), max_distance
    ).withColumnRenamed("least", "component_id")
    return fingerprints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls last and ties broken by text hash. Among rows with
    the same ID and text, an arbitrary one is kept.
    """
    key_exprs = {"doc_id": col("doc_id"), "text_hash": xxhash64(coalesce_text())}
    hashed_docs = docs.withColumns({**key_exprs, "fingerprint": simhash(shingle_words)})
    fingerprints = checkpoint(
        hashed_docs.groupBy(*key_exprs, "fingerprint").agg(count("*").alias("n_rows"))
    )
    rank = struct(col("doc_id").isNull().alias("anonymous"), *key_exprs)
    ranked = fingerprints.join(
        _min_rank_per_group(fingerprints, rank, max_distance).hint("merge"),
        "fingerprint",
    )
    # Most rows are kept as is, so the lookup only holds rows to drop and kept rows that have exact duplicates.
    duplicates = ranked.withColumn("stays", rank == col("least")).filter(
        "NOT stays OR n_rows > 1"
    )
    duplicates = stage(
        duplicates.select(*key_exprs, "stays"), any_stays=bool_or("stays")
    )

    keep_col = unique_column_name(docs, "stays")
    key_col = unique_column_name(docs, "identity")
    flagged = join_lookup(
        docs, duplicates, key_exprs, lambda duplicate: {keep_col: duplicate["stays"]}
    )
    unique_docs = flagged.filter(col(keep_col).isNull()).drop(keep_col)
    if not duplicates.totals["any_stays"]:
        return unique_docs
    exact_duplicates = flagged.filter(col(keep_col)).withColumn(
        key_col, struct(*key_exprs.values())
    )
    return unique_docs.union(
        exact_duplicates.dropDuplicates([key_col]).drop(key_col, keep_col)
    )


def _min_rank_per_group(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum rank over all rows in its group, as ``least``."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("least"))
    )
    components = connected_components(
        find_similar_pairs(distinct, max_distance).toDF("item_a", "item_b")
    )
    members = stage(components.select(col("item_id").alias("fingerprint"), "group_id"))
    member_ranks = distinct.frame.join(members.lookup(), "fingerprint")
    group_min_ranks = member_ranks.groupBy("group_id").agg(
        F.min("least").alias("leader")
    )
    member_min_ranks = members.frame.join(lookup(group_min_ranks), "group_id")
    return distinct.frame.join(
        members.lookup(member_min_ranks), "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "least").alias("least"))


def generate_key_masks(
    n_fingerprints: int, max_distance: int, seed: int = 0
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The bits are partitioned into blocks, and each mask omits a different combination of ``max_distance`` blocks.
    A larger corpus uses more blocks, giving more and wider masks, which keeps the trees small.
    """
    if not 0 <= max_distance < HASH_BITS:
        raise ValueError(f"the distance must be between 0 and {HASH_BITS - 1}")
    target_bits = math.log2(max(1, n_fingerprints / EXPECTED_TREE_NODES))
    n_blocks = max_distance + 1
    while (
        HASH_BITS * (1 - max_distance / n_blocks) < target_bits
        and math.comb(n_blocks + 1, max_distance) <= MAX_KEYS
    ):
        n_blocks += 1
    bits = random.Random(seed).sample(range(HASH_BITS), HASH_BITS)
    blocks = [
        sum(1 << bit for bit in bits[offset::n_blocks]) for offset in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_similar_pairs(
    distinct: StagedFrame, max_distance: int, shard_nodes: int = NODES_PER_SHARD
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same connected components as all pairs within ``max_distance``.

    The trees for many keys are packed into a shard, stored as one row. If a hot key pushes a shard past
    ``shard_nodes``, it is split into pieces. Each piece is probed with its own fingerprints and those of later
    pieces, so no match is missed. Trees are broadcast to the probes if their measured size is at most
    ``TREE_BROADCAST_BYTES``. Otherwise they are shuffled, since each executor only needs a subset of them.
    """
    entries = _bucket_fingerprints(distinct, max_distance, shard_nodes)
    schema = ", ".join(
        [
            "shard bigint",
            "piece bigint",
            *(f"{name} binary" for name in BKForest._fields),
        ]
    )
    trees = stage(entries.groupBy("shard", "piece").applyInArrow(_build_forest, schema))
    probes = trees.frame.select(
        "shard",
        explode(sequence(lit(0), "piece")).alias("piece"),
        col("keys").alias("probe_keys"),
        col("values").alias("probe_values"),
    )
    hinted_trees = (
        trees.lookup()
        if trees.n_bytes <= TREE_BROADCAST_BYTES
        else trees.frame.hint("merge")
    )
    probes_with_trees = probes.repartition("shard", "piece").join(
        hinted_trees, ["shard", "piece"]
    )
    return probes_with_trees.mapInArrow(
        partial(_search_forests, radius=max_distance), "a bigint, b bigint"
    ).distinct()


def _bucket_fingerprints(
    distinct: StagedFrame, max_distance: int, shard_nodes: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and bucket ``key``, with its assigned ``shard`` and ``piece``.

    Search cost is quadratic in a shard's number of pieces. If a large cluster of near-duplicates would need too
    many, its fingerprints are rebucketed under more selective keys that extend the hot key with other bit blocks.
    """
    pending = distinct.frame.withColumn("key", lit(0))
    n_pending = distinct.n_rows
    masks, shard_offset, bucketed_dfs = (
        generate_key_masks(n_pending, max_distance),
        0,
        [],
    )
    while n_pending or not bucketed_dfs:
        n_shards = max(1, math.ceil(2 * n_pending * len(masks) / shard_nodes))
        keys = [
            xxhash64("key", lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in masks
        ]
        entries = pending.select("fingerprint", explode(F.array(*keys)).alias("key"))
        entries = entries.withColumn("shard", shard_offset + pmod("key", lit(n_shards)))
        shard_sizes = (
            entries.groupBy("shard")
            .count()
            .withColumn("n_pieces", ceil(col("count") / shard_nodes))
        )
        needs_rebucketing = col("n_pieces") > MAX_SHARD_SPLITS
        oversized_shards = stage(
            shard_sizes.filter("n_pieces > 1"),
            n_crowded=F.sum(when(needs_rebucketing, col("count"))),
        )
        entries = entries.join(oversized_shards.lookup(), "shard", "left").fillna(
            1, ["n_pieces"]
        )

        piece = pmod(xxhash64("fingerprint"), "n_pieces").alias("piece")
        bucketed_dfs.append(
            entries.filter(~needs_rebucketing).select(
                "shard", piece, "key", "fingerprint"
            )
        )
        masks, shard_offset = (
            generate_key_masks(0, max_distance, seed=len(bucketed_dfs)),
            shard_offset + n_shards,
        )
        if n_pending := oversized_shards.totals["n_crowded"]:
            pending = checkpoint(
                entries.filter(needs_rebucketing).select("key", "fingerprint")
            )
    return reduce(DataFrame.union, bucketed_dfs)


def _build_forest(entries: pa.Table) -> pa.Table:
    forest = BKForest.build(
        entries["key"].to_numpy(), entries["fingerprint"].to_numpy()
    )
    arrays = {name: [array.tobytes()] for name, array in forest._asdict().items()}
    return pa.table(
        {"shard": entries["shard"][:1], "piece": entries["piece"][:1], **arrays}
    )


def _search_forests(
    meetings: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's forest with its probes and emit one edge per matched fingerprint, to its union-find root."""
    for batch in meetings:
        for row in range(len(batch)):
            keys, values, *arrays = (
                np.frombuffer(batch[name][row].as_py(), np.int64)
                for name in ("probe_keys", "probe_values", *BKForest._fields)
            )
            forest = BKForest(*arrays)
            fingerprints, fingerprint_ids = np.unique(
                np.concatenate([values, forest.values]), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for probes, nodes in forest.search(keys, values, radius):
                roots = _union_sets(
                    roots, fingerprint_ids[probes], fingerprint_ids[len(values) + nodes]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
            )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in ``a`` and ``b`` (vectorized union-find) and return every element's root."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
