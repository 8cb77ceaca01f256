"""Skew-resistant self-join that splits large groups into tiles to spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, sequence

from cartloom.staging import choose_parallelism, stage

TILE_SIZE = 256


def tiled_self_join(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the keys with each pair of ``value_column`` values in their group, as ``smaller`` and ``larger``.

    Each group is hashed into blocks of about ``TILE_SIZE`` rows, and each pair of blocks gets its own
    join key. Groups that fit in a single block are not replicated.
    """
    n_blocks = ceil(count("*") / TILE_SIZE).cast("int")
    group_sizes = df.groupBy(*keys).agg(
        count("*").alias("n_members"), n_blocks.alias("n_blocks")
    )
    group_sizes = stage(group_sizes, n_pairs=F.sum(F.pow("n_members", 2)))
    replicated = df.join(group_sizes.lookup(), list(keys)).select(
        *keys,
        value_column,
        pmod(F.hash(value_column), "n_blocks").alias("own_block"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("other_block"),
    )
    join_keys = [*keys, "tile_row", "tile_column"]
    n_partitions = choose_parallelism(
        df.sparkSession, group_sizes.totals["n_pairs"] or 0
    )
    left = replicated.toDF(*keys, "smaller", "tile_row", "tile_column").repartition(
        n_partitions, *join_keys
    )
    right = replicated.toDF(*keys, "larger", "tile_column", "tile_row").repartition(
        n_partitions, *join_keys
    )
    joined = left.join(right.hint("merge"), join_keys)
    return joined.filter(col("smaller") < col("larger")).select(
        *keys, "smaller", "larger"
    )
