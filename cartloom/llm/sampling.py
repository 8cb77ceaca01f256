"""Deterministic, size-bounded sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def is_in_sample(hash_col: Column, fraction: float) -> Column:
    """Return whether a 64-bit hash falls in the lowest ``fraction`` of the hash range."""
    return hash_col / 2.0**64 + 0.5 <= fraction


def sample_by_lowest_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest values of the 64-bit hash column ``draw``.

    A first pass counts the rows so that they can be pre-filtered to about twice the limit. This keeps the final
    top-k small regardless of the number of partitions.
    """
    is_candidate = is_in_sample(col("draw"), (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(is_candidate)
        .orderBy("draw", *df.drop("draw").columns)
        .limit(limit)
        .drop("draw")
    )
