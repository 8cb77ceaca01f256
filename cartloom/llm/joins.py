"""Lookup joins that add columns to a DataFrame without colliding with its existing column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from cartloom.staging import StagedFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    lookup_table: StagedFrame,
    keys: Mapping[str, Column],
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup_table`` (one row per key) and add columns derived from the matching row.

    ``keys`` maps lookup columns to join key expressions over ``df``; the comparison is null-safe. ``derive``
    receives the matching row as a struct, which is null if there is no match. The lookup table is broadcast if
    its measured size is small; otherwise both sides are shuffled and adaptive query execution handles skewed keys.
    """
    match_col = unique_column_name(df, "found")
    key_cols = {name: unique_column_name(df, f"key_{name}") for name in keys}
    keyed_df = df.withColumns({key_cols[name]: key for name, key in keys.items()})
    lookup_df = lookup_table.lookup(
        lookup_table.frame.select(struct("*").alias(match_col))
    )
    joined_df = keyed_df.join(
        lookup_df,
        [col(key_cols[name]).eqNullSafe(col(match_col)[name]) for name in keys],
        "left",
    )
    return joined_df.withColumns(dict(derive(col(match_col)))).drop(
        match_col, *key_cols.values()
    )
