"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]


def basket_weight(df: DataFrame) -> Column:
    """Return the number of baskets a row represents: ``n_copies`` if baskets were deduplicated, otherwise 1."""
    return col("n_copies") if "n_copies" in df.columns else lit(1)


def weighted_basket_count(df: DataFrame) -> Column:
    """Return an aggregate expression that counts baskets by summing the row weights."""
    return coalesce(F.sum(basket_weight(df)), lit(0))
