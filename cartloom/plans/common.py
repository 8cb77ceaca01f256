"""Shared input readers and output formatting for the predefined queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartloom.functions.itemsets import format_itemset
from cartloom.operators.baskets import build_baskets, join_receipts
from cartloom.operators.bundles import build_bundles
from cartloom.sources.tables import read_table


def read_baskets(
    spark: SparkSession, data_dir: str, *receipt_columns: str
) -> DataFrame:
    """Read all baskets, or only those with a matching receipt if ``receipt_columns`` are given."""
    baskets = build_baskets(read_table(spark, data_dir, "basket_items"))
    if receipt_columns:
        return join_receipts(
            baskets, read_table(spark, data_dir, "receipts"), *receipt_columns
        )
    return baskets


def read_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the proposed bundles."""
    return build_bundles(read_table(spark, data_dir, "bundle_items"))


def is_before_day(column: str, day: str) -> Column:
    """Return a predicate for timestamps before the start of ``day``, independent of the session time zone."""
    return col(column) < lit(day).cast("timestamp_ntz")


def format_itemset_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Format ``items`` and any ``extra_columns`` as strings, and rename ``items`` to ``itemset``."""
    columns = [name for name in ("items", *extra_columns) if name in df.columns]
    return df.withColumns(
        {name: format_itemset(name) for name in columns}
    ).withColumnRenamed("items", "itemset")
