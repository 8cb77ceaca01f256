"""Helpers for logs that are appended in batches and read by day, used to recompute tables when late data arrives."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, to_date, unix_date

from cartloom.sources.tables import create_empty_table
from cartloom.sources.versions import VersionedTable


def with_day(basket_items: DataFrame) -> DataFrame:
    """Drop rows with a null ``scanned_at`` and add ``day``, the scan date as days since 1970-01-01."""
    return basket_items.filter(col("scanned_at").isNotNull()).withColumn(
        "day", unix_date(to_date("scanned_at"))
    )


def is_in_days(column: str, days: Collection[int]) -> Column:
    """Build a ``column IN days`` predicate that can be pushed down to the Parquet scan."""
    return expr(
        f"{column} IN ({', '.join(map(str, sorted(days)))})" if days else "false"
    )


def read_days(
    log: VersionedTable, part: str, schema: str, days: Collection[int]
) -> DataFrame:
    """Read the log rows for the given days, skipping versions whose ``days`` metadata includes none of them."""
    matching_versions = [
        version
        for version in log.versions()
        if not set(days).isdisjoint(version.notes["days"])
    ]
    return (
        log.read_all(part, matching_versions).filter(is_in_days("day", days))
        if matching_versions
        else create_empty_table(log.spark, schema)
    )
