"""Row ranking that avoids shuffling an entire group or table to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from cartloom.staging import checkpoint


def top_n_per_group(
    df: DataFrame, group_column: str, limit: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark also applies the window group limit before the shuffle, so skewed groups are truncated map-side.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn("rank", row_number).filter(col("rank") <= limit)


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number, ``place``, following the given sort order.

    Each row's number is its position within its range partition plus the sizes of all preceding partitions.
    """
    numbered = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    # One row per partition, so both the window and the broadcast are bounded.
    partition_stats = numbered.groupBy("range").agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    offsets = partition_stats.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - col("last")).alias("shift"),
    )
    with_offsets = numbered.join(broadcast(offsets), "range")
    return with_offsets.select(
        *df.columns, (col("place") + col("shift")).alias("place")
    )
