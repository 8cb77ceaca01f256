"""Split a table into batches for backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit, to_date, trunc


def split_by_month(df: DataFrame) -> list[tuple[DataFrame, str]]:
    """Split rows by calendar month of ``received_at`` into batches named like ``2025-03``, oldest first.

    Empty input yields one empty batch, so a backfill still creates its target table.
    """
    month = trunc(to_date("received_at"), "month")
    month_ranges_df = df.select(
        month.cast("string").alias("start"), add_months(month, 1).cast("string")
    ).distinct()
    batches = []
    for start, end in sorted(month_ranges_df.collect()):
        start_ts, end_ts = (lit(day).cast("timestamp_ntz") for day in (start, end))
        batches.append(
            (
                df.filter(
                    (col("received_at") >= start_ts) & (col("received_at") < end_ts)
                ),
                start[:-3],
            )
        )
    return batches or [(df, "empty")]
