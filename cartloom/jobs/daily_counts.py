"""Item counts per scan date, recomputed when late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count_distinct,
    date_from_unix_date,
)

from cartloom.jobs.day_log import read_days, with_day
from cartloom.operators.baskets import drop_incomplete_rows
from cartloom.sources import folders
from cartloom.sources.versions import VersionedTable
from cartloom.staging import stage

_LOG_SCHEMA = "day int, basket_id bigint, item_id bigint, count bigint"
_COUNTS_SCHEMA = "item_id bigint, occurrences bigint, support_count bigint, day_baskets bigint, scan_date date"


class DailyItemCounts:
    """Daily item counts stored as a Parquet table in ``<path>/counts``, partitioned by ``scan_date``.

    Distinct counts are not additive across loads, so ``<path>/log`` stores each load's row counts by day,
    basket and item, and each load recomputes the affected days from that log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.counts_path = f"{path}/counts"
        self.log = VersionedTable(spark, f"{path}/log")

    def load(self, basket_items: DataFrame, batch: str) -> None:
        """Append a named batch to the log and overwrite the affected date partitions.

        If the batch is already logged, only its partitions are rewritten, which completes an interrupted load.
        """
        version = self.log.find(batch=batch)
        if version is None:
            batch_counts_df = (
                with_day(drop_incomplete_rows(basket_items))
                .groupBy("day", "basket_id", "item_id")
                .count()
            )
            staged_batch = stage(batch_counts_df, days=collect_set("day"))
            version = self.log.commit(
                {"rows": staged_batch.frame.sortWithinPartitions("day")},
                batch=batch,
                days=sorted(staged_batch.totals["days"]),
            )
        self.log.fold_manifests()
        counts_df = _compute_daily_counts(
            read_days(self.log, "rows", _LOG_SCHEMA, version.notes["days"])
        )
        # Range partitions, sized by AQE, keep most days in one file and spread a large day across several tasks.
        repartitioned_df = counts_df.repartitionByRange("scan_date", "item_id")
        writer = repartitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("scan_date").parquet(self.counts_path)

    def counts(self) -> DataFrame:
        """Return row and distinct basket counts per date and item, plus each date's total distinct baskets."""
        counts_df = self.spark.read.schema(_COUNTS_SCHEMA).parquet(
            folders.escape_glob(self.counts_path)
        )
        return counts_df.select(
            "scan_date", "item_id", "occurrences", "support_count", "day_baskets"
        )


def _compute_daily_counts(log_df: DataFrame) -> DataFrame:
    item_counts_df = log_df.groupBy("day", "item_id").agg(
        F.sum("count").alias("occurrences"),
        count_distinct("basket_id").alias("support_count"),
    )
    # Safe to broadcast: this side has only one row per day.
    daily_totals_df = broadcast(
        log_df.groupBy("day").agg(count_distinct("basket_id").alias("day_baskets"))
    )
    return (
        item_counts_df.join(daily_totals_df, "day")
        .withColumn("scan_date", date_from_unix_date("day"))
        .drop("day")
    )
