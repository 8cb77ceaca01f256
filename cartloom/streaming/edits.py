"""Maintain item support counts incrementally from a stream of basket edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, explode, lit

from cartloom.functions.aggregates import sum_columns
from cartloom.jobs.basket_table import BasketTable
from cartloom.operators.baskets import item_supports
from cartloom.streaming.job import BatchResult, StreamJob


class EditedItemSupportJob(StreamJob):
    """Merges edits into the basket table at ``<path>/baskets`` and applies the deltas to each item's count."""

    replaced_parts = {
        "counts": "item_id bigint, old_count bigint, support_count bigint"
    }

    def __init__(self, spark: SparkSession, path: str, basket_items: DataFrame):
        """``basket_items`` is the initial snapshot and is read only on the job's first run."""
        super().__init__(spark, path)
        self.baskets = BasketTable(spark, f"{path}/baskets")
        if self.table.latest() is None:
            initial_version = self.baskets.create(basket_items)
            counts = item_supports(self.baskets.baskets(initial_version.number))
            old_count = col("support_count").alias("old_count")
            self._commit(
                BatchResult(
                    {"counts": counts.select("item_id", old_count, "support_count")}
                )
            )

    def prepare(self, edits: DataFrame) -> DataFrame:
        return edits

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        merged_version = self.baskets.merge_edits(batch, f"batch {batch_id}")
        changes = self.baskets.changes(merged_version.number - 1, merged_version.number)
        added = changes.select(
            explode(array_except("items", "previous_items")), lit(0), lit(1)
        )
        removed = changes.select(
            explode(array_except("previous_items", "items")), lit(0), lit(-1)
        )
        counts = (
            self.counts()
            .union(added)
            .union(removed)
            .groupBy("item_id")
            .agg(*sum_columns("old_count", "support_count"))
        )
        return BatchResult(
            {"counts": counts.filter("old_count > 0 OR support_count > 0")}
        )

    def counts(self) -> DataFrame:
        """Return each item's initial (``old_count``) and current (``support_count``) basket count."""
        return self.stored("counts")
