"""Maintain item counts incrementally as order files land in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, lit, size, when

from cartloom.functions.aggregates import sum_columns
from cartloom.functions.thresholds import FractionLike, min_count
from cartloom.sources.order_files import (
    expand_malformed_line_counts,
    invalid_line_columns,
    is_valid,
    parse_lines,
)
from cartloom.staging import stage
from cartloom.streaming.job import BatchResult, StreamJob
from cartloom.streaming.sightings import track_baskets


class OrderFileCountsJob(StreamJob):
    """Counts lines and baskets per item in a stream from ``stream_lines`` and quarantines malformed lines.

    A basket may continue in any later file, so the state store holds one row per basket. Each batch
    looks up only the baskets it contains.
    """

    output_mode = "update"
    replaced_parts = {
        "counts": "item_id bigint, occurrences bigint, support_count bigint"
    }
    appended_parts = {
        "quarantine": "file_name string, line_text string, line_class string"
    }

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Emit three event types: valid item lines, malformed lines, and first occurrences of a basket or basket item."""
        parsed = parse_lines(lines)
        baskets = track_baskets(parsed.filter(is_valid()))
        # A null item ID is appended as a sentinel to mark a new basket.
        is_new_basket = size("new_items") == size("items")
        new_item_ids = when(
            is_new_basket, array_append("new_items", lit(None).cast("long"))
        ).otherwise(col("new_items"))
        return parsed.select(
            "item_id", "line_class", *invalid_line_columns("file_name", "line_text")
        ).unionByName(
            baskets.select(
                explode(new_item_ids).alias("item_id"), lit(True).alias("is_new")
            ),
            allowMissingColumns=True,
        )

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        is_new_basket = col("is_new") & col("item_id").isNull()
        events = stage(
            batch.groupBy(*batch.columns).count(),
            n_baskets=F.sum(when(is_new_basket, col("count"))),
        )
        counts = (
            self.stored("counts")
            .union(
                events.frame.filter("line_class = 'valid'").select(
                    "item_id", "count", lit(0)
                )
            )
            .union(
                events.frame.filter("is_new AND item_id IS NOT NULL").select(
                    "item_id", lit(0), "count"
                )
            )
            .groupBy("item_id")
            .agg(*sum_columns("occurrences", "support_count"))
        )
        n_baskets = self.notes().get("n_baskets", 0) + (events.totals["n_baskets"] or 0)
        parts = {
            "counts": counts,
            "quarantine": expand_malformed_line_counts(events.frame),
        }
        return BatchResult(parts, {"n_baskets": n_baskets})

    def counts(self, min_support: FractionLike) -> DataFrame:
        """Return ``occurrences``, ``support_count`` and an ``is_frequent`` flag for each item."""
        threshold = min_count(self.notes().get("n_baskets", 0), min_support)
        return self.stored("counts").withColumn(
            "is_frequent", col("support_count") >= threshold
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return self.stored("quarantine")
