"""Find heavy-hitter item pairs in an unbounded stream using lossy counting (Manku and Motwani, 2002)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct

from cartloom.functions.aggregates import sum_columns
from cartloom.functions.thresholds import FractionLike, checked_support, min_count
from cartloom.operators.baskets import (
    explode_baskets,
    build_baskets,
    drop_incomplete_rows,
)
from cartloom.operators.containment import count_itemsets
from cartloom.operators.growth import grow_itemsets
from cartloom.staging import stage
from cartloom.streaming.job import BatchResult, StreamJob

MIN_SKIPPED_COUNT = 2


class HeavyHitterPairsJob(StreamJob):
    """Counts the uploads containing each frequent pair, undercounting by at most ``error`` of all uploads.

    An upload is the set of items with the same ``basket_id`` and ``received_at``. Half of the error budget goes
    to pruning pairs that are infrequent within a batch. The other half is subtracted from each tracked pair's
    ``credit``, and a pair is evicted when its credit reaches zero, so the error bounds the summary's size.
    """

    replaced_parts = {
        "summary": "items array<bigint>, support_count bigint, credit bigint",
        "pending": "received_at timestamp_ntz, basket_id bigint, items array<bigint>",
    }

    def __init__(self, spark: SparkSession, path: str, error: FractionLike):
        super().__init__(spark, path)
        self.error = checked_support(error)

    def prepare(self, scans: DataFrame) -> DataFrame:
        return drop_incomplete_rows(scans).select("received_at", "basket_id", "item_id")

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        scans = batch.unionByName(explode_baskets(self.stored("pending")))
        uploads = stage(
            build_baskets(scans, ["received_at"]),
            clock=F.max("received_at").cast("string"),
        )
        # Uploads with the latest timestamp may receive more rows in the next batch.
        is_complete = col("received_at") < lit(uploads.totals["clock"]).cast(
            "timestamp_ntz"
        )
        complete_uploads = uploads.frame.filter(is_complete)
        n_complete = complete_uploads.count()
        n_counted = self.notes().get("n_counted", 0)
        metadata = {"n_counted": n_counted, "n_uploads": n_counted + uploads.n_rows}

        prune_threshold = self._allowance(n_complete)
        if prune_threshold < MIN_SKIPPED_COUNT:
            return BatchResult(
                {"summary": self.stored("summary"), "pending": uploads.frame}, metadata
            )
        decrement = self._allowance(n_counted + n_complete) - self._allowance(n_counted)
        summary = (
            self.stored("summary")
            .union(
                _mine_frequent_pairs(complete_uploads, prune_threshold + 1).select(
                    "items", "support_count", "support_count"
                )
            )
            .groupBy("items")
            .agg(
                *sum_columns("support_count"),
                (F.sum("credit") - decrement).alias("credit"),
            )
            .filter("credit > 0")
        )
        parts = {"summary": summary, "pending": uploads.frame.filter(~is_complete)}
        return BatchResult(parts, {**metadata, "n_counted": n_counted + n_complete})

    def pairs(self, min_support: FractionLike) -> DataFrame:
        """Return all pairs that meet ``min_support``. False positives fall short of it by at most ``error``."""
        if checked_support(min_support) <= self.error:
            raise ValueError(
                f"the minimum support must exceed the error of {self.error}, got {min_support}"
            )
        threshold = min_count(
            self.notes().get("n_uploads", 0), checked_support(min_support) - self.error
        )
        summary = self.stored("summary")
        pending = self.stored("pending")
        tracked_pairs = count_itemsets(
            _uploads_to_baskets(pending), summary, "pending_count"
        )
        untracked_pairs = _mine_frequent_pairs(pending, threshold).join(
            summary, "items", "left_anti"
        )
        return (
            tracked_pairs.select(
                "items",
                (col("support_count") + col("pending_count")).alias("estimated_count"),
            )
            .union(untracked_pairs.select("items", "support_count"))
            .filter(col("estimated_count") >= threshold)
            .select(
                get("items", 0).alias("item_a"),
                get("items", 1).alias("item_b"),
                "estimated_count",
            )
        )

    def _allowance(self, n_uploads: int) -> int:
        return math.floor(n_uploads * self.error / 2)


def _uploads_to_baskets(uploads: DataFrame) -> DataFrame:
    return uploads.select(
        struct("basket_id", "received_at").alias("basket_id"), "items"
    )


def _mine_frequent_pairs(uploads: DataFrame, threshold: int) -> DataFrame:
    return grow_itemsets(_uploads_to_baskets(uploads), threshold, max_size=2).filter(
        "k = 2"
    )
