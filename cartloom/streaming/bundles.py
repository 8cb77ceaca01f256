"""Detect when a basket in a stream of scans completes a proposed bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, explode, size

from cartloom.operators.baskets import drop_incomplete_rows
from cartloom.operators.containment import match_itemsets
from cartloom.staging import checkpoint, stage
from cartloom.streaming.job import BatchResult, StreamJob
from cartloom.streaming.sightings import track_baskets


class BundleMatchJob(StreamJob):
    """Appends a row when a basket receives the last missing item of a bundle, with no limit on lateness.

    A match is new if and only if one of its items is new, so no lookup against earlier matches is needed.
    Only items that belong to a bundle are kept in state.
    """

    output_mode = "update"
    appended_parts = {
        "matches": "basket_id bigint, bundle_id bigint, completed_at timestamp_ntz"
    }

    def __init__(self, spark: SparkSession, path: str, bundles: DataFrame):
        super().__init__(spark, path)
        self.bundles = stage(bundles.select("bundle_id", "items"))

    def prepare(self, scans: DataFrame) -> DataFrame:
        bundle_items = self.bundles.lookup(
            self.bundles.frame.select(explode("items").alias("item_id"))
        )
        bundle_scans = drop_incomplete_rows(scans).join(
            bundle_items, "item_id", "left_semi"
        )
        arrivals = bundle_scans.select("basket_id", "item_id", "received_at")
        return arrivals.unionByName(
            track_baskets(bundle_scans), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        events = checkpoint(batch)
        baskets = events.filter("items IS NOT NULL").select(
            "basket_id", "items", "new_items"
        )
        arrivals = (
            drop_incomplete_rows(events)
            .groupBy("basket_id", "item_id")
            .agg(F.min("received_at").alias("first_at"))
        )
        matches = (
            match_itemsets(baskets.filter(size("new_items") > 0), self.bundles.frame)
            .select(
                "basket_id",
                "bundle_id",
                explode(array_intersect("items", "new_items")).alias("item_id"),
            )
            .join(arrivals.hint("merge"), ["basket_id", "item_id"])
            .groupBy("basket_id", "bundle_id")
            .agg(F.max("first_at").alias("completed_at"))
        )
        return BatchResult({"matches": matches})

    def matches(self) -> DataFrame:
        """Return all matches so far, each with the first arrival time of the item that completed it."""
        return self.stored("matches")
