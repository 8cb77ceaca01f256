"""Assemble a stream of scans into closed baskets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size

from cartloom.functions.itemsets import collect_itemset, merge_itemsets
from cartloom.operators.baskets import drop_incomplete_rows
from cartloom.sources.tables import SCHEMAS
from cartloom.staging import checkpoint, stage
from cartloom.streaming.job import BatchResult, StreamJob

_BASKET_SCHEMA = (
    "basket_id bigint, closed_at timestamp_ntz, items array<bigint>, n_rows bigint"
)


class BasketAssemblyJob(StreamJob):
    """Closes each basket a fixed interval after its first row arrives and stores late rows separately.

    Time advances with the stream's ``received_at`` column. The state store holds one timestamp per basket, so
    late rows are detected regardless of their delay. Only the items of open baskets carry over between batches.
    """

    output_mode = "update"
    replaced_parts = {"open": _BASKET_SCHEMA}
    appended_parts = {"closed": _BASKET_SCHEMA, "late": SCHEMAS["basket_items"]}

    def __init__(
        self, spark: SparkSession, path: str, open_for: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, path)
        self.open_for = open_for

    def prepare(self, scans: DataFrame) -> DataFrame:
        scans = drop_incomplete_rows(scans)
        deadlines = scans.groupBy("basket_id").agg(
            (F.min("received_at") + self.open_for).alias("closed_at")
        )
        return scans.unionByName(deadlines, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        events = stage(batch, clock=F.max("received_at").cast("string"))
        deadlines = events.frame.filter("item_id IS NULL").select(
            "basket_id", "closed_at"
        )
        scans = (
            events.frame.filter("item_id IS NOT NULL")
            .drop("closed_at")
            .join(events.lookup(deadlines), "basket_id")
        )

        is_on_time = col("received_at") < col("closed_at")
        basket_updates = (
            scans.filter(is_on_time)
            .groupBy("basket_id", "closed_at")
            .agg(collect_itemset("item_id").alias("items"), count("*").alias("n_rows"))
        )
        baskets = checkpoint(
            basket_updates.unionByName(self.stored("open"))
            .groupBy("basket_id", "closed_at")
            .agg(
                merge_itemsets("items").alias("items"), F.sum("n_rows").alias("n_rows")
            )
        )
        is_closed = coalesce(
            col("closed_at") <= lit(events.totals["clock"]).cast("timestamp_ntz"),
            lit(False),
        )
        late_scans = scans.filter(~is_on_time).drop("closed_at")
        return BatchResult(
            {
                "closed": baskets.filter(is_closed),
                "open": baskets.filter(~is_closed),
                "late": late_scans,
            }
        )

    def finish(self) -> None:
        """Close all remaining open baskets once the stream has permanently ended."""
        if not self.notes().get("finished"):
            self._finish_with(
                BatchResult(
                    {
                        "closed": self.stored("open"),
                        "open": self.stored("open").limit(0),
                    }
                )
            )

    def late_rows(self) -> DataFrame:
        """Return the rows that arrived after their basket closed."""
        return self.stored("late")

    def baskets(self) -> DataFrame:
        """Return the closed baskets with their on-time (``n_rows``) and late (``n_late_rows``) row counts."""
        late_counts = (
            self.late_rows().groupBy("basket_id").agg(count("*").alias("n_late_rows"))
        )
        return (
            self.stored("closed")
            .select(
                "basket_id",
                "closed_at",
                "items",
                size("items").alias("basket_size"),
                "n_rows",
            )
            .join(late_counts, "basket_id", "left")
            .fillna(0, ["n_late_rows"])
        )
