"""Find frequent items per store using a stream-stream join of scans and receipts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    call_function,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    make_interval,
    sequence,
    size,
    timestamp_seconds,
    unix_micros,
    when,
)

from cartloom.functions.aggregates import sum_columns
from cartloom.functions.thresholds import FractionLike, min_count_column
from cartloom.operators.baskets import (
    explode_baskets,
    build_baskets,
    drop_incomplete_rows,
)
from cartloom.staging import stage
from cartloom.streaming.job import BatchResult, StreamJob

FEEDS = ("scans", "receipts")
WINDOWS_PER_PERIOD = 8


class StoreItemCountsJob(StreamJob):
    """Counts baskets per store and item, using scans that arrive within ``max_gap`` of their receipt.

    Watermarks limit state retention to about twice ``max_gap``. Scans that arrive together are pre-aggregated into
    one row before the join. The join key includes a time bucket (``period``) to avoid skew from a basket ID that
    keeps receiving scans. Each receipt is replicated to every bucket that overlaps its ``2 * max_gap`` join window,
    so buckets span several windows to limit replication.
    Spark may drop out-of-order rows; :meth:`n_out_of_order` counts all rows that arrive out of order.
    """

    replaced_parts = {
        "items": "store_id bigint, item_id bigint, support_count bigint",
        "stores": "store_id bigint, store_baskets bigint",
        "recent": "store_id bigint, deadline bigint, basket_id bigint, items array<bigint>",
    }

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, path)
        self.max_gap = max_gap

    def prepare(self, scans: DataFrame, receipts: DataFrame) -> DataFrame:
        """Join scans to receipts, returning the items with their arrival time and their basket's deadline for new items.

        The ``feed`` and ``received_at`` of every input row also bypass the join, for out-of-order detection.
        """
        streams = zip(FEEDS, (scans, receipts))
        arrivals = [
            stream.select(lit(name).alias("feed"), "received_at")
            for name, stream in streams
        ]
        bucket_micros = (
            self._windows_per_period() * 2 * self.max_gap // timedelta(microseconds=1)
        )

        def to_time_bucket(arrival: Column) -> Column:
            return call_function("div", unix_micros(arrival), lit(bucket_micros))

        # Use seconds for a fixed-length interval; an interval in days would vary with daylight saving time.
        gap = make_interval(secs=lit(self.max_gap.total_seconds()))
        earliest = col("receipt_arrival") - gap
        latest = col("receipt_arrival") + gap
        receipts = (
            _with_arrival_event_time(
                receipts.filter("store_id IS NOT NULL"),
                "receipt_arrival",
                "basket_id",
                "store_id",
            )
            .dropDuplicates()
            .withColumnRenamed("basket_id", "receipt_id")
            .withColumn(
                "receipt_period",
                explode(sequence(to_time_bucket(earliest), to_time_bucket(latest))),
            )
        )
        valid_scans = drop_incomplete_rows(scans).select(
            "basket_id", "received_at", "item_id"
        )
        uploads = valid_scans.mapInArrow(
            _preaggregate_scans,
            "basket_id bigint, received_at timestamp_ntz, items array<bigint>",
        )
        uploads = _with_arrival_event_time(
            uploads, "arrival", "basket_id", "items"
        ).withColumn("period", to_time_bucket(col("arrival")))

        keys_match = (col("basket_id") == col("receipt_id")) & (
            col("period") == col("receipt_period")
        )
        time_columns = [
            unix_micros(latest).alias("deadline"),
            unix_micros("arrival").alias("clock"),
        ]
        matched = uploads.join(
            receipts, keys_match & col("arrival").between(earliest, latest)
        )
        matched = matched.select("store_id", "basket_id", "items", *time_columns)
        return matched.unionByName(DataFrame.union(*arrivals), allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        high_water_marks = {
            name: lit(self.notes().get(name)).cast("timestamp_ntz") for name in FEEDS
        }
        arrival_times = {
            name: when(col("feed") == name, col("received_at")) for name in FEEDS
        }
        events = stage(
            batch,
            n_behind=sum(
                count(when(arrival_times[name] < high_water_marks[name], 1))
                for name in FEEDS
            ),
            **{
                name: greatest(F.max(arrival_times[name]), high_water_marks[name]).cast(
                    "string"
                )
                for name in FEEDS
            },
        )
        # Recent baskets may still receive items. Their stored rows have a null clock, marking them as already counted.
        recent_baskets = self.stored("recent")
        basket_items = explode_baskets(
            events.frame.unionByName(recent_baskets, allowMissingColumns=True)
        )
        counted_items = collect_set(when(col("clock").isNull(), col("item_id"))).alias(
            "counted"
        )
        baskets = stage(
            build_baskets(
                basket_items,
                ["store_id", "deadline"],
                counted_items,
                F.max("clock").alias("clock"),
            ),
            clock=F.max("clock"),
        )
        new_items = baskets.frame.select(
            "store_id", explode(array_except("items", "counted")), lit(1)
        )
        new_baskets = baskets.frame.filter(size("counted") == 0).select(
            "store_id", lit(1)
        )
        item_counts = self.stored("items").union(new_items)
        store_counts = self.stored("stores").union(new_baskets)
        is_open = col("deadline") >= (baskets.totals["clock"] or 0)
        n_out_of_order = self.n_out_of_order() + events.totals["n_behind"]
        return BatchResult(
            {
                "items": item_counts.groupBy("store_id", "item_id").agg(
                    *sum_columns("support_count")
                ),
                "stores": store_counts.groupBy("store_id").agg(
                    *sum_columns("store_baskets")
                ),
                "recent": baskets.frame.filter(is_open).select(*recent_baskets.columns),
            },
            events.totals
            | {
                "n_behind": n_out_of_order,
                "windows_per_period": self._windows_per_period(),
            },
        )

    def n_out_of_order(self) -> int:
        """Count the rows that arrived in a later batch than a newer row of their stream and may have been dropped."""
        return self.notes().get("n_behind", 0)

    def frequent_items(self, min_support: FractionLike, floor: int = 1) -> DataFrame:
        """Return the items that meet ``min_support`` relative to their store's basket count, ``store_baskets``."""
        item_counts = self.stored("items").join(self.stored("stores"), "store_id")
        return item_counts.filter(
            col("support_count")
            >= min_count_column("store_baskets", min_support, floor)
        )

    def _windows_per_period(self) -> int:
        """Return the value the job started with (1 if unrecorded), because the join's state keys depend on it."""
        metadata = self.notes()
        return metadata.get("windows_per_period", 1) if metadata else WINDOWS_PER_PERIOD


def _preaggregate_scans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate within each Arrow batch, since a streaming aggregation before the join would delay the latest rows."""
    for batch in batches:
        groups = pa.table(batch).group_by(
            ["basket_id", "received_at"], use_threads=False
        )
        aggregated = groups.aggregate([("item_id", "distinct")])
        yield from aggregated.rename_columns({"item_id_distinct": "items"}).to_batches()


def _with_arrival_event_time(
    stream: DataFrame, event_time_name: str, *columns: str
) -> DataFrame:
    """Select the given columns plus a watermarked event-time column derived from ``received_at``.

    Watermarks require timestamps after 1970. Using the time elapsed since year 0 as the epoch offset supports any
    date and is independent of the session time zone. The one-second watermark delay allows equal timestamps in
    consecutive batches.
    """
    elapsed = col("received_at") - lit("0000-01-01").cast("timestamp_ntz")
    event_time = timestamp_seconds(elapsed.cast("decimal(20,6)"))
    return stream.select(*columns, event_time.alias(event_time_name)).withWatermark(
        event_time_name, "1 second"
    )
