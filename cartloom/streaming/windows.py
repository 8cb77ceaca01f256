"""Mine frequent itemsets from a stream of scans over day-aligned windows of ``scanned_at``."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    lit,
    pmod,
    to_date,
    unix_date,
)

from cartloom.functions.itemsets import merge_itemsets
from cartloom.functions.thresholds import FractionLike, checked_support
from cartloom.jobs.day_log import is_in_days, with_day
from cartloom.operators.baskets import build_baskets, drop_incomplete_rows
from cartloom.operators.segments import mine_segments
from cartloom.operators.sliding import mine_sliding_window_pairs
from cartloom.sources.tables import create_empty_table
from cartloom.staging import stage
from cartloom.streaming.job import BatchResult, StreamJob

FIRST_MONDAY_EPOCH_DAY = 4
_DAY_BASKETS_SCHEMA = "day int, basket_id bigint, items array<bigint>"


class _WindowJob(StreamJob):
    """Stores each batch's baskets by day and mines a window by reading only the days it covers."""

    def __init__(
        self, spark: SparkSession, path: str, min_support: FractionLike, floor: int
    ):
        super().__init__(spark, path)
        self.min_support = checked_support(min_support)
        self.floor = floor

    @abstractmethod
    def _days_of(self, start: int) -> Iterable[int]:
        """Return the ``day`` values under which a window's baskets are stored."""

    @abstractmethod
    def _mine(self, day_baskets: DataFrame, starts: Collection[int]) -> DataFrame:
        """Mine the given windows, tagging each result row with its window's ``start``."""

    def _outcome(
        self,
        new_baskets: DataFrame,
        new_days: list[int],
        starts: Collection[int],
        **metadata,
    ) -> BatchResult:
        parts = {"baskets": new_baskets.sortWithinPartitions("day")} if new_days else {}
        version = self.table.next_number()
        if starts:
            days = {day for start in starts for day in self._days_of(start)}
            baskets = (
                self.stored("baskets")
                .unionByName(new_baskets)
                .filter(is_in_days("day", days))
            )
            parts["results"] = self._mine(baskets, starts).withColumn(
                "version", lit(version)
            )
        latest_versions = dict(self.notes().get("newest", [])) | dict.fromkeys(
            starts, version
        )
        return BatchResult(
            parts,
            {
                "mined": sorted(starts),
                "newest": sorted(latest_versions.items()),
                **metadata,
            },
        )

    def _results(self, start_column: str) -> DataFrame:
        """Return the latest results for each window. File statistics let Spark skip fully superseded files."""
        results = self.stored("results")
        if latest_versions := dict(self.notes().get("newest", [])):
            keys_sql = ", ".join(
                f"({start}, {version})" for start, version in latest_versions.items()
            )
            results = results.filter(
                is_in_days("version", set(latest_versions.values()))
            ).filter(f"(start, version) IN ({keys_sql})")
        dated_results = results.withColumn("start", date_from_unix_date("start"))
        return dated_results.withColumnRenamed("start", start_column).drop("version")


class WeeklyItemsetsJob(_WindowJob):
    """Mines each week, starting on Monday, once its allowed lateness has passed.

    Rows that arrive more than ``lateness`` after their scan time are dropped.
    """

    appended_parts = {
        "baskets": _DAY_BASKETS_SCHEMA,
        "results": "start int, items array<bigint>, k int, support_count bigint, week_baskets bigint, version int",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: FractionLike,
        floor: int = 1,
        lateness: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, path, min_support, floor)
        self.lateness = lateness

    def prepare(self, scans: DataFrame) -> DataFrame:
        on_time_scans = with_day(drop_incomplete_rows(scans)).filter(
            col("scanned_at") >= col("received_at") - self.lateness
        )
        week_start = col("day") - pmod(col("day") - FIRST_MONDAY_EPOCH_DAY, lit(7))
        return on_time_scans.select(
            week_start.alias("day"), "basket_id", "item_id", "received_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        baskets = stage(
            build_baskets(batch, ["day"], F.max("received_at").alias("received_at")),
            mondays=collect_set("day"),
            first_open_day=unix_date(to_date(F.max("received_at") - self.lateness)),
        )
        week_starts = baskets.totals["mondays"]
        pending_weeks = {*week_starts, *self.notes().get("waiting", [])}
        closed_weeks = {
            start
            for start in pending_weeks
            if baskets.n_rows and start + 7 <= baskets.totals["first_open_day"]
        }
        return self._outcome(
            baskets.frame.drop("received_at"),
            week_starts,
            closed_weeks,
            waiting=sorted(pending_weeks - closed_weeks),
        )

    def finish(self) -> None:
        """Mine the weeks still waiting for late rows once the stream has permanently ended."""
        if not self.notes().get("finished"):
            empty_baskets = create_empty_table(self.spark, _DAY_BASKETS_SCHEMA)
            self._finish_with(
                self._outcome(empty_baskets, [], self.notes().get("waiting", []))
            )

    def itemsets(self) -> DataFrame:
        """Return the frequent itemsets and basket count (``week_baskets``) for each ``week_start``."""
        return self._results("week_start")

    def _days_of(self, start: int) -> Iterable[int]:
        return [start]

    def _mine(self, day_baskets: DataFrame, starts: Collection[int]) -> DataFrame:
        partial_baskets = day_baskets.withColumnRenamed("day", "start")
        baskets = partial_baskets.groupBy("start", "basket_id").agg(
            merge_itemsets("items").alias("items")
        )
        itemsets = mine_segments(baskets, "start", self.min_support, self.floor)
        return itemsets.select(
            "start",
            "items",
            "k",
            "support_count",
            col("scope_baskets").alias("week_baskets"),
        )


class SlidingPairsJob(_WindowJob):
    """Maintains frequent pairs over sliding windows of ``length`` days, with a new window starting each midnight.

    Late rows are never dropped: each batch recomputes the windows it affects.
    """

    appended_parts = {
        "baskets": _DAY_BASKETS_SCHEMA,
        "results": "start int, item_a bigint, item_b bigint, support_count bigint, window_baskets bigint, version int",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: FractionLike,
        floor: int = 1,
        length: int = 7,
    ):
        super().__init__(spark, path, min_support, floor)
        self.length = length

    def prepare(self, scans: DataFrame) -> DataFrame:
        return with_day(drop_incomplete_rows(scans)).select(
            "day", "basket_id", "item_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> BatchResult:
        baskets = stage(build_baskets(batch, ["day"]), days=collect_set("day"))
        affected_starts = {
            day - offset
            for day in baskets.totals["days"]
            for offset in range(self.length)
        }
        return self._outcome(baskets.frame, baskets.totals["days"], affected_starts)

    def pairs(self) -> DataFrame:
        """Return the frequent pairs and basket count (``window_baskets``) for each ``window_start``."""
        return self._results("window_start")

    def _days_of(self, start: int) -> Iterable[int]:
        return range(start, start + self.length)

    def _mine(self, day_baskets: DataFrame, starts: Collection[int]) -> DataFrame:
        return mine_sliding_window_pairs(
            day_baskets,
            self.length,
            is_in_days("start", starts),
            self.min_support,
            self.floor,
        )
