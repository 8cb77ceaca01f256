"""The persisted basket table used as mining input, updated incrementally with new rows and edits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from cartloom.operators.baskets import build_baskets
from cartloom.operators.edits import (
    DECISIONS_TYPE,
    get_latest_edits,
    apply_item_edits,
    deduplicate_decisions,
)
from cartloom.sources.tables import create_empty_table
from cartloom.sources.versions import Version, VersionedTable
from cartloom.staging import StagedFrame, cached, stage

_STATE_COLUMNS = ["basket_id", "items", "decisions", "version"]
_CHANGES_SCHEMA = "basket_id bigint, previous_items array<bigint>, items array<bigint>"


class BasketTable:
    """A merge-on-read basket table, stored as a snapshot plus subsequent change batches.

    A batch writes only the affected baskets; every ``snapshot_every`` batches the changes are compacted
    into a new snapshot. Each basket retains the latest edit per item, even after deletion, so the result does
    not depend on batch order. Merges are idempotent: a batch whose name is already committed is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 20):
        self.table = VersionedTable(spark, path)
        self.snapshot_every = snapshot_every
        self._first_baskets: DataFrame | None = None

    def create(self, basket_items: DataFrame) -> Version:
        """Write the initial snapshot if the table does not exist, and return the first version."""
        if self.table.latest():
            return self.table.version(1)
        return self._write_snapshot(_initial_state(build_baskets(basket_items)))

    @contextmanager
    def create_cached(self, basket_items: DataFrame) -> Iterator[Version]:
        """Like :meth:`create`, but a new table reads its initial baskets from cache while the context is active.

        The cached data is still partitioned by basket, which avoids shuffling it in each mining run and merge.
        """
        with cached(build_baskets(basket_items)) as baskets:
            self._first_baskets = None if self.table.latest() else baskets
            try:
                yield self.create(basket_items)
            finally:
                self._first_baskets = None

    def merge_edits(self, edits: DataFrame, batch: str) -> Version:
        """Merge a batch of edits. An edit never overrides a newer one from an earlier batch."""
        return self._merge(
            get_latest_edits(edits).withColumn("items", array().cast("array<bigint>")),
            batch,
        )

    def add_rows(self, basket_items: DataFrame, batch: str) -> Version:
        """Merge a batch of new and late-arriving rows. Previously stored edits also apply to the incoming items."""
        return self._merge(_with_empty_decisions(build_baskets(basket_items)), batch)

    def baskets(self, as_of: int | None = None) -> DataFrame:
        """Return the current baskets, or the baskets as of the given version number."""
        if (
            self._first_baskets is not None
            and self._since_snapshot(as_of)[-1].number == 1
        ):
            return self._first_baskets
        return self._state(as_of).filter(size("items") > 0).select("basket_id", "items")

    def changes(self, after: int, up_to: int) -> DataFrame:
        """Return the net basket changes between two versions: ``previous_items``, ``items`` and the ``change`` type."""
        change_versions = [
            version
            for version in self.table.versions(after, up_to)
            if "changes" in version.schemas
        ]
        changes_df = (
            self.table.read_all("changes", change_versions)
            if change_versions
            else create_empty_table(self.table.spark, _CHANGES_SCHEMA)
        )
        if len(change_versions) > 1:
            changes_df = changes_df.groupBy("basket_id").agg(
                min_by("previous_items", "version").alias("previous_items"),
                max_by("items", "version").alias("items"),
            )
        change_type = (
            when(size("previous_items") == 0, "insert")
            .when(size("items") == 0, "delete")
            .otherwise("update")
        )
        net_changes_df = changes_df.filter(col("items") != col("previous_items"))
        return net_changes_df.select(
            "basket_id", "previous_items", "items", change_type.alias("change")
        )

    def _merge(self, updates_df: DataFrame, batch: str) -> Version:
        """Insert, update or delete each basket that has incoming ``items`` or ``decisions``."""
        if existing_version := self.table.find(batch=batch):
            return existing_version
        staged_updates = stage(
            updates_df, lowest=F.min("basket_id"), highest=F.max("basket_id")
        )
        all_decisions = sort_array(
            concat("decisions", coalesce("stored.decisions", array()))
        )
        changes_df = (
            staged_updates.frame.join(self._stored(staged_updates), "basket_id", "left")
            .withColumn("previous_items", coalesce("stored.items", array()))
            .withColumn("all_decisions", all_decisions)
            .withColumn("all_items", array_union("items", "previous_items"))
            .withColumn("decisions", deduplicate_decisions("all_decisions"))
            .withColumn("items", apply_item_edits("all_items", "decisions"))
            .withColumn("version", lit(self.table.next_number()))
        )
        version = self.table.commit(
            {"changes": changes_df.select(*_STATE_COLUMNS, "previous_items")},
            batch=batch,
        )
        if len(self._since_snapshot()) > self.snapshot_every:
            self._write_snapshot(self._state())
        return version

    def _write_snapshot(self, state_df: DataFrame) -> Version:
        # Sort by basket_id so merges of recent baskets can skip the row groups of older ones.
        return self.table.commit(
            {"snapshot": state_df.sortWithinPartitions("basket_id")}
        )

    def _read_snapshot(self, version: Version) -> DataFrame:
        if self._first_baskets is not None and version.number == 1:
            return _initial_state(self._first_baskets)
        return self.table.read("snapshot", version)

    def _since_snapshot(self, as_of: int | None = None) -> list[Version]:
        """Return the latest snapshot version, followed by the change versions committed after it."""
        versions = self.table.since("snapshot", as_of)
        if not versions:
            raise FileNotFoundError(f"there is no basket table at {self.table.path}")
        return versions

    def _state(self, as_of: int | None = None) -> DataFrame:
        snapshot_version, *change_versions = self._since_snapshot(as_of)
        snapshot_df = self._read_snapshot(snapshot_version)
        if not change_versions:
            return snapshot_df
        changes_df = self.table.read_all("changes", change_versions)
        unchanged_df = snapshot_df.join(changes_df, "basket_id", "left_anti")
        return unchanged_df.unionByName(
            _get_latest_records(changes_df).select("basket_id", "stored.*")
        )

    def _stored(self, staged_updates: StagedFrame) -> DataFrame:
        """Look up the ``stored`` state of the staged baskets. Small batches avoid shuffling the rest of the table."""
        snapshot_version, *change_versions = self._since_snapshot()
        state_df = self._read_snapshot(snapshot_version)
        if change_versions:
            state_df = state_df.unionByName(
                self.table.read_all("changes", change_versions).select(*_STATE_COLUMNS)
            )
        state_df = state_df.filter(
            col("basket_id").between(
                staged_updates.totals["lowest"], staged_updates.totals["highest"]
            )
        )
        return _get_latest_records(
            state_df.join(
                staged_updates.lookup(staged_updates.frame.select("basket_id")),
                "basket_id",
                "left_semi",
            )
        )


def _with_empty_decisions(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("decisions", array().cast(DECISIONS_TYPE))


def _initial_state(baskets: DataFrame) -> DataFrame:
    return _with_empty_decisions(baskets).withColumn("version", lit(1))


def _get_latest_records(df: DataFrame) -> DataFrame:
    latest_record = max_by(struct("items", "decisions", "version"), "version")
    return df.groupBy("basket_id").agg(latest_record.alias("stored"))
