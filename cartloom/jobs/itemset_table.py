"""A versioned table of mining results, refreshed incrementally from a basket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartloom.functions.thresholds import FractionLike, checked_support
from cartloom.jobs.basket_table import BasketTable
from cartloom.operators.incremental import update_itemsets
from cartloom.operators.mining import Mined, mine_baskets
from cartloom.sources.versions import Version, VersionedTable


class ItemsetTable:
    """The frequent itemsets of a basket table. Earlier versions remain readable."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: BasketTable,
        min_support: FractionLike,
    ):
        self.table = VersionedTable(spark, path)
        self.source = source
        self.min_support = checked_support(min_support)

    def itemsets(self, version: Version | None = None) -> DataFrame:
        """Return the frequent itemsets for a version, defaulting to the latest."""
        return self.table.read("itemsets", version)

    def changes(self, version: Version | None = None) -> DataFrame:
        """Return a version's itemsets compared with the previous version: ``old_count``, ``new_count`` and ``status``."""
        return self.table.read("changes", version)

    def refresh(self) -> Version:
        """Publish the itemsets for the current basket table version, unless already up to date."""
        source_version = self.source.table.next_number() - 1
        latest = self.table.latest()
        if latest is None:
            mining_result = mine_baskets(
                self.source.baskets(source_version), self.min_support
            )
            return self._publish(
                {"itemsets": mining_result.itemsets}, mining_result, source_version
            )
        if latest.notes["min_support"] != str(self.min_support):
            raise ValueError(
                f"{self.table.path} was mined at a support of {latest.notes['min_support']}"
            )
        last_mined_version = latest.notes["basket_version"]
        if last_mined_version == source_version:
            return latest

        previous_result = Mined(
            self.itemsets(latest), latest.notes["n_baskets"], latest.notes["min_count"]
        )
        update = update_itemsets(
            previous_result,
            self.source.baskets(last_mined_version),
            self.source.changes(last_mined_version, source_version),
            self.min_support,
        )
        # Insert newly frequent itemsets, update the counts of existing ones, and drop those no longer frequent.
        frequent_df = update.itemsets.filter("status != 'left'")
        merged_df = frequent_df.select(
            "items", "k", col("new_count").alias("support_count")
        )
        return self._publish(
            {"itemsets": merged_df, "changes": update.itemsets}, update, source_version
        )

    def _publish(
        self, parts: dict[str, DataFrame], mining_result: Mined, basket_version: int
    ) -> Version:
        return self.table.commit(
            parts,
            min_support=str(self.min_support),
            n_baskets=mining_result.n_baskets,
            min_count=mining_result.min_count,
            basket_version=basket_version,
        )
