"""Backfills that build each incrementally maintained table by loading its full history in batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cartloom.jobs.basket_table import BasketTable
from cartloom.jobs.batches import split_by_month
from cartloom.jobs.daily_counts import DailyItemCounts
from cartloom.jobs.itemset_table import ItemsetTable
from cartloom.plans.common import is_before_day, format_itemset_columns
from cartloom.plans.sql import (
    EDITED_ITEMS_SQL,
    ITEMSET_COLUMNS_SQL,
    build_support_count_sql,
    build_basket_ctes,
    build_mining_ctes,
)
from cartloom.sources.tables import read_table
from cartloom.staging import new_work_folder

EDITED_BASKETS_SQL = f"""{build_basket_ctes(EDITED_ITEMS_SQL)}
SELECT basket_id, array_to_string(items, ',') AS itemset, len(items)::INTEGER AS basket_size FROM baskets"""


def merge_basket_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all edits into the basket table, one batch per ingestion month, and return the resulting baskets."""
    table = BasketTable(spark, output or new_work_folder(spark, "baskets"))
    table.create(read_table(spark, data_dir, "basket_items"))
    for edits, month in split_by_month(read_table(spark, data_dir, "basket_edits")):
        table.merge_edits(edits, month)
    return format_itemset_columns(
        table.baskets().withColumn("basket_size", size("items"))
    )


@contextmanager
def _publish_initial_result(
    spark: SparkSession, basket_items: DataFrame, output: str | None
) -> Iterator[ItemsetTable]:
    """Publish and yield the initial itemset table, keeping its source baskets cached until the context exits."""
    output_dir = output or new_work_folder(spark, "published")
    basket_table = BasketTable(spark, f"{output_dir}/baskets")
    with basket_table.create_cached(basket_items):
        itemset_table = ItemsetTable(
            spark, f"{output_dir}/itemsets", basket_table, 0.003
        )
        itemset_table.refresh()
        yield itemset_table


_BOTH_STATES = "basket_items, unnest(['old', 'new']) states(state) WHERE state = 'new' OR received_at < '2025-06-01'"

REFRESHED_ITEMSETS_SQL = f"""{build_mining_ctes("0.003 * count(*)", _BOTH_STATES, scope="state")}
SELECT {ITEMSET_COLUMNS_SQL}, earlier.n AS old_count, later.n AS new_count,
    if(count(*) = 2, 'stayed', if(min(scope) = 'new', 'entered', 'left')) AS status
FROM frequent JOIN {build_support_count_sql("frequent", "(FROM purchases WHERE scope = 'old')")} earlier USING (items)
JOIN {build_support_count_sql("frequent", "basket_items")} later USING (items)
GROUP BY items, earlier.n, later.n"""


def refresh_itemsets_with_new_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_from: str = "2025-06-01",
) -> DataFrame:
    """Refresh the itemset table (0.3% minimum support) with rows received on or after ``new_from``.

    Returns each itemset with a status of ``entered``, ``stayed`` or ``left``.
    """
    basket_items = read_table(spark, data_dir, "basket_items")
    with _publish_initial_result(
        spark, basket_items.filter(is_before_day("received_at", new_from)), output
    ) as itemset_table:
        itemset_table.source.add_rows(
            basket_items.filter(~is_before_day("received_at", new_from)),
            f"rows from {new_from}",
        )
        return format_itemset_columns(itemset_table.changes(itemset_table.refresh()))


RESTATED_ITEMSETS_SQL = f"""{build_mining_ctes("0.003 * count(*)", EDITED_ITEMS_SQL)}
SELECT {ITEMSET_COLUMNS_SQL}, support_count, n AS old_count
FROM frequent JOIN {build_support_count_sql("frequent", "basket_items")} USING (items)"""


def restate_itemsets_after_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all edits and publish a new version of the itemset table (0.3% minimum support).

    Returns the restated itemsets with their support counts before and after the edits.
    """
    with _publish_initial_result(
        spark, read_table(spark, data_dir, "basket_items"), output
    ) as itemset_table:
        itemset_table.source.merge_edits(
            read_table(spark, data_dir, "basket_edits"), "all edits"
        )
        restated = itemset_table.changes(itemset_table.refresh()).filter(
            "status != 'left'"
        )
    return format_itemset_columns(
        restated.select(
            "items", "k", col("new_count").alias("support_count"), "old_count"
        )
    )


DAILY_ITEM_COUNTS_SQL = """
WITH dated AS (
    SELECT * FROM (SELECT scanned_at::DATE AS scan_date, basket_id, item_id FROM basket_items)
    WHERE COLUMNS(*) IS NOT NULL),
days AS (SELECT scan_date, count(DISTINCT basket_id) AS day_baskets FROM dated GROUP BY scan_date)
SELECT scan_date, item_id, count(*) AS occurrences, count(DISTINCT basket_id) AS support_count, day_baskets
FROM dated JOIN days USING (scan_date) GROUP BY ALL"""


def backfill_daily_item_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill item counts per scan date, one batch per ingestion month.

    The last batch is replayed to simulate a restart. Loads are idempotent, so the table is unchanged.
    """
    table = DailyItemCounts(spark, output or new_work_folder(spark, "daily-counts"))
    batches = split_by_month(read_table(spark, data_dir, "basket_items"))
    for batch, month in [*batches, batches[-1]]:
        table.load(batch, month)
    return table.counts()
