"""Apply basket edits: item additions, item removals and cancellations.

For each basket and item, the latest ``add`` or ``remove`` (ordered by ``edited_at``, then ``edit_id``) determines
whether the item is present. A ``cancel`` permanently empties its basket. Other edits are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    col,
    collect_list,
    get,
    size,
    sort_array,
    struct,
    when,
)

DECISIONS_TYPE = "array<struct<item_id: bigint, edited_at: timestamp_ntz, edit_id: bigint, edit_kind: string>>"


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Collect each basket's latest edit per item, and its latest cancellation if any, into ``decisions``."""
    is_cancel = col("edit_kind") == "cancel"
    is_item_edit = col("edit_kind").isin("add", "remove") & col("item_id").isNotNull()
    return (
        edits.filter(is_cancel | is_item_edit)
        .groupBy("basket_id", when(~is_cancel, col("item_id")).alias("item_id"))
        .agg(F.max(struct("edited_at", "edit_id", "edit_kind")).alias("latest"))
        .groupBy("basket_id")
        .agg(collect_list(struct("item_id", "latest.*")).alias("decisions"))
    )


def deduplicate_decisions(sorted_decisions_col: str) -> Column:
    """Keep the latest decision per item from a sorted array of decisions merged across batches."""

    def is_latest(edit: Column, index: Column) -> Column:
        next_edit = get(sorted_decisions_col, index + 1)
        return next_edit.isNull() | ~next_edit["item_id"].eqNullSafe(edit["item_id"])

    return F.filter(sorted_decisions_col, is_latest)


def apply_item_edits(items_col: str, decisions_col: str) -> Column:
    """Return a basket's items after applying the decisions, or ``[]`` if it was cancelled or emptied."""

    def get_item_ids(edit_kind: str) -> Column:
        return F.filter(decisions_col, lambda edit: edit["edit_kind"] == edit_kind)[
            "item_id"
        ]

    remaining_items = array_except(items_col, get_item_ids("remove"))
    return when(size(get_item_ids("cancel")) > 0, array()).otherwise(
        sort_array(array_union(remaining_items, get_item_ids("add")))
    )
