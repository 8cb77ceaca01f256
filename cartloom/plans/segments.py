"""Itemset queries segmented by store, month, quarter, context and outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, to_date, trim, trunc, weekday, when

from cartloom.operators import segments
from cartloom.plans.common import is_before_day, read_baskets, format_itemset_columns
from cartloom.plans.sql import (
    ITEMSET_COLUMNS_SQL,
    ITEMS_WITH_RECEIPTS_SQL,
    build_support_count_sql,
    build_mining_ctes,
)

ITEMSETS_BY_STORE_SQL = f"""{build_mining_ctes("greatest(5, 0.01 * count(*))", ITEMS_WITH_RECEIPTS_SQL, scope="store_id")}
SELECT scope AS store_id, {ITEMSET_COLUMNS_SQL}, support_count, scope_baskets AS store_baskets,
    n < 0.01 * (FROM total) AS local_only
FROM frequent JOIN scopes USING (scope) JOIN {build_support_count_sql("frequent")} USING (items)"""


def itemsets_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets per store at 1% minimum support, flagging those below 1% support across all stores."""
    store_itemsets = segments.mine_local_itemsets(
        read_baskets(spark, data_dir, "store_id"), "store_id", 0.01, floor=5
    )
    basket_count = col("scope_baskets").alias("store_baskets")
    return format_itemset_columns(
        store_itemsets.select(
            "store_id", "items", "k", "support_count", basket_count, "local_only"
        )
    )


_MONTH = "date_trunc('month', paid_at)::DATE"

MONTHLY_ITEMSET_TRENDS_SQL = f"""{build_mining_ctes("greatest(5, 0.005 * count(*))", ITEMS_WITH_RECEIPTS_SQL, scope=_MONTH)}
SELECT scope AS month_start, {ITEMSET_COLUMNS_SQL}, count(*) FILTER (list_has_all(basket, items)) AS support_count,
    scope_baskets AS month_baskets, support_count >= min_count AS is_frequent
FROM (SELECT scope, items AS basket FROM baskets) JOIN scopes USING (scope), (SELECT DISTINCT items FROM frequent)
GROUP BY scope, items, scope_baskets, min_count"""


def monthly_itemset_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly support counts for every itemset that reaches 0.5% support in at least one month."""
    month = trunc(to_date("paid_at"), "month")
    baskets = read_baskets(spark, data_dir, "paid_at").withColumn("month_start", month)
    trends = segments.compute_itemset_trends(baskets, "month_start", 0.005, floor=5)
    basket_count = col("scope_baskets").alias("month_baskets")
    return format_itemset_columns(
        trends.select(
            "month_start", "items", "k", "support_count", basket_count, "is_frequent"
        )
    )


_BY_PERIOD = {
    "rows": ITEMS_WITH_RECEIPTS_SQL,
    "tag": "paid_at >= DATE '2025-04-01'",
    "measure": "sum(tag::INTEGER)",
}

EMERGING_ITEMSETS_SQL = f"""{build_mining_ctes("greatest(5, 0.003 * count(*) FILTER (tag))", **_BY_PERIOD)}
SELECT {ITEMSET_COLUMNS_SQL}, count(*) FILTER (NOT tag) AS old_count, count(*) FILTER (tag) AS new_count,
    if(old_count = 0, NULL, new_count / n_new / (old_count / n_old)) AS growth
FROM held, (SELECT count(*) FILTER (NOT tag) AS n_old, count(*) FILTER (tag) AS n_new FROM baskets)
GROUP BY items, n_old, n_new HAVING old_count = 0 OR new_count * n_old >= 2 * old_count * n_new"""


def emerging_itemsets(
    spark: SparkSession, data_dir: str, since: str = "2025-04-01"
) -> DataFrame:
    """Mine itemsets whose support in baskets paid on or after ``since`` reaches 0.3% and has at least doubled."""
    baskets = read_baskets(spark, data_dir, "paid_at")
    return format_itemset_columns(
        segments.mine_emerging_itemsets(
            baskets, ~is_before_day("paid_at", since), 0.003, min_growth=2, floor=5
        )
    )


_CONTEXT = """if(channel IS NULL OR paid_at IS NULL, NULL, [
    'channel=' || lower(trim(channel, ' ')),
    if(isodow(paid_at) > 5, 'day=weekend', 'day=weekday'),
    if(hour(paid_at) < 12, 'time=morning', if(hour(paid_at) < 18, 'time=afternoon', 'time=evening'))])"""

CONTEXT_RULES_SQL = f"""{build_mining_ctes("greatest(5, 0.003 * count(*))", ITEMS_WITH_RECEIPTS_SQL, tag=_CONTEXT)},
placed AS (
    SELECT basket_id, array_to_string(list_select(tag, chosen), ';') AS context,
        count(*) OVER (PARTITION BY context) AS context_baskets
    FROM baskets, unnest([[1], [2], [3], [1, 2], [1, 3], [2, 3], [1, 2, 3]]) choices(chosen))
SELECT context, {ITEMSET_COLUMNS_SQL}, count(*) AS support_count, count(*) / context_baskets / (overall / n) AS lift
FROM held JOIN placed USING (basket_id) JOIN (SELECT items, support_count AS overall FROM frequent) USING (items), total
GROUP BY context, items, context_baskets, overall, n, min_count
HAVING count(*) >= min_count AND count(*) * n >= 1.5 * context_baskets * overall"""


def context_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with a lift of at least 1.5 for a channel, day type, time of day, or any combination of these."""
    hour = F.hour("paid_at")
    context_columns = {
        "channel": lower(trim("channel")),
        "day": when(weekday("paid_at") >= 5, "weekend").otherwise("weekday"),
        "time": when(hour < 12, "morning")
        .when(hour < 18, "afternoon")
        .when(hour >= 18, "evening"),
    }
    baskets = read_baskets(spark, data_dir, "channel", "paid_at").withColumns(
        context_columns
    )
    return format_itemset_columns(
        segments.mine_context_rules(
            baskets, list(context_columns), 0.003, min_lift=1.5, floor=5
        )
    )


_BY_OUTCOME = {
    "rows": ITEMS_WITH_RECEIPTS_SQL,
    "tag": "returned",
    "measure": "sum(tag::INTEGER)",
}

RETURN_RULES_SQL = f"""{build_mining_ctes("greatest(3, 0.001 * count(*))", **_BY_OUTCOME)}
SELECT {ITEMSET_COLUMNS_SQL}, count(*) AS support_count, count(*) FILTER (tag) AS returned_count,
    returned_count / support_count AS confidence, confidence / (n_returned / n) AS lift
FROM held, total, (SELECT count(*) FILTER (tag) AS n_returned FROM baskets)
GROUP BY items, n, n_returned HAVING returned_count * n >= 2 * support_count * n_returned"""


def return_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets whose baskets have at least twice the overall return rate."""
    return format_itemset_columns(
        segments.mine_return_rules(
            read_baskets(spark, data_dir, "returned"), 0.001, min_lift=2, floor=3
        )
    )
