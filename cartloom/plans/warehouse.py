"""Itemset mining over general-purpose warehouse tables: order line items and an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, struct, to_date

from cartloom.operators.mining import frequent_itemsets
from cartloom.plans.common import format_itemset_columns
from cartloom.plans.sql import ITEMSET_COLUMNS_SQL, build_mining_ctes
from cartloom.sources.tables import read_table

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")

_ORDER_BRANDS = """(
    SELECT l_orderkey AS basket_id, TRY_CAST(substr(p_brand, 7) AS BIGINT) AS item_id
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE regexp_full_match(p_brand, 'Brand#[0-9]{1,9}'))"""

ORDER_BRAND_ITEMSETS_SQL = f"""{build_mining_ctes("0.003 * count(*)", _ORDER_BRANDS)}
SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent"""


def order_brand_itemsets(
    spark: SparkSession, data_dir: str, method: str = "growth"
) -> DataFrame:
    """Return the sets of brand IDs that co-occur in at least 0.3% of orders."""
    brand_id = regexp_extract("p_brand", r"\ABrand#([0-9]{1,9})\z", 1).try_cast("long")
    brands = read_table(spark, data_dir, "part").select(
        col("p_partkey").alias("l_partkey"), brand_id.alias("item_id")
    )
    line_items = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_orderkey", "basket_id"
    )
    return format_itemset_columns(
        frequent_itemsets(
            line_items.join(brands, "l_partkey"), 0.003, method=method, few_items=True
        )
    )


def levelwise_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`order_brand_itemsets` with level-wise Apriori: join, prune and count for each itemset size."""
    return order_brand_itemsets(spark, data_dir, method="levelwise")


_ORDER_PARTS = "(SELECT l_orderkey AS basket_id, l_partkey AS item_id FROM lineitem)"

ORDER_PART_ITEMSETS_SQL = f"""{build_mining_ctes("greatest(2, 0.0001 * count(*))", _ORDER_PARTS)}
SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent"""


def order_part_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of parts that co-occur in at least 0.01% of orders, with a minimum of two orders."""
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .select("l_orderkey", "l_partkey")
        .toDF("basket_id", "item_id")
    )
    return format_itemset_columns(frequent_itemsets(line_items, 0.0001, floor=2))


_USER_DAYS = f"""(
    SELECT user_id || '/' || ts::DATE AS basket_id, event_type AS item_id
    FROM events WHERE event_type IN {EVENT_TYPES})"""

USER_DAY_ITEMSETS_SQL = f"""{build_mining_ctes("0.005 * count(*)", _USER_DAYS)}
SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent"""


def user_day_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of event types that co-occur in at least 0.5% of (user, day) groups."""
    events = (
        read_table(spark, data_dir, "events")
        .dropna()
        .filter(col("event_type").isin(*EVENT_TYPES))
    )
    user_day = struct("user_id", to_date("ts").alias("day"))
    basket_items = events.select(user_day, "event_type").toDF("basket_id", "item_id")
    return format_itemset_columns(
        frequent_itemsets(basket_items, 0.005, few_items=True)
    )
