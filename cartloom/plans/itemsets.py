"""Frequent itemset queries: full results, condensed representations, selection and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.jobs import export
from cartloom.operators import bundles, condensed, selection
from cartloom.operators.closures import mine_closures
from cartloom.operators.mining import mine_baskets
from cartloom.plans.common import read_baskets, read_bundles, format_itemset_columns
from cartloom.plans.sql import (
    BUNDLES_SQL,
    ITEMSET_COLUMNS_SQL,
    build_support_count_sql,
    build_basket_ctes,
    build_mining_ctes,
)
from cartloom.sources.sinks import write_report, write_table
from cartloom.sources.tables import read_table
from cartloom.staging import new_work_folder


def _mine_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_baskets(read_baskets(spark, data_dir), 0.003).itemsets


FREQUENT_ITEMSETS_SQL = f"""{build_mining_ctes("0.003 * count(*)")} SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent"""


def frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine all itemsets with at least 0.3% support and write them to Parquet."""
    return format_itemset_columns(
        write_table(
            _mine_frequent_itemsets(spark, data_dir),
            output or new_work_folder(spark, "itemsets"),
        )
    )


ITEMSET_REPORT_SQL = f"""{build_mining_ctes("0.003 * count(*)")}
SELECT concat('([', array_to_string(items, ', '), '],', len(items), ')') AS report_line FROM frequent"""


def write_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine all itemsets with at least 0.3% support and write them as a text report."""
    return write_report(
        _mine_frequent_itemsets(spark, data_dir),
        output or new_work_folder(spark, "report"),
    )


NAMED_ITEMSETS_SQL = f"""{build_mining_ctes("0.005 * count(*)")}
SELECT {ITEMSET_COLUMNS_SQL}, support_count,
    string_agg(coalesce(item_name, concat('#', item_id)), ' + ' ORDER BY item_id) AS item_names,
    support_count / (FROM total) AS support
FROM (SELECT *, unnest(items) AS item_id FROM frequent WHERE len(items) > 1) LEFT JOIN products USING (item_id)
GROUP BY items, support_count"""


def export_named_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export itemsets with two or more items and at least 0.5% support to CSV, with product names."""
    mining_result = mine_baskets(read_baskets(spark, data_dir), 0.005)
    products = read_table(spark, data_dir, "products")
    return export.export_named_itemsets(
        mining_result, products, output or new_work_folder(spark, "export")
    )


CLOSED_ITEMSETS_SQL = f"""{build_mining_ctes("0.003 * count(*)")}
SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent f WHERE NOT EXISTS (
    FROM frequent g
    WHERE g.support_count = f.support_count AND g.items != f.items AND list_has_all(g.items, f.items))"""


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed itemsets (no proper superset has equal support) at 0.3% minimum support."""
    return format_itemset_columns(
        mine_closures(read_baskets(spark, data_dir), 0.003).closed()
    )


MAXIMAL_ITEMSETS_SQL = f"""{build_mining_ctes("0.003 * count(*)")}
SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent f
WHERE NOT EXISTS (FROM frequent g WHERE len(g.items) > len(f.items) AND list_has_all(g.items, f.items))"""


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal itemsets (no proper superset is frequent) at 0.3% minimum support."""
    return format_itemset_columns(
        mine_closures(read_baskets(spark, data_dir), 0.003).maximal()
    )


MINIMAL_GENERATORS_SQL = f"""{build_mining_ctes("0.003 * count(*)")},
shared AS (SELECT items, item_id, count(*) AS support_count FROM held JOIN common USING (basket_id) GROUP BY ALL)
SELECT {ITEMSET_COLUMNS_SQL}, support_count, string_agg(item_id, ',' ORDER BY item_id) AS closure
FROM frequent f JOIN shared USING (items, support_count)
WHERE NOT EXISTS (
    FROM frequent g WHERE g.support_count = f.support_count AND g.items != f.items AND list_has_all(f.items, g.items))
GROUP BY items, support_count"""


def minimal_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal generators and their closures at 0.3% minimum support."""
    return format_itemset_columns(
        mine_closures(read_baskets(spark, data_dir), 0.003).generators(), "closure"
    )


NEGATIVE_BORDER_SQL = f"""{build_mining_ctes("0.005 * count(*)")},
border AS ((SELECT [item_id] AS items FROM singles UNION FROM candidates) EXCEPT SELECT items FROM frequent)
SELECT {ITEMSET_COLUMNS_SQL}, n AS support_count FROM {build_support_count_sql("border")}"""


def negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal itemsets below 0.5% support, which can be monitored to detect a stale stored result."""
    return format_itemset_columns(
        condensed.negative_border(read_baskets(spark, data_dir), 0.005)
    )


_SUPPORT_OF_300TH_TRIPLE = """coalesce((
    SELECT count(*) FROM purchases x JOIN purchases y USING (basket_id) JOIN purchases z USING (basket_id)
    WHERE x.item_id < y.item_id AND y.item_id < z.item_id
    GROUP BY x.item_id, y.item_id, z.item_id ORDER BY count(*) DESC LIMIT 1 OFFSET 299), 1)"""

TOP_ITEMSETS_SQL = f"""{build_mining_ctes(_SUPPORT_OF_300TH_TRIPLE)}
SELECT {ITEMSET_COLUMNS_SQL}, support_count, (row_number() OVER (ORDER BY support_count DESC, len(items), items))::INTEGER AS rank
FROM frequent WHERE len(items) >= 3 QUALIFY rank <= 300"""


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 300 most frequent itemsets with three or more items."""
    return format_itemset_columns(
        selection.mine_top_itemsets(
            read_baskets(spark, data_dir), limit=300, min_size=3
        )
    )


def covering_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten multi-item itemsets with at least 0.5% support for high combined coverage of purchases."""
    return format_itemset_columns(
        selection.select_covering_itemsets(
            read_baskets(spark, data_dir), 0.005, n_picks=10
        )
    )


BUNDLE_SUPPORT_SQL = f"""{build_basket_ctes()},
overlap AS (
    SELECT bundle_id, count(*) AS present
    FROM (SELECT DISTINCT * FROM bundle_items) JOIN purchases USING (item_id) GROUP BY bundle_id, basket_id)
SELECT bundle_id, {ITEMSET_COLUMNS_SQL}, count(*) FILTER (present = len(items)) AS support_count,
    if(len(items) = 1, n - support_count, count(*) FILTER (present = len(items) - 1)) AS near_miss_count,
    support_count >= greatest(1, 0.003 * n) AS is_frequent
FROM {BUNDLES_SQL} LEFT JOIN overlap USING (bundle_id), total GROUP BY bundle_id, items, n"""


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baskets that contain each proposed bundle or lack one item, and flag bundles reaching 0.3% support."""
    return format_itemset_columns(
        bundles.compute_bundle_support(
            read_baskets(spark, data_dir), read_bundles(spark, data_dir), 0.003
        )
    )
