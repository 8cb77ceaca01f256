"""Individual stages of the mining pipeline, each exposed as a standalone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cartloom.operators import baskets, candidates, diagnostics, subsets
from cartloom.operators.mining import mine_baskets
from cartloom.plans.common import read_baskets, read_bundles, format_itemset_columns
from cartloom.plans.sql import (
    BUNDLES_SQL,
    ITEMSET_COLUMNS_SQL,
    build_prune_sql,
    build_basket_ctes,
    build_mining_ctes,
)
from cartloom.sources.order_files import validate_lines
from cartloom.sources.tables import read_table
from cartloom.staging import cached, checkpoint

VALIDATE_ORDER_FILES_SQL = r"""
WITH split AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS fields FROM order_file_lines),
classified AS (
    SELECT file_name, line_no, CASE
        WHEN fields = [''] THEN 'empty'
        WHEN len(fields) != 2 THEN 'field_count'
        WHEN list_contains(fields, '') THEN 'empty_field'
        WHEN NOT regexp_full_match(fields[1], '-?[0-9]+') OR NOT regexp_full_match(fields[2], '-?[0-9]+')
            THEN 'not_integer'
        WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL OR TRY_CAST(fields[2] AS BIGINT) IS NULL THEN 'out_of_range'
        ELSE 'valid' END AS class
    FROM split)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (class = 'empty') AS n_empty,
    count(*) FILTER (class = 'field_count') AS n_field_count, count(*) FILTER (class = 'empty_field') AS n_empty_field,
    count(*) FILTER (class = 'not_integer') AS n_not_integer,
    count(*) FILTER (class = 'out_of_range') AS n_out_of_range, count(*) FILTER (class = 'valid') AS n_valid,
    min(line_no) FILTER (class NOT IN ('empty', 'valid')) AS first_bad_line, first_bad_line IS NULL AS accepted
FROM classified GROUP BY file_name"""


def validate_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which order files a strict read would reject, with the first malformed line and counts by error type."""
    return validate_lines(read_table(spark, data_dir, "order_file_lines"))


BUILD_BASKETS_SQL = """
SELECT basket_id, array_to_string(list_sort(list(DISTINCT item_id)), ',') AS itemset,
    count(DISTINCT item_id)::INTEGER AS basket_size, count(*) AS n_rows
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL GROUP BY basket_id"""


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items, basket size and source row count for each basket."""
    return format_itemset_columns(
        baskets.build_baskets_with_sizes(read_table(spark, data_dir, "basket_items"))
    )


ITEM_COUNTS_SQL = """
SELECT item_id, count(*) AS occurrences, count(DISTINCT basket_id) AS support_count
FROM basket_items WHERE basket_id IS NOT NULL AND item_id IS NOT NULL GROUP BY item_id"""


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and distinct basket count for each item."""
    return baskets.item_counts(read_table(spark, data_dir, "basket_items"))


BASKET_COUNT_SQL = f"{build_basket_ctes()} SELECT n AS n_baskets FROM total"


def basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of baskets."""
    return baskets.basket_count(read_table(spark, data_dir, "basket_items"))


DISTINCT_ITEM_COUNT_SQL = (
    f"{build_basket_ctes()} SELECT count(*) AS n_items FROM singles"
)


def distinct_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct items sold."""
    return baskets.distinct_item_count(read_table(spark, data_dir, "basket_items"))


SUPPORT_THRESHOLD_SQL = f"""{build_basket_ctes()}
SELECT min_support, n AS n_baskets, (SELECT count(*) FROM singles) AS n_items,
    greatest(1, ceil(n * min_support))::BIGINT AS min_count
FROM total, unnest([0.003, 0.07, 0.6, 1]::DECIMAL(4, 3)[]) supports(min_support)"""


def support_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert four minimum support values, from 0.3% to 100%, to minimum basket counts."""
    thresholds = baskets.support_thresholds(
        read_table(spark, data_dir, "basket_items"), [0.003, 0.07, 0.6, 1]
    )
    return thresholds.withColumn("min_support", col("min_support").cast("decimal(4,3)"))


FREQUENT_ITEMS_SQL = f"""{build_basket_ctes()}
SELECT item_id::VARCHAR AS itemset, 1 AS k, singles.n AS support_count FROM singles, total
WHERE singles.n >= 0.003 * total.n"""


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent 1-itemsets at 0.3% minimum support."""
    return format_itemset_columns(
        mine_baskets(read_baskets(spark, data_dir), 0.003, max_size=1).itemsets
    )


BASKET_SUBSETS_SQL = f"""{build_basket_ctes()}
SELECT basket_id, concat(x.item_id, ',', y.item_id) AS itemset, 2 AS k
FROM purchases x JOIN purchases y USING (basket_id) WHERE x.item_id < y.item_id"""


def basket_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each basket into all of its two-item subsets."""
    return format_itemset_columns(
        subsets.explode_basket_subsets(checkpoint(read_baskets(spark, data_dir)), 2)
    )


FREQUENT_SUBSETS_SQL = f"""{build_mining_ctes("0.002 * count(*)")}
SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent WHERE len(items) = 3"""


def frequent_subsets(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the frequent itemsets of size ``k`` at 0.2% minimum support, without enumerating all subsets."""
    return format_itemset_columns(
        mine_baskets(read_baskets(spark, data_dir), 0.002, max_size=k).level(k)
    )


JOIN_CANDIDATES_SQL = f"""{build_mining_ctes("0.003 * count(*)")} SELECT {ITEMSET_COLUMNS_SQL} FROM joined WHERE len(items) = 4"""


def join_candidates(spark: SparkSession, data_dir: str, level: int = 3) -> DataFrame:
    """Self-join the frequent itemsets of size ``level`` (0.3% minimum support) into unpruned candidates."""
    frequent_df = mine_baskets(
        read_baskets(spark, data_dir), 0.003, max_size=level
    ).level(level)
    return format_itemset_columns(candidates.join_candidates(frequent_df))


PRUNE_CANDIDATES_SQL = f"""{build_mining_ctes("0.003 * count(*)")} SELECT {ITEMSET_COLUMNS_SQL} FROM ({build_prune_sql(BUNDLES_SQL)})"""


def prune_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the candidate bundles that have an infrequent subset at 0.3% minimum support and return the rest."""
    frequent_df = mine_baskets(read_baskets(spark, data_dir), 0.003).itemsets
    return format_itemset_columns(
        candidates.prune_candidates(
            read_bundles(spark, data_dir).filter("k > 1"), frequent_df
        )
    )


GENERATE_CANDIDATES_SQL = f"""{build_mining_ctes("0.003 * count(*)")} SELECT {ITEMSET_COLUMNS_SQL} FROM candidates WHERE len(items) = 3"""


def generate_candidates(
    spark: SparkSession, data_dir: str, level: int = 2
) -> DataFrame:
    """Generate next-level candidates from the frequent itemsets of size ``level`` at 0.3% minimum support."""
    frequent_df = mine_baskets(
        read_baskets(spark, data_dir), 0.003, max_size=level
    ).level(level)
    return format_itemset_columns(candidates.generate_candidates(frequent_df))


ELIGIBLE_BASKETS_SQL = f"""{build_mining_ctes("0.003 * count(*)")}
SELECT basket_id, array_to_string(items, ',') AS itemset, len(items)::INTEGER AS basket_size, 3 AS k
FROM baskets WHERE len(items) >= 3 AND EXISTS (FROM candidates WHERE len(candidates.items) = 3)"""


def eligible_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baskets large enough to contain a three-item candidate, if any exists at 0.3% minimum support."""
    with cached(
        read_baskets(spark, data_dir).withColumn("basket_size", size("items"))
    ) as baskets_df:
        candidates_df = candidates.generate_candidates(
            mine_baskets(baskets_df, 0.003, max_size=2).level(2)
        )
        return format_itemset_columns(
            checkpoint(candidates.filter_eligible_baskets(baskets_df, candidates_df))
        )


FREQUENT_CANDIDATES_SQL = f"""{build_mining_ctes("0.003 * count(*)")}
SELECT {ITEMSET_COLUMNS_SQL}, support_count FROM frequent WHERE len(items) = 4"""


def frequent_candidates(
    spark: SparkSession, data_dir: str, level: int = 3
) -> DataFrame:
    """Run one Apriori iteration at 0.3% minimum support and return the frequent candidates of size ``level + 1``."""
    with cached(read_baskets(spark, data_dir)) as baskets_df:
        result = mine_baskets(baskets_df, 0.003, max_size=level)
        candidates_df = candidates.generate_candidates(result.level(level))
        return format_itemset_columns(
            checkpoint(
                candidates.find_frequent_candidates(
                    baskets_df, candidates_df, result.min_count
                )
            )
        )


BASKET_SIZE_PROFILE_SQL = f"""{build_basket_ctes()}
SELECT size::INTEGER AS basket_size, n AS n_baskets, (sum(n) OVER (ORDER BY size DESC))::BIGINT AS baskets_at_least,
    n * size * (size - 1) // 2 AS n_pairs, n * size * (size - 1) * (size - 2) // 6 AS n_triples
FROM (SELECT len(items) AS size, count(*) AS n FROM baskets GROUP BY ALL)"""


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket size distribution, with the number of item pairs and triples for each size."""
    return baskets.basket_size_profile(read_baskets(spark, data_dir))


LEVEL_STATISTICS_SQL = f"""{build_mining_ctes("0.003 * count(*)")}
SELECT k::INTEGER AS k,
    if(k = 1, (SELECT count(*) FROM singles), (SELECT count(*) FROM joined WHERE len(items) = k)) AS n_joined,
    if(k = 1, (SELECT count(*) FROM singles), (SELECT count(*) FROM candidates WHERE len(items) = k)) AS n_candidates,
    (SELECT count(*) FROM frequent WHERE len(items) = k) AS n_frequent,
    (SELECT count(*) FROM baskets WHERE len(items) >= k AND (k = 1 OR k IN (SELECT len(items) FROM candidates)))
        AS n_eligible
FROM (SELECT unnest(range(1, coalesce(max(len(items)), 0) + 2)) AS k FROM frequent)"""


def level_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates of each size after the join, prune and support filter steps, at 0.3% minimum support."""
    return diagnostics.level_statistics(read_baskets(spark, data_dir), 0.003)


SUPPORT_SWEEP_SQL = f"""{build_mining_ctes("0.003 * count(*)")}
SELECT min_support, needed AS min_count,
    (SELECT count(*) FROM frequent WHERE support_count >= needed) AS n_itemsets,
    (SELECT count(*) FROM singles WHERE n >= needed) AS n_items,
    (SELECT coalesce(max(len(items)), 0) FROM frequent WHERE support_count >= needed)::INTEGER AS max_k,
    (SELECT count(DISTINCT basket_id) FROM held JOIN frequent USING (items)
     WHERE len(items) > 1 AND support_count >= needed) AS covered_baskets
FROM (SELECT min_support, greatest(1, ceil(n * min_support))::BIGINT AS needed
      FROM total, unnest([0.003, 0.005, 0.01, 0.02, 0.05, 0.6]::DECIMAL(4, 3)[]) supports(min_support))"""


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemset count, maximum itemset size and basket coverage at six minimum support values."""
    sweep = diagnostics.support_sweep(
        read_baskets(spark, data_dir), [0.003, 0.005, 0.01, 0.02, 0.05, 0.6]
    )
    return sweep.withColumn("min_support", col("min_support").cast("decimal(4,3)"))


REPEATED_BASKETS_SQL = f"""{build_basket_ctes("standing_order_items")}
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS basket_size, count(*) AS n_copies,
    (SELECT count(*) FROM baskets other WHERE list_has_all(other.items, own.items)) AS support_count,
    min(basket_id) AS first_basket_id
FROM baskets own WHERE len(items) >= 20 GROUP BY items HAVING count(*) >= greatest(2, 0.003 * (FROM total))"""


def repeated_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large, repeated standing orders that each produce over a million itemsets at 0.3% minimum support."""
    orders = baskets.build_baskets(read_table(spark, data_dir, "standing_order_items"))
    return format_itemset_columns(
        diagnostics.find_repeated_baskets(orders, 0.003, max_itemsets=1_000_000)
    )
