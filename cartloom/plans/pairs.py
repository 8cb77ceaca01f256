"""Queries on item pairs and the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.operators import graph, pairs
from cartloom.plans.common import read_baskets
from cartloom.plans.sql import build_basket_ctes

_LINKS_CTE = f"""{build_basket_ctes()},
links AS MATERIALIZED (
    SELECT unnest([item_a, item_b]) AS item_id, unnest([item_b, item_a]) AS partner_id, support_count,
        count_a + count_b - support_count AS either
    FROM pairs WHERE support_count >= 3)"""

BOUGHT_TOGETHER_SQL = f"""{_LINKS_CTE}
SELECT item_id, (row_number() OVER best)::INTEGER AS rank, partner_id, support_count,
    support_count / either AS similarity
FROM links WINDOW best AS (PARTITION BY item_id ORDER BY support_count / either DESC, support_count DESC, partner_id)
QUALIFY rank <= 5"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top five co-purchased items by Jaccard similarity, requiring at least three shared baskets."""
    return pairs.find_bought_together(
        read_baskets(spark, data_dir), min_shared=3, limit=5
    )


def significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that deviate significantly from independence at a 1% false discovery rate.

    Both items must have at least 0.3% support.
    """
    return pairs.find_significant_pairs(
        read_baskets(spark, data_dir), 0.003, false_discovery_rate=0.01
    )


SUBSTITUTE_PAIRS_SQL = f"""{build_basket_ctes()},
popular AS (FROM singles WHERE n >= 0.003 * (FROM total)),
possible AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, a.n * b.n AS product
    FROM popular a JOIN popular b ON a.item_id < b.item_id)
SELECT item_a, item_b, coalesce(support_count, 0) AS support_count, product / n AS expected_count,
    coalesce(support_count, 0) / expected_count AS lift
FROM possible LEFT JOIN pairs USING (item_a, item_b), total
WHERE product >= 3 * n AND coalesce(support_count, 0) * n <= 0.5 * product"""


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a lift of at most 0.5, where both items have at least 0.3% support."""
    return pairs.find_substitute_pairs(
        read_baskets(spark, data_dir), 0.003, min_expected=3, max_lift=0.5
    )


COPURCHASE_GROUPS_SQL = f"""{_LINKS_CTE},
strong AS MATERIALIZED (FROM links WHERE support_count >= 0.05 * either),
reached AS (
    SELECT item_id, item_id AS origin FROM strong
    UNION SELECT partner_id, origin FROM reached JOIN strong USING (item_id) WHERE origin < partner_id)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY item_id"""


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-purchase graph.

    An edge requires at least three shared baskets and a Jaccard similarity of at least 0.05.
    """
    return graph.find_copurchase_groups(
        read_baskets(spark, data_dir), min_shared=3, min_similarity=0.05
    )


COPURCHASE_RANK_SQL = f"""{_LINKS_CTE},
linked AS MATERIALIZED (
    SELECT item_id, count(*) AS n_links, sum(support_count) AS weight, count(*) OVER () AS v
    FROM links GROUP BY item_id),
scores AS (
    SELECT item_id, 1 / v AS score, 0 AS step FROM linked
    UNION ALL
    SELECT partner_id, 0.15 / v + 0.85 * sum(score * support_count / weight), step + 1
    FROM scores JOIN linked USING (item_id) JOIN links USING (item_id) WHERE step < 20 GROUP BY partner_id, v, step)
SELECT item_id, n_links, score FROM scores JOIN linked USING (item_id) WHERE step = 20"""


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item centrality with 20 PageRank iterations over pairs that share at least three baskets."""
    return graph.compute_copurchase_pagerank(
        read_baskets(spark, data_dir), min_shared=3
    )
