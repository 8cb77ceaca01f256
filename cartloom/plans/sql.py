"""Shared SQL fragments for the DuckDB reference queries that validate the predefined queries."""

from __future__ import annotations

ITEMSET_COLUMNS_SQL = "array_to_string(items, ',') AS itemset, len(items)::INTEGER AS k"
ITEMS_WITH_RECEIPTS_SQL = "basket_items JOIN (SELECT DISTINCT * EXCLUDE (received_at) FROM receipts) USING (basket_id)"

BUNDLES_SQL = """(
    SELECT bundle_id, list_sort(list(DISTINCT item_id)) AS items
    FROM bundle_items WHERE item_id IS NOT NULL GROUP BY bundle_id)"""

EDITED_ITEMS_SQL = """(
    SELECT basket_id, item_id FROM (
        SELECT basket_id, item_id, 'add' AS edit_kind, NULL AS edited_at, NULL AS edit_id FROM basket_items
        UNION ALL
        SELECT basket_id, item_id, edit_kind, edited_at, edit_id FROM basket_edits
        WHERE edit_kind IN ('add', 'remove'))
    WHERE item_id IS NOT NULL AND basket_id IS NOT NULL
      AND basket_id NOT IN (SELECT basket_id FROM basket_edits WHERE edit_kind = 'cancel')
    QUALIFY edit_kind = 'add'
        AND row_number() OVER (PARTITION BY basket_id, item_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)"""


def build_basket_ctes(
    rows: str = "basket_items", scope: str = "0", tag: str = "0"
) -> str:
    """Build the ``purchases``, ``baskets``, ``total``, ``singles`` and ``pairs`` CTEs from the basket items in ``rows``.

    ``scope`` and ``tag`` are SQL expressions that group and label the baskets, respectively.
    Rows where either is null are dropped.
    """
    return f"""
WITH RECURSIVE
purchases AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT {scope} AS scope, {tag} AS tag, basket_id, item_id FROM {rows})
    WHERE COLUMNS(*) IS NOT NULL),
baskets AS (SELECT scope, tag, basket_id, list_sort(list(item_id)) AS items FROM purchases GROUP BY ALL),
total AS (SELECT count(*) AS n FROM baskets),
singles AS (SELECT item_id, count(*) AS n FROM purchases GROUP BY item_id),
pairs AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, a.n AS count_a, b.n AS count_b, count(*) AS support_count
    FROM purchases x JOIN purchases y ON x.basket_id = y.basket_id AND x.item_id < y.item_id
    JOIN singles a ON a.item_id = x.item_id JOIN singles b ON b.item_id = y.item_id
    GROUP BY ALL)"""


def build_mining_ctes(
    min_count_expr: str,
    rows: str = "basket_items",
    scope: str = "0",
    tag: str = "0",
    measure: str = "count(*)",
) -> str:
    """Extend the basket CTEs with ``held``, ``frequent`` and ``candidates``.

    ``held`` has one row per basket and frequent itemset it contains, and the other two derive from it.
    An itemset is frequent when ``measure``, aggregated over the baskets that contain it, reaches
    ``min_count_expr``, aggregated over all baskets in the scope.
    """
    return f"""{build_basket_ctes(rows, scope, tag)},
scopes AS (SELECT scope, count(*) AS scope_baskets, ceil({min_count_expr})::BIGINT AS min_count FROM baskets GROUP BY scope),
common AS MATERIALIZED (
    SELECT * FROM purchases JOIN scopes USING (scope)
    QUALIFY {measure} OVER (PARTITION BY scope, item_id) >= min_count),
held AS (
    SELECT scope, tag, basket_id, min_count, [item_id] AS items FROM common
    UNION ALL
    SELECT * FROM (
        SELECT h.scope, h.tag, h.basket_id, h.min_count, list_append(h.items, c.item_id) AS items
        FROM held h JOIN common c ON c.scope = h.scope AND c.basket_id = h.basket_id AND c.item_id > h.items[-1])
    QUALIFY {measure} OVER (PARTITION BY scope, items) >= min_count),
frequent AS (SELECT scope, items, count(*) AS support_count FROM held GROUP BY ALL),
joined AS (
    SELECT list_append(x.items, y.items[-1]) AS items
    FROM frequent x JOIN frequent y ON array_pop_back(x.items) = array_pop_back(y.items) AND x.items[-1] < y.items[-1]),
candidates AS ({build_prune_sql("joined")})"""


def build_prune_sql(candidates: str) -> str:
    """Build the Apriori prune query, which keeps distinct candidates whose (k-1)-subsets are all in ``frequent``."""
    return f"""
    SELECT p.items FROM (SELECT items, unnest(items) AS left_out FROM (SELECT DISTINCT items FROM {candidates})) p
    JOIN frequent f ON f.items = list_filter(p.items, lambda item: item != p.left_out)
    GROUP BY p.items HAVING count(*) = len(p.items)"""


def build_support_count_sql(itemsets: str, rows: str = "purchases") -> str:
    """Build a subquery returning each distinct itemset in ``itemsets`` with its support count ``n`` in ``rows``."""
    return f"""(
    SELECT items, count(*) FILTER (present = len(items)) AS n FROM (
        SELECT items, count(DISTINCT r.item_id) AS present
        FROM (SELECT DISTINCT items, unnest(items) AS member FROM {itemsets})
        LEFT JOIN {rows} r ON r.item_id = member AND r.basket_id IS NOT NULL
        GROUP BY items, basket_id)
    GROUP BY items)"""
