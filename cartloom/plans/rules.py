"""Association rule queries, based on itemsets with at least 0.5% support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.functions.thresholds import FractionLike, validate_confidence
from cartloom.operators import rules
from cartloom.operators.mining import mine_baskets
from cartloom.plans.common import is_before_day, read_baskets, format_itemset_columns
from cartloom.plans.sql import ITEMS_WITH_RECEIPTS_SQL, build_mining_ctes
from cartloom.sources.sinks import write_table
from cartloom.staging import cached, checkpoint, new_work_folder

_RULES_CTE = f"""{build_mining_ctes("0.005 * count(*)")},
rules AS (
    SELECT a.items AS antecedent, c.items AS consequent, f.support_count, a.support_count AS fired,
        c.support_count AS consequent_count, n, f.support_count / a.support_count AS confidence
    FROM frequent f JOIN frequent a ON len(a.items) < len(f.items) AND list_has_all(f.items, a.items)
    JOIN frequent c ON c.items = list_filter(f.items, lambda item: NOT list_contains(a.items, item)), total)"""

ASSOCIATION_RULES_SQL = f"""{_RULES_CTE}
SELECT array_to_string(antecedent, ',') AS antecedent, array_to_string(consequent, ',') AS consequent, support_count,
    confidence, confidence / (consequent_count / n) AS lift,
    if(support_count = fired, NULL, (1 - consequent_count / n) / (1 - confidence)) AS conviction
FROM rules WHERE support_count >= 0.6 * fired"""


def association_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_confidence: FractionLike = 0.6,
) -> DataFrame:
    """Generate the rules that meet ``min_confidence``, with lift and conviction, and write them to Parquet."""
    validate_confidence(min_confidence)
    rules_df = rules.association_rules(
        mine_baskets(read_baskets(spark, data_dir), 0.005), min_confidence
    )
    return format_itemset_columns(
        write_table(rules_df, output or new_work_folder(spark, "rules")),
        "antecedent",
        "consequent",
    )


PRODUCTIVE_RULES_SQL = f"""{_RULES_CTE},
rivals AS (
    SELECT antecedent, consequent, support_count, fired FROM rules WHERE len(consequent) = 1
    UNION ALL SELECT [], [item_id], singles.n, total.n FROM singles, total)
SELECT array_to_string(r.antecedent, ',') AS antecedent, consequent[1] AS item_id, r.support_count, confidence,
    confidence - max(s.support_count / s.fired) AS improvement
FROM rules r JOIN rivals s USING (consequent)
WHERE len(s.antecedent) < len(r.antecedent) AND list_has_all(r.antecedent, s.antecedent)
GROUP BY r.antecedent, consequent, r.support_count, confidence
HAVING bool_and(r.support_count * s.fired - s.support_count * r.fired >= 0.05 * r.fired * s.fired)"""


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules whose confidence exceeds that of every more general rule by at least five percentage points."""
    return format_itemset_columns(
        rules.find_productive_rules(
            mine_baskets(read_baskets(spark, data_dir), 0.005), 0.05
        ),
        "antecedent",
    )


_BY_PERIOD = {
    "rows": ITEMS_WITH_RECEIPTS_SQL,
    "tag": "paid_at < DATE '2025-05-01'",
    "measure": "sum(tag::INTEGER)",
}

RULE_BACKTEST_SQL = f"""{build_mining_ctes("greatest(5, 0.005 * count(*) FILTER (tag))", **_BY_PERIOD)},
sides AS (SELECT items, count(*) FILTER (tag) AS train, count(*) FILTER (NOT tag) AS test FROM held GROUP BY items)
SELECT array_to_string(a.items, ',') AS antecedent, item_id, f.train AS train_count,
    f.train / a.train AS train_confidence, a.test AS test_fired, f.test AS test_hits,
    f.test / nullif(a.test, 0) AS test_confidence
FROM (SELECT *, unnest(items) AS item_id FROM sides) f
JOIN sides a ON a.items = list_filter(f.items, lambda item: item != f.item_id)
WHERE f.train >= 0.5 * a.train"""


def rule_backtest(
    spark: SparkSession, data_dir: str, test_from: str = "2025-05-01"
) -> DataFrame:
    """Mine rules with at least 50% confidence from baskets paid before ``test_from`` and evaluate them on the rest."""
    baskets = read_baskets(spark, data_dir, "paid_at")
    backtest_results = rules.backtest_rules(
        baskets, is_before_day("paid_at", test_from), 0.005, min_confidence=0.5, floor=5
    )
    return format_itemset_columns(backtest_results, "antecedent")


BASKET_SUGGESTIONS_SQL = f"""{_RULES_CTE}
SELECT basket_id, (row_number() OVER (PARTITION BY basket_id ORDER BY max(confidence) DESC, item_id))::INTEGER AS rank,
    item_id, max(confidence) AS confidence
FROM (
    SELECT basket_id, consequent[1] AS item_id, confidence FROM rules JOIN held ON items = antecedent
    WHERE len(consequent) = 1 AND support_count >= 0.3 * fired AND support_count * n >= 2 * consequent_count * fired)
ANTI JOIN purchases USING (basket_id, item_id)
GROUP BY basket_id, item_id QUALIFY rank <= 3"""


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three additional items per basket, using rules with at least 30% confidence and a lift of 2 or more."""
    with cached(read_baskets(spark, data_dir)) as baskets:
        strong_rules = rules.generate_single_item_rules(
            mine_baskets(baskets, 0.005), min_confidence=0.3, min_lift=2
        )
        return checkpoint(rules.suggest_items(baskets, strong_rules, limit=3))
