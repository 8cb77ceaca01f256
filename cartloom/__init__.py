"""Market-basket analysis on Apache Spark."""

import sys

from pyspark import cloudpickle

from cartloom.jobs.order_files import mine_order_files
from cartloom.operators.baskets import build_baskets
from cartloom.operators.containment import count_itemsets, match_itemsets
from cartloom.operators.mining import Mined, frequent_itemsets, mine_baskets
from cartloom.operators.rules import association_rules
from cartloom.session import build_session
from cartloom.sources.order_files import read_basket_items
from cartloom.sources.sinks import write_report, write_table

# Pickle the small amount of task-side code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Mined",
    "association_rules",
    "build_baskets",
    "build_session",
    "count_itemsets",
    "frequent_itemsets",
    "match_itemsets",
    "mine_baskets",
    "mine_order_files",
    "read_basket_items",
    "write_report",
    "write_table",
]
