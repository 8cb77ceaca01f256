"""Column expressions for itemsets.

An itemset is an array sorted in ascending order with no duplicates or nulls, so array equality is set equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    collect_set,
    flatten,
    size,
    sort_array,
)


def collect_itemset(item: Column | str) -> Column:
    """Aggregate a column of items into one itemset."""
    return sort_array(collect_set(item))


def merge_itemsets(items: Column | str) -> Column:
    """Aggregate a small number of itemsets into their union."""
    return sort_array(array_distinct(flatten(collect_list(items))))


def format_itemset(items: Column | str, separator: str = ",") -> Column:
    """Format an itemset as a delimited string, such as ``-8,2,10``."""
    return array_join(
        (col(items) if isinstance(items, str) else items).cast("array<string>"),
        separator,
    )


def itemset_prefix(items: str) -> Column:
    """Return the itemset without its last (largest) item."""
    return F.slice(items, 1, size(items) - 1)


def slice_after(array: Column | str, position: Column) -> Column:
    """Return the array elements after a zero-based position."""
    return F.slice(array, position + 2, size(array))


def contains_all(basket: Column | str, items: Column | str) -> Column:
    """Check whether a basket contains every item in an itemset."""
    return size(array_intersect(basket, items)) == size(items)
