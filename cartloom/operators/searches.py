"""Search strategies for pattern growth: the measures to aggregate and the pruning rules to apply.

A *cell* is one (basket, item) pair. Large search branches store their cells in a DataFrame, while small
ones use NumPy arrays within a task (see :mod:`cartloom.operators.growth`), so a strategy implements each
step for both. A task aggregates a branch in chunks, using 64-bit integers. The ``cells`` of a whole branch,
as passed to ``divide``, ``worth_opening`` and ``descend_arrays``, are downcast to the smallest dtype that fits.
In ``divide`` and ``descend_arrays``, their weights and basket columns have one entry per basket, not per cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
)

from cartloom.functions.aggregates import sum_columns

Arrays = dict[str, np.ndarray]


def sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` as integers, grouped by zero-based ``group_ids``."""
    totals = np.zeros(group_ids.max() + 1, dtype=np.int64)
    np.add.at(totals, group_ids, values.astype(np.int64, copy=False))
    return totals


class SupportSearch:
    """Counts the baskets that contain each itemset.

    ``weights`` are names of integer basket columns. Each is summed over the baskets that contain an
    itemset, and the first must meet the minimum count. If a column is missing, the first weight defaults
    to counting baskets and the others default to 0.
    """

    basket_columns: tuple[str, ...] = ()
    """Additional integer basket columns that the search reads."""

    cell_columns: tuple[str, ...] = ()
    """Integer array columns aligned by position with the basket's ``items``."""

    def __init__(self, *weights: str):
        self.weights = weights or ("support_count",)
        self.measures = self.weights

    def cells(self, baskets: DataFrame) -> DataFrame:
        """Explode baskets into one row per basket and ``item``."""
        array_cols = ["items", *self.cell_columns]
        exploded = baskets.select("*", posexplode("items").alias("position", "item"))
        return exploded.select(
            *baskets.drop(*array_cols).columns,
            "item",
            *(get(name, "position").alias(name) for name in self.cell_columns),
        )

    def tally(self, baskets: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate the measures and the total basket ``load`` by key and item."""
        return (
            self.cells(baskets)
            .groupBy(*keys, "item")
            .agg(*sum_columns(*self.weights, "load"))
        )

    def tally_arrays(self, cells: Arrays, extension_ids: np.ndarray) -> Arrays:
        """Aggregate the measures by itemset; ``extension_ids`` is the zero-based ID of the itemset each cell forms."""
        return {name: sum_by(extension_ids, cells[name]) for name in self.weights}

    def divide(
        self, cells: Arrays, head_indices: np.ndarray, n_chunks: int
    ) -> Iterable[np.ndarray]:
        """Split indices into ``cells`` into chunks such that the measures are additive across chunks."""
        return np.array_split(head_indices, n_chunks)

    def promising(
        self, aggregates: DataFrame | Arrays, min_count: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return a mask of the itemsets to emit and extend.

        The predicate must be anti-monotone: if an itemset fails, all its extensions must fail too.
        """
        return aggregates[self.measures[0]] >= min_count

    def goes_on(self, aggregates: DataFrame | Arrays) -> Column | np.ndarray | bool:
        """Return a mask of the promising itemsets whose last item stays in the search.

        ``parent_count`` is the count of the itemset without that item.
        """
        return True

    def worth_opening(
        self, chunks: Iterable[Arrays], branch_ids: np.ndarray
    ) -> np.ndarray:
        """Prune ``branch_ids`` by setting itemsets known to have no promising extension to -1.

        ``branch_ids`` identifies the itemset that ends at each cell. The cells arrive in ``chunks`` of whole
        baskets, each with its own slice of ``branch_ids`` under the ``opens`` key.
        """
        return branch_ids

    def descend(self, suffixes: DataFrame) -> DataFrame:
        """Update the basket suffixes after their ``head`` cell has been added to the itemset."""
        return suffixes

    def descend_arrays(
        self, suffixes: Arrays, cells: Arrays, head_indices: np.ndarray
    ) -> Arrays:
        """NumPy version of :meth:`descend`; ``head_indices`` maps each suffix cell to its head's index in ``cells``."""
        return suffixes


class ClosureSearch(SupportSearch):
    """Emits an item that occurs in every basket of an itemset once, then excludes it from that itemset's branch.

    Such an item is *implied*: adding it to any extension leaves the count unchanged. Excluding n implied items
    shrinks a branch by a factor of 2^n. Additional ``weights`` are summed as usual.
    """

    def __init__(self, *weights: str):
        super().__init__("support_count", *weights)
        self.measures = (*self.weights, "parent_count")

    def goes_on(self, aggregates):
        return aggregates["support_count"] != aggregates["parent_count"]


class ShopperSearch(SupportSearch):
    """Counts distinct ``shopper_id`` values among the baskets that contain an itemset."""

    basket_columns = ("shopper_id",)

    def __init__(self):
        super().__init__()
        self.measures = ("n_shoppers", "repeat_shoppers", "support_count")

    def tally(self, baskets, keys):
        per_shopper = super().tally(baskets, [*keys, "shopper_id"])
        return per_shopper.groupBy(*keys, "item").agg(
            count("*").alias("n_shoppers"),
            count_if(col("support_count") > 1).alias("repeat_shoppers"),
            *sum_columns("support_count", "load"),
        )

    def tally_arrays(self, cells, extension_ids):
        shopper_codes, unique_shoppers = pd.factorize(cells["shopper_id"])
        pair_codes, unique_pairs = pd.factorize(
            extension_ids * len(unique_shoppers) + shopper_codes
        )
        n_baskets = sum_by(pair_codes, cells["support_count"])
        pair_extension_ids = unique_pairs // len(unique_shoppers)
        return {
            "n_shoppers": np.bincount(pair_extension_ids),
            "repeat_shoppers": sum_by(
                pair_extension_ids, (n_baskets > 1).astype(np.int64)
            ),
            "support_count": sum_by(pair_extension_ids, n_baskets),
        }

    def divide(self, cells, head_indices, n_chunks):
        chunk_ids = (
            pd.factorize(cells["shopper_id"][cells["basket"][head_indices]])[0]
            % n_chunks
        )
        return (head_indices[chunk_ids == chunk_id] for chunk_id in range(n_chunks))


class RevenueSearch(SupportSearch):
    """Sums the ``amounts`` paid for the items in an itemset. Amounts must be non-negative.

    Revenue can increase as an itemset grows, so the search prunes on the upper bound ``reachable_cents``:
    the revenue so far plus all remaining amounts in the same baskets. An itemset is extended only if the
    items after its last one can still bring it up to ``min_revenue``.
    """

    cell_columns = ("amounts",)

    def __init__(self, min_revenue: int):
        super().__init__("support_count", "revenue_cents")
        self.min_revenue = min_revenue

    def _earnings(self, cells, remaining):
        return {
            "support_count": cells["support_count"],
            "revenue_cents": cells["revenue_cents"]
            + cells["support_count"] * cells["amounts"],
            "reachable_cents": cells["revenue_cents"]
            + cells["support_count"] * remaining,
        }

    def tally(self, baskets, keys):
        remaining = aggregate(
            "amounts", lit(0).cast("long"), lambda total, amount: total + amount
        )
        cells = self.cells(baskets.withColumn("remaining", remaining))
        revenue_measures = self._earnings(cells, cells["remaining"])
        return (
            cells.withColumns(revenue_measures)
            .groupBy(*keys, "item")
            .agg(*sum_columns(*revenue_measures, "load"))
        )

    def tally_arrays(self, cells, extension_ids):
        remaining = sum_by(cells["basket"], cells["amounts"])[cells["basket"]]
        return {
            name: sum_by(extension_ids, values)
            for name, values in self._earnings(cells, remaining).items()
        }

    def promising(self, aggregates, min_count):
        return super().promising(aggregates, min_count) & (
            aggregates["reachable_cents"] >= self.min_revenue
        )

    def worth_opening(self, chunks, branch_ids):
        # The extra slot at index -1 absorbs the cells that do not start a branch.
        upper_bounds = np.zeros(branch_ids.max(initial=-1) + 2, np.int64)
        for cells in chunks:
            suffix_sums = (
                np.cumsum(sum_by(cells["basket"], cells["amounts"]))[cells["basket"]]
                + cells["amounts"]
            )
            suffix_sums -= np.cumsum(cells["amounts"], dtype=np.int64)
            np.add.at(
                upper_bounds,
                cells["opens"],
                cells["revenue_cents"] + cells["support_count"] * suffix_sums,
            )
        return np.where((upper_bounds >= self.min_revenue)[branch_ids], branch_ids, -1)

    def descend(self, suffixes):
        head_revenue = col("support_count") * col("head.amounts")
        return suffixes.withColumn("revenue_cents", col("revenue_cents") + head_revenue)

    def descend_arrays(self, suffixes, cells, head_indices):
        head_revenue = suffixes["support_count"] * cells["amounts"][head_indices]
        return {**suffixes, "revenue_cents": suffixes["revenue_cents"] + head_revenue}


class OfferSearch(SupportSearch):
    """Counts itemsets whose ``categories`` are distinct and whose ``prices`` sum to at most the basket's ``budget``."""

    basket_columns = ("budget",)
    cell_columns = ("prices", "categories")

    def descend(self, suffixes):
        def is_eligible(cell):
            return (cell["prices"] <= col("budget")) & (
                cell["categories"] != col("head.categories")
            )

        array_cols = ("items", *self.cell_columns)
        with_remaining_budget = suffixes.withColumn(
            "budget", col("budget") - col("head.prices")
        )
        filtered = with_remaining_budget.withColumn(
            "fitting", F.filter(arrays_zip(*array_cols), is_eligible)
        )
        return filtered.withColumns({name: col("fitting")[name] for name in array_cols})

    def descend_arrays(self, suffixes, cells, head_indices):
        updated = {
            **suffixes,
            "budget": suffixes["budget"] - cells["prices"][head_indices],
        }
        is_eligible = (updated["prices"] <= updated["budget"]) & (
            updated["categories"] != cells["categories"][head_indices]
        )
        return {name: values[is_eligible] for name, values in updated.items()}


class DisjointSearch(SupportSearch):
    """Counts itemsets whose items represent non-overlapping intervals.

    Each item is the start of its interval, and ``ends`` holds the inclusive end.
    """

    cell_columns = ("ends",)

    def descend(self, suffixes):
        def is_disjoint(cell):
            return (cell["items"] > col("head.ends")) | (
                cell["ends"] < col("head.items")
            )

        filtered = suffixes.withColumn(
            "apart", F.filter(arrays_zip("items", "ends"), is_disjoint)
        )
        return filtered.withColumns(
            {"items": col("apart.items"), "ends": col("apart.ends")}
        )

    def descend_arrays(self, suffixes, cells, head_indices):
        is_disjoint = (suffixes["item"] > cells["ends"][head_indices]) | (
            suffixes["ends"] < cells["item"][head_indices]
        )
        return {name: values[is_disjoint] for name, values in suffixes.items()}
