"""Test that a task processes a large search branch in chunks, with low memory usage and exact measures."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from cartloom.operators.branches import (
    finish_branches,
    collect_baskets,
    merge_duplicate_rows,
)
from cartloom.operators.searches import (
    ClosureSearch,
    DisjointSearch,
    OfferSearch,
    RevenueSearch,
    ShopperSearch,
    SupportSearch,
)

SEARCHES = [
    SupportSearch(),
    ClosureSearch(),
    ShopperSearch(),
    RevenueSearch(1),
    OfferSearch(),
    DisjointSearch(),
]
parametrize_searches = pytest.mark.parametrize(
    "search", SEARCHES, ids=lambda search: type(search).__name__
)


def make_baskets_with_item_zero(n_baskets, n_items, basket_size):
    rng, rows = random.Random(1), []
    for _ in range(n_baskets):
        items = [0, *sorted(rng.sample(range(1, n_items), basket_size - 1))]
        arrays = {
            "items": items,
            "branches": items,
            "prices": items,
            "categories": [item // 2 for item in items],
        }
        # Each amount fits in 32 bits, but its sums and multiples overflow.
        arrays |= {
            "ends": [item + item % 2 for item in items],
            "amounts": [2**30 + item for item in items],
        }
        weights = {"support_count": rng.randint(1, 3), "revenue_cents": 0}
        rows.append(
            arrays
            | weights
            | {"shopper_id": rng.randrange(40) << 32, "budget": 2 * n_items}
        )
    return pa.Table.from_pylist(rows)


def run_search(baskets, search, min_count, max_size=math.inf):
    branch_support = baskets["support_count"].to_numpy().sum()
    branch = pa.table(
        {
            "shard": [0],
            "branch": [0],
            "own_count": [branch_support],
            "min_count": [min_count],
            "items": [[0]],
        }
    )
    rows = (
        row
        for batch in finish_branches(branch, baskets, search, max_size)
        for row in batch.to_pylist()
    )
    return sorted((tuple(row.pop("items")), *row.values()) for row in rows)


@parametrize_searches
def test_large_branch_has_bounded_memory_per_cell(search):
    baskets = make_baskets_with_item_zero(2000, 200, 10).take(np.arange(100_000) % 2000)
    tracemalloc.start()
    try:
        assert run_search(
            baskets, search, 40 if isinstance(search, ShopperSearch) else 2000
        )
        assert tracemalloc.get_traced_memory()[1] < 100 * 10 * len(baskets)
    finally:
        tracemalloc.stop()


@parametrize_searches
def test_results_are_independent_of_chunk_size(search):
    baskets = make_baskets_with_item_zero(150, 9, 5)
    expected = run_search(baskets, search, 4)
    with patch("cartloom.operators.branches.CELLS_PER_STEP", 7):
        assert run_search(baskets, search, 4) == expected != []


@parametrize_searches
def test_empty_branch_has_no_extensions(search):
    assert run_search(make_baskets_with_item_zero(1, 9, 5)[:0], search, 1) == []


def test_shopper_counts_and_revenue_are_exact_across_chunks():
    baskets = make_baskets_with_item_zero(150, 9, 5)
    shoppers = {}
    revenue = Counter()
    for row in baskets.to_pylist():
        for items in (
            (0, *suffix)
            for k in range(1, 5)
            for suffix in combinations(row["items"][1:], k)
        ):
            shoppers.setdefault(items, Counter())[row["shopper_id"]] += row[
                "support_count"
            ]
            revenue[items] += row["support_count"] * sum(2**30 + item for item in items)
    with patch("cartloom.operators.branches.CELLS_PER_STEP", 7):
        assert run_search(baskets, ShopperSearch(), 1) == sorted(
            (items, len(counts), sum(n > 1 for n in counts.values()), counts.total())
            for items, counts in shoppers.items()
        )
        assert run_search(baskets, RevenueSearch(1), 1) == sorted(
            (items, shoppers[items].total(), cents) for items, cents in revenue.items()
        )


@parametrize_searches
def test_merging_duplicate_baskets_preserves_results(search):
    rows = make_baskets_with_item_zero(600, 5, 3).to_pylist()
    for row in rows[::3]:
        row.update(amounts=[1, 2, 3], categories=[0, 1, 1], ends=[1, 9, 9])
    for row in rows[::5]:
        row.update(budget=4)
    merged = pa.Table.from_batches(
        [merge_duplicate_rows(pa.RecordBatch.from_pylist(rows), search)]
    )
    assert len(merged) <= 6 * 40
    assert (
        run_search(merged, search, 4)
        == run_search(pa.Table.from_pylist(rows), search, 4)
        != []
    )


def measure_peak_bytes(n_baskets, search, max_size):
    baskets = make_baskets_with_item_zero(2000, 200, 10).take(
        np.arange(n_baskets) % 2000
    )
    tracemalloc.start()
    try:
        run_search(baskets, search, n_baskets // 50, max_size)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pair_counting_memory_does_not_grow_with_basket_count():
    assert measure_peak_bytes(200_000, SupportSearch(), 2) < 1.1 * measure_peak_bytes(
        50_000, SupportSearch(), 2
    )


@parametrize_searches
def test_chunked_pair_counts_match_full_search(search):
    baskets = make_baskets_with_item_zero(150, 9, 5)
    pairs = [row for row in run_search(baskets, search, 20) if len(row[0]) == 2]
    with patch("cartloom.operators.branches.CELLS_PER_STEP", 3):
        assert run_search(baskets, search, 20, max_size=2) == pairs != []
        assert run_search(baskets[:0], search, 1, max_size=2) == []


def test_pruning_branch_by_revenue_has_low_memory_overhead():
    assert (
        measure_peak_bytes(200_000, RevenueSearch(2**62), math.inf) < 32 * 10 * 200_000
    )


def test_branch_is_searched_iff_revenue_across_chunks_meets_threshold():
    baskets = make_baskets_with_item_zero(150, 4, 4)
    revenue = sum(
        row["support_count"] * sum(row["amounts"]) for row in baskets.to_pylist()
    )
    with patch("cartloom.operators.branches.CELLS_PER_STEP", 7):
        assert (
            max(row[-1] for row in run_search(baskets, RevenueSearch(revenue), 1))
            == revenue
        )
        assert run_search(baskets, RevenueSearch(revenue + 1), 1) == []


def make_repeated_baskets(n_baskets, basket_size):
    return make_baskets_with_item_zero(2000, 200, basket_size).take(
        np.arange(n_baskets) % 2000
    )


def measure_peak_bytes_without_output(baskets, search, max_size=math.inf):
    branch = pa.table(
        {
            "shard": [0],
            "branch": [0],
            "own_count": [2**40],
            "min_count": [2**40],
            "items": [[0]],
        }
    )
    tracemalloc.start()
    try:
        assert not any(map(len, finish_branches(branch, baskets, search, max_size)))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_cells_of_infrequent_items_are_not_copied():
    assert (
        measure_peak_bytes_without_output(
            make_repeated_baskets(200_000, 10), SupportSearch()
        )
        < 28 * 10 * 200_000
    )


def test_signed_weights_are_exact_across_chunks():
    rows, new_counts, old_counts = (
        make_baskets_with_item_zero(150, 9, 5).to_pylist(),
        Counter(),
        Counter(),
    )
    removals = [
        row | {"support_count": -row["support_count"], "old_count": 0}
        for row in rows[::3]
    ]
    rows = [row | {"old_count": row["support_count"]} for row in rows] + removals
    for row in rows:
        for items in (
            (0, *suffix)
            for k in range(1, 5)
            for suffix in combinations(row["items"][1:], k)
        ):
            new_counts[items] += row["support_count"]
            old_counts[items] += row["old_count"]
    with patch("cartloom.operators.branches.CELLS_PER_STEP", 7):
        actual = run_search(
            pa.Table.from_pylist(rows), SupportSearch("support_count", "old_count"), 12
        )
    assert actual == sorted(
        (items, n, old_counts[items]) for items, n in new_counts.items() if n >= 12
    )


def gather_in_batches(baskets, search, batch_size):
    columns = [
        "items",
        "branches",
        *search.cell_columns,
        *search.basket_columns,
        *search.weights,
    ]
    return collect_baskets(iter(baskets.select(columns).to_batches(batch_size)), search)


@parametrize_searches
@pytest.mark.parametrize("piece_size", [1, 60, 100_000])
def test_buffering_baskets_preserves_results(search, piece_size):
    baskets = make_baskets_with_item_zero(150, 7, 4)
    with patch("cartloom.operators.branches.CELLS_PER_STEP", piece_size):
        buffered = gather_in_batches(baskets, search, 10)
    assert run_search(buffered, search, 4) == run_search(baskets, search, 4) != []


def test_basket_hashes_are_not_duplicated_per_item():
    unhashed = hashed = make_repeated_baskets(200_000, 10)
    for name in "abc":
        hashed = hashed.append_column(name, pa.array(2**37 + np.arange(len(unhashed))))
    assert measure_peak_bytes_without_output(
        hashed, ClosureSearch(*"abc")
    ) < 1.5 * measure_peak_bytes_without_output(unhashed, ClosureSearch())


def test_buffered_baskets_store_one_code_per_cell():
    buffered = gather_in_batches(
        make_baskets_with_item_zero(2000, 200, 10), SupportSearch(), 500
    )
    assert len(buffered) == 2000
    assert buffered.get_total_buffer_size() < 6 * 10 * 2000


def test_pair_counting_memory_does_not_grow_with_short_basket_count():
    small_input_peak, large_input_peak = (
        measure_peak_bytes_without_output(
            make_repeated_baskets(n, 2), SupportSearch(), 2
        )
        for n in (200_000, 1_200_000)
    )
    assert large_input_peak < 1.1 * small_input_peak


def test_sorting_cells_has_bounded_memory_when_no_items_are_pruned():
    assert measure_peak_bytes(200_000, ClosureSearch(), math.inf) < 45 * 10 * 200_000


def test_prices_and_categories_have_low_memory_overhead():
    buffered = gather_in_batches(
        make_baskets_with_item_zero(2000, 200, 10), OfferSearch(), 500
    )
    assert buffered.get_total_buffer_size() < 7 * 10 * 2000
    assert measure_peak_bytes(200_000, OfferSearch(), math.inf) < 54 * 10 * 200_000


@pytest.mark.parametrize(
    "amount", [2**bits + offset for bits in (7, 15, 31) for offset in (-1, 0)]
)
def test_per_basket_amounts_are_exact_at_integer_type_boundaries(amount):
    items = [[0, 1, 2]] * 2
    weights = {"support_count": [127, 1], "revenue_cents": [0, 0]}
    baskets = pa.table(
        {
            "items": items,
            "branches": items,
            "amounts": [[amount] * 3, [1] * 3],
            **weights,
        }
    )
    assert run_search(
        gather_in_batches(baskets, RevenueSearch(1), 2), RevenueSearch(1), 1
    ) == [
        (itemset, 128, len(itemset) * (127 * amount + 1))
        for itemset in [(0, 1), (0, 1, 2), (0, 2)]
    ]


def test_basket_with_one_remaining_item_is_pruned():
    class SpySearch(SupportSearch):
        def worth_opening(self, pieces, opens):
            cell_counts.append(len(opens))
            return opens

    cell_counts = []
    items = [[0, 1, 2]] * 5 + [[0, 1, 10 + n] for n in range(100)]
    weights = {"support_count": [1] * 5 + [0] * 100, "other_count": [0] * 5 + [1] * 100}
    baskets = pa.table({"items": items, "branches": items, **weights})
    assert run_search(baskets, SpySearch(*weights), 5) == [
        ((0, 1), 5, 100),
        ((0, 1, 2), 5, 0),
        ((0, 2), 5, 0),
    ]
    assert cell_counts[:2] == [3 * 105, 2 * 5]
