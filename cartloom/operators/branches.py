"""Final stage of pattern growth: each Spark task mines its assigned small branches locally."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cartloom.operators.searches import Arrays, SupportSearch, sum_by

BRANCH_COLUMNS = ["shard", "branch", "own_count", "min_count", "items"]
CELLS_PER_STEP = 100_000


class _Prefixes(NamedTuple):
    """Same-size itemsets, one per matrix row, each with its count, branch index and branch minimum count."""

    items: np.ndarray
    own_count: np.ndarray
    branch: np.ndarray
    min_count: np.ndarray


def collect_baskets(
    batches: Iterator[pa.RecordBatch], search: SupportSearch
) -> pa.Table:
    """Collect one or more batches of baskets into a compact, dictionary-encoded table."""
    return pa.Table.from_batches(
        [_encode_cells(batch, search) for batch in _merge_batches(batches, search)]
    )


def _merge_batches(
    batches: Iterator[pa.RecordBatch], search: SupportSearch
) -> Iterator[pa.RecordBatch]:
    """Merge and deduplicate consecutive batches, yielding whenever the distinct baskets fill a chunk."""
    buffered = merge_duplicate_rows(next(batches), search)
    for batch in batches:
        if len(buffered["items"].values) < CELLS_PER_STEP:
            columns = [
                pa.concat_arrays(pair) for pair in zip(buffered.columns, batch.columns)
            ]
            batch = pa.record_batch(columns, schema=batch.schema)
        else:
            yield buffered
        buffered = merge_duplicate_rows(batch, search)
    yield buffered


def _encode_cells(baskets: pa.RecordBatch, search: SupportSearch) -> pa.RecordBatch:
    """Dictionary-encode the baskets with one 32-bit code per cell, identifying the cell's branch.

    Columns determined by the branch, such as item and list price, share these codes. Others, such as the
    amount paid, are encoded separately.
    """
    offsets = pa.array(
        np.append(0, np.cumsum(pc.list_value_length(baskets["items"]).to_numpy())),
        pa.int32(),
    )
    codes = baskets["branches"].flatten().dictionary_encode().indices
    representative_idx = np.empty(codes.to_numpy().max(initial=-1) + 1, np.int64)
    representative_idx[codes.to_numpy()] = np.arange(len(codes))
    columns = dict(zip(baskets.column_names, baskets.columns))
    for name in ("items", "branches", *search.cell_columns):
        values = baskets[name].flatten()
        encoded = pa.DictionaryArray.from_arrays(codes, values.take(representative_idx))
        if name in search.cell_columns and not encoded.dictionary_decode().equals(
            values
        ):
            encoded = values.dictionary_encode()
        columns[name] = pa.ListArray.from_arrays(offsets, encoded)
    return pa.record_batch(columns)


def merge_duplicate_rows(
    baskets: pa.RecordBatch, search: SupportSearch
) -> pa.RecordBatch:
    """Deduplicate baskets on the columns the search uses, summing their weights.

    A frequent item is followed only by the few items that are more frequent, so the largest branches shrink most.
    """
    if not len(baskets):
        return baskets
    sizes = pc.list_value_length(baskets["items"]).to_numpy()
    columns = [
        _flatten_lists(baskets[name]) for name in ("branches", *search.cell_columns)
    ]
    columns += [
        np.repeat(baskets[name].to_numpy(zero_copy_only=False), sizes)
        for name in search.basket_columns
    ]
    codes = np.column_stack([pd.factorize(column)[0] for column in columns])
    # Arrow cannot group by list columns, so reinterpret each basket's cell codes as a single binary key.
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64)) * codes[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes.ravel())]
    group_ids = (
        pa.Array.from_buffers(pa.large_binary(), len(baskets), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_rows = baskets.take(np.unique(group_ids, return_index=True)[1])
    weights = {
        name: sum_by(group_ids, baskets[name].to_numpy()) for name in search.weights
    }
    return pa.record_batch(
        [weights.get(name, first_rows[name]) for name in baskets.column_names],
        schema=baskets.schema,
    )


def finish_branches(
    branches: pa.Table, baskets: pa.Table, search: SupportSearch, max_size: float
) -> Iterator[pa.RecordBatch]:
    """Yield all promising extensions of each branch's itemset, with the branch's scope, ``items`` and the measures.

    Results are streamed as they are found, so the output can be far larger than the task's memory.
    """
    scopes = branches.drop_columns(BRANCH_COLUMNS)
    item_type = branches["items"].type.value_type
    items = _flatten_lists(branches["items"]).reshape(len(branches), -1)
    own_count, min_count = (
        branches[name].to_numpy() for name in ("own_count", "min_count")
    )
    roots = _Prefixes(items, own_count, np.arange(len(branches)), min_count)
    chunks = _iter_cell_chunks(baskets, pd.Index(branches["branch"].to_numpy()), search)
    # Basket-level columns, such as the shopper, can link baskets across chunks.
    if items.shape[1] + 1 < max_size or search.basket_columns:
        extensions = _extend_prefixes(
            roots, _concat_chunks(list(chunks)), search, max_size
        )
    else:
        extensions = _count_last_level(roots, chunks, search)
    for extended, measures in extensions:
        itemsets = pa.FixedSizeListArray.from_arrays(
            pa.array(extended.items.ravel(), item_type), extended.items.shape[1]
        )
        columns = {
            name: scopes[name].take(extended.branch) for name in scopes.column_names
        }
        yield from pa.table(
            {**columns, "items": itemsets.cast(pa.list_(item_type)), **measures}
        ).to_batches()


def _iter_cell_chunks(
    baskets: pa.Table, branch_index: pd.Index, search: SupportSearch
) -> Iterator[Arrays]:
    """Yield chunks of arrays with one entry per cell, preserving basket order and item order within each basket.

    Weights and basket columns have one entry per basket and are indexed by a cell's ``basket`` value.
    """
    for rows in _iter_basket_chunks(baskets):
        sizes = pc.list_value_length(rows["items"]).to_numpy()
        cells = {
            "basket": np.repeat(np.arange(len(rows)), sizes),
            "item": _flatten_lists(rows["items"]),
        }
        cells |= {name: _flatten_lists(rows[name]) for name in search.cell_columns}
        cells |= {name: rows[name].to_numpy() for name in _basket_column_names(search)}
        yield _downcast_cells(
            cells
            | {"opens": branch_index.get_indexer(_flatten_lists(rows["branches"]))}
        )


def _iter_basket_chunks(baskets: pa.Table) -> Iterator[pa.Table]:
    """Yield baskets in chunks, computing their sizes one slice at a time. An empty table yields one chunk."""
    for offset in range(0, max(len(baskets), 1), CELLS_PER_STEP):
        rows = baskets[offset : offset + CELLS_PER_STEP]
        chunk_ids = (
            np.cumsum(pc.list_value_length(rows["items"]).to_numpy()) // CELLS_PER_STEP
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(rows)]
        ):
            yield rows[start:end]


def _count_last_level(
    prefixes: _Prefixes, chunks: Iterator[Arrays], search: SupportSearch
) -> Iterator[tuple[_Prefixes, Arrays]]:
    """Run :func:`_extend_prefixes`'s counting step for the last level, discarding each chunk once aggregated."""
    totals = {}
    for cells in chunks:
        last_cell = np.cumsum(np.bincount(cells["basket"])) - 1
        for prefix_idx, suffixes in _project_suffixes(
            cells, _find_heads(cells, last_cell), last_cell, search
        ):
            totals, _ = _accumulate_suffixes(totals, prefix_idx, suffixes, search)
    if totals:
        extended, measures, _ = _prune_extensions(prefixes, totals, search)
        yield extended, measures


def _extend_prefixes(
    prefixes: _Prefixes, cells: Arrays, search: SupportSearch, max_size: float
) -> Iterator[tuple[_Prefixes, Arrays]]:
    """Recursively yield the promising extensions of the prefixes, with their measures.

    ``cells["opens"]`` maps each cell to the index of the prefix that ends at it, or -1 if there is none.
    """
    cells["opens"] = search.worth_opening(_split_cells(cells, search), cells["opens"])
    can_recurse = prefixes.items.shape[1] + 1 < max_size
    # Unlike np.bincount, np.searchsorted avoids a 64-bit copy of all the cells.
    basket_idx = np.arange(
        cells["basket"].max(initial=-1) + 1, dtype=cells["basket"].dtype
    )
    last_cell = np.searchsorted(cells["basket"], basket_idx, side="right") - 1
    for heads in _steps(cells, last_cell):
        totals, n_chunks = {}, 0
        for prefix_idx, suffixes in _project_suffixes(cells, heads, last_cell, search):
            totals, extension_idx = _accumulate_suffixes(
                totals, prefix_idx, suffixes, search
            )
            n_chunks += 1
        if not totals:
            continue
        extended, measures, is_promising = _prune_extensions(prefixes, totals, search)
        yield extended, measures

        is_extendable = is_promising & search.goes_on(totals)
        if can_recurse and is_extendable.any():
            next_prefix_idx = np.where(
                is_extendable, np.cumsum(is_promising) - 1, -1
            ).astype(np.int32)
            projections = [(suffixes, extension_idx)]
            if n_chunks > 1:
                # Recompute a large prefix's projection so that its unpruned cells are never all in memory at once.
                reprojected = _project_suffixes(cells, heads, last_cell, search)
                projections = (
                    (chunk, _index_extensions(totals, prefix_idx, chunk)[1])
                    for prefix_idx, chunk in reprojected
                )
            chunks = [
                _prune_cells(chunk, next_prefix_idx[row_idx], search)
                for chunk, row_idx in projections
            ]
            yield from _extend_prefixes(
                extended, _concat_chunks(chunks), search, max_size
            )


def _prune_extensions(
    prefixes: _Prefixes, totals: Arrays, search: SupportSearch
) -> tuple[_Prefixes, Arrays, np.ndarray]:
    """Return the promising itemsets, their measures and their row mask. Adds ``parent_count`` to ``totals`` in place."""
    totals["parent_count"] = prefixes.own_count[totals["parent"]]
    is_promising = search.promising(totals, prefixes.min_count[totals["parent"]])
    parent = totals["parent"][is_promising]
    items = np.column_stack([prefixes.items[parent], totals["item"][is_promising]])
    measures = {name: totals[name][is_promising] for name in search.measures}
    extended = _Prefixes(
        items,
        measures[search.measures[0]],
        prefixes.branch[parent],
        prefixes.min_count[parent],
    )
    return extended, measures, is_promising


def _find_heads(
    cells: Arrays, last_cell: np.ndarray, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the indices of the *heads* in a range: cells that end a prefix but are not last in their basket."""
    prefix_ends = start + np.flatnonzero(cells["opens"][start:end] >= 0)
    return prefix_ends[prefix_ends < last_cell[cells["basket"][prefix_ends]]]


def _steps(cells: Arrays, last_cell: np.ndarray) -> Iterator[np.ndarray]:
    """Yield head indices for a few prefixes at a time. Heads are sorted per chunk, and each step slices every chunk."""
    prefix_idx = cells["opens"]
    projection_sizes = np.zeros(prefix_idx.max(initial=-1) + 1, np.int64)
    chunks = []
    for start in range(0, len(prefix_idx), CELLS_PER_STEP):
        heads = _find_heads(cells, last_cell, start, start + CELLS_PER_STEP)
        np.add.at(
            projection_sizes,
            prefix_idx[heads],
            last_cell[cells["basket"][heads]] - heads,
        )
        chunks.append(
            heads[np.argsort(prefix_idx[heads], kind="stable")].astype(
                np.min_scalar_type(len(prefix_idx))
            )
        )
    if not projection_sizes.any():
        return
    bounds = np.array(
        [
            0,
            *np.flatnonzero(np.diff(np.cumsum(projection_sizes) // CELLS_PER_STEP)) + 1,
            len(projection_sizes),
        ]
    )
    offsets = np.column_stack(
        [np.searchsorted(prefix_idx[heads], bounds) for heads in chunks]
    )
    for starts, ends in pairwise(offsets):
        yield np.concatenate(
            [heads[start:end] for heads, start, end in zip(chunks, starts, ends)],
            dtype=np.int64,
        )


def _project_suffixes(
    cells: Arrays, all_heads: np.ndarray, last_cell: np.ndarray, search: SupportSearch
) -> Iterator[tuple[np.ndarray, Arrays]]:
    """Yield the cells that follow each head in its basket, with their prefix indices. Large prefixes are chunked."""
    n_cells = (last_cell[cells["basket"][all_heads]] - all_heads).sum()
    for heads in search.divide(cells, all_heads, max(n_cells // CELLS_PER_STEP, 1)):
        lengths = last_cell[cells["basket"][heads]] - heads
        basket = np.repeat(np.arange(len(heads)), lengths)
        # Concatenate the index ranges from each head + 1 to the end of its basket.
        suffix_idx = (heads + 1 + lengths - np.cumsum(lengths))[basket] + np.arange(
            len(basket)
        )
        suffixes = {
            name: _upcast_ints(cells[name][suffix_idx])
            for name in _cell_column_names(search)
        }
        suffixes |= {
            name: _upcast_ints(cells[name][cells["basket"][heads]])[basket]
            for name in _basket_column_names(search)
        }
        suffixes = search.descend_arrays(
            suffixes | {"basket": basket}, cells, heads[basket]
        )
        if len(suffixes["basket"]):
            yield cells["opens"][heads][suffixes["basket"]], suffixes


def _index_extensions(
    totals: Arrays, prefix_idx: np.ndarray, suffixes: Arrays
) -> tuple[Arrays, np.ndarray]:
    """Return the distinct (``parent``, ``item``) keys of the totals and suffixes, and each suffix cell's row index.

    Rows are numbered in order of first appearance, so existing rows keep their indices.
    """
    item_codes, unique_items = pd.factorize(
        np.concatenate([totals["item"], suffixes["item"]])
    )
    row_idx, keys = pd.factorize(
        np.concatenate([totals["parent"], prefix_idx]) * len(unique_items) + item_codes
    )
    return {
        "parent": keys // len(unique_items),
        "item": unique_items[keys % len(unique_items)],
    }, row_idx[len(totals["parent"]) :]


def _accumulate_suffixes(
    totals: Arrays, prefix_idx: np.ndarray, suffixes: Arrays, search: SupportSearch
) -> tuple[Arrays, np.ndarray]:
    """Return the totals per (``parent``, ``item``) with the suffixes' measures added, and each cell's row index."""
    totals = totals or {"parent": np.empty(0, np.int64), "item": suffixes["item"][:0]}
    updated, extension_idx = _index_extensions(totals, prefix_idx, suffixes)
    for name, sums in search.tally_arrays(suffixes, extension_idx).items():
        updated[name] = np.concatenate(
            [sums, np.zeros(len(updated["parent"]) - len(sums), np.int64)]
        )
        updated[name][: len(totals["parent"])] += totals.get(name, 0)
    return updated, extension_idx


def _prune_cells(
    suffixes: Arrays, next_prefix_idx: np.ndarray, search: SupportSearch
) -> Arrays:
    """Keep the cells whose itemset is a next-level prefix, storing that prefix's index in ``opens``.

    A basket left with a single cell cannot contain a larger itemset, so it is dropped.
    """
    keep_idx = np.flatnonzero(next_prefix_idx >= 0)
    basket = suffixes["basket"][keep_idx]
    keep_idx = keep_idx[np.bincount(basket)[basket] > 1]
    is_first = np.diff(suffixes["basket"][keep_idx], prepend=-1) > 0
    cells = {name: suffixes[name][keep_idx] for name in _cell_column_names(search)}
    cells |= {
        name: suffixes[name][keep_idx[is_first]]
        for name in _basket_column_names(search)
    }
    return _downcast_cells(
        cells | {"basket": np.cumsum(is_first) - 1, "opens": next_prefix_idx[keep_idx]}
    )


def _split_cells(cells: Arrays, search: SupportSearch) -> Iterator[Arrays]:
    """Yield chunks of whole baskets, each reindexed from zero, with one entry per cell in every array."""
    basket = cells["basket"]
    starts = np.unique(np.searchsorted(basket, basket[::CELLS_PER_STEP]))
    for start, end in pairwise([*starts, len(basket)]):
        chunk = {
            name: cells[name][start:end]
            for name in ("opens", *_cell_column_names(search))
        }
        chunk |= {
            name: cells[name][basket[start:end]]
            for name in _basket_column_names(search)
        }
        yield chunk | {"basket": basket[start:end] - basket[start]}


def _cell_column_names(search: SupportSearch) -> tuple[str, ...]:
    return ("item", *search.cell_columns)


def _basket_column_names(search: SupportSearch) -> tuple[str, ...]:
    return (*search.weights, *search.basket_columns)


def _concat_chunks(chunks: list[Arrays]) -> Arrays:
    """Concatenate chunks and reindex their baskets. Empties the inputs so only one array is duplicated at a time."""
    n_baskets = 0
    for chunk in chunks:
        chunk["basket"] += n_baskets
        n_baskets = chunk["basket"].max(initial=n_baskets - 1) + 1
    return {
        name: np.concatenate([chunk.pop(name) for chunk in chunks])
        for name in list(chunks[0])
    }


def _downcast_cells(cells: Arrays) -> Arrays:
    """Downcast buffered cells to save memory: indices to int32, other integers to the smallest lossless type."""
    indices = {name: cells[name].astype(np.int32) for name in ("basket", "opens")}
    return indices | {
        name: _downcast_ints(column)
        for name, column in cells.items()
        if name not in indices
    }


def _downcast_ints(column: np.ndarray) -> np.ndarray:
    if column.dtype.kind != "i":
        return column
    # A signed type can represent n if and only if it can represent -n - 1.
    return column.astype(
        np.min_scalar_type(min(column.min(initial=0), -column.max(initial=0) - 1)),
        copy=False,
    )


def _upcast_ints(column: np.ndarray) -> np.ndarray:
    return column.astype(np.int64, copy=False) if column.dtype.kind == "i" else column


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists)
    if pa.types.is_dictionary(values.type):
        values = values.cast(values.type.value_type)
    return values.to_numpy(zero_copy_only=False)
