"""Test data builders and brute-force reference implementations."""

import math
import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom import build_baskets
from cartloom.sources.tables import SCHEMAS
from cartloom.sources.versions import VersionedTable

TEXTBOOK_BASKETS = {100: {1, 3, 4}, 200: {2, 3, 5}, 300: {1, 2, 3, 5}, 400: {2, 5}}
TEXTBOOK_LINES = [
    f"{basket_id}\t{item}"
    for basket_id, items in TEXTBOOK_BASKETS.items()
    for item in items
]

# IDs that sort differently as strings and as numbers, including the int64 minimum and maximum.
ITEMS = [2, 10, -8, 7, 0, 2**63 - 1, 100, -(2**63), 4300000001, 33, 9, -150]

# DuckDB-to-Spark type names, where they differ. DuckDB widens integer sums to 128 bits.
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "HUGEINT": "bigint",
}


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a warehouse table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_basket_items_df(spark, baskets):
    """Create a DataFrame of shuffled basket-item rows, including duplicates and null IDs."""
    rows = [(basket_id, item) for basket_id, items in baskets.items() for item in items]
    rows += [*rows[::3], (None, 2), (999_999, None), (None, None)]
    random.Random(0).shuffle(rows)
    return frame(spark, "basket_id bigint, item_id bigint", rows)


def make_baskets_df(spark, baskets):
    return build_baskets(make_basket_items_df(spark, baskets))


def make_itemsets_df(spark, itemsets):
    return frame(
        spark,
        "items array<bigint>, k int",
        [(sorted(items), len(items)) for items in itemsets],
    )


def write_lines(path, lines):
    """Write a text file and return its parent directory."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path.parent)


def random_baskets(seed, n_baskets=60, items=ITEMS):
    """Generate baskets skewed towards the first items. Basket 0 contains every item."""
    rng = random.Random(seed)
    baskets = {
        n: {x for i, x in enumerate(items) if rng.random() < 2.4 / (i + 3)}
        for n in range(1, n_baskets)
    }
    return {0: set(items)} | {
        basket_id: basket for basket_id, basket in baskets.items() if basket
    }


def list_subsets(items, sizes=None):
    return [
        subset
        for k in sizes or range(1, len(items) + 1)
        for subset in combinations(sorted(items), k)
    ]


def brute_force_supports(baskets, min_count=1, sizes=None):
    """Enumerate the subsets of every basket and return the support counts that reach ``min_count``."""
    supports = Counter(
        subset for items in baskets.values() for subset in list_subsets(items, sizes)
    )
    return {items: count for items, count in supports.items() if count >= min_count}


def collect_as_dict(df, key_columns, *value_columns):
    """Collect a DataFrame into a dict, converting arrays to tuples. Fails on duplicate keys."""

    def get_values(row, columns):
        values = tuple(
            tuple(row[name]) if isinstance(row[name], list) else row[name]
            for name in columns
        )
        return values[0] if len(values) == 1 else values

    rows = df.collect()
    mapping = {
        get_values(row, key_columns.split()): get_values(row, value_columns)
        for row in rows
    }
    assert len(mapping) == len(rows)
    return mapping


def counts(itemsets_df):
    return collect_as_dict(itemsets_df, "items", "support_count")


def run_sql(data_dir, sql, tables=SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, data_dir, sql, tables=SCHEMAS):
    """Assert that schema and rows match a DuckDB query, within float tolerance, and return the row count."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                str(value) for value in row if not isinstance(value, float)
            ],
        )

    expected_dtypes, expected = run_sql(data_dir, sql, tables)
    actual = df.collect()
    assert df.dtypes == expected_dtypes
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for x, y in zip(actual_row, expected_row):
            assert x == y or (
                isinstance(x, float) and math.isclose(x, y, abs_tol=1e-12)
            ), (actual_row, expected_row)
    return len(actual)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_before_commit(when=lambda table, version: True):
    """Inject a crash between writing a table version's files and committing it, and expect the block to raise."""
    original_seal = VersionedTable.seal

    def seal_or_crash(table, version):
        if when(table, version):
            raise SimulatedCrash("stopped on purpose")
        original_seal(table, version)

    with patch.object(VersionedTable, "seal", seal_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
