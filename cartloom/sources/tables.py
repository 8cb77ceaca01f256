"""Read schemas and readers for the warehouse tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "basket_items": (
        "basket_id bigint, item_id bigint, quantity int, amount_cents bigint, "
        "scanned_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "receipts": (
        "basket_id bigint, shopper_id bigint, store_id bigint, channel string, "
        "paid_at timestamp_ntz, received_at timestamp_ntz, returned boolean"
    ),
    "basket_edits": (
        "edit_id bigint, basket_id bigint, item_id bigint, edit_kind string, "
        "edited_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "standing_order_items": "basket_id bigint, item_id bigint",
    "products": "item_id bigint, item_name string, category_id bigint, price_cents bigint",
    "product_categories": "category_id bigint, parent_id bigint, category_name string",
    "bundle_items": "bundle_id bigint, item_id bigint",
    "order_file_lines": "file_name string, line_no bigint, line_text string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string",
    "events": "user_id bigint, ts timestamp_ntz, event_type string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, name: str, **options
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the schema of the named table."""
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(folder)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS struct<{schema}>)))").limit(0)


def create_small_table(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it requires no Python workers."""
    if not rows:
        return create_empty_table(spark, schema)
    columns = dict(zip(StructType.fromDDL(schema).names, zip(*rows)))
    return spark.createDataFrame(pa.table(columns), schema)
