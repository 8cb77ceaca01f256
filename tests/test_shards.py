"""Tests that Python worker memory stays bounded regardless of a mining task's input size."""

import random
from datetime import datetime
from unittest.mock import patch

import pytest

from cartloom.operators.branches import finish_branches
from cartloom.plans import itemsets, models, pairs
from cartloom.settings import configured
from tests.odd_warehouse import make_edge_case_tables, write_warehouse

TASK_LIMIT = 2500


@pytest.fixture(scope="module")
def even_dir(spark, tmp_path_factory):
    """Write a synthetic warehouse of 60 items with near-uniform frequencies, so no search branch is skewed."""
    rng, scans, receipts = random.Random(3), [], []
    for basket_id in range(400):
        timestamp, pair_start = datetime(2025, 5 if basket_id < 360 else 6, 2), 2 * (
            basket_id % 30
        )
        scans += [
            (basket_id, item, 1, 400, timestamp, timestamp)
            for item in (pair_start, pair_start + 1, *rng.sample(range(60), 2))
        ]
        receipts.append(
            (
                basket_id,
                basket_id % 50,
                1,
                "till",
                timestamp,
                timestamp,
                basket_id % 30 < 5 or basket_id % 7 == 0,
            )
        )
    tables = {
        "basket_items": scans,
        "receipts": receipts,
        "products": [(item, None, item % 30, 400) for item in range(60)],
        "product_categories": [(category, None, None) for category in range(30)],
    }
    return write_warehouse(
        tmp_path_factory.mktemp("even"), make_edge_case_tables() | tables
    )


@pytest.fixture(scope="module")
def staples_dir(spark, tmp_path_factory):
    """Write a synthetic warehouse where each basket has one item common to all, a frequent pair and a unique item."""
    scans, receipts = [], []
    for basket_id in range(400):
        timestamp, pair_start = datetime(
            2025, 5 if basket_id < 360 else 6, 2
        ), 2 + 2 * (basket_id % 5)
        scans += [
            (basket_id, item, 1, 400, timestamp, timestamp)
            for item in (0, pair_start, pair_start + 1, 100 + basket_id)
        ]
        receipts.append(
            (
                basket_id,
                basket_id % 50,
                1,
                "till",
                timestamp,
                timestamp,
                basket_id % 5 == 0 or basket_id % 7 == 0,
            )
        )
    tables = {
        "basket_items": scans,
        "receipts": receipts,
        "products": [(item, None, item, 400) for item in range(12)],
    }
    return write_warehouse(
        tmp_path_factory.mktemp("staples"), make_edge_case_tables() | tables
    )


def test_basket_suffixes_are_deduplicated_across_arrow_batches(spark, staples_dir):
    def finish_with_uniqueness_check(branches, baskets, search, max_size):
        assert len(baskets) == len(set(map(tuple, baskets["branches"].to_pylist())))
        return finish_branches(branches, baskets, search, max_size)

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}
    with configured(spark, small_batch_conf), patch(
        "cartloom.operators.growth.finish_branches", finish_with_uniqueness_check
    ):
        assert models.return_classifier(spark, staples_dir).count() == 40
