"""Tests for checkpointing, caching, broadcast joins and physical query plans."""

import re
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, sequence

from cartloom import frequent_itemsets, mine_order_files
from cartloom.jobs.order_files import OrderTable
from cartloom.operators.baskets import keep_items
from cartloom.operators.growth import grow_itemsets
from cartloom.operators.levels import mine_levels
from cartloom.operators.subsets import stripe_wide_baskets
from cartloom.plans import itemsets, pairs, stages
from cartloom.settings import BROADCAST_BYTES, TASK_CELLS, configured
from cartloom.sources import text_files
from cartloom.staging import cached, checkpoint, lookup, get_shared_folder, stage
from tests.helpers import (
    TEXTBOOK_BASKETS,
    TEXTBOOK_LINES,
    make_baskets_df,
    counts,
    make_basket_items_df,
    random_baskets,
    brute_force_supports,
    write_lines,
)


@pytest.fixture
def plans_of(spark, capsys):
    """Return a function that captures the physical plans of a DataFrame and its intermediate checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plans(build_df):
        with patch.object(dataframe_cls, "checkpoint", explain_and_checkpoint):
            build_df().explain()
        return capsys.readouterr().out

    return capture_plans


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_requires_checkpoint_directory():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_lookup_is_broadcast_only_below_size_threshold(spark, plans_of):
    def make_join_builder(array_length):
        return lambda: spark.range(9).join(
            lookup(spark.range(3).withColumn("a", array_repeat("id", array_length))),
            "id",
        )

    with configured(spark, {BROADCAST_BYTES.key: 10_000}):
        assert "BroadcastHashJoin" in plans_of(make_join_builder(10))
        assert "Broadcast" not in plans_of(make_join_builder(1000))


def test_stage_computes_metrics_when_observation_is_missing(spark):
    with patch("cartloom.staging._await", return_value=None):
        staged = stage(spark.range(5), largest=F.max("id"))
    assert (staged.n_rows, staged.totals) == (5, {"largest": 4})


def test_results_are_correct_after_task_retries(spark, every_mode):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    baskets = random_baskets(seed=17)
    flaky_df = make_baskets_df(spark, baskets).mapInArrow(
        fail_once, "basket_id bigint, items array<bigint>"
    )
    assert stage(flaky_df).n_rows == len(baskets)
    assert counts(grow_itemsets(flaky_df, 6)) == brute_force_supports(baskets, 6)


def test_cached_unpersists_unless_already_cached_by_caller(spark):
    with cached(spark.range(4)) as outer_df:
        with cached(spark.range(4)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_mining_can_run_without_python_udfs(spark, plans_of):
    with configured(spark, {TASK_CELLS.key: 0}):
        assert "InArrow" not in plans_of(
            lambda: frequent_itemsets(
                make_basket_items_df(spark, TEXTBOOK_BASKETS), 0.5
            )
        )


def test_build_baskets_prunes_columns_and_shuffles_once(spark, sample_dir, plans_of):
    plan = plans_of(lambda: stages.build_baskets(spark, sample_dir("0.001")))
    assert "ReadSchema: struct<basket_id:bigint,item_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(basket_id), IsNotNull(item_id)]" in plan
    assert plan.count("Exchange") == 1


def test_final_level_is_counted_in_stripes_without_shuffling_suffixes(spark, plans_of):
    baskets_df = make_baskets_df(spark, {n: set(range(600)) for n in range(2)})
    with configured(spark, {TASK_CELLS.key: 0}):
        plans = plans_of(lambda: grow_itemsets(baskets_df, 2, max_size=2))
        assert (
            grow_itemsets(baskets_df, 2, max_size=2).filter("support_count = 2").count()
            == 600 * 601 // 2
        )
    assert "shufflepartitionidpassthrough" in plans.lower()
    assert not re.search(r"hashpartitioning\(parent#\d+L, items#", plans)


def test_partition_count_scales_with_subset_count(spark):
    baskets_df = spark.range(300).select(
        col("id").alias("basket_id"), sequence(lit(1), lit(2000)).alias("items")
    )
    partition_counts = [
        stripe_wide_baskets(baskets_df.limit(n), 2).rdd.getNumPartitions()
        for n in (3, 300)
    ]
    assert partition_counts[0] < 10 and partition_counts[1] > 50


def test_mine_levels_rewrites_baskets_only_when_items_are_pruned(spark):
    baskets_df = make_baskets_df(
        spark, {1: {1, 2, 3}, 2: {1, 2, 3}, 3: {3, 4}, 4: {3, 4}}
    )
    with patch(
        "cartloom.operators.levels.keep_items", wraps=keep_items
    ) as keep_items_spy:
        assert len(counts(mine_levels(baskets_df, 2))) == 9
    assert keep_items_spy.call_count == 1


def test_order_files_are_parsed_once_for_report_and_quarantine(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in/a.tsv", ["x", *TEXTBOOK_LINES])
    n_splits = spark.sparkContext.accumulator(0)

    def count_and_read_split(split, read_blocks=text_files._blocks):
        n_splits.add(1)
        return read_blocks(split)

    with patch("cartloom.sources.text_files._blocks", count_and_read_split):
        mine_order_files(
            spark,
            input_dir,
            0.5,
            str(tmp_path / "report"),
            str(tmp_path / "quarantine"),
        )
        OrderTable(spark, str(tmp_path / "table")).load(input_dir)
    assert n_splits.value == 2
