"""Test shard assignment against a sequential greedy reference implementation."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartloom.llm.sharding import assign_shards, schedule_shards, write_shards
from cartloom.settings import BROADCAST_BYTES, configured
from tests.helpers import frame, collect_as_dict
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_preserves_input_columns,
    make_documents_df,
    make_document_rows,
    with_conflicting_columns,
)


def reference_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_sharded(sharded, rows, n_shards):
    group_sizes = Counter()
    positions = defaultdict(list)
    loads = [0] * n_shards
    slots = defaultdict(list)
    assert Counter(row[:4] for row in sharded) == Counter(rows)
    for row in sharded:
        text = (row.text or "").encode()
        group_sizes[text] += len(text) + 1
        loads[row.shard] += len(text) + 1
        positions[text].append((row.shard, row.slot))
        slots[row.shard].append(row.slot)
    assert loads == reference_shard_loads(group_sizes.values(), n_shards)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        max(group) == (min(group)[0], min(group)[1] + len(group) - 1)
        for group in positions.values()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 300), st.integers(1, 60), max_size=12),
    st.integers(1, 9),
)
def test_schedule_loads_match_greedy_reference(counts, n_shards):
    loads, assigned_counts = [0] * n_shards, Counter()
    for size, shard, count in schedule_shards(
        sorted(counts.items(), reverse=True), n_shards
    ):
        loads[shard] += size * count
        assigned_counts[size] += count
    assert assigned_counts == counts
    assert loads == reference_shard_loads(assigned_counts.elements(), n_shards)


def test_skewed_groups_and_sizes_shard_independently_of_partitioning(spark):
    rng = random.Random(0)
    varied_texts = ["é" * rng.randrange(200) for _ in range(900)]
    rows = make_document_rows(
        ["copy"] * 2000 + [f"{n:05}" for n in range(3000)] + varied_texts
    )
    sharded = assign_shards(make_documents_df(spark, rows), 5).collect()
    assert_sharded(sharded, rows, 5)
    with configured(
        spark,
        {
            BROADCAST_BYTES.key: 0,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert set(
            assign_shards(
                make_documents_df(spark, rows[::-1]).repartition(3), 5
            ).collect()
        ) == set(sharded)


def test_handles_edge_case_rows_conflicting_columns_and_more_shards_than_groups(spark):
    sharded = assign_shards(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS)), 40
    )
    assert_sharded(sharded.collect(), EDGE_CASE_DOCUMENTS, 40)
    assert_preserves_input_columns(sharded, "shard", "slot")


def test_many_shards_are_scheduled_per_lane_and_stay_balanced(spark):
    rng = random.Random(1)
    docs = frame(
        spark,
        "doc_id bigint, cost int",
        [(n, int(rng.lognormvariate(6, 1))) for n in range(20_000)],
    )
    sizes_by_lane = defaultdict(list)
    loads = [0] * 130
    for row in assign_shards(
        docs, 130, group=col("doc_id"), size=col("cost")
    ).collect():
        sizes_by_lane[row.shard % 3].append(row.cost)
        loads[row.shard] += row.cost
    assert all(
        loads[lane::3] == reference_shard_loads(sizes, len(loads[lane::3]))
        for lane, sizes in sizes_by_lane.items()
    )
    assert max(loads) < 1.01 * min(loads)


def test_shards_with_custom_group_and_size_are_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, "a", 5),
        (2, None, 4),
        (3, "a", 2),
        (4, None, 4),
        (5, "b", None),
        (6, "c", -3),
    ]
    docs = frame(spark, "doc_id bigint, site string, cost int", rows)
    sharded = assign_shards(docs, 2, group=col("site"), size=col("cost"))
    assert collect_as_dict(sharded, "doc_id", "shard") == {
        2: 0,
        4: 0,
        1: 1,
        3: 1,
        5: 1,
        6: 1,
    }
    write_shards(sharded, str(tmp_path / "out"))
    files = sorted((tmp_path / "out/shard=1").glob("part-*"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [0, 1, 2, 3]
