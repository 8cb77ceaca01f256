"""Tests for streaming jobs against brute-force results, covering edge-case rows, batch boundaries and crash recovery."""

import os
import random
import shutil
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartloom.functions.thresholds import min_count
from cartloom.operators.bundles import build_bundles
from cartloom.session import ROCKSDB_STATE_SETTINGS
from cartloom.settings import configured
from cartloom.sources import folders
from cartloom.sources.order_files import stream_lines
from cartloom.sources.tables import read_table_stream
from cartloom.streaming.assembly import BasketAssemblyJob
from cartloom.streaming.bundles import BundleMatchJob
from cartloom.streaming.edits import EditedItemSupportJob
from cartloom.streaming.heavy_pairs import HeavyHitterPairsJob
from cartloom.streaming.job import (
    RETAINED_VERSIONS,
    MERGE_FAN_IN,
    BatchResult,
    StreamJob,
)
from cartloom.streaming.order_files import OrderFileCountsJob
from cartloom.streaming.stores import StoreItemCountsJob
from cartloom.streaming.windows import SlidingPairsJob, WeeklyItemsetsJob
from tests.helpers import (
    make_arrow_table,
    frame,
    collect_as_dict,
    stopping_before_commit,
    brute_force_supports,
    write_lines,
)
from tests.odd_warehouse import MALFORMED_LINES, ORDER_LINES, make_edge_case_tables

Scan = namedtuple("Scan", "basket item quantity amount scanned received")
TABLES = make_edge_case_tables()
SCANS = [Scan(*row) for row in TABLES["basket_items"] if None not in row[:2]]
RECEIVED_AT_INDEX = 5


@pytest.fixture(params=["in_memory", "on_disk"])
def every_state_store(request, spark):
    # Unload each state store on commit so no RocksDB threads are still running at session shutdown.
    rocksdb_conf = {
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }
    with configured(spark, rocksdb_conf if request.param == "on_disk" else {}):
        yield


def delete_last_checkpoint_commit(job_dir):
    """Simulate a crash after a micro-batch is written but before Spark records it in the commit log."""
    commits_dir = job_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def replay_with_restarts(spark, tmp_path, make_job, **rows_by_table):
    """Replay each table in three batches that split rows with equal timestamps, simulating two crashes in the second."""

    def run_job():
        job = make_job(spark, str(tmp_path / "job"))
        job.catch_up(
            *(
                read_table_stream(spark, str(tmp_path / name), name)
                for name in rows_by_table
            )
        )
        return job

    for batch_index in range(3):
        for table_index, (name, rows) in enumerate(rows_by_table.items()):
            rows = sorted(rows, key=lambda row: row[RECEIVED_AT_INDEX])
            boundaries = [
                0,
                len(rows) // (3 + 4 * table_index),
                3 * len(rows) // 4,
                len(rows),
            ]
            start, stop = list(pairwise(boundaries))[batch_index]
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows[start:stop]),
                tmp_path / name / f"{batch_index}.parquet",
            )
        if batch_index == 1:
            with stopping_before_commit(lambda _, version: "batch_id" in version.notes):
                run_job()
            run_job()
            delete_last_checkpoint_commit(tmp_path / "job")
        job = run_job()
    return job


def group_baskets_by_scope(entries):
    """Group (scope, basket, item) triples into a {scope: {basket: items}} mapping."""
    baskets_by_scope = defaultdict(lambda: defaultdict(set))
    for scope, basket, item in entries:
        baskets_by_scope[scope][basket].add(item)
    return baskets_by_scope


def mine_itemsets_per_scope(entries, min_support, floor, sizes=None):
    return {
        (scope, items): (n, len(baskets))
        for scope, baskets in group_baskets_by_scope(entries).items()
        for items, n in brute_force_supports(
            baskets, min_count(len(baskets), min_support, floor), sizes
        ).items()
    }


def test_order_file_counts(spark, tmp_path):
    def run_job():
        job = OrderFileCountsJob(spark, str(tmp_path / "job"))
        job.catch_up(stream_lines(spark, str(tmp_path / "in")))
        return job

    write_lines(tmp_path / "in/a b.tsv", [*ORDER_LINES, MALFORMED_LINES[0]])
    run_job()
    delete_last_checkpoint_commit(tmp_path / "job")
    write_lines(tmp_path / "in/b.tsv", ["1\t2", "8\t2", "1\t9"])
    write_lines(tmp_path / "in/c.tsv", ["8\t2", "8\t9"])
    with stopping_before_commit():
        run_job()
    job = run_job()
    assert collect_as_dict(
        job.counts(0.5), "item_id", "occurrences", "support_count", "is_frequent"
    ) == {
        2: (6, 3, True),
        9: (2, 2, True),
        -3: (1, 1, False),
        -(2**63): (1, 1, False),
    }
    assert sorted(row.line_text for row in job.quarantine().collect()) == sorted(
        [*MALFORMED_LINES, MALFORMED_LINES[0]]
    )


def test_job_expires_old_versions_and_requires_checkpoint_to_resume(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in/0.tsv", ["0\t7"])
    job = OrderFileCountsJob(spark, str(tmp_path / "job"))
    query = job.start(stream_lines(spark, input_dir), state_partitions=1)
    query.processAllAvailable()
    for n in range(1, RETAINED_VERSIONS + 2):
        write_lines(tmp_path / "draft.tsv", [f"{n}\t7"])
        (tmp_path / "draft.tsv").rename(tmp_path / f"in/{n}.tsv")
        while job.notes()["batch_id"] < n:
            query.processAllAvailable()
    query.stop()
    assert collect_as_dict(job.counts(1), "item_id", "support_count") == {
        7: RETAINED_VERSIONS + 2
    }
    assert len(list(tmp_path.glob("job/table/v*/counts"))) == RETAINED_VERSIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"

    shutil.copytree(tmp_path / "job/table", tmp_path / "copy/table")
    with pytest.raises(FileNotFoundError, match="second time"):
        OrderFileCountsJob(spark, str(tmp_path / "copy")).catch_up(
            stream_lines(spark, input_dir)
        )


def test_basket_assembly(spark, tmp_path):
    expected = {}
    for basket in {scan.basket for scan in SCANS}:
        rows = [scan for scan in SCANS if scan.basket == basket]
        closed_at = min(scan.received for scan in rows) + timedelta(hours=1)
        on_time_items = [scan.item for scan in rows if scan.received < closed_at]
        expected[basket] = (
            closed_at,
            tuple(sorted(set(on_time_items))),
            len(on_time_items),
            len(rows) - len(on_time_items),
        )

    job = replay_with_restarts(
        spark, tmp_path, BasketAssemblyJob, basket_items=TABLES["basket_items"]
    )
    watermark = max(scan.received for scan in SCANS)
    assert collect_as_dict(job.baskets(), "basket_id").keys() == {
        basket for basket, row in expected.items() if row[0] <= watermark
    }
    job.finish()
    job.finish()
    assert (
        collect_as_dict(
            job.baskets(), "basket_id", "closed_at", "items", "n_rows", "n_late_rows"
        )
        == expected
    )
    with pytest.raises(ValueError, match="finished"):
        job.catch_up(
            read_table_stream(spark, str(tmp_path / "basket_items"), "basket_items")
        )


def test_weekly_itemsets(spark, tmp_path):
    make_job = partial(WeeklyItemsetsJob, min_support=0.1, floor=3)
    job = replay_with_restarts(
        spark, tmp_path, make_job, basket_items=TABLES["basket_items"]
    )
    assert job.itemsets().count() > 0
    job.finish()
    entries = [
        (
            scan.scanned.date() - timedelta(scan.scanned.weekday()),
            scan.basket,
            scan.item,
        )
        for scan in SCANS
        if scan.scanned and scan.received - scan.scanned <= timedelta(hours=48)
    ]
    actual = collect_as_dict(
        job.itemsets(), "week_start items", "support_count", "week_baskets"
    )
    assert actual == mine_itemsets_per_scope(entries, 0.1, 3)
    assert set(
        Counter(
            week for version in job.table.versions() for week in version.notes["mined"]
        ).values()
    ) == {1}


def test_sliding_pairs(spark, tmp_path):
    rng = random.Random(1)
    scans = [
        s._replace(
            scanned=s.scanned and s.scanned + timedelta(rng.choice([0, 0, 0, 1, 6, 7]))
        )
        for s in SCANS
    ]
    job = replay_with_restarts(
        spark,
        tmp_path,
        partial(SlidingPairsJob, min_support=0.05, floor=2),
        basket_items=scans,
    )
    entries = [
        (s.scanned.date() - timedelta(day_offset), s.basket, s.item)
        for s in scans
        if s.scanned
        for day_offset in range(7)
    ]
    expected = {
        (start, *pair): counts
        for (start, pair), counts in mine_itemsets_per_scope(
            entries, 0.05, 2, [2]
        ).items()
    }
    assert (
        collect_as_dict(
            job.pairs(), "window_start item_a item_b", "support_count", "window_baskets"
        )
        == expected
    )


def test_late_data_can_retract_all_pairs_in_window(spark, tmp_path):
    day = datetime(2025, 1, 1)
    scans = [
        (0, 1, 1, 1, day, day),
        *((n, 2, 1, 1, day, day + timedelta(n)) for n in range(8)),
    ]
    job = replay_with_restarts(
        spark, tmp_path, partial(SlidingPairsJob, min_support=0.5), basket_items=scans
    )
    assert job.table.read("results", job.table.versions()[0]).count() == 7
    assert job.pairs().count() == 0


def test_bundle_matches(spark, tmp_path, every_state_store):
    first_seen = defaultdict(dict)
    for scan in sorted(SCANS, key=lambda scan: scan.received):
        first_seen[scan.basket].setdefault(scan.item, scan.received)
    bundles = group_baskets_by_scope(
        (0, bundle, item) for bundle, item in TABLES["bundle_items"] if item is not None
    )[0]
    expected = {
        (basket, bundle): max(arrival_times[item] for item in items)
        for basket, arrival_times in first_seen.items()
        for bundle, items in bundles.items()
        if items <= arrival_times.keys()
    }
    make_job = partial(
        BundleMatchJob,
        bundles=build_bundles(frame(spark, "bundle_items", TABLES["bundle_items"])),
    )
    job = replay_with_restarts(
        spark, tmp_path, make_job, basket_items=TABLES["basket_items"]
    )
    assert (
        collect_as_dict(job.matches(), "basket_id bundle_id", "completed_at")
        == expected
    )


def test_edited_item_support(spark, tmp_path):
    initial_basket_items = {(scan.basket, scan.item) for scan in SCANS}
    item_presence = dict.fromkeys(initial_basket_items, True)
    cancelled_baskets = set()
    for _, basket, item, edit_type, _, _ in sorted(
        TABLES["basket_edits"], key=lambda edit: (edit[4], edit[0])
    ):
        if edit_type == "cancel":
            cancelled_baskets.add(basket)
        elif edit_type in ("add", "remove") and item is not None:
            item_presence[basket, item] = edit_type == "add"
    old_counts = Counter(item for _, item in initial_basket_items)
    new_counts = Counter(
        item
        for (basket, item), is_present in item_presence.items()
        if is_present and basket not in cancelled_baskets
    )

    make_job = partial(
        EditedItemSupportJob,
        basket_items=frame(spark, "basket_items", TABLES["basket_items"]),
    )
    job = replay_with_restarts(
        spark, tmp_path, make_job, basket_edits=TABLES["basket_edits"]
    )
    assert collect_as_dict(job.counts(), "item_id", "old_count", "support_count") == {
        x: (old_counts[x], new_counts[x]) for x in old_counts | new_counts
    }


def test_store_item_counts(spark, tmp_path, every_state_store):
    receipts = {
        row[0]: (row[2], row[RECEIVED_AT_INDEX])
        for row in TABLES["receipts"]
        if row[2] is not None
    }
    entries = [
        (receipts[scan.basket][0], scan.basket, scan.item)
        for scan in SCANS
        if scan.basket in receipts
        and abs(scan.received - receipts[scan.basket][1]) <= timedelta(hours=24)
    ]
    expected = {
        (store, *item): counts
        for (store, item), counts in mine_itemsets_per_scope(
            entries, 0.1, 2, [1]
        ).items()
    }
    job = replay_with_restarts(
        spark,
        tmp_path,
        StoreItemCountsJob,
        basket_items=TABLES["basket_items"],
        receipts=TABLES["receipts"],
    )
    assert (
        collect_as_dict(
            job.frequent_items(0.1, floor=2),
            "store_id item_id",
            "support_count",
            "store_baskets",
        )
        == expected
    )


def test_stream_join_evicts_old_state_without_losing_matches(spark, tmp_path):
    steps = range(16)
    for step in steps:
        received_at = datetime(2025, 1, 1) + timedelta(hours=8 * step)
        scans = [
            (basket, item, 1, 1, None, received_at)
            for basket in steps
            for item in (step - basket, 99)
        ]
        for name, rows in {
            "basket_items": scans,
            "receipts": [(step, None, 1, None, None, received_at, None)],
        }.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), tmp_path / name / f"{step}.parquet"
            )
            os.utime(tmp_path / name / f"{step}.parquet", (step + 1, step + 1))

    job = StoreItemCountsJob(spark, str(tmp_path / "job"))
    streams = [
        read_table_stream(spark, str(tmp_path / name), name, maxFilesPerTrigger=1)
        for name in ("basket_items", "receipts")
    ]
    job.catch_up(*streams, state_partitions=1)
    expected = {gap: (len(steps) - abs(gap), len(steps)) for gap in range(-3, 4)} | {
        99: (len(steps), len(steps))
    }
    assert (
        collect_as_dict(
            job.frequent_items(0.01), "item_id", "support_count", "store_baskets"
        )
        == expected
    )

    state_df = (
        spark.read.format("statestore")
        .options(operatorId=0, joinSide="left")
        .load(f"{job.path}/checkpoint")
    )
    assert state_df.select("value.arrival").distinct().count() <= 6
    assert job.stored("recent").count() == 4


def test_stream_join_stores_most_receipts_once_and_matches_across_periods(
    spark, tmp_path
):
    receipt_times = [datetime(2025, 1, 1) + timedelta(hours=12 * n) for n in range(128)]
    receipts = [
        (n, None, 1, None, None, time, None) for n, time in enumerate(receipt_times)
    ]
    scans = [
        (n, h, 1, 1, None, time + timedelta(hours=h))
        for n, time in enumerate(receipt_times)
        for h in (-25, -24, 24, 25)
    ]
    for name, rows in {"basket_items": scans, "receipts": receipts}.items():
        frame(spark, name, rows).write.parquet(str(tmp_path / name))
    job = StoreItemCountsJob(spark, str(tmp_path / "job"))
    job.catch_up(
        *(
            read_table_stream(spark, str(tmp_path / name), name)
            for name in ("basket_items", "receipts")
        ),
        state_partitions=1,
    )
    assert collect_as_dict(job.frequent_items(0.001), "item_id", "support_count") == {
        -24: len(receipt_times),
        24: len(receipt_times),
    }
    state_df = (
        spark.read.format("statestore")
        .options(operatorId=0, joinSide="right")
        .load(f"{job.path}/checkpoint")
    )
    assert state_df.count() < 1.2 * len(receipt_times)


def test_stream_join_preserves_period_length_across_restarts(spark, tmp_path):
    receipt_time = datetime(2025, 1, 1)
    frame(
        spark, "receipts", [(1, None, 1, None, None, receipt_time, None)]
    ).write.parquet(str(tmp_path / "receipts"))
    for item, n_windows in enumerate([1, 8]):
        scans_df = frame(
            spark,
            "basket_items",
            [(1, item, 1, 1, None, receipt_time + timedelta(hours=item))],
        )
        scans_df.write.parquet(str(tmp_path / "basket_items"), "append")
        streams = [
            read_table_stream(spark, str(tmp_path / name), name)
            for name in ("basket_items", "receipts")
        ]
        with patch("cartloom.streaming.stores.WINDOWS_PER_PERIOD", n_windows):
            job = StoreItemCountsJob(spark, str(tmp_path / "job"))
            job.catch_up(*streams, state_partitions=1)
    assert collect_as_dict(job.frequent_items(1), "item_id", "support_count") == {
        0: 1,
        1: 1,
    }


def test_stream_join_interval_ignores_daylight_saving(spark, tmp_path):
    # In the session time zone, a DST transition occurs the night after each timestamp.
    receipt_times = [datetime(2025, 3, 29, 12), datetime(2025, 10, 25, 12)]
    receipts = [
        (n, None, n, None, None, time, None) for n, time in enumerate(receipt_times)
    ]
    minute_offsets = [-1441, -1440, 0, 1440, 1441]
    scans = [
        (n, m, 1, 1, None, time + timedelta(minutes=m))
        for n, time in enumerate(receipt_times)
        for m in minute_offsets
    ]
    job = replay_with_restarts(
        spark, tmp_path, StoreItemCountsJob, basket_items=scans, receipts=receipts
    )
    actual = collect_as_dict(job.frequent_items(1), "store_id item_id", "store_baskets")
    assert actual == {(store, item): 1 for store in (0, 1) for item in (-1440, 0, 1440)}


@pytest.mark.parametrize("n_uploads", [90, 6000])
def test_heavy_hitter_pairs(spark, tmp_path, n_uploads):
    rng, uploads = random.Random(2), {}
    for n in range(n_uploads):
        # Shift the item distribution over time so pairs are added to and evicted from the summary.
        popular_items = {
            item + 6 * n // n_uploads for item in range(8) if rng.random() < 0.35
        }
        rare_items = set(rng.sample(range(100, 900), 3))
        uploads[n % 50, datetime(2025, 1, 1) + timedelta(minutes=n // 7)] = (
            popular_items | rare_items
        )
    scans = [
        (basket, item, 1, 1, None, time)
        for (basket, time), items in uploads.items()
        for item in items
    ]

    job = replay_with_restarts(
        spark,
        tmp_path,
        partial(HeavyHitterPairsJob, error=0.01),
        basket_items=scans + scans[::5],
    )
    exact_counts = brute_force_supports(uploads, sizes=[2])
    estimates = collect_as_dict(job.pairs(0.05), "item_a item_b", "estimated_count")
    assert (
        set()
        < {pair for pair, n in exact_counts.items() if n >= 0.05 * n_uploads}
        <= estimates.keys()
    )
    for pair, estimate in estimates.items():
        assert (
            max(0.04 * n_uploads, exact_counts[pair] - 0.01 * n_uploads)
            <= estimate
            <= exact_counts[pair]
        )
    assert job.stored("summary").count() < len(exact_counts) / 20


def test_out_of_order_rows_are_counted(spark, tmp_path):
    job = StoreItemCountsJob(spark, str(tmp_path / "job"))
    for hours in ([5, 6], [6, 1, 2, 7]):
        arrival_times = [datetime(2025, 1, 1, hour) for hour in hours]
        scans = [(1, 2, 1, 1, None, time) for time in arrival_times]
        receipts = [(1, None, 1, None, None, arrival_times[1], None)]
        for name, rows in {"basket_items": scans, "receipts": receipts}.items():
            frame(spark, name, rows).write.parquet(str(tmp_path / name), "append")
        streams = [
            read_table_stream(spark, str(tmp_path / name), name)
            for name in ("basket_items", "receipts")
        ]
        job.catch_up(*streams, state_partitions=1)
    assert job.n_out_of_order() == 3


def test_state_store_has_one_row_per_basket(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in/a.tsv",
        [f"{basket}\t{item}" for basket in range(5) for item in range(9)] * 2,
    )
    job = OrderFileCountsJob(spark, str(tmp_path / "job"))
    job.catch_up(stream_lines(spark, input_dir), state_partitions=1)
    assert spark.read.format("statestore").load(f"{job.path}/checkpoint").count() == 5


class PassthroughJob(StreamJob):
    replaced_parts, appended_parts = {"last": "id bigint"}, {"all": "id bigint"}

    def prepare(self, stream_df):
        return stream_df

    def process(self, batch_df, batch_id):
        return BatchResult({"last": batch_df, "all": batch_df})


def test_compaction_limits_manifest_and_directory_reads_across_restarts(
    spark, tmp_path
):
    n_restarts = 70
    for batch_id in range(n_restarts):
        with patch(
            "cartloom.sources.folders.read_text", wraps=folders.read_text
        ) as read_text_spy:
            PassthroughJob(spark, str(tmp_path))._write(
                spark.range(batch_id, batch_id + 1, 1, 1), batch_id
            )
        assert read_text_spy.call_count <= (
            1 if (batch_id + 1) % MERGE_FAN_IN else 2 * MERGE_FAN_IN
        )
    job = PassthroughJob(spark, str(tmp_path))
    with patch(
        "cartloom.sources.folders.read_text", wraps=folders.read_text
    ) as read_text_spy:
        assert sorted(collect_as_dict(job.stored("all"), "id")) == list(
            range(n_restarts)
        )
        assert job.stored("last").collect() == [(n_restarts - 1,)]
    assert (
        read_text_spy.call_count
        == len(set(map(os.path.dirname, job.stored("all").inputFiles())))
        == 7
    )

    for superseded_dir in job.superseded():
        shutil.rmtree(superseded_dir)
    assert len(list(tmp_path.glob("table/v*/last"))) == RETAINED_VERSIONS
    assert job.stored("last").count() == 1
