"""Tests that jobs maintaining persisted tables handle interruptions, reruns and out-of-order batches."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from cartloom.functions.thresholds import min_count
from cartloom.jobs.basket_table import BasketTable
from cartloom.jobs.daily_counts import DailyItemCounts
from cartloom.jobs.itemset_table import ItemsetTable
from cartloom.jobs.resumable import mine_with_checkpoints
from cartloom.operators.incremental import update_itemsets, select_tracked_itemsets
from cartloom.operators.mining import mine_baskets
from cartloom.plans.maintenance import restate_itemsets_after_edits
from cartloom.sources import folders
from cartloom.sources.versions import VersionedTable
from tests.helpers import (
    TEXTBOOK_BASKETS,
    make_baskets_df,
    counts,
    frame,
    make_basket_items_df,
    collect_as_dict,
    random_baskets,
    stopping_before_commit,
    brute_force_supports,
)


def create_edits_df(spark, *edits):
    """Build a basket edits DataFrame from (edit ID, basket ID, item ID, edit type, day of January) tuples."""
    return frame(
        spark,
        "basket_edits",
        [(*edit, datetime(2025, 1, day), datetime(2025, 2, 1)) for *edit, day in edits],
    )


def collect_basket_items(baskets):
    return {
        basket_id: set(items)
        for basket_id, items in collect_as_dict(baskets, "basket_id", "items").items()
    }


def test_mining_resumes_from_checkpoint_after_interruption(spark, tmp_path):
    def run(baskets=TEXTBOOK_BASKETS, support=0.25):
        return mine_with_checkpoints(
            make_baskets_df(spark, baskets),
            support,
            VersionedTable(spark, str(tmp_path)),
        )

    with stopping_before_commit(lambda _, version: version.number == 3):
        run()
    assert list(tmp_path.glob("v3-*/itemsets/part-*"))
    for overrides in (
        {"support": 0.24},
        {"baskets": {**TEXTBOOK_BASKETS, 400: {2, 4}}},
    ):
        with pytest.raises(ValueError, match="another input or support"):
            run(**overrides)

    expected = {
        items: (n, 1 if len(items) <= 2 else 2)
        for items, n in brute_force_supports(TEXTBOOK_BASKETS).items()
    }
    for _ in range(2):
        assert (
            collect_as_dict(run(), "items", "support_count", "saved_by_run") == expected
        )


@pytest.mark.parametrize(("order", "snapshot_every"), [("abc", 20), ("cbab", 2)])
def test_merge_result_is_independent_of_batch_order(
    spark, tmp_path, order, snapshot_every
):
    batches = {
        "a": [
            (1, 100, 1, "remove", 1),
            (2, 200, None, "cancel", 1),
            (3, 500, 7, "add", 1),
            (9, 400, 2, "remove", 5),
        ],
        "b": [
            (4, 100, 1, "add", 2),
            (5, 200, 9, "add", 9),
            (6, 400, 5, "remove", 2),
            (7, 300, None, "add", 2),
        ],
        "c": [
            (8, 400, 2, "add", 5),
            (10, 300, 1, "Remove", 3),
            (11, 100, 4, "remove", 3),
            (1, 100, 1, "remove", 1),
        ],
    }
    table = BasketTable(spark, str(tmp_path), snapshot_every)
    table.create(make_basket_items_df(spark, TEXTBOOK_BASKETS))
    for number, name in enumerate(order):
        table.merge_edits(create_edits_df(spark, *batches[name]), f"batch {number}")
    assert collect_basket_items(table.baskets()) == {
        100: {1, 3},
        300: {1, 2, 3, 5},
        500: {7},
    }
    assert collect_basket_items(table.baskets(as_of=1)) == TEXTBOOK_BASKETS
    changes = collect_as_dict(
        table.changes(1, table.table.latest().number), "basket_id", "change"
    )
    assert changes == {100: "update", 200: "delete", 400: "delete", 500: "insert"}

    table.add_rows(
        make_basket_items_df(spark, {100: {4, 8}, 200: {1}, 600: {1}}), "late rows"
    )
    assert collect_basket_items(table.baskets()) == {
        100: {1, 3, 8},
        300: {1, 2, 3, 5},
        500: {7},
        600: {1},
    }


def test_interrupted_merge_leaves_table_readable(spark, tmp_path):
    table = BasketTable(spark, str(tmp_path))
    edits = create_edits_df(spark, (1, 100, None, "cancel", 1))
    table.create(make_basket_items_df(spark, TEXTBOOK_BASKETS))
    with stopping_before_commit():
        table.merge_edits(edits, "january")
    assert (
        collect_basket_items(BasketTable(spark, str(tmp_path)).baskets())
        == TEXTBOOK_BASKETS
    )
    assert table.merge_edits(edits, "january") == table.merge_edits(edits, "january")
    assert collect_basket_items(table.baskets()).keys() == {200, 300, 400}


def test_merge_skips_manifests_before_latest_snapshot(spark, tmp_path):
    table = BasketTable(spark, str(tmp_path), snapshot_every=1)
    table.create(make_basket_items_df(spark, TEXTBOOK_BASKETS))
    first_version = table.merge_edits(
        create_edits_df(spark, (1, 100, None, "cancel", 1)), "first"
    )
    table.merge_edits(create_edits_df(spark, (2, 200, None, "cancel", 1)), "second")

    reopened_table = BasketTable(spark, str(tmp_path))
    edits = create_edits_df(spark, (3, 300, None, "cancel", 1))
    with patch.object(folders, "read_text", wraps=folders.read_text) as read_text:
        version = reopened_table.merge_edits(edits, "third")
        assert collect_as_dict(
            reopened_table.changes(version.number - 1, version.number),
            "basket_id",
            "change",
        ) == {300: "delete"}
    assert read_text.call_count == 2
    assert reopened_table.merge_edits(edits, "first") == first_version
    assert collect_basket_items(reopened_table.baskets()).keys() == {400}


def create_itemset_table(spark, tmp_path, baskets, support):
    source = BasketTable(spark, str(tmp_path / "baskets"))
    source.create(make_basket_items_df(spark, baskets))
    return ItemsetTable(spark, str(tmp_path / "itemsets"), source, support)


def test_refresh_applies_new_rows_and_cancellations(spark, tmp_path):
    def refresh_and_verify(before, after):
        old_counts = brute_force_supports(before)
        new_counts = brute_force_supports(after)
        old_frequent, new_frequent = (
            brute_force_supports(baskets, min_count(len(baskets), 0.1))
            for baskets in (before, after)
        )
        version = itemset_table.refresh()
        assert itemset_table.refresh() == version
        assert counts(itemset_table.itemsets()) == new_frequent
        assert collect_as_dict(
            itemset_table.changes(), "items", "old_count", "new_count", "status"
        ) == {
            x: (
                old_counts.get(x, 0),
                new_counts.get(x, 0),
                (
                    "entered"
                    if x not in old_frequent
                    else "stayed" if x in new_frequent else "left"
                ),
            )
            for x in old_frequent | new_frequent
        }

    initial_baskets = random_baskets(seed=16)
    itemset_table = create_itemset_table(spark, tmp_path, initial_baskets, 0.1)
    first_version = itemset_table.refresh()

    added_items = {n: {10, 71, 72, 73} for n in range(55, 75)}
    itemset_table.source.add_rows(make_basket_items_df(spark, added_items), "new rows")
    updated_baskets = initial_baskets | {
        n: items | initial_baskets.get(n, set()) for n, items in added_items.items()
    }
    refresh_and_verify(initial_baskets, updated_baskets)

    for start in (0, 15):
        cancellations = [(n, n, None, "cancel", 1) for n in range(start, start + 15)]
        itemset_table.source.merge_edits(
            create_edits_df(spark, *cancellations), f"from {start}"
        )
    refresh_and_verify(
        updated_baskets, {n: items for n, items in updated_baskets.items() if n >= 30}
    )
    assert counts(itemset_table.itemsets(first_version)) == brute_force_supports(
        initial_baskets, min_count(len(initial_baskets), 0.1)
    )


def test_refresh_skips_mining_when_no_itemset_can_become_frequent(spark, tmp_path):
    itemset_table = create_itemset_table(spark, tmp_path, TEXTBOOK_BASKETS, 0.5)
    itemset_table.refresh()
    new_baskets = {500: {2, 5}, 600: {3, 9}}
    itemset_table.source.add_rows(make_basket_items_df(spark, new_baskets), "new rows")
    with patch(
        "cartloom.operators.incremental.grow_itemsets", side_effect=AssertionError
    ):
        itemset_table.refresh()
    assert counts(itemset_table.itemsets()) == brute_force_supports(
        TEXTBOOK_BASKETS | new_baskets, 3
    )
    with pytest.raises(ValueError):
        create_itemset_table(spark, tmp_path, TEXTBOOK_BASKETS, 0.4).refresh()


def test_tracks_only_pairs_present_in_changed_baskets(spark):
    baskets = make_baskets_df(spark, {n: {n // 2} for n in range(2000)})
    previous_result = mine_baskets(baskets, 0.001)
    inserts = [(-1, [], [7, 8, 5000]), (-2, [], [7, 8, 5000]), (-3, [], [7, 8, 9])]
    changes = frame(
        spark,
        "basket_id bigint, previous_items array<bigint>, items array<bigint>",
        inserts,
    )
    assert previous_result.itemsets.count() == 1000
    assert select_tracked_itemsets(
        previous_result, changes, needed_gain=2
    ).collect() == [([7, 8],)]

    newly_frequent = update_itemsets(
        previous_result, baskets, changes, 0.001
    ).itemsets.filter("status = 'entered'")
    assert collect_as_dict(newly_frequent, "items", "old_count", "new_count") == {
        (7, 8): (0, 3)
    }


def test_restatement_writes_all_versions_without_rereading_initial_snapshot(
    spark, sample_dir, tmp_path
):
    with patch.object(
        VersionedTable, "read_all", autospec=True, side_effect=VersionedTable.read_all
    ) as read_all:
        restate_itemsets_after_edits(spark, sample_dir(0.01), str(tmp_path))
    assert "snapshot" not in {call.args[1] for call in read_all.call_args_list}

    source = BasketTable(spark, f"{tmp_path}/baskets")
    itemset_table = VersionedTable(spark, f"{tmp_path}/itemsets")
    for number in (1, 2):
        expected = counts(mine_baskets(source.baskets(number), 0.003).itemsets)
        assert (
            counts(itemset_table.read("itemsets", itemset_table.version(number)))
            == expected
        )


@pytest.mark.parametrize(
    "n_cancelled", [1, 30], ids=["threshold_stays", "threshold_falls"]
)
def test_update_reads_each_change_once(spark, n_cancelled):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    initial_baskets = random_baskets(seed=16)
    rows_read = spark.sparkContext.accumulator(0)
    cancellations = [
        (n, sorted(initial_baskets[n]), [])
        for n in sorted(initial_baskets)[:n_cancelled]
    ]
    changes = frame(
        spark,
        "basket_id bigint, previous_items array<bigint>, items array<bigint>",
        cancellations,
    )
    baskets = make_baskets_df(spark, initial_baskets)
    previous_result = mine_baskets(baskets, 0.1)
    update = update_itemsets(
        previous_result, baskets, changes.mapInArrow(count_rows, changes.schema), 0.1
    )
    assert (update.min_count < previous_result.min_count) == (n_cancelled > 1)
    assert rows_read.value == n_cancelled


def test_cached_baskets_are_restated_after_edge_case_edits(spark, tmp_path, every_mode):
    before = TEXTBOOK_BASKETS | {500: {1, 3, 4}, 600: {2, 3, 5}, 700: {8}}
    after = {100: {1, 3, 4}, 300: {1, 3, 5}, 400: {2, 5}, 500: {1, 3, 4, 9}, 800: {9}}
    edits = [
        (1, 200, None, "cancel", 1),
        (2, 600, 3, "cancel", 1),
        (3, 700, 8, "remove", 1),
        (4, 300, 2, "remove", 1),
    ]
    edits += [
        (5, 500, 9, "add", 1),
        (6, 800, 9, "add", 1),
        (7, 100, None, "add", 1),
        (8, 400, 2, None, 1),
    ]
    source = BasketTable(spark, str(tmp_path / "baskets"))
    itemset_table = ItemsetTable(spark, str(tmp_path / "itemsets"), source, 0.4)
    with source.create_cached(make_basket_items_df(spark, before)):
        first_version = itemset_table.refresh()
        source.merge_edits(create_edits_df(spark, *edits, *edits), "every edit twice")
        itemset_table.refresh()
        assert collect_basket_items(source.baskets()) == after

    old_counts = brute_force_supports(before)
    new_counts = brute_force_supports(after)
    old_frequent = brute_force_supports(before, 3)
    new_frequent = brute_force_supports(after, 2)
    assert counts(itemset_table.itemsets(first_version)) == old_frequent
    assert collect_as_dict(
        itemset_table.changes(), "items", "old_count", "new_count", "status"
    ) == {
        x: (
            old_counts.get(x, 0),
            new_counts.get(x, 0),
            (
                "entered"
                if x not in old_frequent
                else "stayed" if x in new_frequent else "left"
            ),
        )
        for x in old_frequent | new_frequent
    }

    source.merge_edits(
        create_edits_df(spark, *((n, n, None, "cancel", 2) for n in after)),
        "nothing is left",
    )
    itemset_table.refresh()
    assert collect_as_dict(
        itemset_table.changes(), "items", "new_count", "status"
    ) == dict.fromkeys(new_frequent, (0, "left"))


def test_cache_is_used_only_for_new_table_and_only_within_context(spark, tmp_path):
    table = BasketTable(spark, str(tmp_path))
    with table.create_cached(make_basket_items_df(spark, TEXTBOOK_BASKETS)):
        cached_df = table.baskets()
        assert cached_df.storageLevel.useDisk
    assert not cached_df.storageLevel.useDisk
    assert table.baskets().inputFiles()
    with table.create_cached(make_basket_items_df(spark, {1: {7}})):
        assert collect_basket_items(table.baskets()) == TEXTBOOK_BASKETS


def test_load_overwrites_only_affected_date_partitions(spark, tmp_path):
    def make_scans_df(*rows):
        timestamped_rows = [
            (basket_id, item, day and datetime(2025, 1, day, 23, 30))
            for basket_id, item, day in rows
        ]
        return frame(
            spark,
            "basket_id bigint, item_id bigint, scanned_at timestamp_ntz",
            timestamped_rows,
        )

    table = DailyItemCounts(spark, str(tmp_path))
    table.load(make_scans_df((1, 7, 1), (1, 7, 2), (2, 8, None)), "first")
    unaffected_files = set(tmp_path.glob("counts/scan_date=2025-01-01/part-*"))
    for _ in range(2):
        table.load(make_scans_df((1, 7, 2), (3, 8, 2)), "second")
    assert (
        unaffected_files
        and set(tmp_path.glob("counts/scan_date=2025-01-01/part-*")) == unaffected_files
    )
    assert collect_as_dict(
        table.counts(),
        "scan_date item_id",
        "occurrences",
        "support_count",
        "day_baskets",
    ) == {
        (date(2025, 1, 1), 7): (1, 1, 1),
        (date(2025, 1, 2), 7): (2, 1, 2),
        (date(2025, 1, 2), 8): (1, 1, 2),
    }
