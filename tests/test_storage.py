"""Tests for output sinks and versioned tables."""

import csv
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from cartloom.jobs.order_files import OrderTable
from cartloom.sources import folders
from cartloom.sources.sinks import write_csv, write_table
from cartloom.sources.versions import COMPACTION_FAN_IN, VersionedTable
from tests.helpers import frame, collect_as_dict, stopping_before_commit
from tests.odd_warehouse import PRODUCT_NAMES


def test_write_table_overwrites_previous_output(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "table"))
    assert write_table(spark.range(2), str(tmp_path / "table")).count() == 2


@pytest.mark.parametrize("name", ["notes.txt", ".settings", "_private"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write_table(spark.range(2), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = dict(
        enumerate(
            [
                *filter(None, PRODUCT_NAMES),
                '"',
                '\\"',
                "ends\\",
                "#1",
                "lone\rreturn",
                "\ttab",
                "null",
            ]
        )
    )
    names |= {-1: 'quote"\0then', -2: '\0"\0\0""', -3: '""a""'}
    written_df = write_csv(
        frame(spark, "id int, name string", names.items()), str(tmp_path / "export")
    )
    assert collect_as_dict(written_df, "id", "name") == names

    parsed_names = {}
    for part_path in (tmp_path / "export").glob("part-*"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            parsed_names |= {
                int(row["id"]): row["name"] for row in csv.DictReader(csv_file)
            }
    assert parsed_names == names


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit({"rows": spark.range(3)}, batch="first")
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        VersionedTable(spark, str(tmp_path)).commit(
            {"rows": spark.range(7), "more": failing_df}
        )

    table = VersionedTable(spark, str(tmp_path))
    assert table.read("rows").count() == 3
    assert table.commit({"rows": spark.range(4)}).number == 2
    assert (
        table.read("rows", table.find(batch="first")).count(),
        table.read_all("rows").count(),
    ) == (3, 7)


def test_batch_lookup_reads_only_its_own_commit_attempts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        with stopping_before_commit():
            table.commit({}, batch="stopped/twice")
    assert table.find("stopped/twice") is None
    for number in range(30):
        table.commit({}, batch=f"other {number}")
    assert table.find("stopped/twice") is None
    version = table.commit({}, batch="stopped/twice")

    reopened_table = VersionedTable(spark, str(tmp_path))
    with patch.object(folders, "read_text", wraps=folders.read_text) as read_text_spy:
        assert (
            reopened_table.find("stopped/twice"),
            reopened_table.find("unknown"),
        ) == (version, None)
    assert read_text_spy.call_count == 2


@pytest.mark.parametrize(
    ("left_out", "n_reads"), [(None, 1 + 1 + 3), (16, 1 + 1 + 3), (64, 7 + 8 + 1 + 3)]
)
def test_manifest_compaction_reduces_file_reads(spark, tmp_path, left_out, n_reads):
    table = VersionedTable(spark, str(tmp_path))
    committed_versions = []
    table.fold_manifests()
    for number in range(1, 76):
        committed_versions.append(table.commit({}, days=[number]))
        if number != left_out:
            table.fold_manifests()
    with patch.object(folders, "read_text", wraps=folders.read_text) as read_text_spy:
        assert VersionedTable(spark, str(tmp_path)).versions() == committed_versions
    assert read_text_spy.call_count == n_reads
    assert (
        VersionedTable(spark, str(tmp_path)).versions(after=5, up_to=20)
        == committed_versions[5:20]
    )


def test_order_table_tracks_loaded_files_in_compacted_manifests(spark, tmp_path):
    orders_dir = tmp_path / "orders"
    table_path = str(tmp_path / "table")
    orders_dir.mkdir()
    for number in range(COMPACTION_FAN_IN):
        (orders_dir / f"{number}.tsv").write_text(f"{number}\t1\n")
        assert OrderTable(spark, table_path).load(str(orders_dir)) == [f"{number}.tsv"]
    reopened_table = OrderTable(spark, table_path)
    with patch.object(folders, "read_text", wraps=folders.read_text) as read_text_spy:
        assert (
            reopened_table.load(str(orders_dir)),
            reopened_table.rows().count(),
        ) == ([], COMPACTION_FAN_IN)
    assert read_text_spy.call_count == 1


def test_version_cannot_be_committed_twice(spark, tmp_path):
    version = VersionedTable(spark, str(tmp_path)).commit({})
    with pytest.raises(FileExistsError):
        VersionedTable(spark, str(tmp_path)).seal(version)


def test_expire_deletes_only_superseded_parts_from_same_writer(spark, tmp_path):
    parts = {"state": spark.range(1), "log": spark.range(1)}
    VersionedTable(spark, str(tmp_path)).commit(parts)
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(3):
        table.commit(parts)
        table.expire("state", keep=2)
    assert [
        (tmp_path / version.folder / "state").exists() for version in table.versions()
    ] == [True, False, True, True]
    assert table.read_all("log").count() == 4
