"""Jobs that mine raw order files into a report or load them into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartloom.functions.thresholds import FractionLike, checked_support
from cartloom.operators.mining import frequent_itemsets
from cartloom.sources import folders
from cartloom.sources.order_files import (
    as_text_lines,
    invalid_line_columns,
    is_valid,
    select_malformed_lines,
    parse_lines,
    read_basket_items,
    read_lines,
)
from cartloom.sources.sinks import write_report, write_table
from cartloom.sources.text_files import find_files, read_files
from cartloom.sources.versions import VersionedTable
from cartloom.staging import cached


def mine_order_files(
    spark: SparkSession,
    input_path: str,
    min_support: FractionLike,
    report_path: str,
    quarantine_path: str | None = None,
    method: str = "growth",
) -> DataFrame:
    """Write a text report of all frequent itemsets in the order files, and return its lines.

    Malformed lines are written to ``quarantine_path`` if it is set; otherwise they fail the job.
    """
    if not input_path or not report_path:
        raise ValueError("an input path and a report path are required")
    checked_support(min_support)
    if quarantine_path is None:
        itemsets = frequent_itemsets(
            read_basket_items(spark, input_path), min_support, method=method
        )
    else:
        parsed_df = parse_lines(read_lines(spark, input_path))
        # Cache the parsed IDs, without the raw text of valid lines, so the files are read and parsed only once.
        with cached(
            parsed_df.select(
                "basket_id",
                "item_id",
                *invalid_line_columns("file_name", "line_text", "line_class"),
            )
        ) as lines_df:
            write_table(select_malformed_lines(lines_df), quarantine_path)
            itemsets = frequent_itemsets(lines_df, min_support, method=method)
    return write_report(itemsets, report_path)


class OrderTable:
    """A table of the typed rows and quarantined lines from all loaded order files.

    Files are tracked by name. A file's rows and name are committed atomically, so it is ingested exactly
    once even if a load is rerun or interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def load(self, folder: str) -> list[str]:
        """Load the new files in a folder and return their names. Previously loaded files are not read."""
        file_sizes, root = (
            find_files(self.spark, folders.escape_glob(folder)),
            f"{folders.qualify_path(self.spark, folder)}/",
        )
        versions = self.table.versions()
        loaded_files = {
            root + name for version in versions for name in version.notes["files"]
        }
        file_sizes = {
            file: size for file, size in file_sizes.items() if file not in loaded_files
        }
        new_files = [file.removeprefix(root) for file in file_sizes]
        if new_files or not versions:
            lines_df = parse_lines(
                as_text_lines(read_files(self.spark, file_sizes))
            ).filter("line_class != 'empty'")
            typed_df = lines_df.select(
                "file_name",
                "basket_id",
                "item_id",
                "line_class",
                *invalid_line_columns("line_text"),
            )
            self.table.commit({"lines": typed_df}, files=new_files)
        self.table.fold_manifests()
        return new_files

    def rows(self) -> DataFrame:
        """Return one row per valid line: ``file_name``, ``basket_id`` and ``item_id``."""
        return (
            self.table.read_all("lines")
            .filter(is_valid())
            .select("file_name", "basket_id", "item_id")
        )

    def quarantine(self) -> DataFrame:
        """Return one row per malformed line: ``file_name``, ``line_text`` and ``line_class``."""
        return select_malformed_lines(self.table.read_all("lines"))
