"""Writers for Parquet tables, the text report and CSV exports. Reruns overwrite the previous output."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import format_string

from cartloom.functions.itemsets import format_itemset
from cartloom.sources import folders

# Use RFC 4180 quoting and preserve values exactly, including leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-\d+-.*|_SUCCESS|\._SUCCESS\.crc|_temporary"
)


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises ``FileExistsError`` if the directory has anything but Spark output."""
    for name in folders.list_names(df.sparkSession, path, hidden=True):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier result"
            )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    _safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(folders.escape_glob(path))


def write_report(itemsets: DataFrame, path: str) -> DataFrame:
    """Write one line per itemset with its items and size, e.g. ``([2, 3, 10],3)``.

    Returns the written lines, read back into a ``report_line`` column.
    """
    _safe_overwrite_writer(
        itemsets.select(format_string("([%s],%d)", format_itemset("items", ", "), "k")),
        path,
    ).text(path)
    return itemsets.sparkSession.read.text(folders.escape_glob(path)).toDF(
        "report_line"
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 CSV files with a header and read them back."""
    _safe_overwrite_writer(df, path).options(**CSV_OPTIONS).csv(path, quoteAll=True)
    reader = df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS)
    # Set charToEscapeQuoteEscaping explicitly, or the parser treats U+0000 as its secondary escape character.
    return reader.csv(
        folders.escape_glob(path),
        multiLine=True,
        mode="FAILFAST",
        charToEscapeQuoteEscaping='"',
    )
