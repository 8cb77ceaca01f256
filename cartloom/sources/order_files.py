"""Read and validate order files: headerless text with one ``basket id <TAB> item id`` pair per line.

LF is the only line terminator, and a single CR before it is stripped. An ID is an optional minus sign followed
by ASCII digits and must fit in 64 bits. Spark's CSV reader also accepts plus signs and non-ASCII digits, so
lines are read as text and validated here. Files are read regardless of their name. A byte order mark is
treated as part of the first line, which makes that line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    raise_error,
    sequence,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from cartloom.sources.text_files import find_files, read_files, stream_files
from cartloom.staging import lookup

PAIR_SCHEMA = StructType(
    [StructField("basket_id", LongType()), StructField("item_id", LongType())]
)
LINE_CLASSES = (
    "empty",
    "field_count",
    "empty_field",
    "not_integer",
    "out_of_range",
    "valid",
)


def as_text_lines(raw_lines: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project the output of :func:`read_files` to ``file_name``, any extra columns, and ``line_text``."""
    return raw_lines.select(
        "file_name", *extra_columns, col("line").cast("string").alias("line_text")
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the lines of order files as ``file_name`` and ``line_text``. Large files are read in splits."""
    return as_text_lines(read_files(spark, find_files(spark, paths)))


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Like :func:`read_lines`, but add a 1-based ``line_no``. Takes an extra pass to count the lines in each split."""
    lines = read_files(spark, find_files(spark, paths))
    split_keys = ["file_key", "split_start"]
    line_offset = F.sum("count").over(
        Window.partitionBy("file_key").orderBy("split_start")
    ) - col("count")
    offsets = lookup(
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, line_offset.alias("n_earlier"))
    )
    return as_text_lines(
        lines.join(offsets, split_keys),
        (col("n_earlier") + col("place") + 1).alias("line_no"),
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of new files in a directory, with the same schema as :func:`read_lines`."""
    return as_text_lines(stream_files(spark, folder))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_class``, the first matching entry of ``LINE_CLASSES``, and the two parsed IDs for valid lines."""
    text = col("line_text")
    is_numeric = text.rlike(r"\A-?[0-9]+\t-?[0-9]+\r?\z")
    ids = [
        substring_index(text, "\t", side).try_cast(field.dataType).alias(field.name)
        for field, side in zip(PAIR_SCHEMA, (1, -1))
    ]
    line_class = (
        when(is_valid(), "valid")
        .when(text.isin("", "\r"), "empty")
        .when(~text.rlike(r"\A[^\t]*\t[^\t]*\z"), "field_count")
        .when(text.rlike(r"\A\t|\t\r?\z"), "empty_field")
        .when(~is_numeric, "not_integer")
        .otherwise("out_of_range")
    )
    # Use a generator so each line is parsed once; with plain columns, every downstream filter would re-parse it.
    return lines.select("*", inline(array(when(is_numeric, struct(*ids))))).withColumn(
        "line_class", line_class
    )


def is_valid() -> Column:
    """Return a predicate that matches parsed lines with both IDs present."""
    return col("basket_id").isNotNull() & col("item_id").isNotNull()


def is_malformed() -> Column:
    """Return a predicate that matches parsed lines that are neither valid nor empty."""
    return ~col("line_class").isin("valid", "empty")


def invalid_line_columns(*names: str) -> list[Column]:
    """Return the named columns, set to null for valid lines so that they add no overhead downstream."""
    return [when(~is_valid(), col(name)).alias(name) for name in names]


def select_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the file name, raw text and error class of each malformed line, for quarantining."""
    return parsed_lines.filter(is_malformed()).select(
        "file_name", "line_text", "line_class"
    )


def expand_malformed_line_counts(line_counts: DataFrame) -> DataFrame:
    """Like :func:`select_malformed_lines`, but explode each aggregated row into ``count`` identical lines."""
    return select_malformed_lines(
        line_counts.filter(is_malformed()).withColumn(
            "copy", explode(sequence(lit(1), "count"))
        )
    )


def read_basket_items(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``(basket_id, item_id)`` pairs from order files. Empty lines are skipped; a malformed line fails the job."""
    error_message = format_string(
        "malformed line (%s) in %s: %s", "line_class", "file_name", "line_text"
    )
    validated_pair = when(is_malformed(), raise_error(error_message)).otherwise(
        struct(*PAIR_SCHEMA.names)
    )
    # The generator blocks predicate pushdown, so a caller's filter cannot drop a malformed line before validation.
    return (
        parse_lines(read_lines(spark, paths))
        .select(inline(array(validated_pair)))
        .filter(is_valid())
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each file's line counts by class, first malformed ``line_no``, and whether it passed validation."""
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(col("line_class") == name).alias(f"n_{name}")
                for name in LINE_CLASSES
            ),
            F.min(when(is_malformed(), col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("accepted", col("first_bad_line").isNull())
    )
