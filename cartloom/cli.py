"""Command-line interface to mine, validate or load order files, or run a predefined query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cartloom.functions.thresholds import checked_support
from cartloom.jobs.order_files import OrderTable, mine_order_files
from cartloom.operators.mining import METHODS
from cartloom.plans import (
    criteria,
    estimates,
    itemsets,
    maintenance,
    models,
    pairs,
    rules,
    segments,
    stages,
    warehouse,
)
from cartloom.session import build_session
from cartloom.sources.order_files import read_numbered_lines, validate_lines
from cartloom.sources.sinks import write_table
from cartloom.staging import new_work_folder


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`cartloom.plans`, keyed by name."""
    modules = (
        stages,
        itemsets,
        criteria,
        segments,
        warehouse,
        rules,
        pairs,
        maintenance,
        estimates,
        models,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _mine(spark: SparkSession, arguments: argparse.Namespace) -> str:
    report_path = arguments.report or new_work_folder(spark, "report")
    report_df = mine_order_files(
        spark,
        arguments.input,
        arguments.min_support,
        report_path,
        arguments.quarantine,
        arguments.method,
    )
    return f"{report_df.count()} frequent itemsets written to {report_path}"


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> str:
    validation_df = write_table(
        validate_lines(read_numbered_lines(spark, arguments.input)), arguments.output
    )
    return f"{validation_df.filter('NOT accepted').count()} of {validation_df.count()} files refused; see {arguments.output}"


def _load(spark: SparkSession, arguments: argparse.Namespace) -> str:
    loaded_files = OrderTable(spark, arguments.table).load(arguments.folder)
    return f"{len(loaded_files)} new files loaded into {arguments.table}"


def _query(spark: SparkSession, arguments: argparse.Namespace) -> str:
    query = get_available_queries()[arguments.name]
    output = arguments.output
    if "output" not in inspect.signature(query).parameters:
        return f"{write_table(query(spark, arguments.data_dir), output).count()} rows written to {output}"
    result_df = write_table(
        query(spark, arguments.data_dir, output=f"{output}/files"), f"{output}/rows"
    )
    return f"{result_df.count()} rows written to {output}/rows, and the query's own files to {output}/files"


def _support(text: str) -> Fraction:
    try:
        return checked_support(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartloom", description="Market-basket analysis on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    mine = subparsers.add_parser(
        "mine", help="write a text report of the frequent itemsets in order files"
    )
    mine.add_argument(
        "input",
        help="a file, folder or pattern of files with lines 'basket id <TAB> item id'",
    )
    mine.add_argument(
        "min_support",
        type=_support,
        help="the share of baskets that must hold an itemset, in (0, 1]",
    )
    mine.add_argument(
        "--report",
        help="the folder of the report (default: a new one under spark.checkpoint.dir)",
    )
    mine.add_argument(
        "--quarantine",
        help="a folder for malformed lines, which otherwise fail the job",
    )
    mine.add_argument("--method", choices=METHODS, default="growth")
    mine.set_defaults(run=_mine)

    validate = subparsers.add_parser(
        "validate", help="write a table of where and why order files are malformed"
    )
    validate.add_argument("input")
    validate.add_argument("output")
    validate.set_defaults(run=_validate)

    load = subparsers.add_parser(
        "load", help="add the new order files of a folder to a typed table"
    )
    load.add_argument("folder")
    load.add_argument("table")
    load.set_defaults(run=_load)

    queries = get_available_queries()
    query = subparsers.add_parser(
        "query",
        help="write the result of a ready-made query as Parquet",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
            for name, query_fn in sorted(queries.items())
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir", help="the folder of the warehouse tables")
    query.add_argument(
        "output",
        help="a folder; a query with an export, model or table fills its rows/ and files/",
    )
    query.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Invalid arguments are rejected before Spark starts."""
    arguments = _build_parser().parse_args(argv)
    print(arguments.run(build_session(), arguments))
