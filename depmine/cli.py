"""Command-line interface: discover or check dependencies in any table, clean monthly files, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from depmine.checking.measures import measure
from depmine.criteria import (
    DEFAULT_SHARE,
    DEFAULT_TOLERANCE,
    KINDS,
    NULL_POLICIES,
    Criterion,
    Delta,
    Exact,
    Soft,
)
from depmine.discovery.scoped import discover_by
from depmine.discovery.search import discover
from depmine.functions.columns import quoted
from depmine.functions.names import with_formatted_lhs
from depmine.ingest.cleaning import clean_months
from depmine.plans.candidates import DEFAULT_MAX_LHS, Dependency
from depmine.profiling.columns import text_kinds
from depmine.session import start_session
from depmine.sources.reports import write_report
from depmine.sources.tables import FILE_FORMATS, UNNAMED_INDEX, read_source, write_table
from depmine.sources.workspace import materialise

AREAS = (
    "ingest",
    "profiling",
    "discovery",
    "checking",
    "catalog",
    "repair",
    "streaming",
    "learning",
)

# Registry of the public functions in each subpackage's jobs module. Each takes a SparkSession and a data directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for area in AREAS
    for name, function in vars(import_module(f"depmine.{area}.jobs")).items()
    if inspect.isfunction(function)
    and function.__module__ == f"depmine.{area}.jobs"
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        print("\n".join(f"{name}: {inspect.getdoc(job)}" for name, job in JOBS.items()))
        return
    if (
        options.command == "run"
        and options.output
        and "output" not in inspect.signature(JOBS[options.job]).parameters
    ):
        parser.error(f"{options.job} writes nothing but its result; use --save")

    spark = SparkSession.getActiveSession() or start_session(options.master)
    result = options.action(spark, options)
    if options.save:
        result = write_table(result, options.save)
    result.show(options.show, truncate=False)


def _discover(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = read_source(spark, options.source, options.infer, options.format).drop(
        UNNAMED_INDEX
    )
    criterion = _criterion(df, options)
    search_kwargs = {"max_lhs": options.max_lhs or None, "minimal": not options.all}
    if options.by:
        dependencies_df = materialise(
            discover_by(
                df,
                options.by,
                criterion,
                exclude=[*options.exclude, options.by],
                **search_kwargs,
            )
        )
    else:
        dependencies_df = discover(
            df, criterion, exclude=options.exclude, **search_kwargs
        )
    if options.report:
        write_report(
            dependencies_df,
            options.report,
            df.select(quoted(options.by)) if options.by else None,
        )
    return with_formatted_lhs(dependencies_df)


def _criterion(df: DataFrame, options: argparse.Namespace) -> Criterion:
    if options.kind == Exact.kind:
        return Exact(options.nulls)
    if options.kind == Soft.kind:
        return Soft(options.share, options.weighted)
    return Delta(options.delta, options.strict, text_kinds(df))


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = read_source(spark, options.source, options.infer, options.format)
    return with_formatted_lhs(
        measure(df, [Dependency.of(options.lhs, options.rhs)], options.share)
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return clean_months(spark, options.input, options.months, options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return JOBS[options.job](
        spark,
        options.data_dir,
        **({"output": options.output} if options.output else {}),
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, such as local[8]; not needed under spark-submit"
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="also write the whole result as Parquet to this new folder",
    )
    common.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=100,
        help="rows to print (default: %(default)s)",
    )

    table = argparse.ArgumentParser(add_help=False, parents=[common])
    table.add_argument(
        "source",
        help="a table or view name, or a file or folder of Parquet, or of CSV with headers",
    )
    table.add_argument(
        "--format",
        choices=FILE_FORMATS,
        help="the format of a path whose file names do not tell it",
    )
    table.add_argument(
        "--infer",
        action="store_true",
        help="infer the types of a CSV file instead of reading text",
    )
    table.add_argument(
        "--share",
        type=float,
        default=DEFAULT_SHARE,
        help="soft: least share (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        "depmine", description="Find and check dependencies between columns, on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    search = commands.add_parser(
        "discover", parents=[table], help="find the dependencies of a table"
    )
    search.add_argument("--kind", choices=KINDS, default=Exact.kind)
    search.add_argument(
        "--nulls",
        choices=NULL_POLICIES,
        default="value",
        help="exact: what a null means",
    )
    search.add_argument(
        "--weighted",
        action="store_true",
        help="soft: count all rows together, not each group",
    )
    search.add_argument(
        "--delta",
        type=float,
        default=DEFAULT_TOLERANCE,
        help="delta: tolerance, minutes for times",
    )
    search.add_argument(
        "--strict",
        action="store_true",
        help="delta: stay below the tolerance, in native arithmetic",
    )
    search.add_argument(
        "--exclude",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns to leave out",
    )
    search.add_argument(
        "--max-lhs",
        type=int,
        default=DEFAULT_MAX_LHS,
        help="most left columns; 0 for any number",
    )
    search.add_argument(
        "--all", action="store_true", help="include dependencies that are not minimal"
    )
    search.add_argument(
        "--by",
        metavar="COLUMN",
        help="search the rows of each value of this column separately",
    )
    search.add_argument(
        "--report", metavar="PATH", help="also write a text report to this new folder"
    )
    search.set_defaults(action=_discover)

    check = commands.add_parser(
        "check", parents=[table], help="measure how far one dependency is from holding"
    )
    check.add_argument("--lhs", nargs="+", required=True, metavar="COLUMN")
    check.add_argument("--rhs", required=True, metavar="COLUMN")
    check.set_defaults(action=_check)

    clean = commands.add_parser(
        "clean",
        parents=[common],
        help="clean monthly sensor files into a table by month",
    )
    clean.add_argument(
        "input", help="the folder with files such as 2018-03_air_000.csv"
    )
    clean.add_argument(
        "output", help="the cleaned table; months that it has already are replaced"
    )
    clean.add_argument("--months", nargs="+", metavar="MM", help="default: all")
    clean.set_defaults(action=_clean)

    run = commands.add_parser(
        "run",
        parents=[common],
        help="run a ready-made job on the sensor network's tables",
    )
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'depmine jobs'"
    )
    run.add_argument("data_dir", help="the folder with one <table>.parquet per table")
    run.add_argument(
        "--output",
        metavar="PATH",
        help="where the job keeps its tables, reports and checkpoints",
    )
    run.set_defaults(action=_run)

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser
