"""Entry points that read a source, discover its dependencies and write a text report.

Parsed rows are staged as Parquet during discovery so that each scan benefits from column pruning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at

from depmine.criteria import (
    DEFAULT_SHARE,
    DEFAULT_TOLERANCE,
    Criterion,
    Delta,
    Exact,
    Soft,
)
from depmine.discovery.scoped import discover_by
from depmine.discovery.search import discover, resolve_columns
from depmine.functions.columns import nested_literal, quoted
from depmine.ingest.casting import cast_columns
from depmine.ingest.cleaning import clean_records, cast_records
from depmine.operators.partitions import spread
from depmine.plans.candidates import DEFAULT_MAX_LHS
from depmine.profiling.columns import text_kinds
from depmine.sources.reports import write_report
from depmine.sources.sensor_files import list_months, read_records
from depmine.sources.tables import UNNAMED_INDEX, Source, read_source, write_table
from depmine.sources.workspace import materialise, scratch_folder


def report_table_dependencies(
    spark: SparkSession,
    source: Source,
    report_path: str,
    criterion: Criterion = Exact(),
    *,
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    max_lhs: int | None = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Report the minimal dependencies (lhs, rhs) of a table, a view, a Parquet path or a CSV file read as strings.

    An unnamed index column is always excluded. Columns in `types` are cast first; invalid values become null.
    """
    df = _load_attributes(spark, source, exclude)
    with scratch_folder(spark) as staging_dir:
        if types:
            df = write_table(
                cast_columns(spread(df), types).drop("failed_columns"), staging_dir
            )
        dependencies_df = discover(df, criterion, max_lhs=max_lhs)
    write_report(dependencies_df, report_path)
    return dependencies_df


def report_text_deltas(
    spark: SparkSession,
    source: Source,
    report_path: str,
    delta: float = DEFAULT_TOLERANCE,
    *,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Report the minimal delta dependencies (lhs, rhs, kind) of an untyped table.

    Only columns with mostly numeric or temporal values are used as the RHS. LHS values are compared as strings.
    """
    df = _load_attributes(spark, source, exclude)
    column_kinds = text_kinds(df)
    dependencies_df = report_table_dependencies(
        spark, df, report_path, Delta(delta, text_kinds=column_kinds)
    )
    return dependencies_df.withColumn(
        "kind",
        element_at(nested_literal(column_kinds, "map<string, string>"), col("rhs")),
    )


def report_dependencies_by_month(
    spark: SparkSession,
    source: str,
    months: Sequence[str] | None,
    reports_dir: str,
    criterion: Criterion = Exact(),
    *,
    minimal: bool = False,
) -> DataFrame:
    """Write a dependency report (file_month, lhs, rhs) per month of cleaned data. `months=None` selects all months."""
    with scratch_folder(spark) as staging_dir:
        cleaned_df = write_table(
            clean_records(read_records(spark, source, months)), staging_dir
        )
        dependencies_df = materialise(
            discover_by(cleaned_df, "file_month", criterion, minimal=minimal)
        )
    months_df = list_months(spark, source, months)
    write_report(
        dependencies_df,
        reports_dir,
        months_df,
        folder_per_section=True,
        column_order=cleaned_df.columns,
    )
    return dependencies_df


def report_dependencies_across_months(
    spark: SparkSession, source: str, months: Sequence[str] | None, report_path: str
) -> DataFrame:
    """Report the minimal exact dependencies (lhs, rhs) of the cleaned monthly data, combined into one table."""
    with scratch_folder(spark) as staging_dir:
        return report_table_dependencies(
            spark,
            write_table(
                clean_records(read_records(spark, source, months)), staging_dir
            ),
            report_path,
        )


def report_dependencies_by_file(
    spark: SparkSession, source: str, report_path: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Report the minimal soft dependencies (file_name, lhs, rhs) of each raw monthly file, index column included."""
    with scratch_folder(spark) as staging_dir:
        records_df = write_table(cast_records(read_records(spark, source)), staging_dir)
        dependencies_df = materialise(
            discover_by(records_df, "file_name", Soft(share), exclude=["file_name"])
        )
        write_report(
            dependencies_df, report_path, records_df.select("file_name").distinct()
        )
    return dependencies_df


def _load_attributes(
    spark: SparkSession, source: Source, exclude: Sequence[str]
) -> DataFrame:
    df = read_source(spark, source)
    return df.select(
        *[
            quoted(name)
            for name in resolve_columns(df, exclude)
            if name != UNNAMED_INDEX
        ]
    )
