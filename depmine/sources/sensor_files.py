"""Readers for the sensor network's monthly CSV files, such as 2018-03_air_000.csv.

Every reader accepts either a directory of these files or a Parquet archive with one row per line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    substring,
    url_decode,
    when,
)

from depmine.functions.text import strip_trailing_cr
from depmine.operators.joins import attach
from depmine.operators.partitions import spread
from depmine.sources.schemas import FILE_TYPES, LINE_SCHEMA
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise

FILE_PATTERN = "*.csv"

# Read fields as strings because Spark's number and timestamp parsers are more lenient than the file format.
FIELD_SCHEMA = ", ".join(f"{name} string" for name in FILE_TYPES)


def is_archive(path: str) -> bool:
    """Return whether the path is a Parquet archive of lines rather than a directory of CSV files."""
    return path.rstrip("/").endswith(".parquet")


def file_month() -> Column:
    """Extract the two-digit month from the file_name column."""
    return substring("file_name", 6, 2)


def list_months(
    spark: SparkSession, path: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Return `months` as a DataFrame (file_month), defaulting to every month with a file, regardless of content."""
    if months is None and is_archive(path):
        return (
            read_lines(spark, path).select(file_month().alias("file_month")).distinct()
        )
    if months is None:
        files = spark.read.text(path, pathGlobFilter=FILE_PATTERN).inputFiles()
        months = sorted({unquote(file).rpartition("/")[2][5:7] for file in files})
    return create_literal_table(
        spark, [[month] for month in months], "file_month string"
    )


def read_records(
    spark: SparkSession, path: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read records as file_name plus string fields, skipping headers and lines with the wrong field count."""
    if is_archive(path):
        return split_records(spread(read_lines(spark, path, months)))
    records = spark.read.option("pathGlobFilter", _file_pattern(months)).csv(
        path,
        schema=f"{FIELD_SCHEMA}, ragged string",
        header=True,
        encoding="UTF-8",
        quote="",
        lineSep="\n",
        columnNameOfCorruptRecord="ragged",
    )
    *leading_cols, last_col = FILE_TYPES
    fields = when(
        col("ragged").isNull(), array(*leading_cols, strip_trailing_cr(col(last_col)))
    )
    return _select_named_fields(records.select(_file_name(), fields.alias("fields")))


def read_lines(
    spark: SparkSession, path: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read raw lines (line_id, file_name, line_no, raw_line), including the headers and blanks CSV readers skip."""
    if is_archive(path):
        lines = spark.read.schema(LINE_SCHEMA).parquet(path)
        return (
            lines
            if months is None
            else lines.where(file_month().isin(_validate_months(months)))
        )
    return number_lines(
        add_split_metadata(
            spark.read.text(path, lineSep="\n", pathGlobFilter=_file_pattern(months))
        )
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into records with the same schema as read_records."""
    return _select_named_fields(
        lines.where("line_no > 1").select("file_name", line_fields().alias("fields"))
    )


def line_fields() -> Column:
    """Split the raw_line column into an array of fields."""
    return split(strip_trailing_cr(col("raw_line")), ",")


def add_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file name and input split offset to lines read from Spark's text source."""
    split_offset = col("_metadata.file_block_start")
    return text_df.select(
        _file_name(), split_offset.alias("piece"), col("value").alias("raw_line")
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1. Only the per-split line counts are shuffled, not the lines."""
    lines = materialise(raw_lines.withColumn("line_id", monotonically_increasing_id()))
    splits = lines.groupBy("file_name", "piece").agg(
        F.min("line_id").alias("first_id"), count("*").alias("n_lines")
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("piece")
    ) - col("n_lines")
    offsets = splits.select(
        "file_name", "piece", (lines_before + 1 - col("first_id")).alias("shift")
    )
    joined_df = attach(lines, offsets, ["file_name", "piece"])
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + shift AS line_no", "raw_line"
    )


def _select_named_fields(df: DataFrame) -> DataFrame:
    valid_df = df.where(size("fields") == len(FILE_TYPES))
    return valid_df.selectExpr(
        "file_name",
        *[f"fields[{index}] AS {name}" for index, name in enumerate(FILE_TYPES)],
    )


def _validate_months(months: Sequence[str]) -> list[str]:
    if not months or not all(re.fullmatch("[0-9]{2}", month) for month in months):
        raise ValueError(
            f"months must be listed as two digits each, such as ['01', '02'], not {months!r}"
        )
    return list(months)


def _file_pattern(months: Sequence[str] | None) -> str:
    return (
        FILE_PATTERN
        if months is None
        else f"?????{{{','.join(_validate_months(months))}}}{FILE_PATTERN}"
    )


def _file_name() -> Column:
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )
