"""Load CSV exports into one table of strings, keeping ragged and malformed rows so that discovery sees all data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, min_by, nullif, trim

from depmine.functions.text import strip_bom, strip_trailing_cr
from depmine.sources.sensor_files import line_fields, number_lines, add_split_metadata


def load_csv_files(
    spark: SparkSession, path: str, view_name: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Load a CSV file, or all files in a directory regardless of name, and register the result as a temp view.

    The first line of each file is its header, and lines containing only spaces are skipped. Fields are split on commas
    without quote handling or trimming. Column names come from `header`, defaulting to the first file's header. Unnamed
    fields (such as an index) and extra fields are dropped. Empty and missing fields are null. Rows include file_name.
    """
    lines = number_lines(add_split_metadata(spark.read.text(path, lineSep="\n")))
    if header is None:
        headers = lines.where("line_no = 1").withColumn(
            "raw_line", strip_bom(col("raw_line"))
        )
        header = headers.agg(min_by(line_fields(), "file_name")).first()[0] or []
    data_lines = lines.where(
        (col("line_no") > 1) & (trim(strip_trailing_cr(col("raw_line"))) != "")
    )
    columns = [
        nullif(get("fields", i), lit("")).alias(name)
        for i, name in enumerate(header)
        if name
    ]
    df = data_lines.withColumn("fields", line_fields()).select("file_name", *columns)
    df.createOrReplaceTempView(view_name)
    return df
