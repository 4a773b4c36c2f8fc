"""Parsers for small CSV uploads, stored one file per row (upload_id, body), each with its own schema.

Fields are split on commas, with no quote handling or trimming. Empty files and files with duplicate column names are
skipped, as are empty lines and lines whose field count differs from the header's. Malformed files never fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    flatten,
    posexplode,
    size,
    split,
    substring_index,
    transform,
    when,
)

from depmine.functions.text import strip_bom
from depmine.operators.partitions import is_small, spread
from depmine.session import core_count

LINE_END = r"\r?\n"


def upload_headers(uploads: DataFrame) -> DataFrame:
    """Return the column names of each readable upload (upload_id, names)."""
    return _filter_readable_uploads(uploads).select("upload_id", "names")


def upload_rows(uploads: DataFrame) -> DataFrame:
    """Return the data rows of each readable upload (upload_id, fields). An empty field represents null."""
    lines = _filter_readable_uploads(uploads).select(
        "upload_id",
        size("names").alias("width"),
        posexplode(split("body", LINE_END)).alias("position", "line"),
    )
    data_lines = lines.where("position > 0 AND line != ''")
    if is_small(uploads):
        data_lines = data_lines.repartition(
            core_count(uploads.sparkSession), "upload_id", expr("position div 1000")
        )
    parsed_df = data_lines.selectExpr(
        "upload_id", "width", "split(line, ',') AS fields"
    )
    return parsed_df.where(expr("size(fields) = width")).drop("width")


def upload_cells(uploads: DataFrame) -> DataFrame:
    """Flatten the data rows of each readable upload into a row-major array, with null for empty fields.

    Each upload remains a single row (upload_id, width, cells), so its fields need no shuffle.
    """
    lines = F.filter(
        split("body", LINE_END), lambda line, position: (position > 0) & (line != "")
    )
    rows = F.filter(
        transform(lines, lambda line: split(line, ",")),
        lambda row: size(row) == col("width"),
    )
    cells = transform(flatten(rows), lambda cell: when(cell != "", cell))
    readable_df = _filter_readable_uploads(spread(uploads)).withColumn(
        "width", size("names")
    )
    return readable_df.select("upload_id", "width", cells.alias("cells"))


def _filter_readable_uploads(uploads: DataFrame) -> DataFrame:
    prefix = strip_bom(substring_index("body", "\n", 2))
    with_headers = uploads.withColumn("start", prefix).withColumn(
        "names", split(split("start", LINE_END)[0], ",")
    )
    return with_headers.where(
        expr("start != '' AND size(array_distinct(names)) = size(names)")
    )
