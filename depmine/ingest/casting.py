"""Type casting and schema inference for tables read as strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_and,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    transform,
    trim,
    when,
)

from depmine.functions.columns import all_not_null, quoted
from depmine.functions.text import parse, text_class
from depmine.sources.uploads import upload_headers, upload_rows

# Candidate types for inference, narrowest first, mapped to the text classes each accepts.
INFERRED_TYPES = {
    "bigint": ["integer"],
    "double": ["integer", "decimal"],
    "timestamp": ["time"],
}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns, ignoring leading and trailing spaces.

    Invalid values become null, and the added failed_columns column lists the columns that failed to cast in each row.
    """
    casts = {
        name: parse(trim(quoted(name)), data_type) for name, data_type in types.items()
    }
    non_null = array(*[when(all_not_null([name]), name) for name in types])
    failed = array_compact(array_except("_filled", non_null))
    return (
        df.withColumns({"_filled": non_null, **casts})
        .withColumn("failed_columns", failed)
        .drop("_filled")
    )


def infer_upload_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column per upload, using 'string' if no type fits or there are no values.

    Output columns: upload_id, column_no, column_name, inferred_type, n_rows, n_null.
    """
    columns = upload_headers(uploads).select(
        "upload_id", posexplode("names").alias("position", "column_name")
    )
    joined = columns.join(
        _infer_field_types(upload_rows(uploads)).hint("merge"),
        ["upload_id", "position"],
        "left",
    )
    schemas = joined.fillna({"inferred_type": "string", "n_rows": 0, "n_null": 0})
    return schemas.withColumn("position", expr("position + 1")).withColumnRenamed(
        "position", "column_no"
    )


def find_columns_of_type(cells: Column, n_columns: Column, type_name: str) -> Column:
    """Return the positions of non-empty columns whose values all match a type. `cells` is in row-major order."""
    non_null = transform(cells, lambda cell, i: when(cell.isNotNull(), i % n_columns))
    accepted_classes = INFERRED_TYPES[type_name]
    mismatched = transform(
        cells,
        lambda cell, i: when(~text_class(cell).isin(accepted_classes), i % n_columns),
    )
    return array_compact(array_except(non_null, mismatched))


def _infer_field_types(df: DataFrame) -> DataFrame:
    """Aggregate upload_rows to one row per column with data (upload_id, position, inferred_type, n_rows, n_null)."""
    cells = df.select("upload_id", posexplode("fields").alias("position", "text"))
    classified = cells.withColumn("class", text_class(expr("nullif(text, '')")))
    valid_types = [
        when(bool_and(col("class").isin(classes)), name)
        for name, classes in INFERRED_TYPES.items()
    ]
    return classified.groupBy("upload_id", "position").agg(
        coalesce(*valid_types, lit("string")).alias("inferred_type"),
        expr("count(*) AS n_rows"),
        expr("count_if(class IS NULL) AS n_null"),
    )
