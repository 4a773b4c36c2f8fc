"""Table I/O for catalog tables, Parquet, CSV and small literal tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depmine.sources.folders import Folder

Source = DataFrame | str

CATALOG_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}")
FILE_FORMATS = ("csv", "parquet")
CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")

# Spark's default name for the first CSV column when its header is empty.
UNNAMED_INDEX = "_c0"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files with a header. Columns are strings unless a schema is given or inferred."""
    return spark.read.csv(
        path, schema=schema, header=True, encoding="UTF-8", inferSchema=infer
    )


def read_source(
    spark: SparkSession,
    source: Source,
    infer: bool = False,
    file_format: str | None = None,
) -> DataFrame:
    """Resolve a DataFrame, table or view name, or CSV or Parquet path. `infer` enables CSV schema inference.

    Unless `file_format` names one of FILE_FORMATS, a path is read as CSV if it or a file in it has a CSV suffix.
    """
    if isinstance(source, DataFrame):
        return source
    if file_format not in (None, *FILE_FORMATS):
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    if file_format is None:
        is_table_name = CATALOG_NAME_PATTERN.fullmatch(
            source
        ) and not source.lower().endswith((".parquet", *CSV_SUFFIXES))
        if is_table_name and spark.catalog.tableExists(source):
            return spark.table(source)
        names = [source, *Folder(spark, source).names()]
        file_format = (
            "csv"
            if any(name.lower().endswith(CSV_SUFFIXES) for name in names)
            else "parquet"
        )
    return (
        read_csv(spark, source, infer=infer)
        if file_format == "csv"
        else spark.read.parquet(source)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as a list of candidates, embedded in the query plan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
