"""Ingestion jobs for the sensor network tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depmine.ingest.casting import cast_columns, infer_upload_schemas
from depmine.ingest.cleaning import clean_months, explain_rejections
from depmine.ingest.upsert import KeyedReadings
from depmine.operators.partitions import spread
from depmine.sources.schemas import ATTRIBUTE_TYPES
from depmine.sources.sensor_files import read_lines
from depmine.sources.tables import load, table_path, write_table
from depmine.sources.workspace import output_folder


def clean_monthly_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all monthly files into a single table partitioned by month."""
    return clean_months(
        spark,
        table_path(data_dir, "reading_lines"),
        None,
        output_folder(spark, output, "cleaned"),
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected lines with their raw text and rejection reason to prevent silent data loss."""
    rejected = explain_rejections(
        spread(read_lines(spark, table_path(data_dir, "reading_lines")))
    )
    return write_table(rejected, output_folder(spark, output, "rejected-lines")).drop(
        "raw_line"
    )


def cast_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text export of the readings and list the columns that failed to cast in each row."""
    return cast_columns(spread(load(spark, data_dir, "readings_text")), ATTRIBUTE_TYPES)


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every uploaded file from all of its values."""
    return infer_upload_schemas(load(spark, data_dir, "uploads"))


def feed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store readings deduplicated by sensor and timestamp, then upsert the feed's late rows and corrections."""
    table = KeyedReadings(spark, output_folder(spark, output, "keyed-readings"))
    table.load(load(spark, data_dir, "readings"))
    table.deliver(load(spark, data_dir, "reading_feed"))
    return table.read()
