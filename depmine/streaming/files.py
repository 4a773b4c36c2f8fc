"""Clean the monthly files incrementally as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from depmine.ingest.cleaning import clean_records, get_cleaned_table
from depmine.operators.partitions import spread
from depmine.session import run_concurrently
from depmine.sources.sensor_files import file_month, number_lines, split_records
from depmine.sources.store import StoredTable
from depmine.sources.workspace import materialise
from depmine.streaming.runner import StreamJob


class FileCleaner(StreamJob):
    """Appends cleaned rows from read_line_stream to `cleaned` and records per-file statistics in an audit table."""

    stateful = False

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.cleaned = get_cleaned_table(spark, f"{output_dir}/cleaned")
        self._ledger = StoredTable(spark, f"{output_dir}/ledger")

    def store(self, batch: DataFrame, label: str) -> None:
        lines = batch if "line_no" in batch.columns else number_lines(batch)
        cleaned_df = materialise(
            clean_records(split_records(spread(lines)), also=["file_name"])
        )
        line_flags = lines.selectExpr("file_name", "line_no > 1 AS is_line")
        by_file = line_flags.unionByName(
            cleaned_df.select("file_name", "ts"), allowMissingColumns=True
        ).groupBy("file_name")
        stats_df = by_file.agg(
            count_if("is_line"), count("ts"), F.min("ts"), F.max("ts")
        )
        writes = [
            partial(self.cleaned.append, cleaned_df.drop("file_name"), label),
            partial(
                self._ledger.append,
                stats_df.toDF("file_name", "n_lines", "n_kept", "first_ts", "last_ts"),
                label,
            ),
        ]
        run_concurrently(self.spark, writes)

    def results(self) -> DataFrame:
        """Return each file's month, data line count, cleaned row count, and min and max cleaned timestamps."""
        by_file = self._ledger.read().groupBy(
            "file_name", file_month().alias("file_month")
        )
        return by_file.agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_kept").alias("n_kept"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
