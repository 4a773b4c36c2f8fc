"""Streaming jobs on the sensor network's tables.

Each job processes all available input and returns its results. Rerunning it with the same output directory processes
only new data. To run a job continuously, use the `start` method of its class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depmine.functions.names import with_formatted_lhs
from depmine.plans.candidates import Dependency, candidates
from depmine.sources.schemas import ATTRIBUTES
from depmine.sources.tables import load, table_path
from depmine.sources.workspace import output_folder
from depmine.streaming.breaks import ExactMonitor
from depmine.streaming.files import FileCleaner
from depmine.streaming.gate import HistoryValidator
from depmine.streaming.monitors import DeltaWindows, SoftMonitor, ViolationAlerts
from depmine.streaming.runner import read_feed_stream, read_line_stream


def stream_clean_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the monthly files as they arrive and return per-file ingestion statistics."""
    cleaner = FileCleaner(spark, output_folder(spark, output, "file-cleaner"))
    return cleaner.catch_up(
        read_line_stream(spark, table_path(data_dir, "reading_lines"))
    )


def stream_exact_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor all exact candidates with one or two LHS columns on the feed and record when each was first violated."""
    monitor = ExactMonitor(
        spark,
        output_folder(spark, output, "exact-monitor"),
        list(candidates(ATTRIBUTES, 2)),
    )
    return with_formatted_lhs(monitor.catch_up(_read_feed(spark, data_dir)))


def stream_violation_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each distinct location a sensor reports on the feed after its first."""
    alerts = ViolationAlerts(
        spark, output_folder(spark, output, "alerts"), "sensor_id", "location_id"
    )
    return alerts.catch_up(_read_feed(spark, data_dir))


def stream_soft_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track whether each sensor sends at least 80% of its deliveries from one location."""
    rule = Dependency.of("sensor_id", "location_id")
    monitor = SoftMonitor(spark, output_folder(spark, output, "soft-monitor"), rule)
    return (
        monitor.catch_up(_read_feed(spark, data_dir))
        .drop("n_values")
        .withColumnRenamed("top_value", "top_location_id")
    )


def stream_delta_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each sensor's temperature varies by at most 0.1 within each ten-minute window."""
    monitor = DeltaWindows(
        spark, output_folder(spark, output, "delta-windows"), "temperature"
    )
    return monitor.catch_up(_read_feed(spark, data_dir))


def stream_history_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine deliveries whose longitude differs from their location's only historical longitude."""
    readings = load(spark, data_dir, "readings")
    validator = HistoryValidator(
        spark,
        output_folder(spark, output, "history-gate"),
        readings,
        "location_id",
        "lon",
    )
    return validator.catch_up(_read_feed(spark, data_dir)).select(
        "delivery_id", "expected_lon", "verdict"
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "reading_feed"))
