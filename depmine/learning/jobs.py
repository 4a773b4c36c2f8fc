"""Learning jobs on the sensor network's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depmine.criteria import Delta, Exact, Soft
from depmine.functions.names import with_formatted_lhs
from depmine.functions.times import hour_start, timestamp_ntz_literal
from depmine.learning.cell_errors import score_cells
from depmine.learning.clues import ErrorSignal
from depmine.learning.lookups import evaluate_lookups
from depmine.learning.ranking import rank_entries
from depmine.learning.thresholds import compute_hourly_ranges, learn_thresholds
from depmine.plans.candidates import Dependency, candidates
from depmine.sources.schemas import INSPECTION_CATEGORIES
from depmine.sources.tables import load, write_table
from depmine.sources.workspace import output_folder

# Train on the first nine months of data and test on the rest.
TRAINING_END = "2018-10-01"

MONTH_MINUTES = 31 * 24 * 60

# Dependencies that a valid reading should satisfy: LHS columns, RHS column and criterion.
READING_ERROR_SIGNALS = tuple(
    ErrorSignal(Dependency.of(lhs.split(), rhs), criterion)
    for lhs, rhs, criterion in [
        ("location_id", "sensor_id", Soft()),
        ("lon day", "sensor_id", Soft()),
        ("location_id hour", "sensor_id", Exact()),
        ("sensor_id", "location_id", Soft()),
        ("lon", "location_id", Soft()),
        ("sensor_id day", "location_id", Exact()),
        ("location_id", "lat", Delta(0.001)),
        ("lon", "lat", Delta(0.001)),
        ("sensor_id day", "lat", Delta(0.001)),
        ("location_id", "lon", Exact()),
        ("lat", "lon", Soft()),
        ("sensor_id day", "lon", Exact()),
        ("sensor_id pressure temperature humidity", "ts", Exact()),
        ("file_month", "ts", Delta(MONTH_MINUTES)),
        ("sensor_id ts", "pressure", Exact()),
        ("sensor_id hour", "pressure", Delta(200)),
        ("location_id", "pressure", Delta(2000)),
        ("sensor_id ts", "temperature", Exact()),
        ("sensor_id hour", "temperature", Delta(2)),
        ("location_id day", "temperature", Delta(8)),
        ("day", "temperature", Delta(15)),
        ("sensor_id ts", "humidity", Exact()),
        ("sensor_id hour", "humidity", Delta(10)),
        ("location_id day", "humidity", Delta(25)),
    ]
)


def learned_delta_thresholds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn and write each sensor's hourly temperature range threshold, and count the test hours that exceed it."""
    ranges_df = compute_hourly_ranges(
        load(spark, data_dir, "readings"), "sensor_id", "ts", "temperature"
    )
    thresholds_df = learn_thresholds(
        ranges_df, "sensor_id", col("hour") < timestamp_ntz_literal(TRAINING_END)
    )
    return write_table(thresholds_df, output_folder(spark, output, "thresholds"))


def learned_lookup_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn lookups between the categorical inspection columns, and evaluate them on later inspections."""
    dependencies = list(candidates(INSPECTION_CATEGORIES, 2))
    is_train = col("checked_at") < timestamp_ntz_literal(TRAINING_END)
    return with_formatted_lhs(
        evaluate_lookups(load(spark, data_dir, "inspections"), dependencies, is_train)
    )


def learned_dependency_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every reported dependency by its probability of acceptance, holding out every fifth dataset for testing."""
    log_df = load(spark, data_dir, "dependency_log")
    output_dir = output_folder(spark, output, "ranking")
    return rank_entries(log_df, col("dataset_id") % 5 == 0, output_dir).select(
        "entry_id", "held_out", "score"
    )


def learned_cell_error_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error probability of each attribute of each reading."""
    time_columns = {"hour": hour_start(col("ts")), "day": col("ts").cast("date")}
    return score_cells(
        load(spark, data_dir, "readings").withColumns(time_columns),
        "reading_id",
        READING_ERROR_SIGNALS,
    )
