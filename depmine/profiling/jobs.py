"""Profiling and sampling jobs on the sensor network's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from depmine.functions.columns import all_not_null
from depmine.functions.names import with_formatted_lhs, join_names
from depmine.functions.times import hour_start
from depmine.plans.candidates import candidates, column_sets
from depmine.profiling.columns import profile_columns, profile_kinds, sweep_precision
from depmine.profiling.estimates import (
    estimate_frequent_values,
    estimate_group_counts,
    estimate_range_percentiles,
    estimate_row_shares,
)
from depmine.profiling.sampling import first_rows_by_index, sample_groups
from depmine.sources.schemas import ATTRIBUTES, COORDINATES, MEASURES
from depmine.sources.tables import load, write_table
from depmine.sources.workspace import output_folder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each inspection column to identify constant and unique columns, which produce trivial dependencies."""
    return profile_columns(load(spark, data_dir, "inspections"))


def column_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full text export to infer which columns hold times or numbers and therefore support delta checks."""
    return profile_kinds(load(spark, data_dir, "readings_text").drop("row_id"))


def coordinate_precision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well locations and rounded coordinates determine each other at 0 to 5 decimal places."""
    return sweep_precision(
        load(spark, data_dir, "readings"), "location_id", COORDINATES, range(6)
    )


def head_sample(
    spark: SparkSession, data_dir: str, view: str = "readings_head"
) -> DataFrame:
    """Register the first 10,000 readings as a temporary view for reproducible trial runs."""
    sample_df = first_rows_by_index(
        load(spark, data_dir, "readings").select("reading_id", *ATTRIBUTES),
        "reading_id",
    )
    sample_df.createOrReplaceTempView(view)
    return sample_df


def group_preserving_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all readings of a fraction of the sensors, so that checks grouped by sensor stay exact on the sample."""
    sample_df = sample_groups(
        load(spark, data_dir, "readings"), ["sensor_id"], fraction, seed
    )
    return write_table(sample_df, output_folder(spark, output, "sensor-sample")).select(
        "reading_id", "sensor_id"
    )


def approx_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every set of up to four attributes, to screen for dependencies and keys."""
    counts_df = estimate_group_counts(
        load(spark, data_dir, "readings"), list(column_sets(ATTRIBUTES, 4))
    )
    return counts_df.select(
        join_names("columns").alias("column_set"),
        size("columns").alias("set_size"),
        "n_groups",
    )


def approx_row_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of readings that satisfy each candidate with one or two LHS columns."""
    return with_formatted_lhs(
        estimate_row_shares(
            load(spark, data_dir, "readings"), list(candidates(ATTRIBUTES, 2))
        )
    )


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure's range per sensor and hour, to help choose a tolerance."""
    readings_df = load(spark, data_dir, "readings").where(
        all_not_null(["sensor_id", "ts"])
    )
    return estimate_range_percentiles(
        readings_df, ["sensor_id", hour_start(col("ts"))], MEASURES, [50, 90, 99]
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up at least 1% of a text column, since hot keys and placeholders distort dependencies."""
    return estimate_frequent_values(
        load(spark, data_dir, "readings_text").drop("row_id")
    )
