"""Repair jobs for the sensor network tables. No job modifies its input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from depmine.checking.rules import iter_distinct_rules, validate_rules
from depmine.criteria import Exact
from depmine.functions.columns import all_not_null
from depmine.functions.names import with_formatted_lhs
from depmine.functions.times import hour_start
from depmine.plans.candidates import Dependency
from depmine.repair.changes import repair_cells
from depmine.repair.dominant import quarantine, repair_by_majority
from depmine.repair.filling import fill_nulls
from depmine.repair.normalization import Split, normalize
from depmine.repair.pairs import choose_pairs, cluster_conflicts
from depmine.repair.periods import value_periods
from depmine.repair.ranges import find_densest_ranges
from depmine.session import run_concurrently
from depmine.sources.tables import load, write_table
from depmine.sources.workspace import output_folder

PLACEMENT_RULES = (
    Dependency.of("sensor_id", "location_id"),
    Dependency.of("location_id", "lat"),
    Dependency.of("location_id", "lon"),
)
ADDRESS_RULES = (
    Dependency.of("location_id", "postcode"),
    Dependency.of("postcode", "district"),
    Dependency.of("district", "area"),
)
INSPECTION_SPLITS = (
    Split(
        "sensors", ("sensor_id",), ("device_model", "mount", "power_source", "indoor")
    ),
    Split("visits", ("visit_id",), ("location_id", "firmware")),
    Split("intervals", ("device_model", "firmware"), ("interval_s",)),
    Split("addresses", ("location_id",), ("postcode", "district")),
)


def quarantine_minority_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine readings that differ from their sensor's dominant location or their location's dominant position."""
    quarantined = quarantine(
        load(spark, data_dir, "readings"),
        PLACEMENT_RULES,
        output_folder(spark, output, "screened"),
    )
    return with_formatted_lhs(quarantined.select("reading_id", inline("violations")))


def majority_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace incorrect and missing makers with the dominant maker of each device model."""
    repaired = repair_by_majority(
        load(spark, data_dir, "inspections"), Dependency.of("device_model", "maker")
    )
    outcomes = repaired.selectExpr(
        "inspection_id", "maker", "old_value AS old_maker", "outcome"
    )
    _write_repair(
        repaired.drop("old_value", "outcome"),
        outcomes.where("outcome != 'unchanged'"),
        output,
    )
    return outcomes


def minimum_change_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enforce all declared exact rules on the inspections with few cell changes, and return the change log."""
    inspections = load(spark, data_dir, "inspections")
    declared_rules = validate_rules(
        load(spark, data_dir, "declared_rules"), {"inspections": inspections}
    )
    rules = [
        rule.dependency
        for rule in iter_distinct_rules(declared_rules)
        if rule.kind == Exact.kind
    ]
    return _write_repair(*repair_cells(inspections, rules, "inspection_id"), output)


def fill_nulls_by_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing postcodes, districts and areas in the inspections, each from the next finer address level."""
    filled = fill_nulls(load(spark, data_dir, "inspections"), ADDRESS_RULES)
    return filled.select("inspection_id", "postcode", "district", "area", "n_filled")


def delta_repair_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sensor and hour whose temperature spread exceeds 0.1, find the 0.1-wide range with the most readings."""
    readings = load(spark, data_dir, "readings").where(
        all_not_null(["sensor_id", "ts"])
    )
    hourly = readings.withColumn("hour_start", hour_start(col("ts")))
    return find_densest_ranges(hourly, ["sensor_id", "hour_start"], "temperature")


def sensor_location_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's history into consecutive periods at a single location."""
    return value_periods(
        load(spark, data_dir, "readings"), "sensor_id", "ts", "location_id"
    )


def normalize_by_dependencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the flat inspection export into a main table and lookup tables, applying only lossless splits."""
    folder = output_folder(spark, output, "normalized")
    return normalize(load(spark, data_dir, "inspections"), INSPECTION_SPLITS, folder)


def conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conflicting sensor-location pairs into clusters that can be resolved independently."""
    return cluster_conflicts(
        load(spark, data_dir, "readings"), "sensor_id", "location_id"
    )


def minimum_deletion_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the sensor-location pairs to keep so that the mapping is one-to-one and few readings are dropped."""
    return choose_pairs(load(spark, data_dir, "readings"), "sensor_id", "location_id")


def _write_repair(
    repaired: DataFrame, changes: DataFrame, output: str | None
) -> DataFrame:
    """Write a repaired table and its change log under one output folder, and return the written log."""
    folder = output_folder(repaired.sparkSession, output, "repair")
    steps = [
        partial(write_table, repaired, f"{folder}/repaired"),
        partial(write_table, changes, f"{folder}/changes"),
    ]
    return run_concurrently(repaired.sparkSession, steps)[1]
