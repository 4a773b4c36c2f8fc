"""Jobs that validate given dependencies against the sensor network tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depmine.checking import violations
from depmine.checking.frequencies import compute_value_pair_shares
from depmine.checking.information import compute_information_scores, build_chow_liu_tree
from depmine.checking.measures import compare_null_policies, measure, measure_ranges
from depmine.checking.refinement import refine_rules
from depmine.checking.rules import check_rules
from depmine.checking.witnesses import refute, select_witness_rows
from depmine.functions.names import with_formatted_lhs, join_names
from depmine.plans.candidates import candidates
from depmine.sources.schemas import (
    ATTRIBUTES,
    INSPECTION_CATEGORIES,
    MEASURES,
    SAMPLE_ATTRIBUTES,
)
from depmine.sources.tables import load, write_table
from depmine.sources.workspace import output_folder

TABLES_WITH_RULES = ("readings", "mixed_samples", "inspections")


def single_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether latitude determines longitude in the readings."""
    return violations.check(load(spark, data_dir, "readings"), ["lat"], "lon")


def violating_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensors that have reported from several locations, with those locations."""
    sensors = violations.violating_groups(
        load(spark, data_dir, "readings"), ["sensor_id"], "location_id"
    )
    return sensors.withColumnRenamed("values", "location_ids")


def soft_weak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the specimen labels whose most frequent class label covers less than 80% of their rows."""
    return violations.find_soft_violations(
        load(spark, data_dir, "mixed_samples"), ["s1"], "s2"
    )


def delta_violating_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the (specimen, class) groups whose n2 range exceeds 0.1, with the samples at the minimum and maximum."""
    groups = violations.find_delta_violations(
        load(spark, data_dir, "mixed_samples"), ["i1", "i2"], "n2", "sample_id"
    )
    return groups.withColumnsRenamed(
        {"low_row": "low_sample", "high_row": "high_sample"}
    )


def exact_level_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all exact candidates with a two-column lhs on the readings and report violation metrics."""
    metrics = with_formatted_lhs(
        measure(load(spark, data_dir, "readings"), candidates(ATTRIBUTES, 2, min_lhs=2))
    )
    return metrics.selectExpr(
        "lhs",
        "rhs",
        "n_groups",
        "n_violating",
        "max_values",
        "n_violating = 0 AS holds",
    )


def dependency_error_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violating pairs, rows involved and rows to remove for each single-column candidate on the readings."""
    metrics = with_formatted_lhs(
        measure(load(spark, data_dir, "readings"), candidates(ATTRIBUTES, 1))
    )
    return metrics.select(
        "lhs", "rhs", "violating_pairs", "rows_involved", "rows_to_remove"
    )


def soft_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every soft candidate on the mixed samples, both for its worst group and across all rows."""
    metrics = with_formatted_lhs(
        measure(
            load(spark, data_dir, "mixed_samples"), candidates(SAMPLE_ATTRIBUTES, 3)
        )
    )
    return metrics.selectExpr(
        "lhs",
        "rhs",
        "n_groups",
        "n_weak",
        "min_share",
        "row_share",
        "n_weak = 0 AS holds",
    )


def delta_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which columns determine sample measurements within 0.1, by inclusive decimal and strict double comparison."""
    metrics = measure_ranges(
        load(spark, data_dir, "mixed_samples"),
        candidates(SAMPLE_ATTRIBUTES, 3, ["n1", "n2"]),
    )
    return with_formatted_lhs(metrics).selectExpr(
        "lhs",
        "rhs",
        "max_range",
        "n_violating AS n_over_decimal",
        "n_violating_strict AS n_over_double",
        "n_violating = 0 AS holds_inclusive",
        "n_violating_strict = 0 AS holds_strict",
    )


def delta_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which columns or column pairs determine the inspection time to under six seconds."""
    inspections = load(spark, data_dir, "inspections").drop("inspection_id")
    metrics = with_formatted_lhs(
        measure_ranges(inspections, candidates(inspections.columns, 2, ["checked_at"]))
    )
    return metrics.selectExpr(
        "lhs",
        "n_groups",
        "n_violating",
        "max_range AS max_minutes",
        "n_violating = 0 AS holds",
    )


def least_tolerances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum delta at which each one- or two-column lhs determines each measure in the readings."""
    metrics = measure_ranges(
        load(spark, data_dir, "readings"), candidates(ATTRIBUTES, 2, MEASURES)
    )
    return with_formatted_lhs(metrics).selectExpr(
        "lhs", "rhs", "n_groups", "max_range AS least_delta"
    )


def null_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which single-column dependencies in the inspections hold only if nulls are ignored."""
    return with_formatted_lhs(
        compare_null_policies(
            load(spark, data_dir, "inspections").drop("inspection_id")
        )
    )


def pair_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the value pairs of the samples' integer and string columns, with each pair's share of its lhs value."""
    return compute_value_pair_shares(
        load(spark, data_dir, "mixed_samples"), ["i1", "i2", "s1", "s2"]
    )


def refuted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failing exact candidate on the mixed samples, with a pair of samples as a counterexample."""
    refuted = with_formatted_lhs(
        refute(load(spark, data_dir, "mixed_samples"), "sample_id")
    )
    return refuted.withColumnsRenamed({"row_a": "sample_a", "row_b": "sample_b"})


def witness_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small subset of samples with exactly the dependencies of the full table, for review or testing."""
    return select_witness_rows(load(spark, data_dir, "mixed_samples"), "sample_id")


def dependency_information_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates over the inspections' categorical columns by the conditional entropy of the rhs."""
    dependencies = list(candidates(INSPECTION_CATEGORIES, 2))
    return with_formatted_lhs(
        compute_information_scores(load(spark, data_dir, "inspections"), dependencies)
    )


def dependency_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Chow-Liu tree over the inspections' categorical columns."""
    return build_chow_liu_tree(
        load(spark, data_dir, "inspections"), INSPECTION_CATEGORIES
    )


def declared_rules_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the declared rules, test each against its table, and write the results."""
    tables = {name: load(spark, data_dir, name) for name in TABLES_WITH_RULES}
    results = check_rules(load(spark, data_dir, "declared_rules"), tables)
    return write_table(results, output_folder(spark, output, "rule-verdicts"))


def declared_rules_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest sets of additional lhs columns that would make each failing declared rule hold."""
    tables = {name: load(spark, data_dir, name) for name in TABLES_WITH_RULES}
    refinements = refine_rules(load(spark, data_dir, "declared_rules"), tables)
    return refinements.select("rule_id", join_names("added").alias("added_columns"))
