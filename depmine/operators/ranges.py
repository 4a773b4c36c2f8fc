"""Compute the range of right-hand side (RHS) values per left-hand side (LHS) group, across candidates and tolerances."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from depmine.functions.columns import alias_columns, literal_at
from depmine.functions.gauges import RangeMetric
from depmine.kernels import checks
from depmine.kernels.buckets import TAG
from depmine.kernels.scales import Comparison
from depmine.operators.grouping_sets import (
    group_by_sets,
    explode_by_candidate,
    sides_and_targets,
)
from depmine.operators.passes import CheckPass, is_large
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import Dependency

# Maximum number of LHS groups for which each task can hold every group's min and max in memory.
FEW_GROUPS_THRESHOLD = 20_000


def plan_range_passes(
    table: PreparedTable,
    candidates: Sequence[Dependency],
    gauges: Mapping[str, RangeMetric],
) -> list[CheckPass]:
    """Plan the passes that together measure all candidates of an unscoped table.

    A range depends only on the min and max. An LHS within a large table's correlated columns (`family`) therefore needs
    just two rows per combination of those columns: one with the min of every RHS column and one with the max. An LHS
    with few groups and hot values in all its columns is aggregated map-side, without shuffling the input rows.
    """
    family = table.family if is_large(table) else []
    correlated = [
        dep
        for dep in candidates
        if family and set(dep.lhs) <= set(family) and dep.rhs not in family
    ]
    remaining = set(candidates) - set(correlated)
    low_cardinality = {dep for dep in remaining if _has_few_hot_groups(table, dep.lhs)}
    passes = [CheckPass(table, sorted(remaining - low_cardinality))]
    if low_cardinality:
        passes.append(CheckPass(table, sorted(low_cardinality), direct=True))
    if correlated:
        targets = sorted({rhs for _, rhs in correlated})
        keys = [table.left[name] for name in family]
        values = {
            table.right[name]: gauges[name].usable(col(table.right[name]))
            for name in targets
        }
        bounds = [
            struct(*[agg(value).alias(name) for name, value in values.items()])
            for agg in (F.min, F.max)
        ]
        bounds_df = table.rows.groupBy(keys).agg(array(*bounds).alias("ends"))
        summary_df = bounds_df.select(*keys, inline("ends"), expr(f"1L AS {TAG}"))
        passes.append(
            CheckPass(table.summarised(summary_df, [*family, *targets]), correlated)
        )
    return passes


def range_measures(
    check_pass: CheckPass, gauges: Sequence[Mapping[str, RangeMetric]]
) -> DataFrame:
    """Return range statistics per candidate, or no rows for an empty table. `gauges` has one mapping per tolerance.

    n_groups      number of LHS groups
    n_ranges      number of groups with a usable RHS value
    max_range     largest range among those groups, in minutes for time columns; null if there is none
    n_over_<i>    number of groups whose range violates tolerance i
    """
    by_rhs = {
        check_pass.table.right[rhs]: [metrics[rhs] for metrics in gauges]
        for _, rhs in check_pass.candidates
    }
    limits = {
        rhs: [Comparison(True, m.limit, m.strict) for m in metrics]
        for rhs, metrics in by_rhs.items()
    }

    def aggregate_ranges(df: DataFrame, candidates: Sequence[Dependency]) -> DataFrame:
        lhs_sets, targets = sides_and_targets(candidates)
        stats = array(*[_facts(rhs, by_rhs[rhs]) for rhs in targets]).alias("facts")
        return explode_by_candidate(
            group_by_sets(df, lhs_sets).agg(stats), candidates, "facts"
        ).select("candidate", "facts.*")

    count_cols = [
        "n_groups",
        "n_ranges",
        *[f"n_over_{index}" for index in range(len(gauges))],
    ]
    schema = ", ".join(["max_range double", *[f"{name} bigint" for name in count_cols]])
    partial_df = check_pass.run(
        partial(checks.ranges, limits=limits), aggregate_ranges, schema, nested=False
    )

    unit = literal_at(
        [gauges[0][rhs].unit for _, rhs in check_pass.candidates], "int", "candidate"
    )
    max_range = expr("max(if(n_ranges > 0, max_range, NULL))") / unit
    return partial_df.groupBy("candidate").agg(
        max_range.alias("max_range"), *[F.sum(name).alias(name) for name in count_cols]
    )


def _has_few_hot_groups(table: PreparedTable, lhs: Sequence[str]) -> bool:
    skews = [table.skew.columns[table.left[name]] for name in lhs]
    return (
        all(skew.hot_hashes for skew in skews)
        and math.prod(skew.n_values for skew in skews) <= FEW_GROUPS_THRESHOLD
    )


def _facts(rhs: str, gauges: Sequence[RangeMetric]) -> Column:
    """Build a struct of the range statistics for one group."""
    value = gauges[0].usable(col(rhs))
    low, high = F.min(value), F.max(value)
    conditions = {"n_ranges": low.isNotNull()} | {
        f"n_over_{i}": m.violates(low, high) for i, m in enumerate(gauges)
    }
    counts = {
        name: when(condition, 1).otherwise(0) for name, condition in conditions.items()
    }
    return struct(
        *alias_columns(
            {"max_range": gauges[0].width(low, high), "n_groups": lit(1), **counts}
        )
    )
