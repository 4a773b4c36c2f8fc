"""Compute metrics for many candidates from the RHS value counts in each LHS group.

Each metric is defined here as a Spark aggregation, which handles rows with hot keys. A matching kernel computes the
same result within a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    count,
    count_if,
    expr,
    forall,
    get,
    row_number,
)

from depmine.functions.columns import literal_at
from depmine.kernels import checks
from depmine.kernels.buckets import TAG
from depmine.operators.grouping_sets import group_by_candidates, aggregate_rhs_values
from depmine.operators.passes import CheckPass
from depmine.plans.candidates import Dependency, referenced_columns

# Measure name -> (per-group SQL over the row count `n` of each RHS value, aggregate function across groups).
MEASURES = {
    "n_rows": ("sum(n)", "sum"),
    "n_groups": ("1L", "sum"),
    "n_violating": ("bigint(count(*) > 1)", "sum"),
    "rows_involved": ("if(count(*) > 1, sum(n), 0)", "sum"),
    "rows_to_remove": ("sum(n) - max(n)", "sum"),
    "violating_pairs": (
        "(cast(sum(n) AS decimal(14)) * sum(n) - sum(cast(n AS decimal(14)) * n)) / 2",
        "sum",
    ),
    "max_values": ("count(*)", "max"),
    "min_share": ("max(n) / sum(n)", "min"),
}


def count_measures(check_pass: CheckPass, thresholds: Sequence[float]) -> DataFrame:
    """Compute MEASURES for each candidate. An empty table produces no rows.

    Each n_weak_<i> column counts the groups whose most frequent RHS value has a share below `thresholds[i]`.
    """
    weak = {
        f"n_weak_{i}": (f"bigint(max(n) / sum(n) < double('{t}'))", "sum")
        for i, t in enumerate(thresholds)
    }
    measures = MEASURES | weak

    def aggregate_groups(
        rows: DataFrame, candidates: Sequence[Dependency]
    ) -> DataFrame:
        agg_exprs = [expr(f"{sql} AS {name}") for name, (sql, _) in measures.items()]
        return group_by_candidates(rows, candidates, {"n": F.sum(TAG)}).agg(*agg_exprs)

    ddl = ", ".join(
        f"{name} {'double' if name == 'min_share' else 'bigint'}" for name in measures
    )
    stats_df = check_pass.run(
        partial(checks.measures, thresholds=list(thresholds)),
        aggregate_groups,
        ddl,
        nested=False,
    )
    return stats_df.groupBy("candidate").agg(
        *[expr(f"{fn}({name}) AS {name}") for name, (_, fn) in measures.items()]
    )


def partial_share_measures(check_pass: CheckPass) -> DataFrame:
    """Return partial aggregates of min_share and rows_to_remove for groups with multiple RHS values."""

    def aggregate_groups(
        rows: DataFrame, candidates: Sequence[Dependency]
    ) -> DataFrame:
        agg_exprs = [
            expr(MEASURES[name][0]).alias(name)
            for name in ("min_share", "rows_to_remove")
        ]
        grouped = group_by_candidates(
            rows, candidates, {"n": F.sum(TAG)}, check_pass.table.scope_keys
        )
        return grouped.agg(*agg_exprs).where("rows_to_remove > 0")

    return check_pass.run(
        checks.shares, aggregate_groups, "min_share double, rows_to_remove bigint"
    )


def null_aware_groups(rows: DataFrame, candidates: Sequence[Dependency]) -> DataFrame:
    """Compute null-aware statistics per candidate and group.

    n_values counts the distinct non-null RHS values, has_null flags a null RHS value, and is_complete is true if no
    LHS column is null.
    """
    names = referenced_columns(candidates)
    lhs_indices = literal_at(
        [list(map(names.index, lhs)) for lhs, _ in candidates],
        "array<int>",
        "candidate",
    )
    rhs_not_null = get(
        "filled",
        literal_at([names.index(rhs) for _, rhs in candidates], "int", "candidate"),
    )
    return group_by_candidates(
        rows, candidates, {"filled": array(*[count(name) > 0 for name in names])}
    ).agg(
        count_if(rhs_not_null).alias("n_values"),
        bool_or(~rhs_not_null).alias("has_null"),
        bool_and(forall(lhs_indices, lambda index: get("filled", index))).alias(
            "is_complete"
        ),
    )


def max_distinct_rhs(check_pass: CheckPass) -> DataFrame:
    """Return each candidate's maximum count of distinct non-null RHS values in a group, as (candidate, n_values)."""
    partial_df = check_pass.run(
        checks.value_numbers, null_aware_groups, "n_values bigint", nested=False
    )
    return partial_df.groupBy("candidate").agg(F.max("n_values").alias("n_values"))


def first_violation_times(check_pass: CheckPass) -> DataFrame:
    """Return each failing candidate's earliest tag at which a group has two RHS values, as (candidate, time)."""

    def aggregate_groups(
        rows: DataFrame, candidates: Sequence[Dependency]
    ) -> DataFrame:
        first_seen_df = aggregate_rhs_values(rows, candidates, {"time": F.min(TAG)})
        # Spark pushes down the rank limit, keeping only the first two rows per group before the window's shuffle.
        window = Window.partitionBy(
            [name for name in first_seen_df.columns if name != "time"]
        ).orderBy("time")
        return first_seen_df.withColumn("place", row_number().over(window)).where(
            "place = 2"
        )

    time_type = check_pass.table.rows.schema[TAG].dataType.simpleString()
    partial_df = check_pass.run(checks.breaks, aggregate_groups, f"time {time_type}")
    return partial_df.groupBy("candidate").agg(F.min("time").alias("time"))
