"""Compute exact metrics for many candidate dependencies in a single pass over a table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from depmine.criteria import DEFAULT_SHARE, DEFAULT_TOLERANCE, Delta, Exact, Soft
from depmine.discovery.search import DEPENDENCY_SCHEMA
from depmine.operators.conflicts import ConflictFinder
from depmine.operators.counts import count_measures, null_aware_groups
from depmine.operators.grouping_sets import label_candidates
from depmine.operators.partitions import spread
from depmine.operators.passes import CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.operators.ranges import range_measures, plan_range_passes
from depmine.plans.candidates import Dependency, candidates, referenced_columns
from depmine.plans.frontier import Frontier
from depmine.sources.tables import create_literal_table


def measure(
    df: DataFrame, dependencies: Iterable[Dependency], share: float = DEFAULT_SHARE
) -> DataFrame:
    """Compute exact and soft dependency error metrics for each candidate (lhs, rhs). Null is treated as a value.

    n_rows, n_groups    number of rows and of LHS groups
    n_violating         groups with more than one distinct RHS value; max_values is the highest distinct count
    n_weak              groups whose most frequent value covers less than `share` of their rows
    min_share           lowest share of the most frequent value in any group
    row_share           fraction of all rows that have their group's most frequent value
    rows_to_remove      rows that do not have their group's most frequent value
    rows_involved       rows in violating groups
    violating_pairs     row pairs that match on the LHS and differ on the RHS; null on bigint overflow
    """
    dependencies = list(dependencies)
    check_pass = CheckPass(
        PreparedTable(df, referenced_columns(dependencies)), dependencies
    )
    measures = label_candidates(
        check_pass.candidates, count_measures(check_pass, [Soft(share).share])
    )
    derived = {
        "violating_pairs": expr("try_cast(violating_pairs AS bigint)"),
        "row_share": expr("coalesce(try_divide(n_rows - rows_to_remove, n_rows), 1)"),
    }
    return (
        measures.fillna({"min_share": 1})
        .fillna(0)
        .withColumns(derived)
        .withColumnRenamed("n_weak_0", "n_weak")
    )


def measure_ranges(
    df: DataFrame,
    dependencies: Iterable[Dependency],
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute delta dependency error metrics for each candidate (lhs, rhs).

    n_groups counts the groups with a usable RHS value, and max_range is their largest range. n_violating counts
    the groups that violate Delta(tolerance), and n_violating_strict those that violate it in strict mode.
    """
    dependencies = list(dependencies)
    tolerances = dict.fromkeys((rhs for _, rhs in dependencies), tolerance)
    metrics = [Delta(tolerances, strict).gauges(df) for strict in (False, True)]
    passes = plan_range_passes(
        PreparedTable(df, referenced_columns(dependencies), gauges=metrics[0]),
        dependencies,
        metrics[0],
    )
    pass_dfs = [
        label_candidates(check_pass.candidates, range_measures(check_pass, metrics))
        for check_pass in passes
    ]
    return reduce(DataFrame.union, pass_dfs).selectExpr(
        "lhs",
        "rhs",
        "coalesce(n_ranges, 0) AS n_groups",
        "max_range",
        "coalesce(n_over_0, 0) AS n_violating",
        "coalesce(n_over_1, 0) AS n_violating_strict",
    )


def compare_null_policies(df: DataFrame) -> DataFrame:
    """Check each single-column candidate (lhs, rhs) under the three null policies, from strict to lenient.

    holds_null_as_value tests all rows, holds_rhs_ignored tests rows with a non-null RHS, and holds_complete_only
    tests rows that are non-null on both sides.
    """
    dependencies = list(candidates(df.columns, 1))
    finder = ConflictFinder(df, df.columns, Exact("complete"))

    # A candidate refuted under the most lenient policy fails under all three. Check the rest in one aggregation.
    frontier = Frontier(df.columns, dependencies)
    frontier.refute(finder.screen())
    results = dict.fromkeys(dependencies, (False,) * 3)
    if pending := frontier.untested(1):
        groups = null_aware_groups(
            spread(finder.table.rows), list(map(finder.table.plain, pending))
        )
        conditions = [
            "n_values + int(has_null) = 1",
            "n_values <= 1",
            "n_values <= 1 OR NOT is_complete",
        ]
        agg_rows = (
            groups.groupBy("candidate")
            .agg(*[expr(f"bool_and({cond})") for cond in conditions])
            .collect()
        )
        results |= dict.fromkeys(pending, (True,) * 3) | {
            pending[idx]: holds for idx, *holds in agg_rows
        }
    policy_ddl = "holds_null_as_value boolean, holds_rhs_ignored boolean, holds_complete_only boolean"
    rows = [(*candidate, *holds) for candidate, holds in results.items()]
    return create_literal_table(
        df.sparkSession, rows, f"{DEPENDENCY_SCHEMA}, {policy_ddl}"
    )
