"""Compare dependencies across table versions, verify sample results on the full table, and rank by redundancy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from depmine.checking.measures import measure
from depmine.discovery.search import DEPENDENCY_SCHEMA, find_dependencies
from depmine.functions.columns import quoted
from depmine.operators.grouping_sets import group_by_sets, sides_and_targets
from depmine.operators.partitions import spread
from depmine.plans.candidates import Dependency
from depmine.session import run_concurrently
from depmine.sources.tables import create_literal_table
from depmine.sources.workspace import materialise


def compare_versions(**versions: DataFrame) -> DataFrame:
    """Return the exact dependencies that are minimal in at least one table version (lhs, rhs, <version>_status, ...).

    The status in each version is 'minimal', 'implied' (by a dependency with a smaller LHS) or 'fails'.
    """
    spark = next(iter(versions.values())).sparkSession
    results = run_concurrently(
        spark, [partial(find_dependencies, df) for df in versions.values()]
    )
    rows = [
        (*dep, *[_status(dep, minimal) for minimal in results])
        for dep in sorted(set().union(*results))
    ]
    return create_literal_table(
        spark,
        rows,
        ", ".join([DEPENDENCY_SCHEMA, *[f"{name}_status string" for name in versions]]),
    )


def verify_sample(sample_df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Check a sample's minimal exact dependencies against the full table (lhs, rhs, n_violating, confirmed)."""
    measures_df = measure(full_df, find_dependencies(materialise(sample_df)))
    return measures_df.selectExpr(
        "lhs", "rhs", "n_violating", "n_violating = 0 AS confirmed"
    )


def rank_by_redundancy(df: DataFrame, dependencies: Sequence[Dependency]) -> DataFrame:
    """Rank exact dependencies by how many values a lookup table would eliminate (lhs, rhs, redundant_values, place).

    A dependency that holds only because its LHS is nearly unique scores close to zero. Ties get the same rank.
    """
    redundancy = _count_redundant_values(df, dependencies) if dependencies else {}
    rank_by_count: dict[int, int] = {}
    for rank, count in enumerate(sorted(redundancy.values(), reverse=True), start=1):
        rank_by_count.setdefault(count, rank)
    rows = [
        (*dependency, count, rank_by_count[count])
        for dependency, count in redundancy.items()
    ]
    return create_literal_table(
        df.sparkSession,
        rows,
        f"{DEPENDENCY_SCHEMA}, redundant_values bigint, place int",
    )


def _status(dependency: Dependency, minimal: Sequence[Dependency]) -> str:
    if dependency in minimal:
        return "minimal"
    return "implied" if dependency.follows_from(minimal) else "fails"


def _count_redundant_values(
    df: DataFrame, dependencies: Sequence[Dependency]
) -> dict[Dependency, int]:
    """Count the redundant values per dependency: all but one of the non-null RHS values in each LHS group."""
    lhs_sets, rhs_cols = sides_and_targets(dependencies)
    duplicate_counts = [
        expr(f"greatest(count({quoted(name)}) - 1, 0) AS n_{idx}")
        for idx, name in enumerate(rhs_cols)
    ]
    totals = expr(
        f"array({', '.join(f'sum(n_{idx})' for idx in range(len(rhs_cols)))})"
    )
    lhs_totals = (
        group_by_sets(spread(df), lhs_sets)
        .agg(*duplicate_counts)
        .groupBy("side")
        .agg(totals)
        .collect()
    )
    redundancy = {
        (lhs_sets[idx], rhs): count
        for idx, counts in lhs_totals
        for rhs, count in zip(rhs_cols, counts)
    }
    return {dependency: redundancy.get(dependency, 0) for dependency in dependencies}
