"""Dependency and key discovery for a single table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from depmine.criteria import Criterion, Exact, Soft
from depmine.discovery.testers import ConflictTester, ShareTester, Tester, tester_for
from depmine.plans.candidates import DEFAULT_MAX_LHS, Dependency, candidates
from depmine.plans.frontier import Frontier
from depmine.sources.tables import create_literal_table

DEPENDENCY_SCHEMA = "lhs array<string>, rhs string"

# Sentinel RHS that represents all columns. It cannot collide with a real column name.
WHOLE_ROW = "\0"


def discover(
    df: DataFrame,
    criterion: Criterion = Exact(),
    *,
    exclude: Sequence[str] = (),
    max_lhs: int | None = DEFAULT_MAX_LHS,
    minimal: bool = True,
) -> DataFrame:
    """Return the dependencies (lhs, rhs) that hold between the columns of a table.

    Each LHS has one to `max_lhs` columns, with no limit if it is None. With `minimal`, a dependency is omitted
    if it also holds for a proper subset of its LHS. Every dependency holds in an empty table.

    The input is scanned several times. Write it out or checkpoint it first if it is expensive to compute or
    non-deterministic, such as a limit without an ordering.
    """
    dependencies = find_dependencies(
        df, criterion, exclude=exclude, max_lhs=max_lhs, minimal=minimal
    )
    return dependencies_to_df(df.sparkSession, dependencies)


def find_dependencies(
    df: DataFrame,
    criterion: Criterion = Exact(),
    *,
    exclude: Sequence[str] = (),
    max_lhs: int | None = DEFAULT_MAX_LHS,
    minimal: bool = True,
) -> list[Dependency]:
    """Return the result of `discover` as a list. Its size is bounded by the column count, not the row count."""
    columns = resolve_columns(df, exclude)
    max_lhs = resolve_max_lhs(max_lhs, columns)
    tester = tester_for(df, columns, criterion)
    frontier = Frontier(columns, candidates(columns, 1, tester.targets))
    minimal_deps = search(tester, frontier, max_lhs)
    if minimal:
        return minimal_deps

    expanded_deps = [
        dep
        for dep in candidates(columns, max_lhs, tester.targets)
        if dep.follows_from(minimal_deps)
    ]
    if criterion.monotone:
        return expanded_deps
    while pending := [
        dep
        for dep in expanded_deps
        if dep not in frontier.confirmed and dep not in frontier.rejected
    ]:
        tester.advance([frontier], pending, max_lhs)
    return [dep for dep in expanded_deps if dep in frontier.confirmed]


def search(tester: Tester, frontier: Frontier, max_lhs: int) -> list[Dependency]:
    """Advance the frontier until all of its minimal candidates are confirmed, then return them."""
    while pending := frontier.untested(max_lhs):
        tester.advance([frontier], pending, max_lhs)
    return frontier.narrowest(max_lhs)


def sweep_soft_thresholds(
    df: DataFrame,
    thresholds: Sequence[float],
    *,
    weighted: bool = False,
    exclude: Sequence[str] = (),
    max_lhs: int | None = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Return the minimal soft dependencies per threshold, with their measured share (threshold, lhs, rhs, share).

    All thresholds are evaluated from the same passes over the data.
    """
    criteria = [Soft(threshold, weighted) for threshold in thresholds]
    columns = resolve_columns(df, exclude)
    max_lhs = resolve_max_lhs(max_lhs, columns)
    tester = ShareTester(df, columns, Soft(weighted=weighted))
    frontiers = {
        float(criterion.share): Frontier(columns, candidates(columns, 1))
        for criterion in criteria
    }
    while pending := {
        candidate
        for frontier in frontiers.values()
        for candidate in frontier.untested(max_lhs)
    }:
        tester.examine(sorted(pending), max_lhs)
        for threshold, frontier in frontiers.items():
            tester.judge(frontier, threshold)
    rows = [
        (threshold, *dep, tester.ceilings[dep])
        for threshold, frontier in frontiers.items()
        for dep in frontier.narrowest(max_lhs)
    ]
    return create_literal_table(
        df.sparkSession, rows, f"threshold double, {DEPENDENCY_SCHEMA}, share double"
    )


def discover_keys(
    df: DataFrame,
    *,
    exclude: Sequence[str] = (),
    max_size: int | None = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Return the minimal column sets (key) that uniquely identify a row. Duplicate rows count once."""
    columns = resolve_columns(df, exclude)
    max_size = resolve_max_lhs(max_size, columns)

    def get_required_dependencies(key: Dependency) -> set[Dependency]:
        return {Dependency(key.lhs, name) for name in columns if name not in key.lhs}

    tester = ConflictTester(df, columns, Exact())
    proven = set()
    frontier = Frontier(columns, candidates(columns, 1, [WHOLE_ROW]))
    while (
        pending := set().union(
            *map(get_required_dependencies, frontier.narrowest(max_size))
        )
        - proven
    ):
        refutations, confirmed = tester.examine(sorted(pending), max_size)
        frontier.refute(
            refutation._replace(rhs=WHOLE_ROW) for refutation in refutations
        )
        proven |= confirmed
    return create_literal_table(
        df.sparkSession,
        [[key.lhs] for key in frontier.narrowest(max_size)],
        "key array<string>",
    )


def dependencies_to_df(
    spark: SparkSession, dependencies: Iterable[Dependency]
) -> DataFrame:
    """Convert dependencies to a DataFrame (lhs, rhs)."""
    return create_literal_table(spark, dependencies, DEPENDENCY_SCHEMA)


def collect_dependencies(dependencies_df: DataFrame) -> list[Dependency]:
    """Collect one table's dependencies (lhs, rhs) to the driver. The result is small regardless of table size."""
    return sorted(
        Dependency.of(row.lhs, row.rhs)
        for row in dependencies_df.select("lhs", "rhs").collect()
    )


def resolve_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the columns not in `exclude`. Raise on unknown names, since a typo would silently change the result."""
    if unknown := [name for name in exclude if name not in df.columns]:
        raise ValueError(
            f"cannot exclude {unknown}: the table has the columns {df.columns}"
        )
    columns = [name for name in df.columns if name not in exclude]
    if not columns or len(set(columns)) < len(columns):
        raise ValueError(f"need at least one column, and no name twice: {columns}")
    return columns


def resolve_max_lhs(max_lhs: int | None, columns: Sequence[str]) -> int:
    """Validate and return the maximum LHS size, using the column count if it is None."""
    if max_lhs is not None and max_lhs < 1:
        raise ValueError(f"max_lhs must be at least 1, not {max_lhs}")
    return len(columns) if max_lhs is None else max_lhs
