"""Dependency discovery with a user-defined candidate check or group predicate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from depmine.discovery.search import (
    resolve_max_lhs,
    dependencies_to_df,
    resolve_columns,
)
from depmine.discovery.testers import choose_screen_fraction
from depmine.functions.columns import named
from depmine.operators.conflicts import SCREENED_SHARE
from depmine.operators.counts import max_distinct_rhs
from depmine.operators.grouping_sets import (
    group_by_sets,
    explode_by_candidate,
    sides_and_targets,
)
from depmine.operators.passes import CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import (
    DEFAULT_MAX_LHS,
    Dependency,
    candidates,
    referenced_columns,
)
from depmine.plans.frontier import Frontier

# Takes a DataFrame and candidate dependencies, and returns the candidates that hold.
Check = Callable[[DataFrame, Sequence[Dependency]], Iterable[Dependency]]

# Takes an RHS column and returns an aggregate expression that is false for groups that violate the dependency.
GroupPredicate = Callable[[Column], Column]


def discover_with(
    df: DataFrame,
    check: Check,
    *,
    targets: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    max_lhs: int | None = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Find the minimal dependencies (lhs, rhs) that `check` accepts.

    `check` is called once per LHS size. Candidates made non-minimal by a confirmed dependency are pruned beforehand.
    """
    columns = resolve_columns(df, exclude)
    max_lhs = resolve_max_lhs(max_lhs, columns)
    frontier = Frontier(columns, candidates(columns, 1, targets))
    while pending := frontier.untested(max_lhs):
        frontier.confirmed |= set(check(df, pending))
        frontier.rejected |= set(pending) - frontier.confirmed
    return dependencies_to_df(df.sparkSession, frontier.narrowest(max_lhs))


def discover_where(
    df: DataFrame,
    passes: GroupPredicate,
    *,
    targets: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    max_lhs: int | None = DEFAULT_MAX_LHS,
) -> DataFrame:
    """Find the minimal dependencies (lhs, rhs) for which `passes` is true or null in every group.

    For example, `discover_where(df, lambda rhs: F.stddev(rhs) < 0.5, targets=["temperature"])`. The predicate is
    arbitrary, so candidates cannot be screened: each LHS size requires one aggregation over the full table.
    """
    return discover_with(
        df,
        partial(_filter_passing_candidates, passes=passes),
        targets=targets,
        exclude=exclude,
        max_lhs=max_lhs,
    )


def make_max_distinct_check(max_distinct: int) -> Check:
    """Build a check that each LHS group has at most `max_distinct` distinct non-null RHS values.

    A single group can refute a candidate, so on large tables candidates are screened on a sample of groups before
    full validation.
    """

    def collect_passing(check_pass: CheckPass) -> list[Dependency]:
        failed_indices = {
            row.candidate
            for row in max_distinct_rhs(check_pass)
            .where(col("n_values") > max_distinct)
            .collect()
        }
        return [
            candidate
            for index, candidate in enumerate(check_pass.candidates)
            if index not in failed_indices
        ]

    def check(df: DataFrame, pending: Sequence[Dependency]) -> set[Dependency]:
        table = PreparedTable(df, referenced_columns(pending))
        if choose_screen_fraction(table, len(pending)) < 1:
            pending = collect_passing(
                CheckPass(table, pending, fraction=SCREENED_SHARE)
            )
        return set(collect_passing(CheckPass(table, pending)))

    return check


def _filter_passing_candidates(
    df: DataFrame, pending: Sequence[Dependency], passes: GroupPredicate
) -> set[Dependency]:
    lhs_sets, targets = sides_and_targets(pending)
    groups_df = group_by_sets(df, lhs_sets).agg(
        array(*[passes(named(rhs)) for rhs in targets]).alias("passes")
    )
    failures_df = (
        explode_by_candidate(groups_df, pending, "passes")
        .where("NOT passes")
        .select("candidate")
        .distinct()
    )
    return set(pending) - {pending[index] for [index] in failures_df.collect()}
