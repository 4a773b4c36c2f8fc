"""Per-scope dependency discovery: the rows of each month, file or upload are treated as a separate table.

The number of scopes can grow with the data, so results stay in DataFrames. Only the screening results of a few
scopes are collected to the driver.

One shuffle on the scope column covers all candidates, provided each scope fits in a bucket. Hot scopes need a shuffle
per pivot, so they are processed separately, excluding constant columns and candidates already resolved by screening.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from depmine.criteria import Criterion, Delta, Exact
from depmine.discovery.screening import Screening
from depmine.discovery.search import (
    resolve_max_lhs,
    collect_dependencies,
    dependencies_to_df,
    resolve_columns,
    search,
)
from depmine.discovery.testers import Tester, tester_for
from depmine.functions.columns import nested_literal, named, literal_at
from depmine.operators.passes import CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import (
    DEFAULT_MAX_LHS,
    Dependency,
    candidates,
    referenced_columns,
)
from depmine.plans.frontier import Frontier
from depmine.sources.workspace import materialise


def discover_by(
    df: DataFrame,
    scope: str,
    criterion: Criterion = Exact(),
    *,
    exclude: Sequence[str] = (),
    max_lhs: int | None = DEFAULT_MAX_LHS,
    minimal: bool = True,
) -> DataFrame:
    """Find dependencies as `discover` does, separately for each value of the scope column (<scope>, lhs, rhs).

    Unless excluded, the scope column is included in the search and is constant within each scope.
    """
    columns = resolve_columns(df, exclude)
    targets = (
        sorted(criterion.gauges(df).keys() & columns)
        if isinstance(criterion, Delta)
        else columns
    )
    candidate_deps = list(
        candidates(columns, resolve_max_lhs(max_lhs, columns), targets)
    )
    valid_df = _find_holding_by_scope(df, scope, candidate_deps, criterion).withColumn(
        "candidate", explode("held")
    )
    if minimal:
        index_by_candidate = {
            candidate: index for index, candidate in enumerate(candidate_deps)
        }
        subset_indices = [
            [index_by_candidate[subset] for subset in candidate.narrower()]
            for candidate in candidate_deps
        ]
        valid_df = valid_df.where(
            ~arrays_overlap(
                literal_at(subset_indices, "array<int>", "candidate"), "held"
            )
        )
    return _decode_candidates(valid_df, scope, candidate_deps)


def check_by_scope(
    df: DataFrame,
    scope: str,
    candidate_deps: Sequence[Dependency],
    criterion: Criterion = Exact(),
    *,
    overall: dict[Dependency, bool] | None = None,
) -> DataFrame:
    """Check whether each candidate holds for each value of the scope column (<scope>, lhs, rhs, holds).

    `overall` is updated in place with any full-table exact results that the same shuffles produce.
    """
    exploded_df = _find_holding_by_scope(
        df, scope, candidate_deps, criterion, overall
    ).withColumn("candidate", explode(_index_array(len(candidate_deps))))
    return _decode_candidates(
        exploded_df.withColumn("holds", array_contains("held", col("candidate"))),
        scope,
        candidate_deps,
        "holds",
    )


def compute_support(
    df: DataFrame,
    scope: str,
    candidate_deps: Sequence[Dependency],
    criterion: Criterion = Exact(),
) -> DataFrame:
    """Count the scopes where each candidate holds and fails (lhs, rhs, n_held, n_failed). Empty input gives no rows."""
    grouped_results = check_by_scope(df, scope, candidate_deps, criterion).groupBy(
        "lhs", "rhs"
    )
    return grouped_results.agg(
        expr("count_if(holds) AS n_held"), expr("count_if(NOT holds) AS n_failed")
    )


def detect_drift(
    df: DataFrame, period_column: str, candidate_deps: Sequence[Dependency]
) -> DataFrame:
    """Summarise the exact candidates that hold in at least one period (lhs, rhs, n_held, failed, holds_overall).

    `failed` lists the periods with violations. A candidate can hold on the full table only if it holds in every
    period. The pass over hot periods also checks the full table; a separate search resolves the remaining candidates.
    """
    overall: dict[Dependency, bool] = {}
    grouped_results = check_by_scope(
        df, period_column, candidate_deps, overall=overall
    ).groupBy("lhs", "rhs")
    failed_periods = sort_array(collect_list(when(~col("holds"), named(period_column))))
    n_held = count_if("holds").cast("int")
    summary_df = materialise(
        grouped_results.agg(
            n_held.alias("n_held"), failed_periods.alias("failed")
        ).where("n_held > 0")
    )

    if stable_deps := collect_dependencies(summary_df.where(size("failed") == 0)):
        columns = referenced_columns(stable_deps)
        max_lhs = max(len(candidate.lhs) for candidate in stable_deps)
        frontier = Frontier(columns, stable_deps, widens=False)
        for candidate, holds in overall.items():
            (frontier.confirmed if holds else frontier.rejected).add(candidate)
        minimal_deps = search(tester_for(df, columns, Exact()), frontier, max_lhs)
        stable_deps = [
            candidate
            for candidate in stable_deps
            if candidate.follows_from(minimal_deps)
        ]
    overall_df = dependencies_to_df(df.sparkSession, stable_deps).withColumn(
        "holds_overall", lit(True)
    )
    return summary_df.join(overall_df, ["lhs", "rhs"], "left").fillna(
        {"holds_overall": False}
    )


def _find_holding_by_scope(
    df: DataFrame,
    scope: str,
    candidate_deps: Sequence[Dependency],
    criterion: Criterion,
    overall: dict[Dependency, bool] | None = None,
) -> DataFrame:
    """Return one row per non-empty scope with the indices of the candidates that hold in it (scope, held)."""
    _, reduced_deps = _reduce_candidates(candidate_deps, {scope})
    tester = tester_for(df, referenced_columns(reduced_deps), criterion, scope)
    result_dfs = []
    for table in tester.table.split_hot_scopes():
        is_hot = table.skew.columns["scope"].hot_share > 0
        trivial_indices, original_indices = _reduce_candidates(
            candidate_deps, {scope, *(table.constant_columns() if is_hot else ())}
        )
        screening = Screening(table, tester, list(original_indices), criterion)
        if (
            overall is not None
            and criterion == Exact()
            and is_hot
            and table is tester.table
        ):
            tested_deps, failures_df = _find_failures_in_shared_pass(
                tester, scope, screening, overall
            )
        else:
            check_pass = CheckPass(table, screening.open, settled=screening.refuted)
            tested_deps, failures_df = check_pass.candidates, tester.failures(
                check_pass
            )
        confirmed_indices = trivial_indices + [
            index
            for candidate in screening.proven
            for index in original_indices[candidate]
        ]
        index_mapping = [
            *[original_indices.get(candidate, []) for candidate in tested_deps],
            confirmed_indices,
        ]
        result_dfs.append(
            _collect_unmarked_candidates(
                failures_df.union(screening.marks(tested_deps)), index_mapping
            )
        )
    return reduce(DataFrame.union, result_dfs)


def _collect_unmarked_candidates(
    marks_df: DataFrame, index_mapping: Sequence[list[int]]
) -> DataFrame:
    """Return the original indices of unmarked candidates (scope, held) per scope in `marks_df` (candidate, scope)."""
    scopes_df = marks_df.groupBy("scope").agg(collect_set("candidate").alias("failed"))
    passed_indices = array_except(_index_array(len(index_mapping)), "failed")
    held_indices = flatten(
        transform(
            passed_indices, lambda index: literal_at(index_mapping, "array<int>", index)
        )
    )
    return scopes_df.select("scope", held_indices.alias("held"))


def _find_failures_in_shared_pass(
    tester: Tester, scope: str, screening: Screening, overall: dict[Dependency, bool]
) -> tuple[list[Dependency | None], DataFrame]:
    """Return the unresolved candidates by index, and their failures (candidate, scope).

    The same pass tests candidates with no known conflict on the full table and records the results in `overall`.
    """
    scoped_to_original = {
        candidate.with_left(scope): candidate for candidate in screening.open
    }
    global_deps = [
        candidate
        for candidate in screening.open
        if candidate.lhs and candidate not in screening.refuted
    ]
    refuted_scopes = {
        scoped: screening.refuted.get(candidate, set())
        for scoped, candidate in scoped_to_original.items()
    }
    check_pass = CheckPass(
        tester.table.pooled(scope),
        [*scoped_to_original, *global_deps],
        settled=refuted_scopes,
    )
    failures_df = materialise(tester.failures(check_pass).distinct())
    failed_deps = {
        check_pass.candidates[index]
        for (index,) in failures_df.select("candidate").distinct().collect()
    }
    overall.update(
        {candidate: candidate not in failed_deps for candidate in global_deps}
    )
    tested_deps = [
        scoped_to_original.get(candidate) for candidate in check_pass.candidates
    ]
    # Drop full-table failures so that their null scope is not mistaken for an actual scope value.
    return tested_deps, failures_df.where(
        literal_at(
            [candidate is not None for candidate in tested_deps], "boolean", "candidate"
        )
    )


def _reduce_candidates(
    candidate_deps: Sequence[Dependency], constant_columns: set[str]
) -> tuple[list[int], dict[Dependency, list[int]]]:
    """Return the indices of trivial candidates, and a mapping from each reduced candidate to its original indices.

    A column that is constant within a scope is trivially determined as an RHS and redundant in an LHS.
    """
    trivial_indices, original_indices = [], {}
    for index, (lhs, rhs) in enumerate(candidate_deps):
        if rhs in constant_columns:
            trivial_indices.append(index)
        else:
            original_indices.setdefault(
                Dependency.of(set(lhs) - constant_columns, rhs), []
            ).append(index)
    return trivial_indices, original_indices


def _index_array(length: int) -> Column:
    return nested_literal(list(range(length)), "array<int>")


def _decode_candidates(
    df: DataFrame, scope: str, candidate_deps: Sequence[Dependency], *extra_columns: str
) -> DataFrame:
    return df.select(
        col("scope").alias(scope),
        literal_at(
            [candidate.lhs for candidate in candidate_deps],
            "array<string>",
            "candidate",
        ).alias("lhs"),
        literal_at(
            [candidate.rhs for candidate in candidate_deps], "string", "candidate"
        ).alias("rhs"),
        *extra_columns,
    )
