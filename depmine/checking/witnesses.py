"""Find witness rows: counterexamples from the table that refute exact dependencies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from depmine.criteria import Exact
from depmine.discovery.search import DEPENDENCY_SCHEMA, resolve_columns, search
from depmine.discovery.testers import ConflictTester
from depmine.functions.columns import named
from depmine.kernels.buckets import TAG
from depmine.plans.candidates import DEFAULT_MAX_LHS, Dependency, candidates
from depmine.plans.frontier import Frontier
from depmine.sources.tables import create_literal_table


def refute(df: DataFrame, row_id: str, max_lhs: int = DEFAULT_MAX_LHS) -> DataFrame:
    """Return each failing candidate with the unique integer IDs of two rows that refute it (lhs, rhs, row_a, row_b)."""
    tester = ConflictTester(df, resolve_columns(df, [row_id]), Exact(), row_id=row_id)
    rows = [
        (*candidate, *pair)
        for candidate, pair in _find_witness_pairs(tester, max_lhs).items()
    ]
    return create_literal_table(
        df.sparkSession, rows, f"{DEPENDENCY_SCHEMA}, row_a bigint, row_b bigint"
    )


def select_witness_rows(
    df: DataFrame, row_id: str, max_lhs: int = DEFAULT_MAX_LHS
) -> DataFrame:
    """Return an irreducible subset of rows on which exactly the same candidates hold as on the full table."""
    tester = ConflictTester(df, resolve_columns(df, [row_id]), Exact(), row_id=row_id)
    witnesses = _find_witness_pairs(tester, max_lhs)
    failing = [tester.table.plain(candidate) for candidate in witnesses]

    # Collects at most two rows per candidate. Values are compared as strings so that NaN equals NaN.
    rows = (
        tester.table.rows.where(col(TAG).isin(sorted(set().union(*witnesses.values()))))
        .toArrow()
        .to_pylist()
    )
    rows_by_id = {
        row[TAG]: {name: repr(value) for name, value in row.items()} for row in rows
    }
    for witness_id in sorted(rows_by_id):
        other_rows = [
            row for other_id, row in rows_by_id.items() if other_id != witness_id
        ]
        if all(_is_violated(candidate, other_rows) for candidate in failing):
            del rows_by_id[witness_id]
    return df.where(named(row_id).isin(list(rows_by_id)))


def _find_witness_pairs(
    tester: ConflictTester, max_lhs: int
) -> dict[Dependency, tuple[int, int]]:
    """Map each failing candidate to a pair of witness row IDs. A completed search has a conflict for every one."""
    columns = tester.targets
    frontier = Frontier(columns, candidates(columns, 1))
    search(tester, frontier, max_lhs)
    conflicts = {
        candidate: frontier.refutation_of(*candidate)
        for candidate in candidates(columns, max_lhs)
    }
    return {
        candidate: conflict.witnesses
        for candidate, conflict in conflicts.items()
        if conflict
    }


def _is_violated(candidate: Dependency, rows: Iterable[Mapping[str, str]]) -> bool:
    pairs = {
        (tuple(row[name] for name in candidate.lhs), row[candidate.rhs]) for row in rows
    }
    return len(pairs) > len({lhs_values for lhs_values, _ in pairs})
