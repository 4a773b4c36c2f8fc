"""Brute-force Python reference implementations of the dependency definitions, for small lists of dict rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

from depmine import Delta, Dependency, Exact, Soft
from tests.support import canonical


def subsets(
    columns: Iterable[str], max_size: int | None = None
) -> Iterator[tuple[str, ...]]:
    columns = sorted(columns)
    for size in range(1, (max_size or len(columns)) + 1):
        yield from combinations(columns, size)


def group_rhs_values(rows: Sequence[dict], lhs: Sequence[str], rhs: str) -> list[list]:
    """Group rows by the LHS columns and return the RHS values of each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[canonical([row[name] for name in lhs])].append(row[rhs])
    return list(groups.values())


def value_counts(rows: Sequence[dict], lhs: Sequence[str], rhs: str) -> list[list[int]]:
    return [
        list(Counter(map(canonical, values)).values())
        for values in group_rhs_values(rows, lhs, rhs)
    ]


def exceeds_tolerance(values: Sequence, tolerance: float, strict: bool) -> bool:
    valid_values = [
        x
        for x in values
        if x is not None and (not isinstance(x, float) or math.isfinite(x))
    ]
    if not valid_values:
        return False
    low = min(valid_values)
    high = max(valid_values)
    limit = Fraction(str(tolerance))
    if isinstance(low, date):
        return Fraction((high - low) // timedelta(microseconds=1), 60_000_000) >= limit
    if strict and isinstance(low, float):
        return high - low >= tolerance
    value_range = Fraction(str(high)) - Fraction(str(low))
    return value_range >= limit if strict else value_range > limit


def holds(
    rows: Sequence[dict],
    lhs: Sequence[str],
    rhs: str,
    criterion: Exact | Soft | Delta = Exact(),
) -> bool:
    if isinstance(criterion, Delta):
        return not any(
            exceeds_tolerance(values, criterion.tolerance, criterion.strict)
            for values in group_rhs_values(rows, lhs, rhs)
        )
    if isinstance(criterion, Exact):
        non_null_columns = {"value": [], "ignore": [rhs], "complete": [*lhs, rhs]}[
            criterion.nulls
        ]
        filtered_rows = [
            row
            for row in rows
            if all(row[name] is not None for name in non_null_columns)
        ]
        return all(len(counts) == 1 for counts in value_counts(filtered_rows, lhs, rhs))
    min_share = Fraction(str(criterion.share))
    counts = value_counts(rows, lhs, rhs)
    if criterion.weighted:
        return sum(map(max, counts)) >= min_share * len(rows)
    return all(max(group) >= min_share * sum(group) for group in counts)


def discover(
    rows: Sequence[dict],
    columns: Sequence[str],
    criterion: Exact | Soft | Delta = Exact(),
    targets: Sequence[str] | None = None,
    max_lhs: int | None = 3,
    minimal: bool = True,
) -> set[Dependency]:
    satisfied = {
        Dependency(lhs, rhs)
        for lhs in subsets(columns, max_lhs)
        for rhs in targets or columns
        if rhs not in lhs and holds(rows, lhs, rhs, criterion)
    }
    implied = {
        dep
        for dep in satisfied
        for other in satisfied
        if other.rhs == dep.rhs and set(other.lhs) < set(dep.lhs)
    }
    return satisfied - implied if minimal else satisfied


def closure(columns: Iterable[str], rules: Iterable[Dependency]) -> set[str]:
    determined = set(columns)
    while (
        new_columns := {rhs for lhs, rhs in rules if determined.issuperset(lhs)}
        - determined
    ):
        determined |= new_columns
    return determined


def keys(columns: set[str], rules: Iterable[Dependency]) -> set[frozenset[str]]:
    """Return the candidate keys: the minimal column subsets that determine every column."""
    superkeys = {
        frozenset(subset)
        for subset in subsets(columns)
        if columns <= closure(subset, rules)
    }
    return {key for key in superkeys if not any(other < key for other in superkeys)}
