"""Candidate dependencies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

DEFAULT_MAX_LHS = 3


class Dependency(NamedTuple):
    """A dependency lhs -> rhs, whose left-hand side (LHS) columns are distinct and sorted."""

    lhs: tuple[str, ...]
    rhs: str

    @classmethod
    def of(cls, lhs: Iterable[str] | str, rhs: str) -> Dependency:
        """Create a dependency from one LHS column name, or several in any order."""
        return cls((lhs,) if isinstance(lhs, str) else tuple(sorted(set(lhs))), rhs)

    @property
    def columns(self) -> tuple[str, ...]:
        """The distinct column names on both sides, sorted."""
        return tuple(sorted({*self.lhs, self.rhs}))

    def with_left(self, name: str) -> Dependency:
        """Return a copy with the column added to the LHS."""
        return Dependency.of([*self.lhs, name], self.rhs)

    def without_left(self, name: str) -> Dependency:
        """Return a copy with the column removed from the LHS."""
        return Dependency(tuple(other for other in self.lhs if other != name), self.rhs)

    def narrower(self) -> Iterator[Dependency]:
        """Yield this dependency's generalizations, one for each non-empty proper subset of the LHS."""
        for size in range(1, len(self.lhs)):
            yield from (
                Dependency(lhs, self.rhs) for lhs in combinations(self.lhs, size)
            )

    def follows_from(self, others: Iterable[Dependency]) -> bool:
        """Return whether any of `others` implies this dependency, by having the same RHS and a subset of its LHS."""
        lhs_cols = set(self.lhs)
        return any(
            other.rhs == self.rhs and lhs_cols.issuperset(other.lhs) for other in others
        )


def referenced_columns(dependencies: Iterable[Dependency]) -> list[str]:
    """Return the distinct column names referenced by the dependencies, sorted."""
    return sorted({name for dependency in dependencies for name in dependency.columns})


def column_sets(
    columns: Sequence[str], max_size: int, min_size: int = 1
) -> Iterator[tuple[str, ...]]:
    """Yield every combination of `min_size` to `max_size` columns as a sorted tuple, smallest first."""
    for size in range(min_size, max_size + 1):
        yield from combinations(sorted(columns), size)


def candidates(
    columns: Sequence[str],
    max_lhs: int,
    targets: Sequence[str] | None = None,
    min_lhs: int = 1,
) -> Iterator[Dependency]:
    """Yield all non-trivial candidates within the LHS size limits, with an RHS in `targets` (default: all columns)."""
    for lhs in column_sets(columns, max_lhs, min_lhs):
        yield from (
            Dependency(lhs, rhs)
            for rhs in (columns if targets is None else targets)
            if rhs not in lhs
        )
