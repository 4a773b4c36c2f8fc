"""Track candidate state during a dependency search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from depmine.plans.candidates import Dependency


class Refutation(NamedTuple):
    """A counterexample: two witness rows match on `agree` but differ on `rhs`, so no subset of `agree` determines it."""

    agree: frozenset[str]
    rhs: str
    witnesses: tuple[int, int]


class Frontier:
    """The minimal candidates that have not been ruled out.

    The search starts from seeds: any candidate that is neither a seed nor a specialization of one is known to fail.
    Candidates are ruled out individually through `rejected`, or in bulk by a refutation. The search ends when every
    candidate on the frontier is `confirmed`; these are then exactly the minimal dependencies. If `widens` is false,
    only the seeds are candidates.
    """

    def __init__(
        self,
        columns: Sequence[str],
        seeds: Iterable[Dependency],
        *,
        widens: bool = True,
    ) -> None:
        self.columns = frozenset(columns)
        self._widens = widens
        self.confirmed: set[Dependency] = set()
        self.rejected: set[Dependency] = set()
        self._seeds: dict[str, set[frozenset[str]]] = defaultdict(set)
        self._refutations: dict[str, list[Refutation]] = defaultdict(list)
        # Maps (RHS, LHS column) to a bitmask of that RHS's refutations whose agree set contains the LHS column.
        self._agreeing: dict[tuple[str, str], int] = defaultdict(int)
        for seed in seeds:
            self._seeds[seed.rhs].add(frozenset(seed.lhs))

    def refute(self, refutations: Iterable[Refutation]) -> None:
        """Record the refutations that are not subsumed by a known one."""
        for refutation in sorted(
            refutations, key=lambda r: (-len(r.agree), r.witnesses)
        ):
            if self.refutation_of(refutation.agree, refutation.rhs) is None:
                known = self._refutations[refutation.rhs]
                for name in refutation.agree:
                    self._agreeing[refutation.rhs, name] |= 1 << len(known)
                known.append(refutation)

    def refutation_of(self, lhs: Iterable[str], rhs: str) -> Refutation | None:
        """Return a known refutation of lhs -> rhs, or None if there is none."""
        known = self._refutations[rhs]
        match_mask = (1 << len(known)) - 1
        for name in lhs:
            match_mask &= self._agreeing[rhs, name]
        return known[match_mask.bit_length() - 1] if match_mask else None

    def narrowest(self, max_lhs: int) -> list[Dependency]:
        """Return the candidates on the frontier, sorted."""
        return sorted(
            candidate
            for rhs in self._seeds
            for candidate in self._narrowest_for(rhs, max_lhs)
        )

    def untested(self, max_lhs: int) -> list[Dependency]:
        """Return the candidates on the frontier that are not yet confirmed."""
        return [
            candidate
            for candidate in self.narrowest(max_lhs)
            if candidate not in self.confirmed
        ]

    def _narrowest_for(self, rhs: str, max_lhs: int) -> Iterator[Dependency]:
        """Traverse the lattice level-wise, pruning supersets of each minimal LHS and specializing each failing LHS."""
        minimal_sets: list[frozenset[str]] = []
        next_level: set[frozenset[str]] = set()
        for size in range(1, min(max_lhs, len(self.columns)) + 1):
            level, next_level = (
                next_level | {seed for seed in self._seeds[rhs] if len(seed) == size},
                set(),
            )
            for lhs in [
                lhs
                for lhs in level
                if not any(minimal <= lhs for minimal in minimal_sets)
            ]:
                candidate = Dependency.of(lhs, rhs)
                refutation = self.refutation_of(lhs, rhs)
                if refutation is None and candidate not in self.rejected:
                    minimal_sets.append(lhs)
                    yield candidate
                elif self._widens and size < max_lhs:
                    excluded = lhs if refutation is None else refutation.agree
                    next_level.update(
                        lhs | {name} for name in self.columns - excluded - {rhs}
                    )
