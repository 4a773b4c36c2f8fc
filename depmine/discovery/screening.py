"""Prune candidates in tables with few scopes, so that the full pass shuffles fewer rows.

A single conflict is enough to refute a candidate within a scope. Larger scopes contain more conflicts for a spurious
dependency, so a smaller fraction of their groups needs to be sampled to find one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from depmine.criteria import Criterion, Soft
from depmine.discovery.testers import Tester, choose_screen_fraction
from depmine.operators.passes import SCOPE_HASH, CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import Dependency
from depmine.sources.tables import create_literal_table

# Above this many scopes, a sample of groups rarely refutes a candidate in every scope.
MOST_SCREENED_SCOPES = 100

# Group sampling fractions to try after the first screen, while the open candidates still need multiple shuffles.
EXTRA_SCREEN_FRACTIONS = (1 / 32, 1 / 8)


class Screening:
    """Screen candidates before the full pass. All candidates stay open if screening is not worth the cost.

    Attributes:
        open: Candidates that are undecided in at least one scope.
        proven: Candidates that hold in every scope. Those neither open nor proven fail in every scope.
        refuted: For each candidate, the hashes of the scopes where it is known to fail.
    """

    def __init__(
        self,
        table: PreparedTable,
        tester: Tester,
        candidates: Sequence[Dependency],
        criterion: Criterion,
    ) -> None:
        self.open = list(candidates)
        self.proven: list[Dependency] = []
        self.refuted: dict[Dependency, set[int]] = {}
        self._table = table
        self._tester = tester
        self._is_monotone = criterion.monotone

        fraction = choose_screen_fraction(table, len(candidates))
        needs_all_groups = isinstance(criterion, Soft) and criterion.weighted
        if (
            fraction == 1
            or needs_all_groups
            or table.skew.columns["scope"].n_sampled_values > MOST_SCREENED_SCOPES
        ):
            return
        self._screen(fraction)
        if criterion.monotone and self._needs_several_shuffles():
            self._prove_narrow_ones()
        for extra_fraction in EXTRA_SCREEN_FRACTIONS:
            if extra_fraction > fraction and self._needs_several_shuffles():
                self._screen(extra_fraction)

    def marks(self, candidates: Sequence[Dependency | None]) -> DataFrame:
        """Return (candidate, scope) rows with the index of each candidate refuted in a scope, or null if none are."""
        scopes = self._table.rows.select("scope").distinct()
        pairs = [
            (i, scope_hash)
            for i, dep in enumerate(candidates)
            for scope_hash in self.refuted.get(dep, ())
        ]
        if not pairs:
            return scopes.selectExpr("int(NULL) AS candidate", "scope")
        refuted_df = broadcast(
            create_literal_table(
                scopes.sparkSession, pairs, "candidate int, hashed bigint"
            )
        )
        return scopes.join(refuted_df, expr(f"hashed = {SCOPE_HASH}"), "left").select(
            "candidate", "scope"
        )

    @cached_property
    def _scopes_per_hash(self) -> Counter[int]:
        scopes = self._table.rows.select("scope").distinct()
        return Counter(
            scope_hash for (scope_hash,) in scopes.selectExpr(SCOPE_HASH).collect()
        )

    def _needs_several_shuffles(self) -> bool:
        return CheckPass(self._table, self.open).n_shuffles > 1

    def _failures(self, check_pass: CheckPass) -> dict[Dependency, list[int]]:
        failures_df = (
            self._tester.failures(check_pass)
            .groupBy("candidate")
            .agg(expr(f"collect_set({SCOPE_HASH})"))
        )
        return {
            check_pass.candidates[index]: hashes
            for index, hashes in failures_df.collect()
        }

    def _screen(self, fraction: float) -> None:
        screen_pass = CheckPass(
            self._table, self.open, fraction=fraction, settled=self.refuted
        )
        for candidate, hashes in self._failures(screen_pass).items():
            # Skip hash collisions, since the conflict cannot be attributed to a single scope.
            unique_hashes = [
                scope_hash
                for scope_hash in hashes
                if self._scopes_per_hash[scope_hash] == 1
            ]
            generalisations = (
                [Dependency((), candidate.rhs), *candidate.narrower()]
                if self._is_monotone
                else []
            )
            for refuted_dep in [candidate, *generalisations]:
                self.refuted.setdefault(refuted_dep, set()).update(unique_hashes)
        self.open = [
            dep
            for dep in self.open
            if len(self.refuted.get(dep, ())) < self._scopes_per_hash.total()
        ]

    def _prove_narrow_ones(self) -> None:
        """Fully validate the candidates that benefit from map-side aggregation and would imply wider candidates."""
        unrefuted = {
            candidate for candidate in self.open if candidate not in self.refuted
        }
        generalisations = unrefuted & {
            dep for candidate in unrefuted for dep in candidate.narrower()
        }
        minimal = [
            dep
            for dep in sorted(generalisations)
            if unrefuted.isdisjoint(dep.narrower())
        ]
        if combinable := [
            dep
            for dep in minimal
            if self._table.skew.is_repetitive(self._table.plain(dep).columns)
        ]:
            confirmed = (
                set(combinable)
                - self._failures(CheckPass(self._table, combinable)).keys()
            )
            self.proven = [
                candidate
                for candidate in self.open
                if candidate.follows_from(confirmed)
            ]
            self.open = [
                candidate
                for candidate in self.open
                if not candidate.follows_from(confirmed)
            ]
