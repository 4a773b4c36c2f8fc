"""Candidate validation: cheap screening passes can only refute a candidate, while full passes can also confirm it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from depmine.criteria import Criterion, Soft
from depmine.operators.conflicts import SCREENED_SHARE, ConflictFinder
from depmine.operators.counts import partial_share_measures
from depmine.operators.passes import CheckPass, is_large
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import Dependency
from depmine.plans.frontier import Frontier, Refutation

# Up to this workload (rows * candidates), one full pass is faster than screening followed by a smaller pass.
DIRECT_WORK = 100_000_000

# Target row count when sampling whole groups for screening, and the (min, max) sampling fractions.
SCREEN_ROWS = 20_000
SCREEN_SHARES = (1 / 256, 1 / 8)


class Tester(Protocol):
    """Interface for validating one type of dependency during a search. `targets` lists the allowed RHS columns."""

    table: PreparedTable
    targets: list[str]

    def advance(
        self, frontiers: Sequence[Frontier], pending: Sequence[Dependency], max_lhs: int
    ) -> None:
        """Test pending candidates and update the frontiers. Repeated calls must eventually resolve every candidate."""

    def failures(self, check_pass: CheckPass) -> DataFrame:
        """Return the failing (candidate, scope) pairs of a pass over a scoped table. May contain duplicates."""


def tester_for(
    df: DataFrame,
    columns: Sequence[str],
    criterion: Criterion,
    scope: str | None = None,
) -> Tester:
    """Create a tester for the given criterion and columns."""
    tester_cls = ShareTester if isinstance(criterion, Soft) else ConflictTester
    return tester_cls(df, columns, criterion, scope=scope)


def choose_screen_fraction(table: PreparedTable, n_candidates: int) -> float:
    """Return the fraction of groups to sample for new candidates, or 1 if screening is not worth the cost."""
    if table.skew.n_rows * n_candidates <= DIRECT_WORK:
        return 1.0
    return min(max(SCREEN_ROWS / table.skew.n_rows, SCREEN_SHARES[0]), SCREEN_SHARES[1])


class ConflictTester(ConflictFinder):
    """Tester for exact and delta dependencies. One row pair can refute them, so the first screen needs no shuffle."""

    _screened = False
    _tried: frozenset[Dependency] = frozenset()

    def advance(
        self, frontiers: Sequence[Frontier], pending: Sequence[Dependency], max_lhs: int
    ) -> None:
        refutations, confirmed = self.examine(pending, max_lhs)
        for frontier in frontiers:
            frontier.refute(refutations)
            frontier.confirmed.update(confirmed)

    def examine(
        self, pending: Sequence[Dependency], max_lhs: int
    ) -> tuple[list[Refutation], set[Dependency]]:
        """Return refutations and confirmed candidates, from a screen on the first call and a full pass afterwards.

        The initial screen misses conflicts between distant rows, so on large tables new candidates are tested on a
        sample of their groups before the full pass.
        """
        if not self._screened:
            self._screened = True
            return self.screen(), set()
        unscreened = [
            candidate for candidate in pending if candidate not in self._tried
        ]
        if (
            unscreened
            and is_large(self.table)
            and choose_screen_fraction(self.table, len(pending)) < 1
        ):
            screen_pass = CheckPass(
                self.table, unscreened, widen_to=max_lhs, fraction=SCREENED_SHARE
            )
            self._tried = self._tried.union(screen_pass.candidates)
            return list(self.refutations(screen_pass).values()), set()
        check_pass = CheckPass(self.table, pending, widen_to=max_lhs)
        refuted = self.refutations(check_pass)
        return list(refuted.values()), set(check_pass.candidates) - refuted.keys()


class ShareTester:
    """Tester for soft dependencies. Screening samples whole groups, since a partial group cannot refute a candidate.

    `ceilings` holds an upper bound on each tested candidate's share, which is exact for candidates in `measured`.
    This allows multiple thresholds to be evaluated from the same passes.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        criterion: Soft,
        *,
        scope: str | None = None,
    ) -> None:
        self.table = PreparedTable(df, columns, scope=scope)
        self.targets = list(columns)
        self.ceilings: dict[Dependency, float] = {}
        self.measured: set[Dependency] = set()
        self._criterion = criterion

    def advance(
        self, frontiers: Sequence[Frontier], pending: Sequence[Dependency], max_lhs: int
    ) -> None:
        self.examine(pending, max_lhs)
        for frontier in frontiers:
            self.judge(frontier, self._criterion.share)

    def examine(self, pending: Sequence[Dependency], max_lhs: int) -> None:
        """Screen new candidates if it is worth the extra pass; otherwise measure all pending candidates exactly."""
        full_pass = CheckPass(self.table, pending, widen_to=max_lhs)
        unscreened = [
            candidate for candidate in pending if candidate not in self.ceilings
        ]
        fraction = choose_screen_fraction(self.table, len(full_pass.candidates))
        if unscreened and fraction < 1 and not self._criterion.weighted:
            screen_pass = CheckPass(
                self.table, unscreened, widen_to=max_lhs, fraction=fraction
            )
            self.ceilings = self._shares(screen_pass) | self.ceilings
        else:
            self.ceilings |= self._shares(full_pass)
            self.measured.update(full_pass.candidates)

    def judge(self, frontier: Frontier, share: float) -> None:
        """Update the frontier's rejected and confirmed candidates, using `share` as the threshold."""
        frontier.rejected.update(
            candidate
            for candidate, upper_bound in self.ceilings.items()
            if upper_bound < share
        )
        frontier.confirmed.update(self.measured - frontier.rejected)

    def failures(self, check_pass: CheckPass) -> DataFrame:
        metrics = partial_share_measures(check_pass)
        share = col("min_share")
        if self._criterion.weighted:
            sizes = self.table.rows.groupBy(col("scope").alias("counted")).agg(
                count("*").alias("n_rows")
            )
            totals = metrics.groupBy("candidate", "scope").agg(
                F.sum("rows_to_remove").alias("n_removed")
            )
            metrics = totals.join(sizes, expr("scope <=> counted"))
            share = expr("(n_rows - n_removed) / n_rows")
        return metrics.where(share < self._criterion.share).select("candidate", "scope")

    @cached_property
    def _n_rows(self) -> int:
        return self.table.rows.count()

    def _shares(self, check_pass: CheckPass) -> dict[Dependency, float]:
        totals = (
            partial_share_measures(check_pass)
            .groupBy("candidate")
            .agg(F.min("min_share"), F.sum("rows_to_remove"))
        )
        shares = dict.fromkeys(check_pass.candidates, 1.0)
        for index, min_share, n_removed in totals.collect():
            share = (
                (self._n_rows - n_removed) / self._n_rows
                if self._criterion.weighted
                else min_share
            )
            shares[check_pass.candidates[index]] = share
        return shares
