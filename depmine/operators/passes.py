"""Check many candidate dependencies in a single pass over a table.

Grouping by every LHS would shuffle the table once per LHS. Instead, each LHS uses one of its columns as a pivot
(partition key). The table is hash-partitioned into size-bounded buckets once per pivot, pruned to the columns that the
pivot's candidates need. Each task then groups its buckets by every LHS assigned to the pivot. In a large table, most
values of a column may each exceed the bucket size. An LHS with only such columns uses a pair of them as its pivot.

Rows with a hot pivot value would overflow their bucket, so they use a native Spark aggregation instead, which
pre-aggregates them map-side and partitions by the full key. No group is split between the two routes.

A column with a few hot values may still be worth a shuffle if it appears in enough LHS sets. It then becomes their
primary partition key, called the host. The host handles all its non-hot rows, and only its hot rows are shuffled again
for each pivot of those LHS sets.

In a large table, candidates that lie within the family of correlated columns are checked in a separate pass over the
few distinct value combinations of those columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.types import StructType

from depmine.functions.columns import in_hash_slice, literal_at
from depmine.kernels.buckets import SCOPE, Check, Checks
from depmine.kernels.checks import Kernel
from depmine.operators.buckets import run_in_buckets
from depmine.operators.joins import Lookup
from depmine.operators.partitions import spread
from depmine.operators.prepared import PreparedTable
from depmine.operators.routes import (
    Route,
    repartition_route_rows,
    split_by_skew,
    is_hot,
)
from depmine.operators.skew import key_hash
from depmine.plans.candidates import Dependency, referenced_columns
from depmine.plans.pivots import Key, assign_pivots, add_lookahead_candidates
from depmine.sources.tables import create_literal_table

# A pivot is considered skewed if its most frequent value exceeds this fraction of the rows, even if it is not hot.
LOPSIDED_SHARE = 0.2

# Composite pivots need more shuffles than single columns. Use a column pair only if each column's fraction of hot rows
# exceeds this threshold and the pair's fraction is below it.
PAIRED_HOT_SHARE = 0.5

# Wider candidates multiply the hot rows, so lookahead is enabled only for pivots with less than this fraction of
# hot rows, or in a screening pass that skips them.
LOOK_AHEAD_HOT_SHARE = 0.01

# Up to this table size, shuffling extra rows or columns is faster than running another job to prune them.
SMALL_TABLE_BYTES = 32 << 20

# SQL expression for the hash that identifies a scope in lists, regardless of the scope's data type.
SCOPE_HASH = key_hash((SCOPE,))

# Maps tagged rows and a list of candidates to a result whose `candidate` column is an index into that list.
Aggregation = Callable[[DataFrame, Sequence[Dependency]], DataFrame]


def is_large(table: PreparedTable) -> bool:
    """Return whether the table is large enough to justify an extra job that reduces shuffle volume."""
    return table.skew.n_bytes > SMALL_TABLE_BYTES


class Pivot(NamedTuple):
    """A partition key of the prepared table and its assigned candidates, whose IDs start at `first`.

    A pivot with a `host` handles only the host's hot rows. The host handles all other rows.
    """

    key: Key
    candidates: list[Dependency]
    first: int
    host: Key = ()
    is_host: bool = False


class CheckPass:
    """A pass that checks the requested candidates and, where cheap, wider ones with up to `widen_to` LHS columns.

    Results identify a candidate by its index in `candidates`. A `fraction` below 1 makes this a screening pass, which
    samples that fraction of the groups and keeps each group intact. Screening can refute but not confirm a candidate.

    A `direct` pass skips bucketing and sends all rows to the aggregation. Use it when that only keeps a few groups.

    `settled` maps each candidate to the hashes of scopes that need no result. Rows in those scopes may be skipped.
    """

    def __init__(
        self,
        table: PreparedTable,
        requested: Iterable[Dependency],
        *,
        widen_to: int = 0,
        fraction: float = 1.0,
        direct: bool = False,
        settled: Mapping[Dependency, set[int]] | None = None,
    ) -> None:
        self.table = table
        self.candidates: list[Dependency] = []
        self.n_shuffles = 1.0
        self._settled = settled or {}
        self._fraction = fraction
        self._is_screen = fraction < 1
        self._is_direct = direct
        self._pivots: list[Pivot] = []
        self._inner: CheckPass | None = None

        requested = list(dict.fromkeys(requested))
        if direct:
            self.candidates = requested
            return
        if related := self._related(requested):
            self._inner = CheckPass(table.condensed, related, widen_to=widen_to)
            self.candidates += self._inner.candidates
            requested = sorted(set(requested) - set(related))
        self._skews = table.key_skews(
            pair for lhs, _ in requested for pair in self._pairs_to_try(lhs)
        )
        self.n_shuffles, plan = self._plan(requested)
        pivot_order = self._finest_first({key for _, key in plan})
        plan_keys = sorted(plan, key=lambda plan_key: pivot_order.index(plan_key[1]))
        lookahead_cols = {
            plan_key: self._affordable_columns(plan_key[1], plan[plan_key])
            for plan_key in plan_keys
        }
        hosts: dict[Key, Pivot] = {}
        for (host, key), candidates in add_lookahead_candidates(
            plan, lookahead_cols, widen_to
        ).items():
            pivot = Pivot(
                key, list(map(table.plain, candidates)), len(self.candidates), host
            )
            if host:
                hosts.setdefault(
                    host, Pivot(host, [], pivot.first, is_host=True)
                ).candidates.extend(pivot.candidates)
            self._pivots.append(pivot)
            self.candidates += candidates
        self._pivots += hosts.values()

    def run(
        self,
        kernel: Kernel,
        aggregation: Aggregation,
        columns: str = "",
        nested: bool = True,
    ) -> DataFrame:
        """Run `kernel` on each bucket and `aggregation` on the hot rows, and union the results.

        The kernel and the aggregation must be semantically equivalent. The output columns are candidate, scope (for a
        scoped table) and those in the `columns` DDL string. If `nested`, wider candidates are passed to the kernel as
        children of narrower ones instead of under their own LHS.
        """
        table = self.table
        scope_fields = [
            f"{key} {table.rows.schema[key].dataType.simpleString()}"
            for key in table.scope_keys
        ]
        ddl = ", ".join(filter(None, ["candidate int", *scope_fields, columns]))
        schema = StructType.fromDDL(ddl)
        if self._is_direct:
            return aggregation(
                spread(table.rows), list(map(table.plain, self.candidates))
            ).select(schema.names)

        df, bucket_routes, hot_routes = table.rows, [], {}
        for pivot in self._pivots:
            df, predicate = self._select(df, pivot.key)
            required_cols = list(
                dict.fromkeys(
                    [*table.scope_keys, *referenced_columns(pivot.candidates)]
                )
            )
            bucket_route, hot_route = self._divide(
                Route(pivot.key, predicate, required_cols, self._fraction), pivot
            )
            if bucket_route:
                bucket_routes.append(
                    (self._unsettled(bucket_route, pivot), self._checks(pivot, nested))
                )
            if hot_route:
                selects_all = (
                    not bucket_route and not self._is_screen and table.news is None
                )
                hot_routes.setdefault(
                    (pivot.host, None if selects_all else pivot.key), []
                ).append((hot_route, pivot))

        results = [
            hot_df.select(schema.names)
            for hot_df in self._aggregate(df, list(hot_routes.values()), aggregation)
        ]
        if self._inner:
            results.append(self._inner.run(kernel, aggregation, columns, nested))
        if bucket_routes:
            results.append(
                run_in_buckets(
                    df, bucket_routes, kernel, schema, table.merge, table.skew
                )
            )
        return (
            reduce(DataFrame.union, results)
            if results
            else create_literal_table(df.sparkSession, [], ddl)
        )

    def _related(self, requested: Sequence[Dependency]) -> list[Dependency]:
        """Return the candidates to check against the condensed table."""
        if (
            self._is_screen
            or self.table.scope_keys
            or not requested
            or not is_large(self.table)
        ):
            return []
        correlated_cols = set(self.table.family)
        return [
            candidate
            for candidate in requested
            if correlated_cols.issuperset(candidate.columns)
        ]

    def _plan(
        self, requested: Sequence[Dependency]
    ) -> tuple[float, dict[tuple[Key, Key], list[Dependency]]]:
        """Return the cost in full-table shuffles and the candidates for each (host, pivot), grouped by host."""
        by_pivot = assign_pivots(requested, self._suitable_pivots)
        baseline = len(by_pivot), {
            ((), key): candidates for key, candidates in by_pivot.items()
        }
        group_cols = {lhs: self._grouping_columns(lhs) for lhs, _ in requested}
        usage_counts = Counter(name for names in group_cols.values() for name in names)
        hosts = [
            name
            for name in sorted(usage_counts)
            if 0 < self._skews[name,].hot_share < PAIRED_HOT_SHARE
        ]
        if self._is_screen or len(by_pivot) < 2 or not hosts:
            return baseline

        host = max(hosts, key=usage_counts.get)
        sub_pivots = assign_pivots(
            [dep for dep in requested if host in group_cols[dep.lhs]],
            self._suitable_pivots,
        )
        cost, remaining_plan = self._plan(
            [dep for dep in requested if host not in group_cols[dep.lhs]]
        )
        cost += 1 + self._skews[host,].hot_share * len(sub_pivots)
        host_plan = {
            ((host,), key): candidates for key, candidates in sub_pivots.items()
        }
        return (cost, host_plan | remaining_plan) if cost < len(by_pivot) else baseline

    def _divide(self, route: Route, pivot: Pivot) -> tuple[Route | None, Route | None]:
        if host := pivot.host:
            route = route.where(
                is_hot(host, self._skews[host]), self._skews[host].hot_share
            )
        if host == route.pivot:
            return None, route
        return split_by_skew(
            route,
            self._skews[route.pivot],
            skip_listed=self._is_screen or pivot.is_host,
        )

    def _unsettled(self, route: Route, pivot: Pivot) -> Route:
        """Filter the route to exclude scopes in which none of the pivot's candidates needs a result."""
        candidates = self.candidates[pivot.first : pivot.first + len(pivot.candidates)]
        if scope_hashes := set.intersection(
            *[self._settled.get(candidate, set()) for candidate in candidates]
        ):
            return route.where(~expr(SCOPE_HASH).isin(sorted(scope_hashes)))
        return route

    def _aggregate(
        self,
        df: DataFrame,
        batches: Sequence[Sequence[tuple[Route, Pivot]]],
        aggregation: Aggregation,
    ) -> Iterator[DataFrame]:
        """Yield the results for hot rows. Pivots in a batch select the same rows and share one aggregation."""
        for batch in batches:
            route = batch[0][0]._replace(
                columns=sorted({name for route, _ in batch for name in route.columns})
            )
            ids, candidates = zip(
                *[
                    item
                    for _, pivot in batch
                    for item in enumerate(pivot.candidates, pivot.first)
                ]
            )
            route_df = repartition_route_rows(
                df, route, self.table.merge, self.table.skew, len(candidates)
            )
            yield aggregation(route_df, candidates).withColumn(
                "candidate", literal_at(ids, "int", "candidate")
            )

    def _grouping_columns(self, lhs: Sequence[str]) -> list[str]:
        return sorted(
            [*[self.table.left[name] for name in lhs], *self.table.implied_keys]
        )

    def _pairs_to_try(self, lhs: Sequence[str]) -> list[Key]:
        """Return LHS column pairs to try as composite pivots, or an empty list if one column is enough to bucket by."""
        names = self._grouping_columns(lhs)
        all_hot = all(
            self.table.skew.columns[name].hot_share > PAIRED_HOT_SHARE for name in names
        )
        return list(combinations(names, 2)) if all_hot else []

    def _suitable_pivots(self, lhs: Sequence[str]) -> list[Key]:
        def estimate_cost(key: Key) -> tuple:
            # Screening must sample from every scope, so avoid a pivot that would select only a few whole scopes.
            skew = self._skews[key]
            return (
                key == (SCOPE,) and self._is_screen,
                round(skew.hot_share, 2),
                skew.top_share > LOPSIDED_SHARE,
            )

        pairs = [
            pair
            for pair in self._pairs_to_try(lhs)
            if self._skews[pair].hot_share < PAIRED_HOT_SHARE
        ]
        keys = self._finest_first(
            pairs or [(name,) for name in self._grouping_columns(lhs)]
        )
        min_cost = min(map(estimate_cost, keys))
        return [key for key in keys if estimate_cost(key) == min_cost]

    def _affordable_columns(
        self, pivot: Key, candidates: Sequence[Dependency]
    ) -> list[str]:
        """Return the columns that a pivot may use for lookahead.

        In a large table, a pivot that needs few columns is restricted to those so that its rows still deduplicate well.
        """
        required_cols = referenced_columns(candidates)
        all_cols = list(self.table.left)
        if self._skews[pivot].hot_share >= (
            1 if self._is_screen else LOOK_AHEAD_HOT_SHARE
        ):
            return []
        return (
            all_cols
            if not is_large(self.table) or 2 * len(required_cols) > len(all_cols)
            else required_cols
        )

    def _finest_first(self, keys: Iterable[Key]) -> list[Key]:
        return sorted(keys, key=lambda key: (-self._skews[key].n_sampled_values, key))

    def _select(self, df: DataFrame, pivot: Key) -> tuple[DataFrame, Column]:
        """Return `df` with any required flag column, and the predicate that selects this pass's pivot values."""
        predicate = in_hash_slice(pivot, self._fraction)
        if self.table.news is not None and not self._is_screen and is_large(self.table):
            flag_col = "_".join([*pivot, "is_new"])
            new_keys = Lookup(
                self.table.news.selectExpr(*pivot, f"true AS {flag_col}").distinct(),
                list(pivot),
            )
            if new_keys.is_small():
                return new_keys.join(df, "left"), predicate & isnotnull(flag_col)
        return df, predicate

    def _checks(self, pivot: Pivot, nested: bool) -> Checks:
        """Build the pivot's checks. High-cardinality columns go first because they leave the fewest rows to recheck."""
        checks_by_lhs: dict[tuple[str, ...], list[Check]] = {}
        by_candidate: dict[Dependency, Check] = {}
        for index, candidate in sorted(
            enumerate(pivot.candidates, pivot.first), key=lambda item: len(item[1].lhs)
        ):
            names = [
                name
                for (name,) in self._finest_first((name,) for name in candidate.lhs)
            ]
            by_candidate[candidate] = check = Check(index, candidate.rhs, {})
            if added_cols := [
                name
                for name in names
                if nested and candidate.without_left(name) in by_candidate
            ]:
                by_candidate[candidate.without_left(added_cols[-1])].wider[
                    added_cols[-1]
                ] = check
            else:
                group_cols = tuple(
                    dict.fromkeys([*pivot.key, *self.table.implied_keys, *names])
                )
                checks_by_lhs.setdefault(group_cols, []).append(check)
        return checks_by_lhs
