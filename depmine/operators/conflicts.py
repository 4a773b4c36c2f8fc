"""Find conflicts: pairs of rows that refute an exact or delta dependency."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from depmine.criteria import Delta, Exact
from depmine.functions.columns import alias_columns
from depmine.kernels import checks, neighbours
from depmine.kernels.buckets import TAG
from depmine.kernels.scales import Comparison
from depmine.operators.grouping_sets import (
    group_by_sets,
    grouping_set_key,
    explode_by_candidate,
    sides_and_targets,
    drop_null_keys,
)
from depmine.operators.passes import CheckPass
from depmine.operators.prepared import PreparedTable
from depmine.plans.candidates import Dependency
from depmine.plans.frontier import Refutation
from depmine.session import run_concurrently

# Screening takes the first rows of each partition, where near-duplicates are adjacent, then samples a fraction of the
# remaining rows, up to twice SCREENED_HEAD rows in total.
SCREENED_HEAD = 30_000
SCREENED_SHARE = 1 / 32

# Maximum number of agree sets returned by screening, largest first. The full check catches what the rest would refute.
MOST_AGREEMENTS = 20_000


class ConflictFinder:
    """Find conflicting rows in a table. `targets` lists the RHS columns that the criterion allows.

    If a unique integer `row_id` column is given, each refutation includes the IDs of its two rows. See PreparedTable
    for `scope` and `news`.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        criterion: Exact | Delta,
        *,
        row_id: str | None = None,
        scope: str | None = None,
        news: DataFrame | None = None,
    ) -> None:
        gauges = {} if isinstance(criterion, Exact) else criterion.gauges(df)
        gauges = {name: gauges[name] for name in columns if name in gauges}
        if any(gauge.strict and gauge.tolerance == 0 for gauge in gauges.values()):
            raise ValueError(
                "no range is below a tolerance of 0; times and strict checks need a positive one"
            )

        self.table = PreparedTable(
            df, columns, gauges=gauges, scope=scope, tag=row_id, news=news
        )
        self.targets = list(columns if isinstance(criterion, Exact) else gauges)
        self._has_ids = row_id is not None
        self._lone_nulls = criterion == Exact("complete")
        self._gauges = {self.table.right[name]: gauge for name, gauge in gauges.items()}
        if isinstance(criterion, Exact):
            self._comparisons = dict.fromkeys(
                self.table.right.values(), Comparison(criterion.nulls != "value")
            )
        else:
            self._comparisons = {
                rhs: Comparison(True, g.limit, g.strict)
                for rhs, g in self._gauges.items()
            }

    def screen(self) -> list[Refutation]:
        """Find conflicts in a sample of each partition. This prunes most candidates without shuffling input rows."""
        # The low 33 bits of this ID hold the row index within the partition.
        row_index = f"monotonically_increasing_id() % {1 << 33}"
        sampled_df = self.table.rows.where(
            f"{row_index} < {SCREENED_HEAD} OR rand(0) < {SCREENED_SHARE}"
        )
        capped_df = sampled_df.where(f"{row_index} < {2 * SCREENED_HEAD}")
        kernel = partial(
            self._bound(neighbours.agreements), columns=list(self.table.left.values())
        )
        pairs_df = capped_df.mapInArrow(
            kernel, "rhs string, agree string, row_a bigint, row_b bigint"
        )
        deduped_df = pairs_df.groupBy("rhs", "agree").agg(
            expr("min(struct(row_a, row_b)) AS rows")
        )
        largest_df = deduped_df.orderBy(length("agree").desc(), "rhs", "agree").limit(
            MOST_AGREEMENTS
        )
        target_by_alias = {self.table.right[name]: name for name in self.targets}
        # The next pass needs the table's skew statistics, so estimate them concurrently.
        conflicts, _ = run_concurrently(
            pairs_df.sparkSession, [largest_df.collect, lambda: self.table.skew]
        )
        return [self._refutation(row, target_by_alias[row.rhs]) for row in conflicts]

    def refutations(self, check_pass: CheckPass) -> dict[Dependency, Refutation]:
        """Return one conflict for each candidate that fails the pass. All other candidates hold."""
        kernel = self._bound(checks.refutations)
        pairs_df = check_pass.run(
            kernel, self._violating_groups, "agree string, row_a bigint, row_b bigint"
        )
        largest_agree_set = expr(
            "max(struct(length(agree), agree, struct(row_a, row_b) AS rows))"
        )
        conflicts = {}
        for candidate_id, pair in (
            pairs_df.groupBy("candidate").agg(largest_agree_set).collect()
        ):
            candidate = check_pass.candidates[candidate_id]
            conflicts[candidate] = self._refutation(pair, candidate.rhs, candidate.lhs)
        return conflicts

    def failures(self, check_pass: CheckPass) -> DataFrame:
        """Return the scopes in which each candidate fails as (candidate, scope) rows, possibly with duplicates.

        In a pooled table, the scope value is only meaningful for candidates that reference the scope column.
        """
        aggregation = partial(
            self._violating_groups, pooled=not check_pass.table.implied_keys
        )
        return check_pass.run(self._bound(checks.failures), aggregation)

    def _bound(self, kernel: Callable) -> Callable:
        return partial(
            kernel, comparisons=self._comparisons, lone_nulls=self._lone_nulls
        )

    def _refutation(self, pair: Row, rhs: str, lhs: Sequence[str] = ()) -> Refutation:
        agree_aliases = pair.agree.split(",")
        agree_set = frozenset(
            name
            for name, alias in self.table.left.items()
            if alias in agree_aliases or name in lhs
        )
        return Refutation(agree_set, rhs, (min(pair.rows), max(pair.rows)))

    def _violating_groups(
        self, df: DataFrame, candidates: Sequence[Dependency], pooled: bool = False
    ) -> DataFrame:
        """Find violating groups. Only min and max matter, so one aggregation per LHS covers all its RHS columns."""
        lhs_sets, targets = sides_and_targets(candidates)
        rhs_stats = array(*map(self._facts, targets)).alias("facts")
        keys = [
            grouping_set_key(key, lhs_sets) if pooled else key
            for key in self.table.scope_keys
        ]
        groups_df = (
            group_by_sets(df, lhs_sets, keys)
            .agg(rhs_stats, count("*").alias("n"))
            .where("n > 1")
        )
        if self._lone_nulls:
            groups_df = drop_null_keys(groups_df, lhs_sets)
        agree_sets_df = groups_df.withColumn(
            "agree", concat_ws(",", "facts.name_if_constant")
        )
        violations_df = explode_by_candidate(agree_sets_df, candidates, "facts").where(
            "facts.violates"
        )
        return violations_df.select(
            "candidate", *self.table.scope_keys, "agree", "facts.row_a", "facts.row_b"
        )

    def _facts(self, rhs: str) -> Column:
        """Summarise an RHS column per group: whether it conflicts, whether it is constant, and its min and max rows."""
        value = sort_key = col(rhs)
        if gauge := self._gauges.get(rhs):
            value = sort_key = gauge.usable(value)
            violates = gauge.violates(F.min(value), F.max(value))
        else:
            violates = F.min(value) < F.max(value)
        if not self._comparisons[rhs].ignore_nulls:
            violates |= count(value).between(1, count("*") - 1)
            sort_key = struct(value)
        id_a, id_b = (
            agg_func(TAG, sort_key) if self._has_ids else lit(0)
            for agg_func in (min_by, max_by)
        )
        name = when((F.min(value) == F.max(value)) & (count(value) == count("*")), rhs)
        return struct(
            *alias_columns(
                {
                    "violates": violates,
                    "name_if_constant": name,
                    "row_a": id_a,
                    "row_b": id_b,
                }
            )
        )
