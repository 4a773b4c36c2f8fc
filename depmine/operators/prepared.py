"""A normalized table for validating many candidate dependencies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from functools import cached_property
from itertools import combinations, compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, expr, to_json
from pyspark.sql.types import DoubleType, FloatType, NullType, StructField

from depmine.functions.columns import NESTED_TYPES, alias_columns, named, quoted
from depmine.functions.gauges import RangeMetric
from depmine.kernels.buckets import SCOPE, TAG
from depmine.operators.routes import merge_duplicate_rows, is_hot
from depmine.operators.skew import (
    ColumnSkew,
    TableSkew,
    estimate_key_skews,
    estimate_skew,
)
from depmine.plans.candidates import Dependency
from depmine.plans.pivots import Key
from depmine.sources.workspace import materialise

# A column set is coarse (low-cardinality) if it averages at least this many rows per distinct value.
COARSE_ROWS = 32

# A column is correlated with another if it has at most about this many distinct values per value of the other.
RELATED_VALUES = 4

# Maximum number of coarse columns compared pairwise for correlation, highest cardinality first.
MAX_COMPARED = 12


class PreparedTable:
    """The analyzed columns under internal aliases, normalized so that equal values are bitwise identical.

    The input is scanned several times, so pass a materialized table rather than one that is expensive to recompute.

    gauges      range metrics for the right-hand side (RHS) columns of delta checks
    scope       a column that splits the input into logical tables, which are checked independently in the same pass
    tag         a non-null integer or time column whose minimum is kept when duplicate rows are merged; if omitted,
                the tag is the row count
    news        a subset of the rows; checks may skip groups that contain none of them
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        *,
        gauges: Mapping[str, RangeMetric] | None = None,
        scope: str | None = None,
        tag: str | None = None,
        news: DataFrame | None = None,
    ) -> None:
        converted = {
            name: metric.converted
            for name, metric in (gauges or {}).items()
            if metric.converted is not None
        }
        if scope is not None and isinstance(df.schema[scope].dataType, NESTED_TYPES):
            raise ValueError(f"the scope column {scope!r} must have a simple type")
        self.left = {name: f"c{index}" for index, name in enumerate(columns)}
        self.right = {
            name: f"{alias}_right" if name in converted else alias
            for name, alias in self.left.items()
        }
        self.scope_keys = [] if scope is None else [SCOPE]
        self.implied_keys = self.scope_keys
        self.merge = "sum" if tag is None else "min"

        exprs = {
            alias: _normalize_for_grouping(df.schema[name])
            for name, alias in self.left.items()
        }
        exprs |= {self.right[name]: value for name, value in converted.items()}
        exprs |= {
            key: _normalize_for_grouping(df.schema[scope]) for key in self.scope_keys
        }
        exprs[TAG] = expr("1L") if tag is None else named(tag)
        projection = alias_columns(exprs)
        self.rows = df.select(projection)
        self.news = None if news is None else news.select(projection)
        self._pair_skews: dict[Key, ColumnSkew] = {}

    @cached_property
    def skew(self) -> TableSkew:
        """Size and skew estimates for choosing pivots and sizing buckets."""
        return estimate_skew(self.rows, self.rows.drop(TAG).columns)

    def key_skews(self, pairs: Iterable[Key]) -> dict[Key, ColumnSkew]:
        """Return the skew of every column and of the given column pairs. Pair estimates are cached."""
        if missing := sorted(set(pairs) - self._pair_skews.keys()):
            self._pair_skews |= estimate_key_skews(self.rows, missing)
        return {
            (name,): skew for name, skew in self.skew.columns.items()
        } | self._pair_skews

    @cached_property
    def family(self) -> list[str]:
        """Correlated columns, such as a device and its address, with far fewer distinct combinations than rows.

        This is the largest such set found in the sample, or empty if there is none.
        """
        max_distinct = self.skew.n_rows / COARSE_ROWS
        counts = {name: self.skew.columns[name].n_values for name in self.left.values()}
        coarse_cols = sorted(
            (name for name in counts if counts[name] < max_distinct), key=counts.get
        )[-MAX_COMPARED:]
        pairs = list(combinations(sorted(coarse_cols), 2))
        skews, families = self.key_skews(pairs), set()
        for col in coarse_cols:
            correlated = [
                pair
                for pair in pairs
                if col in pair and skews[pair].n_values <= RELATED_VALUES * counts[col]
            ]
            families.add(tuple(sorted(set().union(*correlated))))
        families = sorted(families - {()})
        skews = self.key_skews(families)
        largest = max(
            (names for names in families if skews[names].n_values < max_distinct),
            key=len,
            default=(),
        )
        return [name for name, alias in self.left.items() if alias in largest]

    @cached_property
    def condensed(self) -> PreparedTable:
        """The table projected onto the `family` columns, with duplicate rows merged."""
        aliases = sorted(
            {side[name] for name in self.family for side in (self.left, self.right)}
        )
        return self.summarised(
            merge_duplicate_rows(
                self.rows.select(*self.scope_keys, *aliases, TAG), self.merge
            ),
            self.family,
        )

    def summarised(self, df: DataFrame, columns: Sequence[str]) -> PreparedTable:
        """Materialize pre-aggregated prepared rows and return them as a table over the given columns."""
        table = copy(self)
        table.rows, table.news, table.family, table._pair_skews = (
            materialise(df),
            None,
            [],
            {},
        )
        table.left, table.right = (
            {name: side[name] for name in columns} for side in (self.left, self.right)
        )
        table.skew = estimate_skew(table.rows, table.rows.drop(TAG).columns)
        return table

    def part(self, df: DataFrame) -> PreparedTable:
        """Return a table over a subset of the prepared rows, with cached estimates cleared."""
        table = copy(self)
        table.rows, table._pair_skews = df, {}
        for cached_attr in ("skew", "family", "condensed"):
            vars(table).pop(cached_attr, None)
        return table

    def pooled(self, scope: str) -> PreparedTable:
        """Return a copy that groups by the scope only when a left-hand side includes it explicitly."""
        table = copy(self)
        table.left, table.implied_keys = self.left | {scope: SCOPE}, []
        return table

    def split_hot_scopes(self) -> list[PreparedTable]:
        """Split into scopes that fit in a bucket and hot scopes. Return just this table if it has only one kind."""
        n_rows, n_bytes, column_skews = self.skew
        scope_skew = column_skews[SCOPE]
        if not 0 < scope_skew.hot_share < 1:
            return [self]
        in_hot_scope = is_hot((SCOPE,), scope_skew)
        cold_share = 1 - scope_skew.hot_share
        cold_table = self.part(self.rows.where(~in_hot_scope))
        uniform = ColumnSkew(
            n_sampled_values=scope_skew.n_sampled_values, n_values=scope_skew.n_values
        )
        cold_table.skew = TableSkew(
            round(n_rows * cold_share),
            round(n_bytes * cold_share),
            column_skews | {SCOPE: uniform},
        )
        return [cold_table, self.part(self.rows.where(in_hot_scope))]

    def constant_columns(self) -> set[str]:
        """Return columns that are constant and non-null per scope. Fully scans those the sample cannot rule out."""
        counts = {
            alias: skew.n_sampled_values for alias, skew in self.skew.columns.items()
        }
        to_check = {
            name: alias
            for name, alias in self.left.items()
            if counts[alias] <= counts[SCOPE]
        }
        if not to_check:
            return set()
        checks = [
            f"min({name}) <=> max({name}) AND count({name}) = count(*) AS {name}"
            for name in to_check.values()
        ]
        per_scope_df = self.rows.groupBy(SCOPE).agg(*map(expr, checks))
        return set(
            compress(
                to_check, per_scope_df.agg(*map(bool_and, to_check.values())).first()
            )
        )

    def plain(self, candidate: Dependency) -> Dependency:
        """Translate a candidate's column names to the internal aliases used in `rows`."""
        return Dependency.of(
            [self.left[name] for name in candidate.lhs], self.right[candidate.rhs]
        )


def _normalize_for_grouping(field: StructField) -> Column:
    """Normalize a grouping column. Spark equates -0.0 with 0.0 and NaN with NaN, but Arrow compares bitwise."""
    name = quoted(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        sql_type = field.dataType.simpleString()
        return expr(f"nanvl({name} + {sql_type}(0), {sql_type}('NaN'))")
    if isinstance(field.dataType, NESTED_TYPES):
        micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
        return to_json(
            name,
            {
                "timestampFormat": f"{micros_format}XXX",
                "timestampNTZFormat": micros_format,
            },
        )
    return expr(f"string({name})" if isinstance(field.dataType, NullType) else name)
