"""Route each pivot's rows to buckets or to native Spark aggregation, and repartition the rows for the latter."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, spark_partition_id, when

from depmine.kernels.buckets import TAG
from depmine.operators.skew import ColumnSkew, TableSkew, key_hash
from depmine.plans.pivots import Key
from depmine.session import max_shuffle_partitions

# Approximate maximum number of groups per task when aggregating hot-key rows.
GROUPS_PER_TASK = 1_000_000


class Route(NamedTuple):
    """The row filter and columns for one pivot's candidates. `share` is the estimated fraction of rows selected."""

    pivot: Key
    selected: Column
    columns: list[str]
    share: float

    def where(self, condition: Column, selectivity: float = 1.0) -> Route:
        """Return this route with an extra filter that matches at most about `selectivity` of the whole table."""
        return self._replace(
            selected=self.selected & condition, share=min(self.share, selectivity)
        )


def is_hot(key: Key, skew: ColumnSkew) -> Column:
    """Return a predicate matching rows whose key hash is in `skew.hot_hashes`, which must not be empty."""
    return expr(
        f"{key_hash(key)} IN ({', '.join(f'{value}L' for value in skew.hot_hashes)})"
    )


def split_by_skew(
    route: Route, skew: ColumnSkew, skip_listed: bool
) -> tuple[Route | None, Route | None]:
    """Split into a bucketed route and a hot-key route, each None if empty. Screening may skip the listed hot keys."""
    if not skew.hot_hashes:
        return route, None
    is_listed = is_hot(route.pivot, skew)
    if skew.hot_share < 1:
        return route.where(~is_listed), (
            None if skip_listed else route.where(is_listed, skew.hot_share)
        )
    return None, route.where(~is_listed) if skip_listed else route


def replicate_per_route(df: DataFrame, routes: Mapping[int, Route]) -> DataFrame:
    """Emit each row once per matching route, with the route ID in `route` and unneeded columns set to null."""
    matched_route = explode(
        array(*[when(route.selected, route_id) for route_id, route in routes.items()])
    )
    exprs = []
    for name in sorted({name for route in routes.values() for name in route.columns}):
        route_ids = [
            str(route_id) for route_id, route in routes.items() if name in route.columns
        ]
        masked = f"if(route IN ({', '.join(route_ids)}), {name}, NULL) AS {name}"
        exprs.append(name if len(route_ids) == len(routes) else masked)
    return (
        df.withColumn("route", matched_route)
        .where("route IS NOT NULL")
        .selectExpr("route", *exprs, TAG)
    )


def merge_duplicate_rows(df: DataFrame, tag_agg: str) -> DataFrame:
    """Deduplicate rows, combining their tags with the SQL aggregate function `tag_agg`."""
    return df.groupBy(df.drop(TAG).columns).agg(expr(f"{tag_agg}({TAG}) AS {TAG}"))


def repartition_route_rows(
    df: DataFrame, route: Route, tag_agg: str, skew: TableSkew, n_sets: int
) -> DataFrame:
    """Repartition a route's rows so that partition sizes stay bounded after grouping-set expansion."""
    route_df = df.where(route.selected).select(*route.columns, TAG)
    n_tasks = max_shuffle_partitions(df.sparkSession)
    max_rows = min(
        skew.n_rows * route.share,
        math.prod(skew.columns[name].n_values for name in route.columns),
    )
    n_tasks = max(n_tasks, math.ceil(max_rows * n_sets / GROUPS_PER_TASK))
    if skew.is_repetitive(route.columns):
        return merge_duplicate_rows(route_df, tag_agg).repartition(n_tasks)
    # Duplicates are rare, so deduplicating is not worth a shuffle. The grouping sets merge them anyway.
    return route_df.repartition(n_tasks, spark_partition_id(), *route.columns)
