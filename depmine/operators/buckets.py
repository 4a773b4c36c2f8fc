"""Hash-partition rows into size-bounded buckets, once per pivot, and apply a kernel to each bucket."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from depmine.kernels.buckets import TAG, Bucket, Checks
from depmine.kernels.checks import Kernel, tabulate
from depmine.operators.routes import Route, merge_duplicate_rows, replicate_per_route
from depmine.operators.skew import TableSkew, key_hash
from depmine.session import core_count, max_bypass_merge_partitions

BUCKET_BYTES = 8 << 20
BUCKETS_PER_TASK = 8

# Routes share a scan and a shuffle until they need this fraction of the bypass-merge shuffle partition limit.
SHARED_WIDTH = 1 / 4

# A task may process up to this multiple of BUCKETS_PER_TASK if that keeps the shuffle within the bypass-merge limit.
MOST_STRETCH = 3


def run_in_buckets(
    df: DataFrame,
    route_checks: Sequence[tuple[Route, Checks]],
    kernel: Kernel,
    schema: StructType,
    tag_agg: str,
    skew: TableSkew,
) -> DataFrame:
    """Run the kernel on each route's checks and return its output records.

    The routes must not select any hot pivot values. Routes with only low-cardinality columns are deduplicated first,
    with their tags aggregated by `tag_agg`. Small routes share a scan. Large routes are scanned separately, because
    replicating a task's rows for all of them would cause a spill.
    """
    max_bytes = (
        max_bypass_merge_partitions(df.sparkSession)
        * SHARED_WIDTH
        * BUCKETS_PER_TASK
        * BUCKET_BYTES
    )
    batches: list[list[tuple[Route, Checks]]] = []
    for route, checks in sorted(route_checks, key=lambda item: item[0].share):
        if (
            not batches
            or (route.share + sum(other.share for other, _ in batches[-1]))
            * skew.n_bytes
            > max_bytes
        ):
            batches.append([])
        batches[-1].append((route, checks))
    return reduce(
        DataFrame.union,
        [_run_in_shared_shuffle(df, b, kernel, schema, tag_agg, skew) for b in batches],
    )


def group_by_bucket(df: DataFrame, bucket: Column, n_buckets: int) -> GroupedData:
    """Group rows by a `bucket` ID in [0, n_buckets). The ID is recomputed after the shuffle to avoid shuffling it."""
    spark = df.sparkSession
    n_tasks = math.ceil(n_buckets / BUCKETS_PER_TASK)
    if n_tasks <= MOST_STRETCH * max_bypass_merge_partitions(spark):
        n_tasks = min(n_tasks, max_bypass_merge_partitions(spark))
    return (
        df.repartitionById(max(core_count(spark), n_tasks), bucket)
        .withColumn("bucket", bucket)
        .groupBy("bucket")
    )


def bucket_count(n_bytes: float, min_buckets: float) -> int:
    """Return the number of buckets needed for `n_bytes` of data, but at least `min_buckets`."""
    return math.ceil(max(min_buckets, n_bytes / BUCKET_BYTES))


def _run_in_shared_shuffle(
    df: DataFrame,
    route_checks: Sequence[tuple[Route, Checks]],
    kernel: Kernel,
    schema: StructType,
    tag_agg: str,
    skew: TableSkew,
) -> DataFrame:
    routes = [route for route, _ in route_checks]
    n_cores = core_count(df.sparkSession)
    n_buckets = [
        bucket_count(skew.n_bytes * route.share, n_cores / len(route_checks))
        for route in routes
    ]
    offsets = list(accumulate(n_buckets, initial=0))
    route_specs = [(route.columns, checks) for route, checks in route_checks]
    arrow_schema = to_arrow_schema(schema)

    def process_bucket(bucket_rows: pa.Table) -> pa.Table:
        columns, checks = route_specs[bucket_rows["route"][0].as_py()]
        bucket = Bucket(bucket_rows.select([*columns, TAG]))
        return tabulate(kernel(bucket, checks), bucket, arrow_schema)

    low_cardinality = {
        route_id: route
        for route_id, route in enumerate(routes)
        if skew.is_repetitive(route.columns)
    }
    high_cardinality = {
        route_id: route
        for route_id, route in enumerate(routes)
        if route_id not in low_cardinality
    }
    route_dfs = [replicate_per_route(df, high_cardinality)] if high_cardinality else []
    route_dfs += (
        [merge_duplicate_rows(replicate_per_route(df, low_cardinality), tag_agg)]
        if low_cardinality
        else []
    )
    routed_df = reduce(
        lambda acc, x: acc.unionByName(x, allowMissingColumns=True), route_dfs
    )

    cases = [
        f"WHEN {i} THEN {offsets[i]} + pmod({key_hash(r.pivot)}, {n_buckets[i]})"
        for i, r in enumerate(routes)
    ]
    return group_by_bucket(
        routed_df, expr(f"int(CASE route {' '.join(cases)} END)"), offsets[-1]
    ).applyInArrow(process_bucket, schema)
