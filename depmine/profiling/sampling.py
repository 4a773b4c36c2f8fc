"""Deterministic sampling for trial runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from depmine.functions.columns import in_hash_slice, named, quoted
from depmine.operators.partitions import is_small
from depmine.sources.workspace import materialise

TRIAL_ROWS = 10_000


def first_rows_by_index(
    df: DataFrame, index: str, n_rows: int = TRIAL_ROWS
) -> DataFrame:
    """Return the first `n_rows` rows ordered by a unique, non-null column. Deterministic, unlike a bare limit."""
    if not is_small(df) and (bound := _upper_bound(df, index, n_rows)) is not None:
        df = df.where(named(index) <= bound)
    return df.orderBy(quoted(index)).limit(n_rows)


def sample_groups(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample approximately `fraction` of the groups, keeping all rows of each.

    Selection depends only on the group key and the seed, so it needs no shuffle and is stable as new rows arrive.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    return df.where(in_hash_slice(keys, fraction, seed))


def _upper_bound(df: DataFrame, index: str, n_rows: int) -> object:
    """Return an upper bound on the `n_rows` smallest index values, or None if none is found. Reads only the index.

    Without a bound, every partition would read all columns and send its own first rows to one task. For sorted data,
    a single partition's maximum gives a tight bound; for shuffled data, the minimums of many partitions do.
    """
    agg_exprs = (
        F.min(quoted(index)).alias("low"),
        F.max(quoted(index)).alias("high"),
        count("*").alias("n"),
    )
    partition_stats_df = materialise(df.groupBy(spark_partition_id()).agg(*agg_exprs))
    partition_max_df = partition_stats_df.where(col("n") >= n_rows).select("high")
    nth_min_df = (
        partition_stats_df.select("low").orderBy("low").offset(n_rows - 1).limit(1)
    )
    return partition_max_df.union(nth_min_df).agg(F.min("high")).collect()[0][0]
