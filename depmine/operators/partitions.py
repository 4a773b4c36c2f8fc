"""Repartitioning helpers that ensure enough parallelism before operations that multiply rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from depmine.functions.columns import quoted
from depmine.session import core_count, max_shuffle_partitions
from depmine.sources.workspace import estimated_bytes

# Spark reads files in splits of at least 4 MB, so a table below this size per core leaves most cores idle.
BYTES_PER_CORE = 1 << 20

WEIGHT = "_weight"


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer estimates `df` to be too small to use all cores. Use for performance tuning only."""
    return estimated_bytes(df) < core_count(df.sparkSession) * BYTES_PER_CORE


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. Return a large one unchanged."""
    return df.repartition(core_count(df.sparkSession)) if is_small(df) else df


def task_count(df: DataFrame) -> int:
    """Return a task count for compute-heavy rows, where Spark's size-based partitioning would use too few tasks."""
    return (
        core_count(df.sparkSession)
        if is_small(df)
        else max_shuffle_partitions(df.sparkSession)
    )


def deduplicate_with_weights(df: DataFrame) -> DataFrame:
    """Deduplicate rows and store their counts in WEIGHT, so that downstream work scales with the distinct rows."""
    weighted_df = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(WEIGHT))
    return weighted_df.repartition(task_count(df))
