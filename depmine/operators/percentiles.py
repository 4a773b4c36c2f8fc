"""Compute exact percentiles for columns of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from depmine.functions.columns import named
from depmine.sources.workspace import materialise


def nearest_rank_percentile(df: DataFrame, column: str, percent: int) -> float | None:
    """Return the value at ascending rank ceil(n * percent / 100) among the n non-null values, or None if n is 0.

    Spark's built-in exact percentile collects all distinct values in a single task. This function range-partitions
    them instead, uses the partition sizes to locate the target rank, and searches only that partition.
    """
    counts_df = (
        df.select(named(column).alias("value")).dropna().groupBy("value").count()
    )
    ranges_df = materialise(
        counts_df.repartitionByRange("value").withColumn("part", spark_partition_id())
    )
    partition_sizes = sorted(ranges_df.groupBy("part").sum("count").collect())
    rank = (sum(size for _, size in partition_sizes) * percent + 99) // 100
    for partition_id, size in partition_sizes:
        if rank <= size:
            cumulative_count = F.sum("count").over(
                Window.partitionBy("part").orderBy("value")
            )
            partition_df = ranges_df.where(col("part") == partition_id).withColumn(
                "reached", cumulative_count
            )
            return (
                partition_df.where(col("reached") >= rank)
                .agg(F.min("value"))
                .first()[0]
            )
        rank -= size
    return None
