"""Learn a tolerance per key from the distribution of its hourly value ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, lit, when

from depmine.functions.columns import named, all_not_null, quoted
from depmine.functions.numbers import decimal_range, finite_or_null
from depmine.functions.times import hour_start
from depmine.operators.percentiles import nearest_rank_percentile
from depmine.sources.workspace import materialise


def compute_hourly_ranges(
    df: DataFrame, key_col: str, time_col: str, measure_col: str
) -> DataFrame:
    """Return a measure's decimal range for each key and hour with at least two finite values (<key_col>, hour, spread)."""
    value = finite_or_null(named(measure_col))
    valid_df = df.where(all_not_null([key_col, time_col]) & value.isNotNull())
    hourly_groups = valid_df.groupBy(
        quoted(key_col), hour_start(named(time_col)).alias("hour")
    )
    bounds_df = hourly_groups.agg(
        F.min(value).alias("low"), F.max(value).alias("high"), count("*").alias("n")
    ).where("n >= 2")
    return bounds_df.select(
        quoted(key_col), "hour", decimal_range(col("low"), col("high")).alias("spread")
    )


def learn_thresholds(
    ranges_df: DataFrame,
    key_col: str,
    is_train: Column,
    percentile: int = 95,
    min_hours: int = 20,
) -> DataFrame:
    """Learn a threshold per key and count the test hours above it (<key_col>, n_train, learned_delta, n_test, n_over).

    The threshold is a nearest-rank percentile of the key's training ranges, or the global one if it has fewer than
    `min_hours`. A key has at most one row per calendar hour, so window partitions stay small even for hot keys.
    """
    hourly_df = materialise(
        ranges_df.select(quoted(key_col), "spread", is_train.alias("trains"))
    )
    global_threshold = lit(
        nearest_rank_percentile(hourly_df.where("trains"), "spread", percentile)
    ).cast("double")

    key_window = Window.partitionBy(quoted(key_col))
    row_number = F.row_number().over(key_window.orderBy(desc("trains"), "spread"))
    ranked_df = hourly_df.withColumns(
        {"position": row_number, "n_train": count_if("trains").over(key_window)}
    )
    is_percentile_row = expr(
        f"n_train >= {min_hours} AND position = (n_train * {percentile} + 99) div 100"
    )
    thresholds_df = ranked_df.withColumn(
        "learned",
        coalesce(
            F.max(when(is_percentile_row, col("spread"))).over(key_window),
            global_threshold,
        ),
    )
    return thresholds_df.groupBy(quoted(key_col)).agg(
        expr("count_if(trains) AS n_train"),
        expr("max(learned) AS learned_delta"),
        expr("count_if(NOT trains) AS n_test"),
        expr("count_if(NOT trains AND spread > learned) AS n_over"),
    )
