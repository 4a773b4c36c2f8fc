"""Split each key's history into periods with a constant value (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit, max_by, min_by

from depmine.functions.columns import all_not_null, quoted
from depmine.operators.joins import attach
from depmine.sources.workspace import materialise


def value_periods(
    df: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return the maximal runs of equal values per key, ordering rows by time, then value. Rows with nulls are ignored.

    Columns: <key_col>, period_no, <value_col>, first_ts, last_ts, n_rows.

    To avoid sorting a key's full history in one task, runs are computed within each day. Only the daily summaries are
    then sorted, to number the runs and merge those that continue past midnight.
    """
    rows = (
        df.where(all_not_null([key_col, time_col, value_col]))
        .select(*map(quoted, [key_col, time_col, value_col]))
        .toDF("key", "time", "value")
    )
    runs = materialise(_daily_runs(rows.withColumn("day", col("time").cast("date"))))
    daily_stats = runs.groupBy("key", "day").agg(
        count("*").alias("n_runs"),
        min_by("value", "run").alias("first_value"),
        max_by("value", "run").alias("last_value"),
    )
    key_window = Window.partitionBy("key").orderBy("day")
    continues_run = (
        col("first_value").eqNullSafe(lag("last_value").over(key_window)).cast("int")
    )
    start_counts = daily_stats.withColumn("n_started", col("n_runs") - continues_run)
    offsets = start_counts.select(
        "key",
        "day",
        (F.sum("n_started").over(key_window) - col("n_runs")).alias("offset"),
    )

    # Runs per day are bounded by the distinct (time, value) pairs, so even a hot key does not skew this join.
    runs_with_offsets = runs.join(offsets.hint("merge"), ["key", "day"])
    periods = runs_with_offsets.groupBy("key", expr("run + offset"), "value")
    summary = periods.agg(F.min("first_ts"), F.max("last_ts"), F.sum("n_rows"))
    return summary.toDF(
        key_col, "period_no", value_col, "first_ts", "last_ts", "n_rows"
    )


def _daily_runs(df: DataFrame) -> DataFrame:
    """Compute runs per key and day. A single-value day is one run, so only the few others are shuffled and sorted."""
    agg_exprs = [
        "min(value) AS value",
        "min(time) AS first_ts",
        "max(time) AS last_ts",
        "count(*) AS n_rows",
    ]
    daily_stats = df.groupBy("key", "day").agg(
        *map(expr, agg_exprs), expr("min(value) < max(value) AS changes")
    )
    daily_stats = materialise(daily_stats)
    single_run_days = (
        daily_stats.where("NOT changes").drop("changes").withColumn("run", lit(1))
    )
    multi_run_rows = attach(
        df,
        daily_stats.where("changes").select("key", "day"),
        ["key", "day"],
        "left_semi",
    )
    return single_run_days.unionByName(_sorted_runs(multi_run_rows))


def _sorted_runs(df: DataFrame) -> DataFrame:
    counts = df.groupBy("key", "day", "time", "value").count()
    day_window = Window.partitionBy("key", "day").orderBy("time", "value")
    flagged = counts.withColumn(
        "starts", ~col("value").eqNullSafe(lag("value").over(day_window))
    )
    numbered = flagged.withColumn(
        "run",
        count_if("starts").over(day_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return numbered.groupBy("key", "day", "run", "value").agg(
        F.min("time").alias("first_ts"),
        F.max("time").alias("last_ts"),
        F.sum("count").alias("n_rows"),
    )
