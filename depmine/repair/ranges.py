"""Find the value ranges that retain the most rows while satisfying a delta dependency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from depmine.criteria import DEFAULT_TOLERANCE
from depmine.functions.columns import named, quoted
from depmine.functions.numbers import as_decimal, finite_or_null


def find_densest_ranges(
    df: DataFrame, lhs: Sequence[str], rhs: str, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """For each group whose spread exceeds `tolerance`, return the range within tolerance that has the most rows.

    Columns: <lhs>, low, high, n_kept, n_dropped. Ties are broken by the lowest range. The `rhs` doubles are compared as
    decimals, and rows with a null or non-finite value are ignored. Only each group's distinct values are sorted, and
    running totals are used instead of a sliding-window sum.
    """
    keys = list(map(quoted, lhs))
    finite_rows = df.select(*keys, finite_or_null(named(rhs)).alias("_value")).where(
        "_value IS NOT NULL"
    )
    counts = finite_rows.groupBy(*keys, "_value").agg(count("*").alias("_n"))

    # A value that overflows the decimal type is far from all others. It sorts first and forms its own range.
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY _exact RANGE BETWEEN UNBOUNDED PRECEDING AND"
    tolerance_window = f"{window_prefix} {tolerance!r}BD FOLLOWING"
    ranges = counts.withColumn("_exact", as_decimal(col("_value"))).selectExpr(
        *keys,
        "_n",
        "_value AS low",
        f"coalesce(max(if(_exact IS NULL, NULL, _value)) OVER ({tolerance_window}), _value) AS high",
        f"sum(_n) OVER ({tolerance_window}) - sum(_n) OVER ({window_prefix} CURRENT ROW) + _n AS n_kept",
    )
    best_range = expr("min(struct(-n_kept, low, high, n_kept))")
    groups = ranges.groupBy(*keys).agg(best_range.alias("best"), F.sum("_n").alias("n"))
    densest_ranges = groups.selectExpr(
        *keys, "best.low", "best.high", "best.n_kept", "n - best.n_kept AS n_dropped"
    )
    return densest_ranges.where("n_dropped > 0")
