"""Check a single dependency and find the groups that violate it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from depmine.criteria import DEFAULT_SHARE, DEFAULT_TOLERANCE, Delta, Exact
from depmine.functions.columns import named, all_not_null, quoted


def check(
    df: DataFrame, lhs: Sequence[str], rhs: str, criterion: Exact = Exact()
) -> DataFrame:
    """Check an exact dependency and return one summary row (n_rows, n_groups, n_violating, max_values, holds).

    The counts exclude rows filtered out by the criterion's null policy.
    """
    required_cols = {"value": [], "ignore": [rhs], "complete": [*lhs, rhs]}[
        criterion.nulls
    ]
    counts = count_rhs_values(df.where(all_not_null(required_cols)), lhs, rhs)
    groups = counts.groupBy(*map(quoted, lhs)).agg(
        F.sum("_n").alias("_n"), count("*").alias("_values")
    )
    return groups.selectExpr(
        "coalesce(sum(_n), 0) AS n_rows",
        "count(*) AS n_groups",
        "count_if(_values > 1) AS n_violating",
        "coalesce(max(_values), 0) AS max_values",
        "count_if(_values > 1) = 0 AS holds",
    )


def violating_groups(df: DataFrame, lhs: Sequence[str], rhs: str) -> DataFrame:
    """Return groups with multiple distinct non-null RHS values (<lhs>, n_rows, n_values, values in ascending order)."""
    groups = count_rhs_values(df, lhs, rhs).groupBy(*map(quoted, lhs))
    return groups.agg(
        F.sum("_n").alias("n_rows"),
        count("_value").alias("n_values"),
        sort_array(collect_list("_value")).alias("values"),
    ).where("n_values > 1")


def find_soft_violations(
    df: DataFrame, lhs: Sequence[str], rhs: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Return the groups that violate a soft dependency, with the same schema as get_top_values."""
    return get_top_values(count_rhs_values(df, lhs, rhs), lhs).where(
        col("top_share") < share
    )


def find_delta_violations(
    df: DataFrame,
    lhs: Sequence[str],
    rhs: str,
    row_id: str,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the groups that violate a delta dependency (<lhs>, n_rows, low, high, low_row, high_row).

    Rows without a usable RHS value are ignored. Ties for the minimum or maximum go to the lowest integer `row_id`.
    """
    metric = Delta({rhs: tolerance}).gauges(df)[rhs]
    value, id_col = col("_gauge"), named(row_id)
    grouped = (
        df.withColumn("_gauge", metric.value)
        .where(value.isNotNull())
        .groupBy(*map(quoted, lhs))
    )
    ranges_df = grouped.agg(
        count("*").alias("n_rows"),
        F.min(struct(value, id_col.alias("row"), named(rhs).alias("value"))).alias(
            "_low"
        ),
        F.max(
            struct(value, bitwise_not(id_col).alias("row"), named(rhs).alias("value"))
        ).alias("_high"),
    )
    return ranges_df.where(
        metric.violates(col("_low._gauge"), col("_high._gauge"))
    ).selectExpr(
        *map(quoted, lhs),
        "n_rows",
        "_low.value AS low",
        "_high.value AS high",
        "_low.row AS low_row",
        "~_high.row AS high_row",
    )


def count_rhs_values(df: DataFrame, lhs: Sequence[str], rhs: str) -> DataFrame:
    """Count the rows per LHS group and RHS value (<lhs>, _value, _n). Also supports streaming DataFrames."""
    return df.groupBy(*map(quoted, lhs), named(rhs).alias("_value")).agg(
        count("*").alias("_n")
    )


def get_top_values(counts: DataFrame, lhs: Sequence[str]) -> DataFrame:
    """Aggregate the output of count_rhs_values to one row per group (<lhs>, n_rows, n_values, top_value, top_share).

    Ties for the most frequent value go to the smallest value, with nulls last.
    """
    top = expr("min(struct(-_n, _value IS NULL, _value))")
    return counts.groupBy(*map(quoted, lhs)).agg(
        F.sum("_n").alias("n_rows"),
        count("*").alias("n_values"),
        top["_value"].alias("top_value"),
        expr("max(_n) / sum(_n) AS top_share"),
    )
