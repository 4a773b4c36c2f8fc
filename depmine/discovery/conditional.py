"""Conditional dependencies and value rules, which hold only on a subset of a table's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    struct,
    when,
)

from depmine.checking.frequencies import count_value_pairs
from depmine.criteria import DEFAULT_SHARE
from depmine.discovery.scoped import check_by_scope
from depmine.functions.columns import literal_at, quoted
from depmine.operators.partitions import WEIGHT, deduplicate_with_weights
from depmine.plans.candidates import Dependency, candidates
from depmine.sources.workspace import materialise


def discover_conditional(
    df: DataFrame,
    columns: Sequence[str],
    condition_columns: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Find single-column dependencies that fail on the full table but hold for a specific value of a third column.

    The condition must match at least `min_rows` rows, and the RHS column must not be constant on those rows.
    Output columns: condition_column, condition_value, lhs, rhs, n_rows.
    """
    distinct_df = materialise(
        deduplicate_with_weights(
            df.select(*map(quoted, dict.fromkeys([*columns, *condition_columns])))
        )
    )
    # Encode each condition as "<column index>:<value>". The empty condition matches all rows.
    condition_exprs = [
        f"'{index}:' || string({quoted(name)})"
        for index, name in enumerate(condition_columns)
    ]
    exploded_df = distinct_df.selectExpr(
        "*",
        f"explode(array_compact(array('', {', '.join(condition_exprs)}))) AS _condition",
    )
    counts_df = (
        exploded_df.groupBy("_condition")
        .agg(F.sum(WEIGHT).alias("n_rows"))
        .where(col("n_rows") >= min_rows)
    )

    candidate_deps = [
        *candidates(columns, 1),
        *[Dependency((), name) for name in columns],
    ]
    valid_df = (
        check_by_scope(exploded_df, "_condition", candidate_deps)
        .where("holds")
        .withColumn("lhs", get("lhs", 0))
    )
    per_rhs_df = materialise(
        valid_df.groupBy("_condition", "rhs").agg(
            collect_list("lhs").alias("sides"),
            bool_or(col("lhs").isNull()).alias("is_constant"),
        )
    )
    global_df = per_rhs_df.where("_condition = ''").select(
        "rhs", col("sides").alias("everywhere")
    )
    conditional_df = per_rhs_df.where("_condition != '' AND NOT is_constant").join(
        counts_df, "_condition"
    )
    dependencies_df = conditional_df.join(global_df, "rhs", "left").select(
        literal_at(
            condition_columns,
            "string",
            expr("try_cast(split(_condition, ':', 2)[0] AS int)"),
        ).alias("condition_column"),
        expr("split(_condition, ':', 2)[1] AS condition_value"),
        explode(array_except("sides", coalesce("everywhere", array()))).alias("lhs"),
        "rhs",
        "n_rows",
    )
    return dependencies_df.where("condition_column NOT IN (lhs, rhs)")


def mine_value_rules(
    df: DataFrame, columns: Sequence[str], min_rows: int, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Mine association rules (LHS value -> RHS value) between each pair of columns, with values cast to strings.

    The LHS value must occur in at least `min_rows` rows, and its most frequent RHS value in at least `share` of them.
    Nulls never appear in a rule, but rows with a null RHS count towards the total.
    Output columns: lhs, lhs_value, rhs, rhs_value, n_rows, share.
    """
    pairs_df = count_value_pairs(df, columns).where("lhs_value IS NOT NULL")
    top_rhs = F.max(when(col("rhs_value").isNotNull(), struct("n_rows", "rhs_value")))
    groups_df = pairs_df.groupBy("lhs", "lhs_value", "rhs").agg(
        top_rhs.alias("top"), F.sum("n_rows").alias("n_rows")
    )
    rules_df = groups_df.selectExpr(
        "lhs",
        "lhs_value",
        "rhs",
        "top.rhs_value",
        "n_rows",
        "top.n_rows / n_rows AS share",
    )
    return rules_df.where((col("n_rows") >= min_rows) & (col("share") >= share))
