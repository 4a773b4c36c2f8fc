"""Reassign the few rows whose LHS values would otherwise merge two larger groups into one equivalence class.

Given a -> c and b -> c, a bridge row is one whose `a` and `b` imply different values of c. A repair limited to RHS
cells would have to overwrite one of the two groups entirely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    struct,
    when,
)

from depmine.checking.violations import count_rhs_values
from depmine.functions.columns import alias_columns, named, all_not_null, quoted
from depmine.operators.joins import Lookup, attach
from depmine.sources.workspace import materialise


def compute_group_modes(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return each group's non-null mode of column `name`, its row count, and the distinct count including null.

    Columns: <keys>, _leader, _support, _n_values. Ties are broken by the smallest value.
    """
    mode = expr("min(struct(_value IS NULL, -_n AS fewness, _value))")
    groups = count_rhs_values(df, keys, name).groupBy(*map(quoted, keys))
    return groups.agg(
        *alias_columns(
            {
                "_leader": mode["_value"],
                "_support": -mode["fewness"],
                "_n_values": count("*"),
            }
        )
    )


def reassign_bridge_rows(
    df: DataFrame, determinants: Sequence[tuple[str, ...]], name: str
) -> tuple[DataFrame, set[str]]:
    """Reassign bridge rows where that takes fewer cell changes than merging their groups.

    A row's target value is the mode of one of its groups: its current value if possible, otherwise the mode with the
    highest support. The row leaves a group with a different mode by taking the LHS values of the largest group whose
    mode is its target value. Returns the updated DataFrame and the LHS columns that changed.
    """
    annotated = df
    lookups = [
        Lookup(compute_group_modes(df, lhs, name).where("_leader IS NOT NULL"), lhs)
        for lhs in determinants
    ]
    for i, lookup in enumerate(lookups):
        vote = struct(
            col("_leader").eqNullSafe(named(name)).alias("is_own"),
            "_support",
            "_leader",
        )
        joined = lookup.join(annotated, "left").withColumn(
            f"_vote_{i}", when(isnotnull("_leader"), vote)
        )
        annotated = joined.drop("_leader", "_support", "_n_values")
    annotated = annotated.withColumn(
        "_home", greatest(*[f"_vote_{i}" for i in range(len(determinants))])
    )
    annotated = materialise(annotated.withColumn("_leader", col("_home._leader")))
    changed_columns = set()

    for i, (lhs, lookup) in enumerate(zip(determinants, lookups)):
        keys = list(map(quoted, lhs))
        vote = col(f"_vote_{i}")
        merge_cost = F.max(least(vote["_support"], col("_home._support")))
        bridges = annotated.where(vote["_leader"] != col("_leader")).groupBy(
            *keys, "_leader"
        )
        to_reassign = (
            bridges.agg((count("*") * len(lhs) < merge_cost).alias("_pays"))
            .where("_pays")
            .drop("_pays")
        )
        largest_group = F.max(struct("_support", *keys)).alias("_refuge")
        target_groups = (
            lookup.entries.where(all_not_null(lhs))
            .groupBy("_leader")
            .agg(largest_group)
        )
        reassignments = Lookup(
            attach(to_reassign, target_groups, ["_leader"]), [*lhs, "_leader"]
        )
        if not reassignments.is_empty():
            lhs_updates = {
                column: coalesce(col("_refuge")[column], named(column))
                for column in lhs
            }
            annotated = (
                reassignments.join(annotated, "left")
                .withColumns(lhs_updates)
                .drop("_refuge")
            )
            changed_columns.update(lhs)
    return annotated.select(*map(quoted, df.columns)), changed_columns
