"""Flag, quarantine or repair rows by their group's dominant value: the one held by at least a given share of rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    size,
    struct,
    when,
)

from depmine.checking.violations import get_top_values, count_rhs_values
from depmine.criteria import DEFAULT_SHARE
from depmine.functions.columns import alias_columns, named, all_not_null, quoted
from depmine.operators.joins import Lookup
from depmine.plans.candidates import Dependency
from depmine.session import run_concurrently
from depmine.sources.tables import write_table


def flag_minority_rows(
    df: DataFrame, rules: Sequence[Dependency], share: float = DEFAULT_SHARE
) -> DataFrame:
    """Add a `violations` array of the rules (lhs, rhs, dominant_share) where a row differs from the dominant value.

    A null RHS is treated as a regular value. Rows with a null in the LHS belong to no group.
    """
    steps = [
        partial(_build_dominant_lookup, df, rule, share, only_disputed=True)
        for rule in rules
    ]
    lookups = run_concurrently(df.sparkSession, steps)
    flagged = df
    for i, (rule, lookup) in enumerate(zip(rules, lookups)):
        is_violation = expr(
            f"_share IS NOT NULL AND NOT {quoted(rule.rhs)} <=> _dominant"
        )
        violation = {
            "lhs": lit(list(rule.lhs)),
            "rhs": lit(rule.rhs),
            "dominant_share": col("_share"),
        }
        flag = when(is_violation, array(struct(*alias_columns(violation)))).otherwise(
            array()
        )
        flagged = (
            lookup.join(flagged, "left")
            .withColumn(f"_flag_{i}", flag)
            .drop("_dominant", "_share")
        )
    flag_columns = [f"_flag_{i}" for i in range(len(rules))]
    return flagged.select(
        *map(quoted, df.columns), concat(*flag_columns).alias("violations")
    )


def quarantine(
    df: DataFrame,
    rules: Sequence[Dependency],
    folder: str,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Write flagged rows to `folder`/quarantine and the rest to `folder`/accepted. Return the quarantined rows."""
    flagged = flag_minority_rows(df, rules, share)
    is_flagged = size("violations") > 0
    steps = [
        partial(write_table, flagged.where(is_flagged), f"{folder}/quarantine"),
        partial(
            write_table,
            flagged.where(~is_flagged).drop("violations"),
            f"{folder}/accepted",
        ),
        df.count,
    ]
    quarantined, accepted, n_read = run_concurrently(df.sparkSession, steps)
    if (n_written := quarantined.drop("violations").union(accepted).count()) != n_read:
        raise RuntimeError(f"read {n_read} rows, but {folder} holds {n_written}")
    return quarantined


def repair_by_majority(
    df: DataFrame, rule: Dependency, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Set each row's RHS to the dominant value among its group's non-null RHS values, if there is one.

    Adds the columns old_value and outcome ('unchanged', 'filled' or 'replaced').
    """
    old_value = named(rule.rhs)
    joined = _build_dominant_lookup(df.where(old_value.isNotNull()), rule, share).join(
        df, "left"
    )
    new_value = coalesce("_dominant", old_value)
    outcome = (
        when(old_value.eqNullSafe(new_value), "unchanged")
        .when(old_value.isNull(), "filled")
        .otherwise("replaced")
    )
    return joined.withColumns(
        {rule.rhs: new_value, "old_value": old_value, "outcome": outcome}
    ).drop("_dominant", "_share")


def _build_dominant_lookup(
    df: DataFrame, rule: Dependency, share: float, only_disputed: bool = False
) -> Lookup:
    groups = get_top_values(
        count_rhs_values(df.where(all_not_null(rule.lhs)), *rule), rule.lhs
    )
    eligible_groups = groups.where(
        (col("top_share") >= share) & (col("n_values") >= (2 if only_disputed else 1))
    )
    entries = eligible_groups.selectExpr(
        *map(quoted, rule.lhs), "top_value AS _dominant", "top_share AS _share"
    )
    return Lookup(entries, rule.lhs)
