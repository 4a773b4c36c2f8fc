"""Evaluate soft dependencies by how well their learned lookup tables predict held-out rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, try_divide

from depmine.criteria import DEFAULT_SHARE
from depmine.functions.columns import quoted
from depmine.operators.grouping_sets import group_by_candidates, label_candidates
from depmine.operators.partitions import WEIGHT, deduplicate_with_weights
from depmine.plans.candidates import Dependency, referenced_columns


def evaluate_lookups(
    df: DataFrame,
    dependencies: Sequence[Dependency],
    is_train: Column,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Return lookup size (n_entries) and test row counts (n_test, n_covered, n_correct) per candidate (lhs, rhs).

    `is_train` splits rows into training (true) and test (false) sets; rows where it is null are ignored. An LHS value
    gets a lookup entry if one RHS value has at least `share` of its training rows. Training and test rows are counted
    in the same aggregation, so the lookup tables are never built or joined.
    """
    if not 0.5 < share <= 1:
        raise ValueError(
            f"share must be above 0.5, so that one value at most has it, and at most 1, not {share}"
        )
    split_df = df.select(
        *map(quoted, referenced_columns(dependencies)), is_train.alias("_trains")
    ).where("_trains IS NOT NULL")
    count_exprs = {
        "train": expr(f"sum(if(_trains, {WEIGHT}, 0))"),
        "test": expr(f"sum(if(_trains, 0, {WEIGHT}))"),
    }
    group_stats_df = group_by_candidates(
        deduplicate_with_weights(split_df), dependencies, count_exprs
    ).agg(
        (try_divide(F.max("train"), F.sum("train")) >= share).alias("predicts"),
        F.sum("test").alias("tested"),
        max_by("test", "train").alias("agreeing"),
    )
    totals_df = group_stats_df.groupBy("candidate").agg(
        expr("count_if(predicts) AS n_entries"),
        expr("sum(tested) AS n_test"),
        expr("sum(if(predicts, tested, 0)) AS n_covered"),
        expr("sum(if(predicts, agreeing, 0)) AS n_correct"),
    )
    return label_candidates(dependencies, totals_df).fillna(0)
