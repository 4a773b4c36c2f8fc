"""Find rows that deviate from their group's most frequent value, for many exact, soft and delta dependencies at once."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    posexplode,
    struct,
    when,
    xxhash64,
)

from depmine.criteria import Criterion, Delta, Exact, Soft
from depmine.functions.columns import (
    alias_columns,
    named,
    literal_at,
    all_not_null,
    quoted,
)
from depmine.operators.joins import attach
from depmine.operators.partitions import is_small
from depmine.operators.routes import GROUPS_PER_TASK
from depmine.operators.skew import estimate_key_skews
from depmine.plans.candidates import Dependency
from depmine.session import run_concurrently, core_count

# An LHS is fine-grained if its groups have fewer rows than this on average.
FINE_ROWS = 4


class ErrorSignal(NamedTuple):
    """A dependency whose violation is evidence of an error in the RHS cell.

    Under Exact, a cell violates it unless it has its group's majority value. Under Soft, if it differs from a value
    that has the required share. Under Delta, if it is more than one tolerance from the group's most frequent band. Rows
    with a null in the LHS, or with an RHS value that the criterion ignores, are never violations.
    """

    dependency: Dependency
    criterion: Criterion


def find_signal_violations(
    df: DataFrame, row_id: str, clues: Sequence[ErrorSignal]
) -> DataFrame:
    """Return the indices of the signals that each row violates (<row_id>, clue).

    Signals with the same LHS share one aggregation, and only groups with conflicting values are joined back to the rows.
    """
    signals_by_lhs: dict[tuple[str, ...], dict[int, ErrorSignal]] = {}
    for signal_id, signal in enumerate(clues):
        signals_by_lhs.setdefault(signal.dependency.lhs, {})[signal_id] = signal
    partition_counts = _plan_fine_grained_partitions(df, list(signals_by_lhs))
    jobs = [
        partial(
            _find_violations_for_lhs,
            df,
            row_id,
            lhs,
            signals,
            partition_counts.get(lhs),
        )
        for lhs, signals in signals_by_lhs.items()
    ]
    return reduce(DataFrame.union, run_concurrently(df.sparkSession, jobs))


def _plan_fine_grained_partitions(
    df: DataFrame, lhs_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    """Return a partition count for each fine-grained LHS without hot keys. Small tables are skipped."""
    if is_small(df):
        return {}
    lhs_sets, n_rows = [lhs for lhs in lhs_sets if lhs], df.count()
    skews = estimate_key_skews(df, lhs_sets)
    n_tasks = max(core_count(df.sparkSession), math.ceil(n_rows / GROUPS_PER_TASK))
    return {
        lhs: n_tasks
        for lhs, skew in skews.items()
        if not skew.hot_hashes and skew.n_values * FINE_ROWS > n_rows
    }


def _find_violations_for_lhs(
    df: DataFrame,
    row_id: str,
    lhs: Sequence[str],
    clues: Mapping[int, ErrorSignal],
    n_tasks: int | None,
) -> DataFrame:
    keys = {f"left_{i}": named(name) for i, name in enumerate(lhs)}
    bands = array(*[_encode_rhs(df, signal) for signal in clues.values()]).alias(
        "bands"
    )
    encoded_df = df.where(all_not_null(lhs)).select(
        named(row_id).alias("row"), *alias_columns(keys), bands
    )

    criteria = [signal.criterion for signal in clues.values()]
    is_delta = literal_at(
        [isinstance(criterion, Delta) for criterion in criteria], "boolean", "place"
    )
    is_exact = literal_at(
        [isinstance(criterion, Exact) for criterion in criteria], "boolean", "place"
    )
    min_share = literal_at(
        [
            criterion.share if isinstance(criterion, Soft) else 0
            for criterion in criteria
        ],
        "double",
        "place",
    )

    def bands_conflict(left: str, right: str) -> Column:
        return when(is_delta, expr(f"abs(double({left}) - {right}) > 1")).otherwise(
            expr(f"{left} != {right}")
        )

    values_df = encoded_df.drop("row")
    if n_tasks:
        # Partial aggregation barely shrinks small groups, so shuffle their rows once and drop singleton groups.
        group_size = count("*").over(Window.partitionBy(*keys))
        values_df = (
            values_df.repartition(n_tasks, *keys)
            .withColumn("size", group_size)
            .where("size > 1")
        )
    exploded_df = values_df.select(
        *keys, posexplode("bands").alias("place", "band")
    ).where("band IS NOT NULL")
    band_counts = (
        exploded_df.groupBy(*keys, "place", "band").count().groupBy(*keys, "place")
    )
    group_stats_df = band_counts.agg(
        expr("min(struct(-count, band)).band AS top_band"),
        expr("max(count) / sum(count) AS top_share"),
        F.min("band").alias("lowest"),
        F.max("band").alias("highest"),
    )
    conflicting_groups = group_stats_df.where(
        bands_conflict("lowest", "highest") & (col("top_share") >= min_share)
    ).groupBy(*keys)
    conflicts_df = conflicting_groups.agg(
        collect_list(struct("place", "top_band", "top_share")).alias("disputes")
    )
    joined_df = attach(encoded_df, conflicts_df, list(keys)).select(
        "row", "bands", inline("disputes")
    )
    is_violation = bands_conflict("bands[place]", "top_band") | (
        is_exact & expr("top_share <= 0.5 AND bands[place] IS NOT NULL")
    )
    return joined_df.where(is_violation).select(
        col("row").alias(row_id), literal_at(clues, "int", "place").alias("clue")
    )


def _encode_rhs(df: DataFrame, signal: ErrorSignal) -> Column:
    """Encode the RHS value as a hash, or as its band under Delta. Ignored values become null."""
    (_, rhs), criterion = signal
    if isinstance(criterion, Delta):
        return criterion.gauges(df)[rhs].band()
    ignore_nulls = isinstance(criterion, Exact) and criterion.nulls != "value"
    return when(all_not_null([rhs] if ignore_nulls else []), xxhash64(quoted(rhs)))
