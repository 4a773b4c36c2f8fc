"""Decompose a table losslessly by moving functionally dependent columns into lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from depmine.functions.columns import quoted
from depmine.operators.joins import Lookup
from depmine.session import run_concurrently
from depmine.sources.tables import create_literal_table, write_table
from depmine.sources.workspace import materialise

SPLIT_RESULT_SCHEMA = "split_name string, n_groups bigint, n_violating bigint, applied boolean, cells_saved bigint"


class Split(NamedTuple):
    """A candidate decomposition that moves the `determined` columns into a lookup table keyed by `lhs`."""

    name: str
    lhs: tuple[str, ...]
    determined: tuple[str, ...]


def normalize(df: DataFrame, splits: Sequence[Split], folder: str) -> DataFrame:
    """Apply the splits whose dependency holds, and return a SPLIT_RESULT_SCHEMA row for every candidate split.

    Writes `folder`/lookups/<name> for each applied split and `folder`/main with the remaining columns, then verifies
    that joining these tables reconstructs the input rows exactly.
    """
    spark = df.sparkSession
    n_rows, *outcomes = run_concurrently(
        spark, [df.count, *[partial(_try_split, df, split, folder) for split in splits]]
    )
    lookups = {
        split: lookup
        for split, (_, _, lookup) in zip(splits, outcomes)
        if lookup is not None
    }
    columns_to_drop, join_order = _plan_join_order(list(lookups))
    main_df = write_table(df.drop(*columns_to_drop), f"{folder}/main")
    if not have_same_rows(
        df, denormalize(main_df, [lookups[split] for split in join_order])
    ):
        raise RuntimeError(f"the tables in {folder} do not give back the input")

    result_rows = []
    for split, (n_groups, n_violating, _) in zip(splits, outcomes):
        cells_saved = n_rows * len(split.determined) - n_groups * len(
            split.lhs + split.determined
        )
        result_rows.append(
            (
                split.name,
                n_groups,
                n_violating,
                not n_violating,
                0 if n_violating else cells_saved,
            )
        )
    return create_literal_table(spark, result_rows, SPLIT_RESULT_SCHEMA)


def denormalize(main_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join the lookup tables back onto the main table in order, using null-safe key equality."""
    for lookup in lookups:
        main_df = lookup.join(
            main_df.drop(*set(lookup.entries.columns).difference(lookup.keys))
        )
    return main_df


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, including duplicate counts."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    return (
        signed.groupBy(*map(quoted, left.columns))
        .agg(F.sum("_sign").alias("_sign"))
        .where("_sign != 0")
        .isEmpty()
    )


def _plan_join_order(splits: Sequence[Split]) -> tuple[set[str], list[Split]]:
    """Return the columns to drop from the main table and a join order that restores each join key before it is used.

    If splits move each other's keys in a cycle, one of those keys must stay in the main table.
    """
    columns_to_drop = {name for split in splits for name in split.determined}
    missing_columns, join_order = set(columns_to_drop), []
    while pending := [split for split in splits if split not in join_order]:
        split = min(
            pending,
            key=lambda candidate: len(missing_columns.intersection(candidate.lhs)),
        )
        columns_to_drop -= missing_columns.intersection(split.lhs)
        missing_columns -= {*split.lhs, *split.determined}
        join_order.append(split)
    return columns_to_drop, join_order


def _try_split(
    df: DataFrame, split: Split, folder: str
) -> tuple[int, int, Lookup | None]:
    """Write the split's lookup table if its dependency holds. Return (n_groups, n_violating, lookup or None)."""
    entries = materialise(
        df.select(*map(quoted, split.lhs + split.determined)).distinct()
    )
    groups = entries.groupBy(*map(quoted, split.lhs)).agg(count("*").alias("_n"))
    n_groups, n_violating = groups.selectExpr("count(*)", "count_if(_n > 1)").first()
    if n_violating:
        return n_groups, n_violating, None
    return (
        n_groups,
        0,
        Lookup(write_table(entries, f"{folder}/lookups/{split.name}"), split.lhs),
    )
