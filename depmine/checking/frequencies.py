"""Value co-occurrence frequencies for pairs of columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, when

from depmine.functions.columns import nested_literal, named, literal_at, quoted
from depmine.operators.joins import attach
from depmine.operators.partitions import WEIGHT, deduplicate_with_weights
from depmine.sources.workspace import materialise


def count_value_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per value pair, cast to strings, for each ordered pair of columns.

    Columns: lhs, rhs, lhs_value, rhs_value, n_rows. Each column pair is counted once and emitted in both directions.
    """
    index_pairs = [{"a": a, "b": b} for a, b in combinations(range(len(columns)), 2)]
    string_values = array(*[named(name).cast("string") for name in columns])
    weighted = deduplicate_with_weights(df.select(*map(quoted, columns))).select(
        string_values.alias("texts"), WEIGHT
    )
    paired = weighted.select(
        "*", inline(nested_literal(index_pairs, "array<struct<a: int, b: int>>"))
    )
    grouped = paired.groupBy(
        "a", "b", expr("texts[a] AS text_a"), expr("texts[b] AS text_b")
    )
    directions = [
        struct(
            literal_at(columns, "string", left).alias("lhs"),
            literal_at(columns, "string", right).alias("rhs"),
            col(f"text_{left}").alias("lhs_value"),
            col(f"text_{right}").alias("rhs_value"),
        )
        for left, right in ("ab", "ba")
    ]
    return grouped.agg(F.sum(WEIGHT).alias("n_rows")).select(
        inline(array(*directions)), "n_rows"
    )


def compute_value_pair_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend count_value_pairs with the row count of each lhs value (group_rows) and each pair's share of it."""
    counts = materialise(count_value_pairs(df, columns))
    # Sum over a single rhs column, since each one accounts for all rows of an lhs value.
    reference_rhs = when(col("lhs") == columns[0], columns[1]).otherwise(columns[0])
    totals = (
        counts.where(col("rhs") == reference_rhs)
        .groupBy("lhs", "lhs_value")
        .agg(F.sum("n_rows").alias("group_rows"))
    )
    return attach(counts, totals, ["lhs", "lhs_value"]).withColumn(
        "share", expr("n_rows / group_rows")
    )
