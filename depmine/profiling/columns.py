"""Exact single-column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from depmine.functions.columns import alias_columns, all_of, named, literal_at, quoted
from depmine.functions.numbers import finite_or_null, round_half_even
from depmine.functions.text import text_class
from depmine.operators.grouping_sets import group_by_sets
from depmine.operators.partitions import spread
from depmine.sources.tables import create_literal_table

TEXT_CLASSES = {
    "n_null": None,
    "n_time": "time",
    "n_integer": "integer",
    "n_decimal": "decimal",
    "n_other": "other",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: n_null, n_distinct and top_count (both excluding nulls), is_constant and is_unique.

    Every column determines a constant column, and a unique column determines all. Both flags treat null as a value.
    """
    is_null = get(array(*[named(name).isNull() for name in df.columns]), "_side")
    counts_df = group_by_sets(spread(df), [[name] for name in df.columns]).agg(
        count("*").alias("n"), bool_or(is_null).alias("is_null")
    )
    profile_df = counts_df.groupBy(
        literal_at(df.columns, "string", "side").alias("column_name")
    ).agg(
        expr("sum(if(is_null, n, 0)) AS n_null"),
        expr("count_if(NOT is_null) AS n_distinct"),
        expr("max(if(is_null, 0, n)) AS top_count"),
        expr("count(*) = 1 AS is_constant"),
        expr("max(n) = 1 AS is_unique"),
    )
    return _fill_missing_counts(df.columns, "column_name string", profile_df).fillna(
        True
    )


def profile_kinds(df: DataFrame) -> DataFrame:
    """Count each string column's values by TEXT_CLASSES and infer its kind from the majority of non-null values."""
    unpivoted_df = spread(df).unpivot(
        [], list(map(quoted, df.columns)), "column_name", "text"
    )
    grouped = unpivoted_df.select(
        "column_name", text_class(col("text")).alias("class")
    ).groupBy("column_name")
    counts_df = grouped.agg(
        *alias_columns(
            {
                name: count_if(col("class").eqNullSafe(x))
                for name, x in TEXT_CLASSES.items()
            }
        )
    )
    kind = (
        when(expr("n_time > n_integer + n_decimal + n_other"), "time")
        .when(expr("n_integer + n_decimal > n_time + n_other"), "number")
        .otherwise("text")
    )
    return _fill_missing_counts(df.columns, "column_name string", counts_df).withColumn(
        "kind", kind
    )


def text_kinds(df: DataFrame) -> dict[str, str]:
    """Return the inferred kind of each string column: 'time', 'number' or 'text'."""
    string_cols = [
        quoted(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    return (
        dict(
            profile_kinds(df.select(string_cols))
            .select("column_name", "kind")
            .collect()
        )
        if string_cols
        else {}
    )


def sweep_precision(
    df: DataFrame,
    location_col: str,
    coordinates: Sequence[str],
    decimals: Sequence[int],
) -> DataFrame:
    """Measure how close locations and their rounded coordinates are to a one-to-one mapping at each precision.

    Columns: decimals, n_locations, n_positions, split_locations (locations with several positions) and
    shared_positions (positions with several locations). Rows without a location or finite coordinates are ignored.
    """
    is_valid = named(location_col).isNotNull() & all_of(
        finite_or_null(named(name)).isNotNull() for name in coordinates
    )
    locations_df = (
        df.where(is_valid)
        .select(named(location_col).alias("place"), *map(quoted, coordinates))
        .distinct()
    )
    rounded_coords = [
        struct(
            lit(scale).alias("decimals"),
            *alias_columns(
                {name: round_half_even(named(name), scale) for name in coordinates}
            ),
        )
        for scale in decimals
    ]
    pairs_df = locations_df.select("place", inline(array(*rounded_coords))).distinct()
    grouping_sets = [["decimals", "place"], ["decimals", *coordinates]]
    sizes_df = group_by_sets(pairs_df, grouping_sets).agg(
        F.max("decimals").alias("decimals"), count("*").alias("n")
    )
    counts_df = sizes_df.groupBy("decimals").agg(
        expr("count_if(side = 0) AS n_locations"),
        expr("count_if(side = 1) AS n_positions"),
        expr("count_if(side = 0 AND n > 1) AS split_locations"),
        expr("count_if(side = 1 AND n > 1) AS shared_positions"),
    )
    return _fill_missing_counts(decimals, "decimals int", counts_df)


def _fill_missing_counts(keys: Sequence, ddl: str, counts_df: DataFrame) -> DataFrame:
    """Add zero counts for missing keys, e.g. when the input was empty. Expects at most one row per key."""
    keys_df = create_literal_table(counts_df.sparkSession, [[key] for key in keys], ddl)
    return keys_df.join(broadcast(counts_df), keys_df.columns, "left").fillna(0)
