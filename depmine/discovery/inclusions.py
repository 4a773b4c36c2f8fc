"""Inclusion dependencies: columns whose values also occur in a column of another table, such as foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    posexplode,
    sort_array,
)

from depmine.functions.columns import named, literal_at


def discover_inclusions(
    tables: Mapping[str, DataFrame], share: float = 1.0
) -> DataFrame:
    """Find cross-table column pairs where the parent contains at least `share` of the child's values.

    Output columns: table_name, column_name, parent_table, parent_column, n_values, n_missing. Counts refer to
    distinct non-null values, compared as strings.

    Two aggregations avoid pairwise joins: the first collects the set of columns containing each value, and the
    second counts the values per column set (Kruse, Papenbrock and Naumann, 2015).
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    unpivoted_dfs = []
    for table, df in tables.items():
        values_df = df.select(
            posexplode(array(*[named(name).cast("string") for name in df.columns]))
        )
        column_offset = columns.index((table, df.columns[0]))
        unpivoted_dfs.append(
            values_df.selectExpr(
                "col AS value", f"pos + {column_offset} AS column"
            ).dropna()
        )

    grouped_by_value = (
        reduce(DataFrame.union, unpivoted_dfs).distinct().groupBy("value")
    )
    column_sets_df = (
        grouped_by_value.agg(sort_array(collect_list("column")).alias("columns"))
        .groupBy("columns")
        .count()
    )
    pairs_df = column_sets_df.withColumn("child", explode("columns")).withColumn(
        "parent", explode("columns")
    )
    overlap_df = pairs_df.groupBy("child", "parent").agg(
        F.sum("count").alias("n_shared")
    )

    # A column's largest overlap is with itself, so the maximum equals its distinct count.
    counts_df = overlap_df.withColumn(
        "n_values", expr("max(n_shared) OVER (PARTITION BY child)")
    )
    table_names, column_names = zip(*columns)
    inclusions_df = counts_df.where(expr("n_shared / n_values") >= share).select(
        literal_at(table_names, "string", "child").alias("table_name"),
        literal_at(column_names, "string", "child").alias("column_name"),
        literal_at(table_names, "string", "parent").alias("parent_table"),
        literal_at(column_names, "string", "parent").alias("parent_column"),
        "n_values",
        expr("n_values - n_shared AS n_missing"),
    )
    return inclusions_df.where("table_name != parent_table")
