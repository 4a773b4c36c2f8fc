"""Column expressions for sets of column names and for formatting dependencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    concat_ws,
    lit,
    size,
    sort_array,
)


def name_set(names: Column | str) -> Column:
    """Deduplicate the names and sort them by code point, the canonical form of a left-hand side."""
    return sort_array(array_distinct(names))


def join_names(names: Column | str) -> Column:
    """Join the names into a comma-separated string."""
    return array_join(names, ",")


def reorder_names(names: Column | str, order: Sequence[str]) -> Column:
    """Reorder the names to match `order`, usually the table's column order."""
    return array_intersect(lit(list(order)), names)


def format_dependency(lhs: Column | str, rhs: Column | str) -> Column:
    """Format a dependency as 'a,b -> c'."""
    return concat_ws(" -> ", join_names(lhs), rhs)


def is_subset(names: Column | str, superset: Column | str) -> Column:
    """Check whether every name is also in `superset`."""
    return size(array_except(names, superset)) == 0


def with_formatted_lhs(df: DataFrame) -> DataFrame:
    """Replace the array column lhs with a comma-separated string."""
    return df.withColumn("lhs", join_names("lhs"))
