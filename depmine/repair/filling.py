"""Fill nulls from other rows in the same group, propagating values along dependency chains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from depmine.functions.columns import named, all_not_null, quoted
from depmine.operators.joins import Lookup, attach
from depmine.plans.candidates import Dependency, referenced_columns
from depmine.session import run_concurrently
from depmine.sources.workspace import materialise


def fill_nulls(df: DataFrame, rules: Sequence[Dependency]) -> DataFrame:
    """Fill RHS nulls in groups with exactly one distinct non-null value, and add n_filled, the fill count per row.

    Each pass applies all rules simultaneously to the previous pass's output, until a fixed point is reached. Rows that
    match on the rules' columns get the same fills, so the passes run on the distinct combinations and the full table
    is joined only once.
    """
    backup_columns = {
        name: f"_original_{i}" for i, name in enumerate(referenced_columns(rules))
    }
    combinations = df.select(*map(quoted, backup_columns)).distinct()
    combinations = combinations.withColumns(
        {backup: named(name) for name, backup in backup_columns.items()}
    )

    pending = list(rules)
    while pending:
        combinations = materialise(combinations)
        lookups = run_concurrently(
            df.sparkSession,
            [partial(_build_fill_lookup, combinations, rule) for rule in pending],
        )
        nonempty_lookups = {
            rule: lookup
            for rule, lookup in zip(pending, lookups)
            if not lookup.is_empty()
        }
        combinations = _filled(combinations, nonempty_lookups)
        pending = [
            rule
            for rule in rules
            if any(
                other != rule and other.rhs in rule.columns
                for other in nonempty_lookups
            )
        ]

    fill_flags = [
        (col(backup).isNull() & named(name).isNotNull()).cast("int")
        for name, backup in backup_columns.items()
    ]
    joined = attach(
        df.withColumnsRenamed(backup_columns),
        combinations,
        list(backup_columns.values()),
    )
    return joined.select(*map(quoted, df.columns), sum(fill_flags).alias("n_filled"))


def _filled(rows: DataFrame, lookups: Mapping[Dependency, Lookup]) -> DataFrame:
    """Apply one fill pass. All lookups are joined first, so no rule sees another rule's fills from the same pass."""
    columns = list(map(quoted, rows.columns))
    for i, lookup in enumerate(lookups.values()):
        rows = lookup.join(rows, "left").withColumnRenamed("_filler", f"_filler_{i}")
    for i, rule in enumerate(lookups):
        rows = rows.withColumn(rule.rhs, coalesce(named(rule.rhs), f"_filler_{i}"))
    return rows.select(columns)


def _build_fill_lookup(rows: DataFrame, rule: Dependency) -> Lookup:
    """Build a lookup of fill values for groups whose RHS has nulls and exactly one distinct non-null value."""
    value = named(rule.rhs)
    fill_value = when(
        (F.min(value) == F.max(value)) & bool_or(value.isNull()), F.min(value)
    )
    groups = (
        rows.where(all_not_null(rule.lhs))
        .groupBy(*map(quoted, rule.lhs))
        .agg(fill_value.alias("_filler"))
    )
    return Lookup(groups.where("_filler IS NOT NULL"), rule.lhs)
