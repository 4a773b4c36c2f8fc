"""Repair a table with few cell changes so that a set of exact dependencies holds simultaneously.

Finding a minimum repair is NP-hard. This module uses the equivalence-class heuristic of Bohannon, Fan, Flaster and
Rastogi (2005): rows that the rules force to agree on a column form a class, and each class is set to its mode. Where a
few rows would merge two larger classes, their LHS cells are changed instead. No value is ever replaced by null.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from depmine.functions.columns import named, quoted
from depmine.operators.graphs import connected_components
from depmine.operators.joins import Lookup, attach
from depmine.plans.candidates import Dependency
from depmine.repair.bridges import reassign_bridge_rows, compute_group_modes
from depmine.session import run_concurrently
from depmine.sources.workspace import materialise

# Cyclic rules could propagate changes forever. After this many repairs of a column, rows with equal values in it also
# share a class, so each further repair reduces its distinct count.
FREE_REPAIRS = 3

# Number of joins to accumulate before checkpointing the table to truncate its lineage.
JOINS_PER_CHECKPOINT = 8


def repair_cells(
    df: DataFrame, rules: Sequence[Dependency], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return the repaired table and its change log. Null is treated as a regular value.

    Change log columns: <row_id>, column_name, old_value, new_value. Old and new values are cast to strings.
    """
    determinants = _sides_by_target(rules)
    mutable_lhs_columns = [
        column
        for lhs_list in determinants.values()
        if len(lhs_list) > 1
        for lhs in lhs_list
        for column in lhs
    ]
    backup_columns = {
        name: f"_original_{i}"
        for i, name in enumerate(dict.fromkeys([*determinants, *mutable_lhs_columns]))
    }
    table = df.withColumns(
        {backup: named(name) for name, backup in backup_columns.items()}
    )

    pending, repair_counts, n_joins = set(determinants), Counter(), 0
    while pending:
        # Repair columns in topological order; break cycles with the least-repaired column.
        ready = sorted(
            name
            for name in pending
            if not pending.intersection(set().union(*determinants[name]))
        )
        ready = ready or [min(pending, key=lambda name: (repair_counts[name], name))]
        repair_counts.update(ready)
        grouping_sets = {
            name: determinants[name]
            + ([(name,)] if repair_counts[name] > FREE_REPAIRS else [])
            for name in ready
        }
        changed_lhs: set[str] = set()
        for name in ready:
            if len(determinants[name]) > 1 and repair_counts[name] <= FREE_REPAIRS:
                table, reassigned_columns = reassign_bridge_rows(
                    table, determinants[name], name
                )
                changed_lhs |= reassigned_columns
        table, changed_rhs = _apply_class_modes(table, grouping_sets)
        invalidated = {
            name
            for name in determinants
            if (changed_rhs | changed_lhs).intersection(
                set().union(*determinants[name])
            )
        }
        pending = (
            (pending - set(ready))
            | invalidated
            | changed_lhs.intersection(determinants)
        )
        n_joins += len(ready)
        if pending and n_joins >= JOINS_PER_CHECKPOINT:
            table, n_joins = materialise(table), 0
    return table.select(*map(quoted, df.columns)), _build_change_log(
        table, backup_columns, row_id
    )


def _sides_by_target(rules: Sequence[Dependency]) -> dict[str, list[tuple[str, ...]]]:
    """Map each RHS column to its determinants, skipping trivial rules and those implied by a narrower rule."""
    nontrivial = {rule for rule in rules if rule.rhs not in rule.lhs}
    determinants: dict[str, list[tuple[str, ...]]] = {}
    for rule in sorted(nontrivial):
        if not rule.follows_from(nontrivial - {rule}):
            determinants.setdefault(rule.rhs, []).append(rule.lhs)
    return determinants


def _apply_class_modes(
    table: DataFrame, grouping_sets: dict[str, list[tuple[str, ...]]]
) -> tuple[DataFrame, set[str]]:
    """Set each given column to its mode per equivalence class. Return the table and the columns that changed."""
    columns, keys = table.columns, {}
    for i, (name, determinants) in enumerate(grouping_sets.items()):
        keys[name] = determinants[0] if len(determinants) == 1 else (f"_class_{i}",)
        if len(determinants) > 1:
            table = _add_equivalence_class(table, determinants, keys[name][0])

    lookups = run_concurrently(
        table.sparkSession,
        [
            partial(_build_mode_lookup, table, keys[name], name)
            for name in grouping_sets
        ],
    )
    conflicts = {
        name: lookup
        for name, lookup in zip(grouping_sets, lookups)
        if not lookup.is_empty()
    }
    for name, lookup in conflicts.items():
        repaired_value = when(col("_disputed"), col("_winner")).otherwise(named(name))
        table = (
            lookup.join(table, "left")
            .withColumn(name, repaired_value)
            .drop("_winner", "_disputed")
        )
    return table.select(*map(quoted, columns)), set(conflicts)


def _add_equivalence_class(
    table: DataFrame, determinants: Sequence[tuple[str, ...]], name: str
) -> DataFrame:
    """Add a class ID column `name`, shared by rows that are transitively connected by matching on any determinant."""
    with_group_ids, group_lookups = table, []
    for i, lhs in enumerate(determinants):
        group_id = monotonically_increasing_id() * len(determinants) + i
        group_lookups.append(
            Lookup(
                table.select(*map(quoted, lhs))
                .distinct()
                .withColumn(f"_group_{i}", group_id),
                lhs,
            )
        )
        with_group_ids = group_lookups[-1].join(with_group_ids)
    other_group_ids = explode(
        array(*[f"_group_{i}" for i in range(1, len(determinants))])
    )
    edges = with_group_ids.select(
        col("_group_0").alias("a"), other_group_ids.alias("b")
    ).distinct()
    classes = connected_components(edges).toDF("_group_0", name)
    return attach(group_lookups[0].join(table), classes, ["_group_0"]).drop("_group_0")


def _build_mode_lookup(table: DataFrame, keys: Sequence[str], name: str) -> Lookup:
    violating_groups = compute_group_modes(table, keys, name).where("_n_values > 1")
    return Lookup(
        violating_groups.selectExpr(
            *map(quoted, keys), "_leader AS _winner", "true AS _disputed"
        ),
        keys,
    )


def _build_change_log(
    table: DataFrame, backup_columns: dict[str, str], row_id: str
) -> DataFrame:
    changes = [
        when(
            ~named(name).eqNullSafe(col(backup)),
            array(lit(name), col(backup).cast("string"), named(name).cast("string")),
        )
        for name, backup in backup_columns.items()
    ]
    exploded = table.select(
        quoted(row_id),
        explode(array(*changes).cast("array<array<string>>")).alias("change"),
    )
    return exploded.where("change IS NOT NULL").selectExpr(
        quoted(row_id),
        "change[0] AS column_name",
        "change[1] AS old_value",
        "change[2] AS new_value",
    )
