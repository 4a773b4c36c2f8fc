"""Group a table by multiple column sets in a single aggregation.

This is GROUPING SETS with narrow rows and no limit on the number of columns: the sets share a few key columns per
data type instead of one per table column. Spark's map-side aggregation prevents hot keys from skewing the shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, explode, expr, get, inline, when

from depmine.functions.columns import (
    alias_columns,
    nested_literal,
    named,
    literal_at,
    quoted,
)
from depmine.plans.candidates import Dependency
from depmine.sources.tables import create_literal_table


def group_by_sets(
    df: DataFrame, col_sets: Sequence[Sequence[str]], keys: Sequence[str | Column] = ()
) -> GroupedData:
    """Group rows by `keys` and each column set. The `side` column holds the set's index in `col_sets`."""
    # Each row is replicated once per set, along with the index of the source column for each key slot.
    col_index = {name: i for i, name in enumerate(df.columns)}
    set_specs = [{"_side": set_id} for set_id in range(len(col_sets))]
    key_exprs = []
    for slot_id, slot in enumerate(_key_slots(df, col_sets)):
        for set_id, spec in enumerate(set_specs):
            spec[f"_source_{slot_id}"] = (
                col_index[slot[set_id]] if set_id in slot else -1
            )
        cases = " ".join(
            f"WHEN {col_index[name]} THEN {quoted(name)}"
            for name in sorted(set(slot.values()))
        )
        key_exprs.append(expr(f"CASE _source_{slot_id} {cases} END AS key_{slot_id}"))
    fields = ", ".join(f"{name}: int" for name in set_specs[0])
    expanded_df = df.select(
        "*", inline(nested_literal(set_specs, f"array<struct<{fields}>>"))
    )
    return expanded_df.groupBy(expr("_side AS side"), *keys, *key_exprs)


def grouping_set_key(name: str, col_sets: Sequence[Sequence[str]]) -> Column:
    """Build a group_by_sets key that equals the column for sets that contain it and is null otherwise."""
    return when(
        literal_at([name in names for names in col_sets], "boolean", "_side"),
        named(name),
    ).alias(name)


def drop_null_keys(
    groups_df: DataFrame, col_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Filter aggregated group_by_sets output to the groups with no null in any column of their set."""
    non_null_count = " + ".join(
        f"int({name} IS NOT NULL)"
        for name in groups_df.columns
        if name.startswith("key_")
    )
    return groups_df.where(
        expr(non_null_count or "0") == literal_at(map(len, col_sets), "int", "side")
    )


def group_by_candidates(
    df: DataFrame,
    candidates: Sequence[Dependency],
    value_aggs: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> GroupedData:
    """Group by candidate and LHS, with one row of `value_aggs` per distinct RHS value in each group.

    The `candidate` column holds the index into `candidates`.
    """
    values_df = aggregate_rhs_values(df, candidates, value_aggs, keys)
    return values_df.groupBy(
        [name for name in values_df.columns if name not in value_aggs]
    )


def aggregate_rhs_values(
    df: DataFrame,
    candidates: Sequence[Dependency],
    value_aggs: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `value_aggs` per candidate, LHS group and RHS value. All other output columns form the group key.

    Candidates over the same columns share the aggregation.
    """
    ids_by_set: dict[tuple[str, ...], list[int]] = {}
    for candidate_id, candidate in enumerate(candidates):
        ids_by_set.setdefault(candidate.columns, []).append(candidate_id)
    set_index = {names: set_id for set_id, names in enumerate(ids_by_set)}
    slots = _key_slots(df, list(ids_by_set))
    rhs_slots = [
        (
            -1
            if dep.rhs in dep.lhs
            else [slot.get(set_index[dep.columns]) for slot in slots].index(dep.rhs)
        )
        for dep in candidates
    ]
    values_df = group_by_sets(df, list(ids_by_set), keys).agg(
        *alias_columns(value_aggs)
    )
    exploded_df = values_df.withColumn(
        "candidate", explode(literal_at(ids_by_set.values(), "array<int>", "side"))
    )
    lhs_exprs = [
        f"if(_right = {slot_id}, NULL, key_{slot_id}) AS left_{slot_id}"
        for slot_id in range(len(slots))
    ]
    with_rhs_slot_df = exploded_df.withColumn(
        "_right", literal_at(rhs_slots, "int", "candidate")
    )
    return with_rhs_slot_df.selectExpr("candidate", *keys, *lhs_exprs, *value_aggs)


def explode_by_candidate(
    df: DataFrame, candidates: Sequence[Dependency], array_col: str
) -> DataFrame:
    """Explode each row into one per `candidate` with its LHS, replacing `array_col` with that candidate's element.

    `array_col` is indexed by target. Sides and targets are numbered as in sides_and_targets.
    """
    lhs_sets, targets = sides_and_targets(candidates)
    specs_by_lhs: dict[tuple[str, ...], list[dict]] = {
        lhs_set: [] for lhs_set in lhs_sets
    }
    for candidate_id, (lhs, rhs) in enumerate(candidates):
        specs_by_lhs[lhs].append(
            {"candidate": candidate_id, "target": targets.index(rhs)}
        )
    specs = literal_at(
        specs_by_lhs.values(), "array<struct<candidate: int, target: int>>", "side"
    )
    return (
        df.select("*", inline(specs))
        .withColumn(array_col, get(array_col, "target"))
        .drop("side", "target")
    )


def sides_and_targets(
    candidates: Sequence[Dependency],
) -> tuple[list[tuple[str, ...]], list[str]]:
    """Return the distinct LHS column sets and the distinct RHS columns, both sorted."""
    return sorted({lhs for lhs, _ in candidates}), sorted(
        {rhs for _, rhs in candidates}
    )


def label_candidates(
    candidates: Sequence[Dependency], results_df: DataFrame
) -> DataFrame:
    """Replace the `candidate` index with lhs and rhs columns.

    `results_df` must have at most one row per candidate. Candidates without a result get nulls.
    """
    rows = [
        (candidate_id, *candidate) for candidate_id, candidate in enumerate(candidates)
    ]
    candidates_df = create_literal_table(
        results_df.sparkSession, rows, "candidate int, lhs array<string>, rhs string"
    )
    return candidates_df.join(broadcast(results_df), "candidate", "left").drop(
        "candidate"
    )


def _key_slots(
    df: DataFrame, col_sets: Sequence[Sequence[str]]
) -> list[dict[int, str]]:
    """Return, for each shared key column, a mapping from the index of each set that uses it to its source column."""
    dtypes = dict(df.dtypes)
    slots: dict[tuple[str, int], dict[int, str]] = {}
    for set_id, names in enumerate(col_sets):
        type_counts: Counter = Counter()
        for name in names:
            type_counts[dtypes[name]] += 1
            slots.setdefault((dtypes[name], type_counts[dtypes[name]]), {})[
                set_id
            ] = name
    return list(slots.values())
