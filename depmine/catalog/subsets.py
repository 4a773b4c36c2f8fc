"""Subset pruning: a dependency is covered, and so redundant, if a known one has the same rhs and a subset of its lhs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lag,
    lead,
    posexplode,
    sort_array,
    transform,
    when,
)

from depmine.catalog.entries import DEPENDENCY_COLUMNS, RUN_KEY
from depmine.functions.columns import literal_at
from depmine.functions.names import is_subset
from depmine.operators.joins import attach
from depmine.plans.candidates import DEFAULT_MAX_LHS
from depmine.session import max_shuffle_partitions

# An lhs with up to this many attributes is joined on each of its subsets. A larger one has too many subsets, so it is
# joined to each known lhs that starts with one of its attributes instead.
MOST_ENUMERATED = 8


def filter_uncovered(
    dependencies: DataFrame,
    known: DataFrame,
    join_keys: Sequence[str],
    properly: bool = False,
) -> DataFrame:
    """Return distinct dependencies whose lhs contains no known lhs with the same join keys, which should include rhs.

    If `properly` is set, only proper subsets count. An equi-join avoids pairwise comparison within each group.
    """
    is_enumerable = F.size("lhs") <= MOST_ENUMERATED
    subsets = when(is_enumerable, _nonempty_subsets(col("lhs"))).otherwise(
        transform("lhs", lambda name: array(name))
    )
    probes = dependencies.distinct().select(
        "*", is_enumerable.alias("_whole"), explode(subsets).alias("_part")
    )

    signatures = "stack(2, true, lhs, false, slice(lhs, 1, 1)) AS (_whole, _part)"
    index = known.select(*join_keys, "lhs").distinct().selectExpr("*", signatures)
    probe_lhs = col("probe.lhs")
    entry_lhs = col("entry.lhs")
    conditions = [
        col(f"probe.{name}") == col(f"entry.{name}")
        for name in (*join_keys, "_whole", "_part")
    ]
    conditions.append(col("probe._whole") | is_subset(entry_lhs, probe_lhs))
    if properly:
        conditions.append(F.size(entry_lhs) < F.size(probe_lhs))

    joined = probes.alias("probe").join(
        index.hint("merge").alias("entry"), conditions, "left"
    )
    match_counts = joined.groupBy(
        *[f"probe.{name}" for name in dependencies.columns]
    ).agg(count(entry_lhs).alias("_hits"))
    return match_counts.where("_hits = 0").drop("_hits")


def filter_minimal_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct minimal dependencies per run and kind, each with its lowest entry_id."""
    distinct = entries.groupBy(*RUN_KEY, *DEPENDENCY_COLUMNS).agg(
        F.min("entry_id").alias("entry_id")
    )
    return filter_uncovered(
        distinct, distinct, [*RUN_KEY, "kind", "rhs"], properly=True
    )


def compare_runs(entries: DataFrame) -> DataFrame:
    """Compare consecutive runs and return the dependencies not covered by the other run as 'gained' or 'lost'.

    Columns: dataset_id, run_no, previous_run, kind, lhs, rhs, difference.
    """
    window = Window.partitionBy("dataset_id").orderBy("run_no")
    runs = entries.select(*RUN_KEY).distinct()
    adjacent_runs = runs.withColumns(
        {"before": lag("run_no").over(window), "after": lead("run_no").over(window)}
    )
    run_pairs = expr("""array(struct(run_no, before AS previous_run, true AS is_later),
                 struct(after AS run_no, run_no AS previous_run, false AS is_later))""")
    paired = (
        attach(entries, adjacent_runs, RUN_KEY)
        .select("dataset_id", inline(run_pairs), *DEPENDENCY_COLUMNS)
        .dropna()
    )
    other_run_entries = paired.withColumn("is_later", ~col("is_later"))
    changes = filter_uncovered(
        paired, other_run_entries, [*RUN_KEY, "kind", "rhs", "is_later"]
    )
    return changes.withColumn(
        "difference", expr("if(is_later, 'gained', 'lost')")
    ).drop("is_later")


def find_untested_candidates(
    known: DataFrame, max_lhs: int = DEFAULT_MAX_LHS
) -> DataFrame:
    """Generate each dataset's uncovered candidates from the attributes of its known dependencies.

    Input and output columns: dataset_id, lhs, rhs. Each lhs is extended one attribute at a time, in sorted order. A row
    tracks the attributes it is missing from each known lhs and never adds one that would complete it. Covered
    candidates are therefore never generated, and the result, which is O(n^4) in the attribute count, is not shuffled.
    """
    names = known.select(
        "dataset_id", explode(array_append("lhs", col("rhs"))).alias("name")
    )
    columns = names.groupBy("dataset_id").agg(
        sort_array(collect_set("name")).alias("names")
    )
    within_limit = known.where(F.size("lhs") <= max_lhs)
    known_lhs = within_limit.groupBy("dataset_id", "rhs").agg(
        collect_set("lhs").alias("lacking")
    )
    targets = columns.withColumn("rhs", explode("names")).join(
        known_lhs, ["dataset_id", "rhs"], "left"
    )
    level = targets.selectExpr(
        "dataset_id",
        "cast(array() AS array<string>) AS lhs",
        "rhs",
        "array_remove(names, rhs) AS later",
        "coalesce(lacking, array()) AS lacking",
    )
    levels = [
        _extend_lhs(level).repartition(
            max_shuffle_partitions(known.sparkSession), "dataset_id", "rhs", "lhs"
        )
    ]
    while len(levels) < max_lhs:
        levels.append(_extend_lhs(levels[-1]))
    return reduce(DataFrame.union, levels).select("dataset_id", "lhs", "rhs")


def _extend_lhs(level: DataFrame) -> DataFrame:
    allowed = expr(
        "array_except(later, flatten(filter(lacking, side -> size(side) = 1)))"
    )
    extensions = level.withColumn("later", allowed).select(
        "*", posexplode("later").alias("position", "name")
    )
    return extensions.selectExpr(
        "dataset_id",
        "array_append(lhs, name) AS lhs",
        "rhs",
        "slice(later, position + 2, size(later)) AS later",
        "transform(filter(lacking, side -> side[0] >= name), side -> array_remove(side, name)) AS lacking",
    )


def _nonempty_subsets(names: Column) -> Column:
    """Return all non-empty subsets of an array of up to MOST_ENUMERATED elements, preserving element order."""
    positions_by_size = [
        [
            positions
            for size in range(1, n + 1)
            for positions in combinations(range(n), size)
        ]
        for n in range(MOST_ENUMERATED + 1)
    ]
    subset_positions = literal_at(positions_by_size, "array<array<int>>", F.size(names))
    return transform(
        subset_positions,
        lambda positions: transform(positions, lambda position: names[position]),
    )
