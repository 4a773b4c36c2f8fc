"""Information-theoretic dependency measures: entropy, conditional entropy and mutual information, in bits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from depmine.functions.columns import quoted
from depmine.operators.grouping_sets import group_by_sets
from depmine.operators.partitions import WEIGHT, deduplicate_with_weights
from depmine.plans.candidates import Dependency, column_sets
from depmine.sources.tables import create_literal_table


class Entropy(NamedTuple):
    """The Shannon entropy of a column set, and its number of distinct value combinations."""

    bits: float
    n_groups: int

    def beyond(self, subset: Entropy) -> float:
        """Return the conditional entropy given a subset of the columns; exactly 0 if it determines the rest."""
        return (
            0.0
            if self.n_groups == subset.n_groups
            else max(self.bits - subset.bits, 0.0)
        )


def compute_entropies(
    df: DataFrame, grouping_sets: Iterable[tuple[str, ...]]
) -> dict[tuple[str, ...], Entropy]:
    """Compute the entropy of each column set in one aggregation over the table's distinct rows."""
    grouping_sets = sorted(set(grouping_sets))
    weighted = deduplicate_with_weights(
        df.select(*map(quoted, sorted(set().union(*grouping_sets))))
    )
    counts = group_by_sets(weighted, grouping_sets).agg(F.sum(WEIGHT).alias("n"))
    bits = expr("if(count(*) = 1, 0, log2(sum(n)) - sum(n * log2(n)) / sum(n))")
    entropies = {
        grouping_sets[i]: Entropy(*stats)
        for i, *stats in counts.groupBy("side").agg(bits, count("*")).collect()
    }
    return dict.fromkeys(grouping_sets, Entropy(0.0, 0)) | entropies


def compute_information_scores(
    df: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Compute the entropy of each dependency's rhs and its conditional entropy given the lhs.

    Columns: lhs, rhs, rhs_entropy, conditional_entropy.
    """
    entropy = compute_entropies(
        df,
        [names for dep in dependencies for names in (dep.lhs, (dep.rhs,), dep.columns)],
    )
    rows = [
        (*dep, entropy[(dep.rhs,)].bits, entropy[dep.columns].beyond(entropy[dep.lhs]))
        for dep in dependencies
    ]
    schema = (
        "lhs array<string>, rhs string, rhs_entropy double, conditional_entropy double"
    )
    return create_literal_table(df.sparkSession, rows, schema)


def build_chow_liu_tree(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the maximum spanning tree of the columns, weighted by mutual information (Chow and Liu, 1968).

    Columns: column_a, column_b, mutual_information.
    """
    entropy = compute_entropies(df, column_sets(columns, 2))
    mutual_information = {
        (a, b): max(entropy[(a,)].bits - entropy[a, b].beyond(entropy[(b,)]), 0.0)
        for a, b in column_sets(columns, 2, min_size=2)
    }
    visited, edges = {columns[0]}, []
    while crossing_edges := [
        (a, b) for a, b in mutual_information if (a in visited) != (b in visited)
    ]:
        best_edge = max(crossing_edges, key=mutual_information.get)
        visited.update(best_edge)
        edges.append((*best_edge, mutual_information[best_edge]))
    return create_literal_table(
        df.sparkSession,
        edges,
        "column_a string, column_b string, mutual_information double",
    )
