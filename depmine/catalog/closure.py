"""Compute attribute closures under exact dependencies, for many attribute sets and datasets at once.

A *probe* is a row with a dataset_id and an attribute set, `names`. Rules are grouped into bounded-size chunks. Each
probe is joined to every chunk of its dataset, and array functions apply the chunk until a fixed point is reached.
Single-chunk datasets need only one pass. For the others, the per-chunk results are merged and the process repeats.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    forall,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from depmine.functions.names import is_subset, name_set
from depmine.operators.joins import attach
from depmine.session import max_shuffle_partitions
from depmine.sources.workspace import materialise

CHUNK_RULES = 500


def attribute_closure(rules: Column, names: Column) -> Column:
    """Return the closure of `names` under an array of rules. Convergence takes at most one pass per rule."""

    def apply_rule(closure: Column, rule: Column) -> Column:
        applies = ~array_contains(closure, rule["rhs"]) & forall(
            rule["lhs"], lambda x: array_contains(closure, x)
        )
        return when(applies, concat(closure, array(rule["rhs"]))).otherwise(closure)

    def run_pass(state: Column, _: Column) -> Column:
        closure = aggregate(rules, state.reached, apply_rule)
        next_state = struct(
            closure.alias("reached"), size(state.reached).alias("before")
        )
        return when(size(state.reached) > state.before, next_state).otherwise(state)

    initial_state = struct(
        names.cast("array<string>").alias("reached"), lit(0).alias("before")
    )
    return aggregate(rules, initial_state, run_pass, lambda state: state.reached)


class RuleChunks:
    """Rules (dataset_id, lhs, rhs, ...) grouped into rows (dataset_id, rules, is_whole) of up to about CHUNK_RULES."""

    def __init__(self, rules: DataFrame) -> None:
        chunk_counts = rules.groupBy("dataset_id").agg(
            ceil(count("*") / CHUNK_RULES).alias("n_chunks")
        )
        joined = attach(
            rules, chunk_counts.where("n_chunks > 1"), ["dataset_id"], "left"
        )
        chunk = expr("pmod(xxhash64(lhs, rhs), n_chunks) AS chunk")
        is_whole = expr("n_chunks IS NULL AS is_whole")
        rule = struct(size("lhs").alias("width"), *rules.drop("dataset_id").columns)
        chunks = joined.groupBy("dataset_id", chunk, is_whole).agg(
            sort_array(collect_list(rule)).alias("rules")
        )
        self.rows = materialise(_repartition_evenly(chunks.drop("chunk")))
        self.divided = self.rows.where("NOT is_whole").select("dataset_id").distinct()
        self.any_divided = not self.divided.isEmpty()

    def closures(
        self, probes: DataFrame, rule_filter: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Add each probe's closure as `reached`. `rule_filter` can exclude rules based on the probe's other columns.

        A probe with a `goal` column may stop early once its closure contains every goal attribute.
        """
        is_done = (size("added") == 0) | (
            is_subset("goal", "reached") if "goal" in probes.columns else False
        )
        rules = F.filter("rules", rule_filter) if rule_filter else col("rules")
        single_chunk = self._meet(probes, is_whole=True).withColumn(
            "reached", attribute_closure(rules, col("names"))
        )
        results = [single_chunk.select(*probes.columns, "reached")]
        pending = (
            probes.withColumn("reached", col("names")) if self.any_divided else None
        )
        while pending is not None and not pending.isEmpty():
            joined = self._meet(pending, is_whole=False).withColumn(
                "further", attribute_closure(rules, col("reached"))
            )
            new_attributes = joined.withColumn(
                "name", explode_outer(array_except("further", "reached"))
            )
            expanded = new_attributes.groupBy(pending.columns).agg(
                collect_set("name").alias("added")
            )
            expanded = materialise(
                expanded.withColumn("reached", concat("reached", "added"))
            )
            results.append(expanded.where(is_done).drop("added"))
            pending = expanded.where(~is_done).drop("added")
        return reduce(DataFrame.unionByName, results)

    def narrowed(self, probes: DataFrame) -> DataFrame:
        """Reduce each probe's `names`, which must determine its `goal`, to a minimal subset that still does.

        Attributes are tested from last to first, so the result does not depend on how the rules are chunked.
        """

        def drop_if_extraneous(attributes: Column, name: Column) -> Column:
            rest = array_remove(attributes, name)
            return when(
                is_subset("goal", attribute_closure(col("rules"), rest)), rest
            ).otherwise(attributes)

        probes = probes.withColumn("names", name_set("names").cast("array<string>"))
        single_chunk = self._meet(probes, is_whole=True).withColumn(
            "names", aggregate(reverse("names"), "names", drop_if_extraneous)
        )
        results = [single_chunk.select(probes.columns)]
        if self.any_divided:
            pending = probes.join(self.divided, "dataset_id", "left_semi").withColumn(
                "untried", size("names")
            )
            while not (pending := materialise(pending)).isEmpty():
                results.append(
                    pending.where("untried = 0 OR size(names) = 1").select(
                        probes.columns
                    )
                )
                pending = self._try_one_less(
                    pending.where("untried > 0 AND size(names) > 1")
                )
        return reduce(DataFrame.unionByName, results)

    def _try_one_less(self, probes: DataFrame) -> DataFrame:
        trial_columns = {
            "all": col("names"),
            "names": expr("array_remove(names, names[untried - 1])"),
        }
        tested = self.closures(probes.withColumns(trial_columns))
        names = when(is_subset("goal", "reached"), col("names")).otherwise(col("all"))
        return tested.withColumns(
            {"names": names, "untried": col("untried") - 1}
        ).select(probes.columns)

    def _meet(self, probes: DataFrame, is_whole: bool) -> DataFrame:
        return _repartition_evenly(
            probes.join(self.rows.where(col("is_whole") == is_whole), "dataset_id")
        )


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin. Rows are expensive to process for their size, so a dataset must not stay in one task."""
    return df.repartition(max_shuffle_partitions(df.sparkSession))
