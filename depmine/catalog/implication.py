"""Derive closures, minimal covers, keys and 3NF schemas from distinct exact dependencies (dataset_id, lhs, rhs).

Dependencies, keys and tables are all represented as rows, and every algorithm builds on catalog.closure.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_remove,
    bool_and,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    min_by,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from depmine.catalog.closure import RuleChunks, attribute_closure
from depmine.functions.names import is_subset, name_set
from depmine.sources.workspace import materialise

RULE_COLUMNS = ("dataset_id", "lhs", "rhs")


def closures(dependencies: DataFrame) -> DataFrame:
    """Compute the attribute closure of each lhs, following transitive dependencies to any depth.

    Columns: dataset_id, lhs, closure, is_superkey.
    """
    dependencies = materialise(dependencies)
    lhs_closures = RuleChunks(dependencies).closures(
        dependencies.selectExpr("dataset_id", "lhs AS names").distinct()
    )
    return lhs_closures.join(
        _collect_attributes(dependencies), "dataset_id"
    ).selectExpr(
        "dataset_id",
        "names AS lhs",
        "sort_array(reached) AS closure",
        "size(reached) = size(goal) AS is_superkey",
    )


def compute_minimal_cover(dependencies: DataFrame) -> DataFrame:
    """Return equivalent dependencies (dataset_id, lhs, rhs) with no redundant rules or extraneous lhs attributes."""
    pruned = materialise(
        _drop_implied_within_chunks(RuleChunks(materialise(dependencies)))
    )
    reduced = RuleChunks(pruned).narrowed(
        pruned.selectExpr("dataset_id", "lhs AS names", "array(rhs) AS goal")
    )
    chunks = RuleChunks(
        materialise(
            reduced.selectExpr(
                "dataset_id", "names AS lhs", "goal[0] AS rhs"
            ).distinct()
        )
    )
    cover = materialise(_drop_implied_within_chunks(chunks))
    if not chunks.any_divided:
        return cover
    single_chunk, multi_chunk = (
        cover.join(chunks.divided, "dataset_id", how)
        for how in ("left_anti", "left_semi")
    )
    return materialise(
        single_chunk.unionByName(_drop_implied_across_chunks(multi_chunk))
    )


def find_candidate_keys(dependencies: DataFrame) -> DataFrame:
    """Return all minimal attribute sets that determine every attribute of their dataset, as (dataset_id, key).

    New keys are derived by replacing an attribute of a known key with an lhs that determines it, then minimising the
    result. The search is complete once this yields no new key (Lucchesi and Osborn, 1978).
    """
    dependencies = materialise(dependencies)
    rules = materialise(_drop_implied_within_chunks(RuleChunks(dependencies)))
    attributes = materialise(_collect_attributes(dependencies))
    chunks = RuleChunks(rules)
    keys = new_keys = materialise(
        chunks.narrowed(attributes.withColumn("names", col("goal"))).drop("goal")
    )
    while not new_keys.isEmpty():
        matches = new_keys.withColumn("rhs", explode("names")).join(
            rules, ["dataset_id", "rhs"]
        )
        superkeys = matches.select(
            "dataset_id",
            name_set(expr("array_remove(names, rhs) || lhs")).alias("names"),
        )
        minimal_keys = chunks.narrowed(
            superkeys.subtract(keys).join(attributes, "dataset_id")
        ).drop("goal")
        flagged = minimal_keys.withColumn("is_new", lit(True)).unionByName(
            keys.withColumn("is_new", lit(False))
        )
        all_keys = materialise(
            flagged.groupBy("dataset_id", "names").agg(
                bool_and("is_new").alias("is_new")
            )
        )
        keys = all_keys.drop("is_new")
        new_keys = all_keys.where("is_new").drop("is_new")
    return keys.withColumnRenamed("names", "key")


def decompose_to_3nf(dependencies: DataFrame) -> DataFrame:
    """Return the tables (dataset_id, names) of a lossless, dependency-preserving decomposition into third normal form.

    Each lhs of a minimal cover yields a table, and a key table is added if none contains a key (Bernstein, 1976).
    """
    dependencies = materialise(dependencies)
    cover = compute_minimal_cover(dependencies)
    attributes = materialise(_collect_attributes(dependencies))
    chunks = RuleChunks(cover)
    by_lhs = cover.groupBy("dataset_id", "lhs").agg(
        name_set(concat("lhs", collect_list("rhs"))).alias("names")
    )
    tables = by_lhs.select("dataset_id", "names")
    closure_sizes = (
        chunks.closures(tables)
        .groupBy("dataset_id")
        .agg(F.max(size("reached")).alias("n_reached"))
    )
    missing_key = (
        attributes.join(closure_sizes, "dataset_id")
        .where("n_reached < size(goal)")
        .withColumn("names", col("goal"))
    )
    tables = materialise(
        tables.union(chunks.narrowed(missing_key).select(tables.columns)).distinct()
    )

    # Find subsumed tables by joining on each table's least frequent attribute, which any superset must also contain.
    exploded = tables.withColumn("name", explode("names"))
    with_counts = exploded.join(
        exploded.groupBy("dataset_id", "name").count(), ["dataset_id", "name"]
    )
    least_frequent = with_counts.groupBy("dataset_id", "names").agg(
        min_by("name", "count").alias("name")
    )
    pairs = least_frequent.join(
        exploded.withColumnRenamed("names", "wider"), ["dataset_id", "name"]
    )
    return tables.subtract(
        pairs.where(is_subset("names", "wider") & expr("names != wider")).select(
            tables.columns
        )
    )


def _collect_attributes(dependencies: DataFrame) -> DataFrame:
    """Collect each dataset's attributes into a sorted `goal` array."""
    attributes = dependencies.select(
        "dataset_id", explode(array_append("lhs", col("rhs"))).alias("name")
    )
    return attributes.groupBy("dataset_id").agg(
        sort_array(collect_set("name")).alias("goal")
    )


def _drop_implied_within_chunks(chunks: RuleChunks) -> DataFrame:
    """Drop rules implied by the other rules in the same chunk, starting with the largest lhs."""

    def prune_rule(acc: Column, rule: Column) -> Column:
        def drop_if_implied(others: Column) -> Column:
            return when(
                array_contains(attribute_closure(others, rule["lhs"]), rule["rhs"]),
                others,
            ).otherwise(acc)

        # A single-element array binds the other rules to a lambda variable, so they are evaluated only once.
        return transform(array(array_remove(acc, rule)), drop_if_implied)[0]

    return chunks.rows.select(
        "dataset_id", inline(aggregate(reverse("rules"), "rules", prune_rule))
    ).select(*RULE_COLUMNS)


def _drop_implied_across_chunks(rules: DataFrame) -> DataFrame:
    """Drop rules implied by the other rules of their dataset, across all chunks.

    A rule not implied by the others is kept permanently. The rest get a pseudorandom rank (`lot`), and each iteration
    drops all rules implied by the permanent and lower-ranked ones. This removes at least the highest-ranked rule, and
    never both of two rules whose redundancy depends on each other.
    """

    def flag_implied(
        rules: DataFrame, rule_filter: Callable[[Column], Column]
    ) -> DataFrame:
        pending = rules.where("lot IS NOT NULL").withColumn("names", col("lhs"))
        lhs_closures = RuleChunks(rules).closures(pending, rule_filter)
        flagged = lhs_closures.select(
            *rules.columns, array_contains("reached", col("rhs")).alias("is_implied")
        )
        return materialise(
            flagged.union(
                rules.where("lot IS NULL").withColumn("is_implied", lit(False))
            )
        )

    rules = rules.withColumn(
        "lot", struct(xxhash64("lhs", "rhs").alias("draw"), "lhs", "rhs")
    )
    for iteration in count():
        flagged = flag_implied(
            rules, lambda other: ~other["lot"].eqNullSafe(col("lot"))
        )
        if flagged.where("is_implied").isEmpty():
            return flagged.select(*RULE_COLUMNS)
        rank = when(
            col("is_implied"),
            col("lot").withField("draw", xxhash64(lit(iteration), "lhs", "rhs")),
        )
        flagged = flag_implied(
            flagged.select(*RULE_COLUMNS, rank.alias("lot")),
            lambda other: other["lot"].isNull() | (other["lot"] < col("lot")),
        )
        rules = flagged.where("NOT is_implied").drop("is_implied")
