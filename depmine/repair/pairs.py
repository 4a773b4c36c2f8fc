"""Resolve conflicts between two bigint columns that should map one-to-one. Rows with a null in either are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from depmine.functions.columns import named, all_not_null
from depmine.operators.graphs import connected_components, greedy_matching
from depmine.operators.joins import attach
from depmine.sources.workspace import materialise


def cluster_conflicts(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return the value pairs that share a value with another pair, clustered by connected component.

    Columns: <left>, <right>, cluster_id (the cluster's smallest left value), cluster_pairs, n_rows.
    """
    pairs = _pairs(df, left, right)
    # Link each left value to the smallest one that shares its right value, which needs only one edge per pair.
    hubs = (
        pairs.groupBy("b")
        .agg(F.min("a").alias("hub"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    edges = attach(pairs, hubs, ["b"]).where("a != hub").selectExpr("a", "hub AS b")
    components = connected_components(edges).withColumnRenamed("node", "a")
    labelled = attach(pairs, components, ["a"], "left").withColumn(
        "component", coalesce("component", "a")
    )

    clusters = labelled.groupBy("component").agg(
        F.min("a").alias("cluster_id"), count("*").alias("cluster_pairs")
    )
    conflicts = attach(labelled, clusters.where("cluster_pairs > 1"), ["component"])
    return _rename_pair_columns(
        conflicts.select("a", "b", "cluster_id", "cluster_pairs", "weight"), left, right
    )


def choose_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Flag the value pairs to keep so that the columns map one-to-one. Columns: <left>, <right>, n_rows, kept.

    Pairs are matched greedily by descending row count, which drops at most twice as many rows as the optimal matching:
    each pair kept only by the optimal matching is displaced by a pair at least as large that the optimal matching
    drops, and one pair can displace at most two such pairs.
    """
    pairs = _pairs(df, left, right)
    matching = greedy_matching(pairs).selectExpr("a", "b", "true AS kept")
    return _rename_pair_columns(
        pairs.join(matching, ["a", "b"], "left").fillna({"kept": False}), left, right
    )


def _pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    pairs = df.where(all_not_null([left, right])).groupBy(
        named(left).alias("a"), named(right).alias("b")
    )
    return materialise(pairs.agg(count("*").alias("weight")))


def _rename_pair_columns(pairs: DataFrame, left: str, right: str) -> DataFrame:
    renames = {"a": left, "b": right, "weight": "n_rows"}
    return pairs.toDF(*[renames.get(name, name) for name in pairs.columns])
