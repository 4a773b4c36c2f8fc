"""Connected components and matchings for graphs stored as edge tables (a, b) with bigint node IDs.

Both algorithms shrink the graph with joins and aggregations, checkpointing each iteration, until the remaining edge
count is small enough for a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, struct, xxhash64

from depmine.kernels.graphs import label_components, match_in_order
from depmine.operators.joins import Lookup, attach
from depmine.sources.workspace import materialise

TASK_EDGES = 200_000


def connected_components(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Label each node with a representative node of its connected component, as (node, component).

    Each iteration contracts every node into its neighbour with the lowest hash. This removes a constant fraction of
    the nodes even in a path graph (Bögeholz, Brand and Todor, 2020), so the number of iterations is logarithmic.
    """
    edges = materialise(edges)
    if edges.count() <= TASK_EDGES:
        return edges.coalesce(1).mapInArrow(
            label_components, "node bigint, component bigint"
        )

    min_hash_node = expr(
        f"if(xxhash64({iteration}, a) < xxhash64({iteration}, b), a, b)"
    )
    labels = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    leaders = Lookup(
        labels.groupBy("node").agg(
            expr(f"min_by(offer, xxhash64({iteration}, offer)) AS leader")
        ),
        ["node"],
    )
    for node_col in "ab":
        edges = (
            leaders.join(edges.withColumnRenamed(node_col, "node"))
            .drop("node")
            .withColumnRenamed("leader", node_col)
        )
    contracted_edges = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )

    components_df = connected_components(
        contracted_edges, iteration + 1
    ).withColumnRenamed("node", "leader")
    labelled_df = attach(leaders.entries, components_df, ["leader"], "left")
    return labelled_df.select(
        "node", coalesce("component", "leader").alias("component")
    )


def greedy_matching(edges: DataFrame) -> DataFrame:
    """Return the edges (a, b, weight) of a greedy bipartite matching, chosen in descending order of weight.

    Each iteration matches all edges that have the highest weight at both endpoints, then drops their adjacent edges.
    Ties are broken by hash so that a path of equal weights does not take one iteration per edge.
    """
    sort_key = struct("weight", xxhash64("a", "b").alias("lot"), "a", "b")
    matched_dfs = []
    while True:
        edges = materialise(edges.select("a", "b", "weight"))
        if edges.count() <= TASK_EDGES:
            last_df = (
                edges.coalesce(1)
                .sortWithinPartitions(sort_key.desc())
                .mapInArrow(match_in_order, edges.schema)
            )
            return reduce(DataFrame.union, matched_dfs, last_df)
        best_per_a, best_per_b = (
            edges.groupBy(c).agg(F.max(sort_key).alias("best")).select("best.*")
            for c in "ab"
        )
        best_counts_df = (
            best_per_a.union(best_per_b).groupBy("a", "b", "weight").count()
        )
        matched_dfs.append(materialise(best_counts_df.where("count = 2").drop("count")))
        for node_col in "ab":
            edges = attach(
                edges, matched_dfs[-1].select(node_col), [node_col], "left_anti"
            )
