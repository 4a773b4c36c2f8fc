"""Compute verified similarity links and connected components from signatures, without materializing pairs as rows.

1. Rows with identical content are deduplicated into one node, weighted by the row count.
2. The *hub* of a shared signature is the smallest node that has it. Nodes with the same hub form a neighbourhood, so
   near-duplicates that share hundreds of signatures are still grouped together only a few times.
3. A pair is counted under its smallest common hub, and a node's smallest hub is its *home*. Nodes with the same home
   therefore need no comparison in any other neighbourhood. Comparisons are also skipped within a home's *core*: the
   nodes within half the distance threshold of it, which form a clique. Tight near-duplicate clusters take linear time.
4. For the remaining pairs, each neighbourhood is split into blocks of bounded size, and a task compares two blocks at
   a time. It returns a link count per node and a spanning forest.
5. The forests are merged into connected components.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from depmine.functions.columns import alias_columns
from depmine.llm.frames import add_computed_columns, temp_column_name, flatten_struct
from depmine.llm.staging import ScratchSpace, open_scratch
from depmine.llm.tiles import TILE, Similarity, compare_tiles, describe_members
from depmine.operators.graphs import connected_components

# Approximate upper limits on the number of nodes and features per block.
BLOCK_NODES = 512
BLOCK_FEATURES = 400_000

# Within a hub's neighbourhood, members of the same clique need not be compared with each other.
CLIQUE = "if(home < hub OR is_core, home, NULL)"


def link_rows(
    df: DataFrame,
    id_column: str,
    digest: Column,
    content: list[Column],
    similarity: Similarity,
    size_as: str,
) -> DataFrame:
    """Add similarity link columns, replacing any with the same names. `digest` must uniquely identify the content.

    - the column named by `size_as`: feature count; n_links: number of other rows linked directly;
    - component_id: smallest id in the connected component, including the row's own; kept: whether the row has that id.
    Each row is a separate item, so duplicate rows are linked like any other copies. Null ids sort last. If different
    contents in a component share its id, only the rows of one of them are marked as kept.
    """
    content_names = [f"content_{i}" for i in range(len(content))]
    rows = df.select(
        col(id_column).alias("id"),
        digest.alias("digest"),
        *map(Column.alias, content, content_names),
    )
    aggregations = [count("*").alias("weight"), F.min("id").alias("id")]
    deduplicated = rows.groupBy("digest").agg(
        *aggregations, *[first(name).alias(name) for name in content_names]
    )
    inputs = list(map(col, content_names))

    with open_scratch(df.sparkSession) as scratch:
        with_signatures = add_computed_columns(
            deduplicated,
            inputs,
            similarity.sign,
            "size long, n_spare int, signatures array<long>",
        )
        node_columns = {
            "node": monotonically_increasing_id(),
            "linkable": size("signatures") > 0,
        }
        nodes = scratch.stage(
            with_signatures.drop(*content_names).withColumns(node_columns)
        )
        members = scratch.stage(_find_members(nodes, scratch))
        with_features = scratch.stage(
            _add_member_features(
                members, deduplicated.select("digest", *content_names), similarity
            )
        )
        partial_links = _findings(
            with_features, scratch.stage(_count_blocks(with_features)), similarity
        )
        summaries = scratch.keep(
            _summarize_links(nodes, scratch.stage(partial_links), scratch)
        )

    join_key = temp_column_name()
    summary_col = temp_column_name()
    lookup = summaries.select(
        col("digest").alias(join_key), struct("*").alias(summary_col)
    )
    summary = col(summary_col)
    row_id = col(id_column)
    component_id = when(summary.linkable, summary.component_id).otherwise(row_id)
    fields = struct(
        summary["size"].alias(size_as),
        summary.n_links.alias("n_links"),
        component_id.alias("component_id"),
        (summary.leads & row_id.eqNullSafe(component_id)).alias("kept"),
    )
    return flatten_struct(
        df.withColumn(join_key, digest)
        .join(lookup, join_key, "left")
        .withColumn(summary_col, fields)
        .drop(join_key),
        summary_col,
    )


def _find_members(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return nodes that share a signature, with their hubs, ignoring each node's `n_spare` most frequent signatures."""
    node_signatures = nodes.select("node", explode("signatures").alias("signature"))
    signature_counts = node_signatures.groupBy("signature").agg(
        count("*").alias("n_holders"), F.min("node").alias("hub")
    )
    shared = node_signatures.join(
        scratch.stage(signature_counts.where("n_holders > 1")), "signature"
    )
    shared_by_node = shared.groupBy("node").agg(
        collect_list(struct("n_holders", "signature", "hub")).alias("shared")
    )
    candidates = shared_by_node.join(nodes.drop("signatures"), "node").where(
        "size(shared) > n_spare"
    )
    hubs = expr(
        "array_distinct(slice(sort_array(shared), 1, size(shared) - n_spare).hub)"
    )
    return candidates.select("node", "digest", "weight", "size", hubs.alias("hubs"))


def _add_member_features(
    members: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each member's features, its home (smallest hub) and whether it is in that hub's core."""
    content_names = contents.columns[1:]
    home_names = [f"home_{name}" for name in contents.columns[1:]]
    members = contents.join(members, "digest").withColumn("home", array_min("hubs"))
    with_home_content = members.join(
        members.select("node", *content_names).toDF("home", *home_names), "home", "left"
    )
    inputs = list(map(col, [*content_names, *home_names, "home"]))
    ddl = f"features {similarity.feature_type}, is_core boolean"
    return add_computed_columns(
        with_home_content, inputs, partial(describe_members, similarity=similarity), ddl
    ).drop("digest", *content_names, *home_names)


def _count_blocks(members: DataFrame) -> DataFrame:
    """Return each multi-node neighbourhood's largest clique, and its block counts outside it (n_open) and in total."""

    def count_required_blocks(n_nodes: Column, n_features: Column) -> Column:
        return least(
            ceil(greatest(n_nodes / BLOCK_NODES, n_features / BLOCK_FEATURES)), n_nodes
        )

    by_clique = members.withColumn("hub", explode("hubs")).groupBy(
        "hub", expr(CLIQUE).alias("clique")
    )
    cliques = by_clique.agg(
        count("*").alias("n_nodes"),
        *[F.sum(name).alias(name) for name in ("size", "weight")],
    )
    largest = F.max(
        when(col("clique").isNotNull(), struct("n_nodes", "size", "weight", "clique"))
    )
    n_clique_nodes, n_clique_features = (
        coalesce(largest[name], lit(0)) for name in ("n_nodes", "size")
    )
    n_open = count_required_blocks(
        F.sum("n_nodes") - n_clique_nodes, F.sum("size") - n_clique_features
    )
    counts = {
        "largest": largest,
        "n_open": n_open,
        "n_blocks": n_open + count_required_blocks(n_clique_nodes, n_clique_features),
    }
    return (
        cliques.groupBy("hub")
        .agg(F.sum("n_nodes").alias("n_nodes"), *alias_columns(counts))
        .where("n_nodes > 1")
    )


def _findings(
    members: DataFrame, block_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (node, n_links, root) rows: partial link counts to sum per node, and edges that span the components."""
    hub_members = members.withColumn("hub", explode("hubs")).join(block_counts, "hub")
    in_largest_clique = expr(f"{CLIQUE} = largest.clique")
    node_hash = xxhash64("node")
    core_links = hub_members.where(in_largest_clique & expr("home = hub")).selectExpr(
        "node", "largest.weight - weight", "hub"
    )

    n_open = col("n_open")
    n_blocks = col("n_blocks")
    block = when(
        in_largest_clique, n_open + pmod(node_hash, n_blocks - n_open)
    ).otherwise(pmod(node_hash, n_open))
    other_blocks = sequence(
        lit(0), when(in_largest_clique, n_open).otherwise(n_blocks) - 1
    )
    replicated = (
        hub_members.where(n_open > 0)
        .withColumn("block", block)
        .withColumn("other", explode(other_blocks))
    )
    tiles = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    partitioned = tiles.select(
        *TILE, "block", "node", "weight", "hubs", "features"
    ).repartition(*TILE)
    compare = partial(compare_tiles, similarity=similarity)
    tile_links = partitioned.sortWithinPartitions(*TILE, "block").mapInArrow(
        compare, "node long, n_links long, root long"
    )
    return tile_links.union(core_links)


def _summarize_links(
    nodes: DataFrame, partial_links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the link count and component for each digest. `leads` marks each component's representative node."""
    edges = (
        partial_links.where("node != root")
        .selectExpr("node AS a", "root AS b")
        .distinct()
    )
    link_counts = partial_links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    linked = link_counts.join(connected_components(edges), "node")
    labelled = nodes.drop("signatures").join(linked, "node", "left")
    labelled = scratch.stage(
        labelled.withColumn("component", coalesce("component", "node"))
    )

    sort_key = struct(isnull("id").alias("unnamed"), "id", "digest")
    representatives = scratch.stage(
        labelled.groupBy("component").agg(F.min(sort_key).alias("leader"))
    )
    return labelled.join(representatives, "component").selectExpr(
        "digest",
        "size",
        "linkable",
        "if(linkable, weight - 1 + coalesce(n_others, 0), 0) AS n_links",
        "leader.id AS component_id",
        "leader.digest = digest AS leads",
    )
