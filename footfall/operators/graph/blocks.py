"""Blocks (biconnected components): maximal subgraphs that no single node's removal disconnects.

Two edges are in the same block if they lie on a common cycle. An edge on no cycle is a *bridge*,
and a node in several blocks is an *articulation point* (cut node). Components that fit in one task
use depth-first search. Larger ones use joins to build a BFS spanning tree, in which each non-tree
edge closes one cycle; cycles that share an edge form a block (based on Tarjan and Vishkin 1985).
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, struct, xxhash64

from footfall.operators.graph import kernels, tasks
from footfall.operators.graph.components import Graph, label_components
from footfall.operators.graph.structure import (
    EDGE_COLUMNS,
    to_directed_edges,
    join_node_attributes,
    canonical_edge_columns,
)
from footfall.operators.graph.waves import spread_waves
from footfall.plans.joins import join_aggregate
from footfall.plans.staging import (
    materialize,
    materialize_alone,
    make_iteration_materializer,
    union_all,
)

_BLOCK_SCHEMA = "src string, dst string, block string"


def describe_blocks(graph: Graph) -> DataFrame:
    """Return ``(src, dst, block_src, block_dst, block_size, is_bridge, src_is_cut, dst_is_cut)``.

    Each block is identified by its minimum edge, and ``block_size`` is its node count.
    """
    blocks = materialize(label_blocks(graph.edges))
    members = materialize(to_directed_edges(blocks).select("node", "block").distinct())
    min_edges = blocks.groupBy("block").agg(F.min(struct(*EDGE_COLUMNS)).alias("first"))
    sizes = members.groupBy("block").agg(expr("count(*) AS block_size"))
    nodes = materialize(members.groupBy("node").agg(expr("count(*) > 1 AS is_cut")))
    enriched_edges = join_node_attributes(
        join_aggregate(blocks, min_edges.join(sizes, "block"), "block"), nodes, "is_cut"
    )
    return enriched_edges.selectExpr(
        *EDGE_COLUMNS,
        *(f"first.{end} AS block_{end}" for end in EDGE_COLUMNS),
        "block_size",
        "block_size = 2 AS is_bridge",
        *(f"{end}_is_cut" for end in EDGE_COLUMNS),
    )


def label_blocks(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, block)`` for the ``(component, src, dst)`` edges of a :class:`Graph`."""
    small, large = tasks.split_by_size(edges)
    blocks = tasks.run_kernel(tasks.pack(small), kernels.block_rows, _BLOCK_SCHEMA)
    if large is None:
        return blocks
    large_component_blocks = materialize_alone(
        edges.sparkSession,
        lambda: _label_blocks_by_joins(large, _build_spanning_tree(large)),
    )
    return blocks.union(large_component_blocks)


def compute_block_weights(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, block, src_weight, dst_weight, n_visits)`` for complete components.

    A node's weight is the number of nodes that reach the block through it, including itself.
    Betweenness within a block depends only on its edges and weights, so ``block`` is their hash.
    ``n_visits`` is the cost of computing betweenness block by block for the whole component, or
    null if the component is too large for one task.
    """
    schema = f"{_BLOCK_SCHEMA}, src_weight bigint, dst_weight bigint, n_visits bigint"
    small, large = tasks.split_by_size(edges)
    blocks = tasks.run_kernel(tasks.pack(small), kernels.block_rows, schema)
    blocks = blocks.withColumn(
        "block", F.hex(_block_fingerprint().over(Window.partitionBy("block")))
    )
    if large is None:
        return blocks
    large_component_blocks = materialize_alone(
        edges.sparkSession, partial(_compute_block_weights_by_joins, large)
    )
    return blocks.unionByName(large_component_blocks, allowMissingColumns=True)


def _block_fingerprint() -> Column:
    return bit_xor(xxhash64(*EDGE_COLUMNS, "src_weight", "dst_weight"))


def _compute_block_weights_by_joins(edges: DataFrame) -> DataFrame:
    """Compute each node's weight as its subtree size minus those of its children in the block.

    For the block's node closest to the root, the component size replaces its subtree size.
    """
    tree = _build_spanning_tree(edges)
    blocks = materialize(_label_blocks_by_joins(edges, tree))
    net_sizes = (
        tree.join(_compute_subtree_sizes(tree), "node")
        .select("*", *canonical_edge_columns("node", "parent"))
        .join(blocks, EDGE_COLUMNS)
        .selectExpr(
            "component", "block", "stack(2, node, size, parent, -size) AS (node, size)"
        )
        .groupBy("component", "block", "node")
        .agg(expr("sum(size) AS balance"))
    )
    component_sizes = tree.groupBy("component").agg(expr("count(*) AS n_nodes"))
    weights = materialize(
        join_aggregate(net_sizes, component_sizes, "component").selectExpr(
            "block", "node", "balance + IF(balance < 0, n_nodes, 0) AS weight"
        )
    )
    for end in EDGE_COLUMNS:
        blocks = blocks.join(
            weights.toDF("block", end, f"{end}_weight"), ["block", end]
        )
    blocks = materialize(blocks)
    fingerprints = blocks.groupBy("block").agg(
        F.hex(_block_fingerprint()).alias("name")
    )
    return (
        join_aggregate(blocks, fingerprints, "block")
        .withColumn("block", col("name"))
        .drop("name")
    )


def _compute_subtree_sizes(tree: DataFrame) -> DataFrame:
    """Return ``(node, size)``, counting each node and all its descendants.

    Uses pointer jumping, so each iteration doubles the number of levels counted.
    """

    def jump_pointers(nodes: DataFrame) -> DataFrame:
        contributions = nodes.filter("ancestor IS NOT NULL").select("ancestor", "size")
        sizes = nodes.select("node", "size").union(contributions).groupBy("node")
        next_ancestors = nodes.selectExpr("node", "ancestor AS halfway").join(
            nodes.selectExpr("node AS halfway", "ancestor"), "halfway"
        )
        return sizes.agg(expr("sum(size) AS size")).join(
            next_ancestors.drop("halfway"), "node", "left"
        )

    run_iteration = make_iteration_materializer(tree.sparkSession)
    nodes = tree.selectExpr("node", "1L AS size", "parent AS ancestor")
    while not nodes.filter("ancestor IS NOT NULL").isEmpty():
        nodes = run_iteration(partial(jump_pointers, nodes))
    return nodes.drop("ancestor")


def _label_blocks_by_joins(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Label edges by block. Each tree edge is keyed by its child node; one such key is the label."""
    enriched_edges = materialize(
        join_node_attributes(edges.select(EDGE_COLUMNS), tree, "level", "parent")
    )
    frontier = enriched_edges.filter("NOT (src_parent <=> dst OR dst_parent <=> src)")
    same_cycle_pairs = [frontier.select(EDGE_COLUMNS)]
    # Walk up from both endpoints of each non-tree edge, deeper one first, until they share a parent.
    while not (endpoints := frontier.filter("src_parent != dst_parent")).isEmpty():
        next_endpoints = endpoints.withColumns(
            {
                f"next_{end}": expr(
                    f"IF({end}_level >= {other}_level, {end}_parent, {end})"
                )
                for end, other in (EDGE_COLUMNS, EDGE_COLUMNS[::-1])
            }
        )
        same_cycle_pairs.append(
            next_endpoints.selectExpr("stack(2, src, next_src, dst, next_dst)")
        )
        next_frontier = next_endpoints.select(
            *canonical_edge_columns("next_src", "next_dst")
        ).distinct()
        frontier = materialize(
            join_node_attributes(next_frontier, tree, "level", "parent")
        )
    labels = label_components(
        materialize(
            union_all(endpoints.toDF(*EDGE_COLUMNS) for endpoints in same_cycle_pairs)
        )
    )
    return (
        enriched_edges.withColumn("node", expr("IF(src_level > dst_level, src, dst)"))
        .join(labels, "node", "left")
        .selectExpr(*EDGE_COLUMNS, "coalesce(component, node) AS block")
    )


def _build_spanning_tree(edges: DataFrame) -> DataFrame:
    """Build a BFS tree rooted at each component's minimum node ID.

    Returns materialized ``(component, node, level, parent)`` rows.
    """
    roots = edges.groupBy("component").agg(
        expr("min(src) AS node"), expr("0L AS number")
    )
    frontiers = enumerate(spread_waves(edges, roots))
    levels = materialize(
        union_all(
            frontier.selectExpr("node", f"{level} AS level")
            for level, frontier in frontiers
        )
    )
    return materialize(
        to_directed_edges(edges)
        .join(levels, "node")
        .join(levels.toDF("other", "other_level"), "other")
        .groupBy("component", "node", "level")
        .agg(expr("min(other) FILTER (WHERE other_level < level) AS parent"))
    )
