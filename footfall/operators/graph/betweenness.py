"""Exact and approximate edge betweenness.

For each BFS root, every node propagates one unit of credit, plus all the credit it received, to its
parents (neighbours one step closer to the root). An edge's betweenness is half the total credit
propagated along it, summed over all roots.
"""

from enum import StrEnum
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, percentile_approx

from footfall.operators.graph import kernels, tasks
from footfall.operators.graph.blocks import compute_block_weights
from footfall.operators.graph.components import Graph, with_group_sizes
from footfall.operators.graph.paths import CELL, run_in_root_batches, run_bfs_by_joins
from footfall.operators.graph.structure import EDGE_COLUMNS, canonical_edge_columns
from footfall.plans.joins import join_aggregate
from footfall.plans.staging import materialize, union_all

# Fraction of edges, highest betweenness first, used to measure the estimation error.
_ERROR_CHECK_FRACTION = 0.01


class CreditSplit(StrEnum):
    """How a node divides its credit among its parents."""

    EQUAL = "equal"
    """Split credit equally."""
    PATHS = "paths"
    """Split credit in proportion to shortest-path counts, the standard definition (Brandes 2001)."""


def betweenness(edges: DataFrame, split: CreditSplit = CreditSplit.EQUAL) -> DataFrame:
    """Add ``betweenness`` to the ``(component, src, dst)`` rows of complete components.

    Also accepts blocks from :func:`.blocks.compute_block_weights`, with the block ID as
    ``component``. A component too large for one task is decomposed into such blocks, so the cost is
    O(nodes * edges) per block. Only blocks that are still too large use join-based BFS.
    """
    small, large = tasks.split_by_size(edges)
    scores = _credits_to_betweenness(
        _compute_credits_in_tasks(tasks.pack(small), split, tilted=False)
    )
    if large is None:
        return scores
    if "src_weight" in large.columns:
        return scores.unionByName(
            _credits_to_betweenness(_compute_large_block_credits(large, split))
        )
    blocks = (
        compute_block_weights(large)
        .drop("n_visits")
        .withColumnRenamed("block", "component")
    )
    block_scores = betweenness(materialize(blocks), split).drop("component")
    return scores.unionByName(
        large.select("component", *EDGE_COLUMNS).join(block_scores, EDGE_COLUMNS)
    )


def estimate_betweenness(
    graph: Graph,
    split: CreditSplit = CreditSplit.EQUAL,
    n_roots: int = 256,
    max_error: float = 0.15,
) -> DataFrame:
    """Estimate :func:`betweenness` from about ``n_roots`` sampled roots per large component.

    Plain sampling would greatly overestimate edges next to a sampled root. To avoid this, a path's
    contribution is scaled linearly from 0 on its first edge to 2 on its last, which averages out
    over the path's two directions (based on Geisberger, Sanders and Schultes 2008).

    The relative error is estimated by comparing two half samples on the top-ranked edges. The
    sample size is increased until that error is at most ``max_error``.
    """
    nodes = with_group_sizes(graph.nodes)
    while True:
        candidates = nodes.filter(f"size > {n_roots}")
        large_components = materialize(candidates.select("component").distinct())
        edges = graph.edges.join(large_components, "component", "semi")
        sample_estimates = (
            _estimate_from_sample(edges, candidates, split, ceil(n_roots / 2), seed)
            for seed in (1, 2)
        )
        estimates = materialize(
            union_all(sample_estimates)
            .groupBy("component", *EDGE_COLUMNS)
            .agg(
                expr("avg(betweenness) AS betweenness"),
                expr("(max(betweenness) - min(betweenness)) / 2 AS error"),
            )
        )
        if _relative_error(estimates) <= max_error:
            exact = betweenness(
                graph.edges.join(large_components, "component", "anti"), split
            )
            return exact.unionByName(estimates.drop("error"))
        n_roots *= 4


def get_top_edges(scored_edges: DataFrame) -> DataFrame:
    """Return the edges tied for their component's highest betweenness, which is added as ``top``."""
    scored_edges = materialize(scored_edges)
    max_scores = scored_edges.groupBy("component").agg(expr("max(betweenness) AS top"))
    return join_aggregate(scored_edges, max_scores, "component").filter(
        f"betweenness >= top * (1 - {kernels.TIE})"
    )


def _estimate_from_sample(
    edges: DataFrame, nodes: DataFrame, split: CreditSplit, n_roots: int, seed: int
) -> DataFrame:
    """Estimate betweenness from one sample of roots.

    The node that labels a component is always sampled, so every component has at least one root.
    """
    sample_condition = (
        f"pmod(xxhash64({seed}, node), size) < {n_roots} OR node = component"
    )
    roots = nodes.filter(sample_condition).withColumnRenamed("node", "root")
    scales = roots.groupBy("component").agg(expr("max(size) / count(*) AS scale"))
    # Distance-scaled credit omits the path between an edge's own endpoints, which adds exactly 1.
    return join_aggregate(
        _credits_to_betweenness(_compute_distance_scaled_credits(edges, roots, split)),
        scales,
        "component",
    ).selectExpr("component", *EDGE_COLUMNS, "1 + betweenness * scale AS betweenness")


def _relative_error(estimates: DataFrame) -> float:
    cutoff = estimates.agg(
        percentile_approx("betweenness", 1 - _ERROR_CHECK_FRACTION)
    ).first()[0]
    if cutoff is None:
        return 0.0
    top_estimates = estimates.filter(col("betweenness") >= cutoff)
    return top_estimates.selectExpr("sum(error) / sum(betweenness)").first()[0]


def _credits_to_betweenness(credits: DataFrame) -> DataFrame:
    """Aggregate ``(component, src, dst, credit)`` rows into one ``betweenness`` value per edge."""
    betweenness_expr = expr("coalesce(sum(credit), 0) / 2 AS betweenness")
    return credits.groupBy("component", *EDGE_COLUMNS).agg(betweenness_expr)


def _compute_distance_scaled_credits(
    edges: DataFrame, roots: DataFrame, split: CreditSplit
) -> DataFrame:
    """Compute edge credits scaled by distance from ``roots``; see :func:`estimate_betweenness`."""
    small, large = tasks.split_by_size(edges)
    small_roots = (
        roots
        if large is None
        else join_aggregate(roots, _distinct_components(large), "component", "anti")
    )
    root_lists = small_roots.groupBy("component").agg(
        expr("sort_array(collect_list(root)) AS roots")
    )
    credits = _compute_credits_in_tasks(
        tasks.pack(small).join(root_lists, "component"), split, tilted=True
    )
    if large is None:
        return credits
    large_roots = join_aggregate(
        roots, _distinct_components(large), "component", "semi"
    )
    compute_credits = partial(_compute_credits_by_joins, split=split, tilted=True)
    return credits.unionByName(
        large.join(
            run_in_root_batches(large, large_roots, compute_credits),
            EDGE_COLUMNS,
            "left",
        )
    )


def _distinct_components(edges: DataFrame) -> DataFrame:
    return edges.select("component").distinct()


def _compute_credits_in_tasks(
    packed: DataFrame, split: CreditSplit, tilted: bool
) -> DataFrame:
    return tasks.run_kernel(
        tasks.assign_root_blocks(packed),
        kernels.credit_rows,
        "component string, src string, dst string, credit double",
        by_paths=split is CreditSplit.PATHS,
        tilted=tilted,
    )


def _compute_large_block_credits(blocks: DataFrame, split: CreditSplit) -> DataFrame:
    """Compute edge credits for large blocks using joins.

    Node IDs are prefixed with their block ID so that BFS cannot cross an articulation point.
    """
    prefixed_edges = blocks.withColumns(
        {end: concat_ws(":", "component", end) for end in EDGE_COLUMNS}
    )
    node_weights = prefixed_edges.selectExpr(
        "stack(2, src, src_weight, dst, dst_weight) AS (node, weight)"
    )
    compute_credits = partial(
        _compute_credits_by_joins,
        split=split,
        weights=materialize(node_weights.distinct()),
    )
    return run_in_root_batches(prefixed_edges, None, compute_credits).selectExpr(
        "substring_index(src, ':', 1) AS component",
        *(f"substring({end}, instr({end}, ':') + 1) AS {end}" for end in EDGE_COLUMNS),
        "credit",
    )


def _with_pair_weights(pairs: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Add ``supply``, the number of node pairs that each ``(root, node)`` row represents."""
    if weights is None:
        return pairs.withColumn("supply", lit(1.0))
    weighted = pairs.join(weights, "node").join(
        weights.toDF("root", "root_weight"), "root"
    )
    return weighted.withColumn("supply", expr("double(weight) * root_weight"))


def _compute_credits_by_joins(
    edges: DataFrame,
    roots: DataFrame,
    split: CreditSplit,
    tilted: bool = False,
    weights: DataFrame | None = None,
) -> DataFrame:
    parent_share = (
        "parent_paths / n_paths" if split is CreditSplit.PATHS else "1 / n_parents"
    )
    received = roots.selectExpr("root", "root AS node", "0D AS received").limit(0)
    credits = [edges.selectExpr(*EDGE_COLUMNS, "0D AS credit").limit(0)]
    for depth, layer in reversed(list(enumerate(run_bfs_by_joins(edges, roots)))):
        base_credit, scale = (1 / max(depth, 1), 2 * depth) if tilted else (1, 1)
        flow_expr = f"({base_credit}D * supply + coalesce(received, 0)) * {parent_share} AS flow"
        flows = materialize(
            layer.steps.join(_with_pair_weights(layer.cells, weights), CELL)
            .join(received, CELL, "left")
            .selectExpr(*CELL, "parent", flow_expr)
        )
        received = flows.groupBy("root", col("parent").alias("node")).agg(
            expr("sum(flow) AS received")
        )
        credit = expr(f"{scale} * flow AS credit")
        credits.append(flows.select(*canonical_edge_columns("node", "parent"), credit))
    return union_all(credits).groupBy(*EDGE_COLUMNS).agg(expr("sum(credit) AS credit"))
