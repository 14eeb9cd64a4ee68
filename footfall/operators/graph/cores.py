"""K-core decomposition by iterated h-indices (Montresor, De Pellegrini and Miorandi 2013)."""

from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, least

from footfall.operators.graph.components import label_components
from footfall.operators.graph.structure import (
    EDGE_COLUMNS,
    to_directed_edges,
    join_node_attributes,
    compute_degrees,
)
from footfall.plans.joins import join_aggregate
from footfall.plans.staging import materialize, make_iteration_materializer

# Number of regular rounds between cascade steps, each of which costs about three regular rounds.
ROUNDS_PER_TOPPLING = 10


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, core_number)`` for every node in the materialized ``edges``.

    A node's core number is the largest k for which it belongs to a subgraph of minimum degree k.
    Estimates start at the node degrees. Each is lowered to the largest k such that k neighbours
    have an estimate of at least k, and they are exact on convergence. A round only processes nodes
    that have just lost such a neighbour. A periodic cascade step applies, in one pass, decrements
    that would otherwise propagate along a chain at one node per round.
    """
    steps = cycle([_lower_estimates] * ROUNDS_PER_TOPPLING + [_cascade_decrements])
    run_iteration = make_iteration_materializer(edges.sparkSession)
    initial_estimates = compute_degrees(edges).selectExpr(
        "*", "degree AS core_number", "degree > 1 AS is_due"
    )
    nodes = run_iteration(lambda: initial_estimates)
    while not nodes.filter("is_due").isEmpty():
        nodes = run_iteration(partial(next(steps), edges, nodes))
    return nodes.drop("is_due")


def _lower_estimates(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    updates = _compute_h_indices(edges, nodes).filter("lowered < core_number")
    return _apply_lowered_estimates(edges, nodes, updates, stays_due="false")


def _cascade_decrements(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Decrement all estimates that a single decrement would cascade to.

    A node is *critical* if it has no more supporting neighbours than its estimate requires.
    Connected critical nodes with the same estimate form a cluster, which is decremented as a whole
    if any member has too few (the corona clusters of Goltsev, Dorogovtsev and Mendes 2006).
    """
    active_levels = nodes.filter("is_due").select("core_number").distinct()
    critical_nodes = materialize(
        _join_neighbour_estimates(
            edges, join_aggregate(nodes, active_levels, "core_number", "semi"), nodes
        )
        .groupBy("node", "core_number")
        .agg(expr("count_if(theirs >= core_number) - core_number AS n_spare"))
        .filter("n_spare <= 0")
    )
    same_level_edges = join_node_attributes(
        edges, critical_nodes, "core_number"
    ).filter("src_core_number = dst_core_number")
    clusters = label_components(
        materialize(same_level_edges.select(EDGE_COLUMNS))
    ).join(critical_nodes, "node")
    unstable_clusters = clusters.filter("n_spare < 0").select("component").distinct()
    updates = join_aggregate(
        clusters, unstable_clusters, "component", "semi"
    ).selectExpr("node", "core_number", "core_number - 1 AS lowered")
    return _apply_lowered_estimates(
        edges, nodes, updates, stays_due="is_due OR lowered > 1"
    )


def _apply_lowered_estimates(
    edges: DataFrame, nodes: DataFrame, updates: DataFrame, stays_due: str
) -> DataFrame:
    """Apply ``(node, core_number, lowered)`` updates and flag the nodes to recheck as ``is_due``."""
    updates = materialize(updates)
    # A neighbour supports a node only while its estimate is at least the node's own.
    affected_nodes = (
        to_directed_edges(edges)
        .join(updates.toDF("other", "before", "after"), "other")
        .groupBy("node")
        .agg(F.max("before").alias("before"), F.min("after").alias("after"))
    )
    estimate = "coalesce(lowered, core_number)"
    return (
        nodes.join(updates.drop("core_number"), "node", "left")
        .join(affected_nodes, "node", "left")
        .selectExpr(
            "node",
            "degree",
            f"{estimate} AS core_number",
            f"({estimate} BETWEEN after + 1 AND before OR {stays_due}) IS TRUE AS is_due",
        )
    )


def _compute_h_indices(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, core_number, lowered)`` for the nodes flagged ``is_due``.

    Neighbour counts are pre-aggregated by estimate before shuffling. A graph with m edges has at
    most 2 * sqrt(m) distinct estimates, so the histogram stays small even for high-degree nodes.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("level"))
    )
    return (
        _join_neighbour_estimates(edges, nodes.filter("is_due"), nodes)
        .groupBy("node", "core_number", least("core_number", "theirs").alias("level"))
        .count()
        .withColumn("backed", least("level", cumulative_count))
        .groupBy("node", "core_number")
        .agg(F.max("backed").alias("lowered"))
    )


def _join_neighbour_estimates(
    edges: DataFrame, selected_nodes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return a row per selected node and neighbour, with the neighbour's estimate as ``theirs``."""
    estimates = nodes.selectExpr("node AS other", "core_number AS theirs")
    return (
        to_directed_edges(edges).join(selected_nodes, "node").join(estimates, "other")
    )
