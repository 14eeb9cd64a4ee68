"""All-pairs shortest paths and closeness centrality."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from footfall.operators.graph import kernels, tasks
from footfall.operators.graph.components import Graph
from footfall.operators.graph.structure import to_directed_edges
from footfall.operators.graph.waves import spread_waves, steps_between
from footfall.plans.ordering import with_group_row_number
from footfall.plans.staging import materialize, materialize_alone, union_all

# Join-based BFS batches its roots to keep edge visits (roots times edges) below this limit.
JOIN_VISITS = 20_000_000_000

CELL = ["root", "node"]


@dataclass(frozen=True)
class BfsLayer:
    """All nodes at the same distance from their roots."""

    cells: DataFrame
    """``(root, node, n_paths, n_parents)``"""
    steps: DataFrame
    """``(root, node, parent, parent_paths)``: the last edges of the shortest paths."""


def compute_shortest_paths(graph: Graph) -> DataFrame:
    """Return ``(root, node, level, parents, n_paths)`` for every connected (root, node) pair."""
    schema = (
        "root string, node string, level int, parents array<string>, n_paths double"
    )
    return _search_from_all_roots(
        graph, kernels.path_rows, schema, _compute_paths_by_joins
    )


def closeness(graph: Graph) -> DataFrame:
    """Compute each node's closeness centrality within its component.

    Returns ``(node, n_reachable, total_distance, eccentricity, closeness)``.
    """
    schema = "node string, n_reachable bigint, total_distance bigint, eccentricity int"
    partial_stats = _search_from_all_roots(
        graph, kernels.distance_rows, schema, _compute_distances_by_joins
    )
    distances = partial_stats.groupBy("node").agg(
        expr("sum(n_reachable) AS n_reachable"),
        expr("sum(total_distance) AS total_distance"),
        expr("max(eccentricity) AS eccentricity"),
    )
    return distances.withColumn("closeness", expr("n_reachable / total_distance"))


def run_bfs_by_joins(edges: DataFrame, roots: DataFrame) -> list[BfsLayer]:
    """Run a multi-source BFS from ``roots`` and return the layers at distance 1, 2, ...

    The traversal propagates bitsets. Per-root rows are only created for shortest-path edges.
    """
    path_counts = _number_roots(roots).withColumn("n_paths", lit(1.0))
    layers = []
    for frontier, next_frontier in pairwise(spread_waves(edges, path_counts)):
        parents = path_counts.selectExpr(
            "number", "node AS parent", "root", "n_paths AS parent_paths"
        )
        path_edges = materialize(
            steps_between(edges, frontier, next_frontier).join(
                parents, ["number", "parent"]
            )
        )
        path_counts = materialize(
            path_edges.groupBy(*CELL, "number").agg(
                expr("sum(parent_paths) AS n_paths"), expr("count(*) AS n_parents")
            )
        )
        layers.append(BfsLayer(path_counts.drop("number"), path_edges.drop("number")))
    return layers


def run_in_root_batches(
    edges: DataFrame,
    roots: DataFrame | None,
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run ``search_fn(edges, batch)`` over batches of ``roots``, or of all nodes if it is None.

    Only one batch's BFS layers are retained at a time.
    """
    if roots is None:
        roots = materialize(
            to_directed_edges(edges).selectExpr("component", "node AS root").distinct()
        )
    root_counts = roots.groupBy("component").agg(expr("double(count(*)) AS n_roots"))
    component_counts = root_counts.join(edges.groupBy("component").count(), "component")
    n_visits = component_counts.selectExpr("sum(n_roots * count)").first()[0] or 1
    n_batches = ceil(n_visits / JOIN_VISITS)
    batches = (
        roots.filter(f"pmod(hash(root), {n_batches}) = {i}") for i in range(n_batches)
    )
    spark = edges.sparkSession
    return union_all(
        materialize_alone(spark, partial(search_fn, edges, batch)) for batch in batches
    )


def _search_from_all_roots(
    graph: Graph,
    kernel: Callable[..., kernels.Rows],
    schema: str,
    join_search_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    small, large = tasks.split_by_size(graph.edges)
    results = tasks.run_kernel(
        tasks.assign_root_blocks(tasks.pack(small)), kernel, schema
    )
    return (
        results
        if large is None
        else results.unionByName(run_in_root_batches(large, None, join_search_fn))
    )


def _compute_paths_by_joins(edges: DataFrame, roots: DataFrame) -> DataFrame:
    root_paths = roots.selectExpr(
        "root", "root AS node", "0 AS level", "array() AS parents", "1D AS n_paths"
    )
    layer_paths = (
        layer.steps.groupBy(*CELL).agg(
            lit(level).alias("level"),
            expr("sort_array(collect_list(parent)) AS parents"),
            expr("sum(parent_paths) AS n_paths"),
        )
        for level, layer in enumerate(run_bfs_by_joins(edges, roots), start=1)
    )
    return union_all([root_paths, *layer_paths])


def _compute_distances_by_joins(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Aggregate each node's distances to ``roots``.

    Distance is symmetric, so it is enough to count each node's set bits at every level.
    """
    root_count_expr = (
        "aggregate(words, 0L, (total, word) -> total + bit_count(word)) AS n_roots"
    )
    level_counts = (
        frontier.selectExpr("node", f"{level} AS level", root_count_expr)
        for level, frontier in enumerate(spread_waves(edges, _number_roots(roots)))
    )
    return (
        union_all(
            [
                roots.selectExpr("root AS node", "0 AS level", "-1L AS n_roots"),
                *level_counts,
            ]
        )
        .groupBy("node")
        .agg(
            expr("sum(n_roots) AS n_reachable"),
            expr("sum(n_roots * level) AS total_distance"),
            expr("max(level) AS eccentricity"),
        )
    )


def _number_roots(roots: DataFrame) -> DataFrame:
    ranked = with_group_row_number(
        roots.select("component", "root"), ["component"], ["root"]
    )
    return materialize(
        ranked.selectExpr("root", "root AS node", "position - 1 AS number")
    )
