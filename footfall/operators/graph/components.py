"""Connected components by repeated contraction (based on Boegeholz, Brand and Todor 2020)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit

from footfall.operators.graph import kernels, tasks
from footfall.operators.graph.structure import (
    EDGE_COLUMNS,
    to_directed_edges,
    join_node_attributes,
    canonical_edge_columns,
)
from footfall.plans.joins import join_aggregate
from footfall.plans.staging import materialize

_SUBCOMPONENT_SCHEMA = "node string, piece string"


def label_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, component)`` rows, labelling components by minimum node ID.

    Node IDs can be strings or integers.

    Each pass merges every node into one of its neighbours, shrinking the graph by a constant
    factor. The neighbour is chosen by an aggregation that high-degree nodes cannot skew. Once a
    count shows that the contracted graph fits in one task, that task finishes the labelling.
    """
    return materialize(_contract(edges, depth=0))


def label_contracted(edges: DataFrame, depth: int = 1) -> DataFrame:
    """Return ``(node, label)`` for the materialized edges of an already contracted graph."""
    if edges.count() > tasks.TASK_EDGES:
        return _contract(edges, depth)
    packed = edges.selectExpr("collect_list(struct(src, dst)) AS edges").filter(
        "size(edges) > 0"
    )
    node_type = edges.schema["src"].dataType.simpleString()
    return tasks.run_kernel(
        packed, kernels.piece_rows, f"node {node_type}, piece {node_type}"
    )


def with_group_sizes(labels: DataFrame, label_col: str = "component") -> DataFrame:
    """Add ``size``, the number of rows with the same value in ``label_col``."""
    return join_aggregate(
        labels, labels.groupBy(label_col).agg(expr("count(*) AS size")), label_col
    )


@dataclass(frozen=True)
class Graph:
    """A graph with its edges and nodes labelled by connected component."""

    edges: DataFrame
    """``(component, src, dst)``"""
    nodes: DataFrame
    """``(node, component)``"""

    @classmethod
    def of(cls, edges: DataFrame) -> "Graph":
        """Build a graph from materialized edges by labelling their connected components."""
        nodes = label_components(edges)
        labelled_edges = edges.join(nodes.withColumnRenamed("node", "src"), "src")
        return cls(
            materialize(labelled_edges.select("component", *EDGE_COLUMNS)), nodes
        )

    def pieces(self, remaining_edges: DataFrame) -> DataFrame:
        """Label the subcomponents connected by ``remaining_edges``.

        Returns materialized ``(node, component, piece)`` rows, where ``piece`` is the minimum node
        ID in the subcomponent. An isolated node forms its own subcomponent.
        """
        small, large = tasks.split_by_size(
            remaining_edges.select("component", *EDGE_COLUMNS)
        )
        subcomponents = tasks.run_kernel(
            tasks.pack(small), kernels.piece_rows, _SUBCOMPONENT_SCHEMA
        )
        if large is not None:
            subcomponents = subcomponents.union(
                label_components(large).select("node", "component")
            )
        return materialize(
            self.nodes.join(subcomponents, "node", "left").withColumn(
                "piece", coalesce("piece", "node")
            )
        )


def sweep_thresholds(links: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute size and connectivity statistics for ``links`` at each ``n_shared`` threshold.

    The per-threshold graphs are combined into a disjoint union and labelled in a single run.
    """
    threshold_col = explode(lit(list(thresholds))).alias("threshold")
    threshold_edges = links.select("*", threshold_col).filter("n_shared >= threshold")
    threshold_edges = materialize(
        threshold_edges.selectExpr(
            "threshold",
            *(f"concat(threshold, ':', {end}) AS {end}" for end in EDGE_COLUMNS),
        )
    )
    sizes = (
        label_components(threshold_edges)
        .groupBy("component")
        .agg(expr("count(*) AS size"))
        .selectExpr("int(substring_index(component, ':', 1)) AS threshold", "size")
    )
    return (
        sizes.unionByName(
            threshold_edges.groupBy("threshold").count(), allowMissingColumns=True
        )
        .unionByName(
            links.sparkSession.range(1).select(threshold_col), allowMissingColumns=True
        )
        .groupBy("threshold")
        .agg(
            expr("coalesce(sum(size), 0) AS n_nodes"),
            expr("coalesce(sum(count), 0) AS n_edges"),
            expr("count(size) AS n_components"),
            expr("coalesce(max(size), 0) AS largest_component"),
        )
    )


def _contract(edges: DataFrame, depth: int) -> DataFrame:
    """Label the nodes of ``edges``; at depths 0 and 1 the label is the component's minimum node ID.

    The first pass picks the minimum ID among a node and its neighbours, which preserves each
    component's label. Later passes pick by a reseeded hash, so that no ordering of node IDs can
    slow down the contraction.
    """
    parent_expr = (
        "min(least(node, other))"
        if depth == 0
        else f"""min(least(struct(xxhash64({depth}, node) AS hash, node AS name),
                           struct(xxhash64({depth}, other) AS hash, other AS name))).name"""
    )
    parents = materialize(
        to_directed_edges(edges).groupBy("node").agg(expr(f"{parent_expr} AS parent"))
    )
    contracted = materialize(
        join_node_attributes(edges, parents, "parent")
        .filter("src_parent != dst_parent")
        .select(*canonical_edge_columns("src_parent", "dst_parent"))
        .distinct()
    )
    parent_labels = label_contracted(contracted, depth + 1)
    labels = join_aggregate(
        parents, parent_labels.toDF("parent", "component"), "parent", "left"
    ).selectExpr("node", "coalesce(component, parent) AS component")
    if depth != 1:
        return labels
    labels = materialize(labels)
    min_nodes = labels.groupBy("component").agg(expr("min(node) AS least"))
    return join_aggregate(labels, min_nodes, "component").selectExpr(
        "node", "least AS component"
    )
