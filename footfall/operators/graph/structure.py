"""Overlap graph construction and local structure: degrees, neighbours and triangles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least

from footfall.operators.overlap import build_memberships, overlap_pairs
from footfall.plans.staging import materialize

EDGE_COLUMNS = ["src", "dst"]
# Two users share an edge when they have at least this many businesses in common.
MIN_SHARED = 7

_USER_COLUMNS = {
    "src": "user_id_1",
    "dst": "user_id_2",
    "node": "user_id",
    "root": "root_id",
    "component": "component_id",
    "community": "community_id",
    "block_src": "block_user_1",
    "block_dst": "block_user_2",
    "src_is_cut": "is_cut_1",
    "dst_is_cut": "is_cut_2",
}


def build_user_edges(pairs: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Return ``(src, dst, n_shared)`` for users who share at least ``min_shared`` businesses."""
    memberships = materialize(build_memberships(pairs, "user_id", "business_id"))
    return overlap_pairs(memberships, min_shared).toDF(*EDGE_COLUMNS, "n_shared")


def build_user_graph(pairs: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Materialize the edges from :func:`build_user_edges` for multi-pass graph algorithms."""
    return materialize(build_user_edges(pairs, min_shared).select(*EDGE_COLUMNS))


def rename_user_columns(df: DataFrame) -> DataFrame:
    """Rename generic node columns to their user graph equivalents."""
    return df.withColumnsRenamed(_USER_COLUMNS)


def canonical_edge_columns(left_col: str, right_col: str) -> list[Column]:
    """Return two node columns as ``src`` and ``dst``, ordered so that ``src <= dst``."""
    return [
        least(left_col, right_col).alias("src"),
        greatest(left_col, right_col).alias("dst"),
    ]


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two ``(node, other, ...)`` rows, one per direction."""
    attribute_cols = (name for name in edges.columns if name not in EDGE_COLUMNS)
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, other)", *attribute_cols
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree)`` for every node."""
    return to_directed_edges(edges).groupBy("node").agg(expr("count(*) AS degree"))


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, *attribute_cols: str
) -> DataFrame:
    """Join node attributes onto the edges as ``src_<name>`` and ``dst_<name>``.

    ``nodes`` must be materialized and contain every node.
    """
    for endpoint in EDGE_COLUMNS:
        aliases = (f"{name} AS {endpoint}_{name}" for name in attribute_cols)
        edges = edges.join(nodes.selectExpr(f"node AS {endpoint}", *aliases), endpoint)
    return edges


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(node, n_triangles)`` for nodes in at least one triangle.

    Edges are oriented from lower to higher degree and only followed in that direction, so a hub's
    neighbours are never paired with each other.
    """
    oriented_edges = materialize(
        join_node_attributes(
            edges, materialize(compute_degrees(edges)), "degree"
        ).selectExpr(
            "IF(src_degree <= dst_degree, src, dst) AS low",
            "IF(src_degree <= dst_degree, dst, src) AS high",
        )
    )
    return (
        oriented_edges.toDF("low", "middle")
        .join(oriented_edges.toDF("middle", "high"), "middle")
        .join(oriented_edges, ["low", "high"], "semi")
        .selectExpr("explode(array(low, middle, high)) AS node")
        .groupBy("node")
        .agg(expr("count(*) AS n_triangles"))
    )


def build_adjacency_list(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, neighbours, n_triangles)`` with neighbours sorted for output."""
    adjacency = (
        to_directed_edges(edges)
        .groupBy("node")
        .agg(
            expr("count(*) AS degree"),
            expr("sort_array(collect_list(other)) AS neighbours"),
        )
    )
    return adjacency.join(count_triangles(edges), "node", "left").fillna(
        0, ["n_triangles"]
    )
