"""Modularity scoring (Newman and Girvan 2004) and Louvain community detection."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from footfall.operators.graph.components import Graph
from footfall.operators.graph.structure import (
    EDGE_COLUMNS,
    to_directed_edges,
    join_node_attributes,
    compute_degrees,
    canonical_edge_columns,
)
from footfall.plans.staging import (
    materialize,
    materialize_alone,
    make_iteration_materializer,
)


def compute_modularity(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the modularity of materialized ``(node, label)`` assignments, one row per label.

    A community's ``contribution`` is its fraction of the edges minus the fraction expected by
    chance, and ``modularity`` is the sum of all contributions.
    """
    n_edges = edges.count()
    communities = materialize(
        join_node_attributes(edges, labels, "label")
        .withColumn("is_inner", expr("src_label = dst_label"))
        .withColumn("label", expr("explode(array(src_label, dst_label))"))
        .groupBy("label")
        .agg(
            expr("count_if(is_inner) DIV 2 AS inner_edges"),
            expr("count(*) AS degree_sum"),
        )
        .join(labels.groupBy("label").agg(expr("count(*) AS n_nodes")), "label")
        .selectExpr(
            "label",
            "n_nodes",
            "inner_edges",
            "degree_sum",
            f"inner_edges / {n_edges} - pow(degree_sum / {2 * n_edges}, 2) AS contribution",
        )
    )
    modularity = communities.agg(F.sum("contribution")).first()[0]
    return communities.withColumn("modularity", lit(modularity).cast("double"))


def find_louvain_communities(graph: Graph) -> DataFrame:
    """Return ``(node, community, modularity)`` using the Louvain method (Blondel et al. 2008).

    Disconnected communities are split at the end, which can only increase modularity.
    """
    volumes = materialize(
        compute_degrees(graph.edges).withColumnRenamed("degree", "volume")
    )
    weighted_edges = graph.edges.selectExpr(*EDGE_COLUMNS, "1L AS weight")
    run_clustering = partial(
        _cluster, weighted_edges, volumes, total_volume=2 * graph.edges.count()
    )
    labels = materialize_alone(graph.edges.sparkSession, run_clustering)
    inner_edges = materialize(
        join_node_attributes(graph.edges, labels, "label").filter(
            "src_label = dst_label"
        )
    )
    communities = graph.pieces(inner_edges).selectExpr("node", "piece AS label")
    modularity = (
        compute_modularity(graph.edges, communities).agg(F.max("modularity")).first()[0]
    )
    return communities.toDF("node", "community").withColumn(
        "modularity", lit(modularity).cast("double")
    )


def _cluster(edges: DataFrame, volumes: DataFrame, total_volume: int) -> DataFrame:
    """Return ``(node, label)`` after local moves, recursion on the coarse graph and refinement."""
    ties = to_directed_edges(edges)
    assignments = _move_nodes(
        ties, volumes.withColumn("label", col("node")), total_volume
    )
    coarse_volumes = materialize(
        assignments.groupBy(col("label").alias("node")).agg(
            expr("sum(volume) AS volume")
        )
    )
    if coarse_volumes.count() < assignments.count():
        coarse_edges = materialize(
            join_node_attributes(edges, _force_shuffle_join(assignments), "label")
            .filter("src_label != dst_label")
            .groupBy(*canonical_edge_columns("src_label", "dst_label"))
            .agg(expr("sum(weight) AS weight"))
        )
        coarse_labels = _cluster(coarse_edges, coarse_volumes, total_volume).toDF(
            "label", "above"
        )
        merged = assignments.join(_force_shuffle_join(coarse_labels), "label")
        merged = merged.selectExpr("node", "volume", "above AS label")
        assignments = _move_nodes(ties, merged, total_volume)
    return assignments.select("node", "label")


def _move_nodes(ties: DataFrame, labels: DataFrame, total_volume: int) -> DataFrame:
    """Move nodes until no single move improves modularity; return ``(node, volume, label, ...)``.

    Nodes move in parallel, so their moves can conflict. After an iteration with no improvement,
    each community is limited to one move. Gains are then additive, which guarantees termination.
    """
    materialize_iteration = make_iteration_materializer(ties.sparkSession)
    best_score = None
    while True:
        best_moves = materialize_iteration(
            partial(_find_best_moves, ties, labels, total_volume)
        )
        score, n_improving_moves = best_moves.selectExpr(
            "sum(score)", "count_if(gain > 0)"
        ).first()
        if not n_improving_moves:
            return best_moves
        has_improved = best_score is None or score > best_score
        best_score = score if has_improved else best_score
        labels = _apply_moves(best_moves, together=has_improved)


def _find_best_moves(
    ties: DataFrame, labels: DataFrame, total_volume: int
) -> DataFrame:
    """Find each node's best ``target`` community and the modularity ``gain`` of moving to it.

    The ``score`` column sums to the current modularity. Gains and scores are integers, in units of
    ``1 / total_volume**2``.
    """
    labels = materialize(labels.select("node", "volume", "label"))
    candidates = (
        ties.join(
            _force_shuffle_join(labels.selectExpr("node AS other", "label AS target")),
            "other",
        )
        .select("node", "target", "weight")
        .union(labels.selectExpr("node", "label", "0L"))
        .groupBy("node", "target")
        .agg(expr("cast(sum(weight) AS decimal(17, 0)) AS weight"))
        .join(_force_shuffle_join(labels), "node")
    )
    community_volumes = labels.groupBy(col("label").alias("target")).agg(
        expr("sum(volume) AS total")
    )
    volume_expr = "cast(volume AS decimal(17, 0))"
    quality_expr = f"weight * {total_volume} - {volume_expr} * (total - IF(target = label, volume, 0))"
    return (
        candidates.join(_force_shuffle_join(materialize(community_volumes)), "target")
        .withColumn("worth", expr(quality_expr))
        .groupBy("node", "volume", "label")
        .agg(
            expr("max(struct(worth, target)) AS best"),
            expr("max(worth) FILTER (WHERE target = label) AS own"),
        )
        .withColumn("score", expr(f"own - {volume_expr} * volume"))
        .selectExpr(
            "node",
            "volume",
            "label",
            "best.target",
            "best.worth - own AS gain",
            "score",
        )
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting the graph through the driver every iteration."""
    return df.hint("merge")


def _apply_moves(best_moves: DataFrame, together: bool) -> DataFrame:
    """Return the labels after one iteration, in which no community both loses and gains nodes.

    Each community's highest-gain move sets its direction. If ``together`` is true, other moves in
    that direction are also applied.
    """
    moves = best_moves.filter("gain > 0").selectExpr(
        "gain", "node", "stack(2, label, false, target, true) AS (community, takes)"
    )
    top_moves = moves.groupBy("community").agg(
        expr("max(struct(gain, hash(node), node, takes))")
    )
    is_top_for_both = "node = here.node AND node = there.node"
    move_condition = "NOT here.takes AND there.takes" if together else is_top_for_both
    return (
        best_moves.join(
            _force_shuffle_join(top_moves.toDF("label", "here")), "label", "left"
        )
        .join(_force_shuffle_join(top_moves.toDF("target", "there")), "target", "left")
        .selectExpr(
            "node",
            "volume",
            f"IF(gain > 0 AND {move_condition}, target, label) AS label",
        )
    )
