"""Tests that Louvain iterations keep the graph on the executors instead of broadcasting it."""

from footfall.operators.graph import modularity
from footfall.operators.graph.structure import to_directed_edges
from footfall.plans.staging import materialize
from tests.support import get_final_plan


def test_louvain_iteration_does_not_broadcast(table):
    edges_df = table(
        [("a", "b", 1), ("c", "d", 1)], "src string, dst string, weight bigint"
    )
    labels_df = table(
        [(node, 1, node) for node in "abcd"], "node string, volume bigint, label string"
    )
    best_moves_df = modularity._find_best_moves(
        to_directed_edges(materialize(edges_df)), labels_df, total_volume=4
    )
    assert "Broadcast" not in get_final_plan(best_moves_df)
    updated_labels_df = modularity._apply_moves(
        materialize(best_moves_df), together=True
    )
    assert "Broadcast" not in get_final_plan(updated_labels_df)
    assert updated_labels_df.select("label").distinct().count() == 2
