"""Tests of the in-task and join-based graph operators against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import count_distinct, expr

from footfall.operators.graph import divisive, kernels, paths, tasks
from footfall.operators.graph.betweenness import (
    CreditSplit,
    betweenness,
    estimate_betweenness,
)
from footfall.operators.graph.components import Graph, label_components
from footfall.operators.graph.divisive import DivisiveRun, remove_all_edges
from footfall.operators.graph.modularity import find_louvain_communities
from footfall.plans.staging import materialize
from footfall.queries import graph as queries
from footfall.queries.graph_sql import USER_OVERLAP_EDGES
from footfall.queries.similarity_sql import overlaps_sql
from footfall.sources.store import Store
from tests import brute_force
from tests.support import assert_rows_equal, get_data_folder, run_sql


def build_edges(prefix: str, pairs) -> list[tuple[str, str]]:
    return sorted({tuple(sorted(f"{prefix}{node}" for node in pair)) for pair in pairs})


def generate_random_edges(
    prefix: str, n_nodes: int, n_edges: int, seed: int
) -> list[tuple[str, str]]:
    all_pairs = list(combinations(range(n_nodes), 2))
    return build_edges(prefix, random.Random(seed).sample(all_pairs, n_edges))


# Two dense clusters joined by two edges: 17 edges, one more than the per-task limit in the tests.
BARBELL_EDGES = build_edges(
    "b",
    [
        *list(combinations(range(5), 2))[1:],
        *combinations(range(5, 9), 2),
        (0, 5),
        (2, 6),
    ],
)
# Node 5 has one parent with two shortest paths from node 0 and another with one.
UNEVEN_PATH_EDGES = build_edges(
    "é", [(0, 1), (0, 2), (1, 3), (2, 3), (2, 4), (3, 5), (4, 5)]
)
SMALL_GRAPH_EDGES = BARBELL_EDGES + UNEVEN_PATH_EDGES + build_edges("p", [(0, 1)])


@pytest.fixture(scope="module")
def graph_of(spark):
    def build_graph(edges):
        return Graph.of(
            materialize(spark.createDataFrame(edges, "src string, dst string"))
        )

    return build_graph


@pytest.fixture(scope="module")
def small_graph(graph_of):
    return graph_of(SMALL_GRAPH_EDGES)


def test_contraction_labels_a_long_path_and_a_star(table, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_EDGES", 10)
    path_edges = [(f"n{n:03d}", f"n{n + 1:03d}") for n in range(80)]
    edges = (
        path_edges
        + build_edges("s", ((50, leaf) for leaf in range(40)))
        + SMALL_GRAPH_EDGES
    )
    labels_df = label_components(materialize(table(edges, "src string, dst string")))
    assert_rows_equal(labels_df, brute_force.find_connected_components(edges).items())


def test_shortest_paths_and_closeness(small_graph, either_way):
    adjacency = brute_force.build_adjacency(SMALL_GRAPH_EDGES)
    bfs_by_root = {
        root: brute_force.breadth_first_search(adjacency, root)
        for root in list(adjacency)
    }
    assert_rows_equal(
        paths.compute_shortest_paths(small_graph),
        [
            (root, node, level, parents, float(n_paths))
            for root, visited in bfs_by_root.items()
            for node, (level, parents, n_paths) in visited.items()
        ],
    )
    distances = {
        root: [entry[0] for entry in visited.values()]
        for root, visited in bfs_by_root.items()
    }
    assert_rows_equal(
        paths.closeness(small_graph),
        [
            (
                root,
                len(levels) - 1,
                sum(levels),
                max(levels),
                (len(levels) - 1) / sum(levels),
            )
            for root, levels in distances.items()
        ],
    )


def test_credit_splits_differ_when_path_counts_are_uneven(graph_of):
    edges_df = graph_of(UNEVEN_PATH_EDGES).edges
    equal_weighted, path_weighted = (
        betweenness(edges_df, split)
        .filter("src = 'é4' AND dst = 'é5'")
        .first()
        .betweenness
        for split in CreditSplit
    )
    # This edge lies on one of the three shortest paths from 0 to 5, and likewise from 1 to 4.
    assert (equal_weighted, path_weighted) == pytest.approx((2.75, 8 / 3))


@pytest.mark.parametrize("split", CreditSplit)
def test_betweenness(small_graph, either_way, split, monkeypatch):
    monkeypatch.setattr(
        paths, "JOIN_VISITS", 100 if split is CreditSplit.PATHS else 1000
    )
    expected = brute_force.betweenness(SMALL_GRAPH_EDGES, split is CreditSplit.PATHS)
    actual_df = betweenness(small_graph.edges, split).drop("component")
    assert_rows_equal(
        actual_df, [(*edge, float(value)) for edge, value in expected.items()]
    )


def test_in_task_and_join_based_estimates_match(small_graph, monkeypatch):
    in_task_rows = estimate_betweenness(small_graph, n_roots=6, max_error=1).collect()
    monkeypatch.setattr(tasks, "TASK_EDGES", 16)
    assert_rows_equal(
        estimate_betweenness(small_graph, n_roots=6, max_error=1), in_task_rows
    )


def test_root_sample_grows_until_exact_when_max_error_is_zero(small_graph):
    estimates_df = estimate_betweenness(small_graph, n_roots=4, max_error=0)
    assert_rows_equal(estimates_df, betweenness(small_graph.edges))


def test_estimated_betweenness_of_rater_graph_is_within_tolerance(graph_of):
    folder = get_data_folder("sf0.01")
    user_overlaps_sql = overlaps_sql("ratings_train", "user_id", "business_id")
    _, edges = run_sql(
        folder, f"SELECT key_1, key_2 FROM {user_overlaps_sql} WHERE n_shared >= 7"
    )
    exact = brute_force.betweenness(edges, by_paths=False, unit=1.0)
    rows = estimate_betweenness(graph_of(list(exact)), n_roots=32).collect()
    estimates = {(row.src, row.dst): row.betweenness for row in rows}
    top_edges = sorted(exact, key=exact.get)[-len(exact) // 100 :]
    assert estimates.keys() == exact.keys() and estimates != pytest.approx(exact)
    assert sum(abs(estimates[edge] - exact[edge]) for edge in top_edges) < 0.2 * sum(
        map(exact.get, top_edges)
    )
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)


def assert_matches_reference_girvan_newman(
    graph, edges, checkpoint, split=CreditSplit.EQUAL
):
    trace, removal_order, best_labels = brute_force.run_girvan_newman(
        edges, split is CreditSplit.PATHS
    )
    run = DivisiveRun(graph, remove_all_edges(graph, split, checkpoint))
    assert_rows_equal(run.trace(), trace)
    assert_rows_equal(
        run.removal_numbers().drop("betweenness"),
        [(*e, n) for e, n in removal_order.items()],
    )
    score = max(row[-1] for row in trace)
    assert_rows_equal(
        run.best_split().drop("component"),
        [(*item, score) for item in best_labels.items()],
    )


def test_girvan_newman_matches_reference(spark, small_graph, either_way, tmp_path):
    assert_matches_reference_girvan_newman(
        small_graph, SMALL_GRAPH_EDGES, Store(spark, str(tmp_path))
    )


def test_independently_processed_components_preserve_global_removal_order(
    spark, graph_of, tmp_path
):
    graph_specs = [
        (7, 10, 1),
        (7, 10, 1),
        (9, 14, 2),
        (9, 20, 3),
        (12, 16, 4),
        (6, 15, 5),
        (14, 30, 6),
    ]
    edges = [
        edge
        for n, spec in enumerate(graph_specs)
        for edge in generate_random_edges(f"{n}-", *spec)
    ]
    edges += build_edges("ring", ((n, (n + 1) % 8) for n in range(8)))
    assert_matches_reference_girvan_newman(
        graph_of(edges), edges, Store(spark, str(tmp_path))
    )


def test_interrupted_girvan_newman_resumes_from_checkpoint(
    spark, small_graph, tmp_path, monkeypatch
):
    monkeypatch.setattr(divisive, "WAVE_EDGES", 9)
    original_run_kernel = tasks.run_kernel
    removal_calls = []

    def interrupt_second_wave(packed_df, kernel, *args, **kwargs):
        removal_calls.extend([kernel] * (kernel is kernels.removal_rows))
        if len(removal_calls) == 2:
            raise KeyboardInterrupt
        return original_run_kernel(packed_df, kernel, *args, **kwargs)

    monkeypatch.setattr(tasks, "run_kernel", interrupt_second_wave)
    with pytest.raises(KeyboardInterrupt):
        remove_all_edges(small_graph, CreditSplit.EQUAL, Store(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="another way"):
        remove_all_edges(small_graph, CreditSplit.PATHS, Store(spark, str(tmp_path)))
    assert_matches_reference_girvan_newman(
        small_graph, SMALL_GRAPH_EDGES, Store(spark, str(tmp_path))
    )
    assert len(removal_calls) == 4


def interrupt_after_first_wave(graph: Graph, folder) -> Store:
    """Interrupt a Girvan-Newman run after its first wave and return the reopened checkpoint store."""
    spark = graph.edges.sparkSession
    original_run_wave = divisive._run_wave

    def run_wave_and_interrupt(checkpoint, split):
        original_run_wave(checkpoint, split)
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(divisive, "_run_wave", run_wave_and_interrupt)
        remove_all_edges(graph, CreditSplit.EQUAL, Store(spark, str(folder)))
    return Store(spark, str(folder))


def test_partially_processed_component_resumes_from_checkpoint(
    graph_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(divisive, "PIECE_VISITS", 1_500)
    edges = (
        generate_random_edges("a", 12, 24, 1)
        + generate_random_edges("b", 12, 24, 2)
        + [("a1", "b1")]
    )
    graph = graph_of(edges)
    checkpoint = interrupt_after_first_wave(graph, tmp_path)
    assert 0 < checkpoint.read("removals").count() < len(edges)
    assert checkpoint.read("waiting").select("component").distinct().count() == 1
    assert_matches_reference_girvan_newman(graph, edges, checkpoint)


def test_large_component_split_across_tasks_yields_same_trace(
    spark, graph_of, tmp_path, monkeypatch
):
    edges = [
        edge for n in range(8) for edge in generate_random_edges(f"{n}-", 30, 250, n)
    ]
    graph = graph_of(
        edges + [(f"{n}-{node}", f"{n + 1}-{node}") for n in range(7) for node in "12"]
    )
    single_wave_df = remove_all_edges(
        graph, CreditSplit.EQUAL, Store(spark, str(tmp_path / "whole"))
    )
    monkeypatch.setattr(divisive, "PIECE_VISITS", 1_000_000)
    checkpoint = interrupt_after_first_wave(graph, tmp_path / "turns")
    pending_counts = (
        checkpoint.read("waiting")
        .agg(*map(count_distinct, ("component", "piece")))
        .first()
    )
    assert pending_counts[0] == 1 < pending_counts[1]
    resumed_df = remove_all_edges(graph, CreditSplit.EQUAL, checkpoint)
    assert resumed_df.count() == 2014
    assert_rows_equal(
        DivisiveRun(graph, resumed_df).trace(),
        DivisiveRun(graph, single_wave_df).trace(),
    )


def test_chain_of_small_biconnected_components_needs_no_distributed_pass(
    spark, graph_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(divisive, "PIECE_VISITS", 500)
    monkeypatch.setattr(divisive, "_remove_once", None)
    cliques = (combinations(range(start, start + 4), 2) for start in range(0, 24, 3))
    edges = build_edges("c", (pair for clique in cliques for pair in clique))
    assert_matches_reference_girvan_newman(
        graph_of(edges), edges, Store(spark, str(tmp_path))
    )


def test_distributed_pass_recomputes_one_block_and_checkpoints_one_removal(
    spark, graph_of, either_way, tmp_path, monkeypatch
):
    edges = sorted(BARBELL_EDGES + build_edges("b", [(8, 10), (8, 11), (10, 11)]))
    graph, edge_counts = graph_of(edges), []

    def interrupt_third_pass(blocks_df, split):
        edge_counts.append(blocks_df.count())
        if len(edge_counts) == 3:
            raise KeyboardInterrupt
        return betweenness(blocks_df, split)

    monkeypatch.setattr(divisive, "PIECE_VISITS", 79)
    monkeypatch.setattr(divisive, "betweenness", interrupt_third_pass)
    with pytest.raises(KeyboardInterrupt):
        remove_all_edges(graph, CreditSplit.EQUAL, Store(spark, str(tmp_path)))
    checkpoint = Store(spark, str(tmp_path))
    assert edge_counts[:2] == [len(edges), len(BARBELL_EDGES) - 1]
    assert checkpoint.read("cuts").count() == 2 and not checkpoint.superseded()
    assert_matches_reference_girvan_newman(graph, edges, checkpoint)


def test_edges_tied_across_rounding_boundary_are_removed_in_same_round(
    graph_of, spark, tmp_path
):
    graph = graph_of([("a", "b"), ("c", "d"), ("e", "f")])
    perturbed_expr = (
        "array(element_at(map('a', 1D + 2e-10, 'c', 1D - 2e-10, 'e', 1D - 5e-9), src))"
    )
    removals_df = remove_all_edges(
        graph, CreditSplit.EQUAL, Store(spark, str(tmp_path))
    )
    trace_df = DivisiveRun(
        graph, removals_df.withColumn("history", expr(perturbed_expr))
    ).trace()
    assert_rows_equal(
        trace_df.select("round_number", "n_removed"), [(0, 0), (1, 2), (2, 1)]
    )


def test_louvain_finds_a_ring_of_cliques(graph_of):
    cliques = [
        pair for n in range(0, 20, 5) for pair in combinations(range(n, n + 5), 2)
    ]
    edges = build_edges("n", cliques + [(n, (n + 6) % 20) for n in range(0, 20, 5)])
    expected = brute_force.find_connected_components(build_edges("n", cliques))
    score = float(brute_force.modularity(edges, expected))
    assert_rows_equal(
        find_louvain_communities(graph_of(edges)),
        [(*item, score) for item in expected.items()],
    )


class TestQueriesWithoutSql:
    @pytest.fixture(scope="class")
    @classmethod
    def site(cls):
        folder = get_data_folder("sf0.001")
        edges = [row[:2] for row in run_sql(folder, USER_OVERLAP_EDGES)[1]]
        return folder, edges, brute_force.run_girvan_newman(edges, by_paths=False)

    def test_trace(self, spark, site):
        folder, _, (trace, _, _) = site
        assert_rows_equal(queries.girvan_newman_trace(spark, folder), trace)

    def test_communities(self, spark, site):
        folder, edges, (_, _, labels) = site
        sizes = Counter(labels.values())
        score = float(brute_force.modularity(edges, labels))
        expected = [
            (node, label, sizes[label], score) for node, label in labels.items()
        ]
        assert_rows_equal(queries.girvan_newman_communities(spark, folder), expected)

    def test_ordered_communities(self, spark, site):
        folder, _, (_, _, labels) = site
        communities = (
            sorted(node for node in labels if labels[node] == label)
            for label in {*labels.values()}
        )
        sorted_communities = sorted(
            communities, key=lambda members: (len(members), members)
        )
        expected = [
            (n + 1, members[0], len(members), members)
            for n, members in enumerate(sorted_communities)
        ]
        assert_rows_equal(queries.ordered_communities(spark, folder), expected)

    def test_favourites(self, spark, site):
        folder, _, (_, _, labels) = site
        names = dict(run_sql(folder, "SELECT business_id, name FROM businesses")[1])
        _, pairs = run_sql(
            folder, "SELECT DISTINCT * FROM interactions WHERE business_id NOTNULL"
        )
        expected = []
        for community, size in Counter(labels.values()).items():
            counts = Counter(
                business for user, business in pairs if labels.get(user) == community
            )
            top_businesses = sorted(
                counts, key=lambda business: (-counts[business], business)
            )[: 3 * (size > 1)]
            expected += [
                (
                    community,
                    rank,
                    business,
                    names.get(business),
                    counts[business],
                    counts[business] / size,
                )
                for rank, business in enumerate(top_businesses, start=1)
            ]
        assert_rows_equal(queries.community_favourites(spark, folder), expected)

    def test_louvain_communities_are_connected_and_near_reference_modularity(
        self, spark, site
    ):
        folder, edges, (trace, _, _) = site
        rows = queries.fast_modularity_communities(spark, folder).collect()
        labels = {row.user_id: row.community_id for row in rows}
        internal_edges = [edge for edge in edges if labels[edge[0]] == labels[edge[1]]]
        initial_modularity = trace[0][-1]
        best_modularity = max(row[-1] for row in trace)
        assert labels == brute_force.find_connected_components(internal_edges, labels)
        assert rows[0].modularity == pytest.approx(
            float(brute_force.modularity(edges, labels))
        )
        assert rows[0].modularity >= initial_modularity + 0.9 * (
            best_modularity - initial_modularity
        )
        moves = {
            (src, labels[dst]) for edge in edges for src, dst in (edge, edge[::-1])
        } - labels.items()
        score = brute_force.modularity(edges, labels)
        assert all(
            brute_force.modularity(edges, labels | dict([move])) <= score
            for move in moves
        )

    def test_communities_per_component(self, spark, site):
        folder, edges, _ = site
        components = brute_force.find_connected_components(edges)
        expected = []
        for component in set(components.values()):
            component_edges = [
                edge for edge in edges if components[edge[0]] == component
            ]
            trace, _, labels = brute_force.run_girvan_newman(
                component_edges, by_paths=True
            )
            expected += [
                (node, component, labels[node], max(row[-1] for row in trace))
                for node in labels
            ]
        assert_rows_equal(queries.girvan_newman_per_component(spark, folder), expected)


def test_girvan_newman_maximises_modularity_per_component(small_graph):
    expected = []
    for component_edges in (BARBELL_EDGES, UNEVEN_PATH_EDGES, SMALL_GRAPH_EDGES[-1:]):
        trace, _, labels = brute_force.run_girvan_newman(component_edges, by_paths=True)
        score = max(row[-1] for row in trace)
        expected += [
            (node, min(labels), label, score) for node, label in labels.items()
        ]
    assert_rows_equal(
        divisive.girvan_newman(small_graph, CreditSplit.PATHS, per_component=True),
        expected,
    )
