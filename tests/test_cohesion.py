"""Tests for k-cores, biconnected components (blocks) and degrees of separation.

Results are compared with reference implementations.
"""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.graph import cores, kernels, paths, tasks, waves
from footfall.operators.graph.betweenness import CreditSplit, betweenness
from footfall.operators.graph.blocks import describe_blocks, compute_block_weights
from footfall.operators.graph.components import Graph
from footfall.operators.graph.cores import compute_core_numbers
from footfall.operators.graph.separation import estimate_pairs_within_distance
from footfall.plans.staging import materialize
from footfall.queries import graph as queries
from footfall.queries.similarity_sql import overlaps_sql
from tests import brute_force
from tests.support import assert_rows_equal, get_data_folder, run_sql
from tests.test_graph import SMALL_GRAPH_EDGES, build_edges, generate_random_edges


@pytest.fixture
def edge_table(table):
    return lambda edges: materialize(table(edges, "src string, dst string"))


def load_edges(scale: str, table: str, min_shared: int) -> list[tuple]:
    overlaps_subquery = overlaps_sql(table, "user_id", "business_id")
    sql = f"SELECT key_1, key_2 FROM {overlaps_subquery} WHERE key_1 < key_2 AND n_shared >= {min_shared}"
    return run_sql(get_data_folder(scale), sql)[1]


def reference_peeling_decomposition(edges) -> list[tuple]:
    adjacency = brute_force.build_adjacency(edges)
    remaining_degrees = {
        node: len(neighbours) for node, neighbours in adjacency.items()
    }
    core_number = 0
    rows = []
    while remaining_degrees:
        node = min(remaining_degrees, key=remaining_degrees.get)
        core_number = max(core_number, remaining_degrees.pop(node))
        rows.append((node, len(adjacency[node]), core_number))
        for neighbour in adjacency[node] & remaining_degrees.keys():
            remaining_degrees[neighbour] -= 1
    return rows


def reference_biconnected_components(edges) -> list[tuple]:
    """Compute biconnected components (blocks) by brute force.

    Two edges share a block if their remaining endpoints stay connected after removing any one node.
    """
    nodes = brute_force.build_adjacency(edges)
    labels_by_edge = {edge: [] for edge in edges}
    for removed_node in nodes:
        labels = brute_force.find_connected_components(
            [edge for edge in edges if removed_node not in edge], nodes
        )
        for edge in edges:
            labels_by_edge[edge].append(labels[edge[edge[0] == removed_node]])
    blocks = {}
    for edge in sorted(edges):
        blocks.setdefault(tuple(labels_by_edge[edge]), []).append(edge)
    node_sets = [{node for edge in block for node in edge} for block in blocks.values()]
    n_blocks = Counter(node for block in node_sets for node in block)
    return [
        (
            *edge,
            *block[0],
            len(block_nodes),
            len(block) == 1,
            *(n_blocks[node] > 1 for node in edge),
        )
        for block, block_nodes in zip(blocks.values(), node_sets)
        for edge in block
    ]


def reference_neighbourhood_function(edges) -> list[int]:
    """Return the number of node pairs within each distance, starting at distance 1."""
    nodes, (src, dst) = np.unique(np.array(edges).T, return_inverse=True)
    bfs_batches = kernels.run_batched_bfs(len(nodes), src, dst, np.arange(len(nodes)))
    counts = np.bincount(
        np.concatenate([batch.levels[batch.levels > 0] for batch in bfs_batches])
    )
    return list(accumulate((counts[1:] // 2).tolist()))


def assert_estimates_close(estimates_df, expected: list[int]) -> None:
    distances, estimates = zip(*sorted(estimates_df.collect()))
    assert distances == tuple(range(1, len(distances) + 1)) and len(distances) <= len(
        expected
    )
    assert (
        estimates[0] == expected[0]
        and expected[len(distances) - 1] >= 0.99 * expected[-1]
    )
    assert (
        list(estimates)
        == sorted(estimates)
        == pytest.approx(expected[: len(distances)], rel=0.1)
    )


def generate_scale_free_graph(n_nodes: int, seed: int) -> list[tuple[str, str]]:
    """Generate a connected graph by preferential attachment."""
    rng, pairs = random.Random(seed), [(0, 1)]
    for node in range(2, n_nodes):
        pairs += [
            (node, rng.choice(rng.choice(pairs))) for _ in range(rng.choice([1, 1, 4]))
        ]
    return build_edges("h", pairs)


@pytest.mark.parametrize("period", [1, cores.ROUNDS_PER_TOPPLING])
def test_core_numbers_match_peeling_reference(edge_table, monkeypatch, period):
    monkeypatch.setattr(cores, "ROUNDS_PER_TOPPLING", period)
    clique_with_tail = build_edges(
        "t", [*combinations(range(12), 2), *pairwise(range(11, 24))]
    )
    edges = (
        generate_scale_free_graph(300, 1)
        + generate_random_edges("r", 40, 160, 2)
        + clique_with_tail
        + SMALL_GRAPH_EDGES
    )
    assert_rows_equal(
        compute_core_numbers(edge_table(edges)), reference_peeling_decomposition(edges)
    )


def test_core_numbers_converge_quickly_on_dangling_and_anchored_chains(
    edge_table, monkeypatch
):
    def build_ladder(n_rungs: int) -> list[tuple[int, int]]:
        rails = [(n, n + 2) for n in range(2 * n_rungs - 2)]
        return rails + [(n, n + 1) for n in range(0, 2 * n_rungs, 2)]

    clique_with_tail = [*combinations(range(5), 2), *pairwise(range(4, 600))]
    barbell = [*clique_with_tail, *combinations(range(599, 603), 2)]
    circular_ladder = [*build_ladder(200), (0, 398), (1, 399)]
    edges = (
        build_edges("t", clique_with_tail)
        + build_edges("h", barbell)
        + build_edges("l", build_ladder(300))
        + build_edges("w", circular_ladder)
    )
    calls = []
    original_lower_estimates = cores._lower_estimates
    monkeypatch.setattr(
        cores,
        "_lower_estimates",
        lambda *args: calls.append(1) or original_lower_estimates(*args),
    )
    assert_rows_equal(
        compute_core_numbers(edge_table(edges)), reference_peeling_decomposition(edges)
    )
    assert len(calls) <= cores.ROUNDS_PER_TOPPLING + 2


def test_user_core_numbers_on_sample_data(spark):
    expected = reference_peeling_decomposition(load_edges("sf0.01", "ratings_train", 7))
    assert_rows_equal(
        queries.user_core_numbers(spark, get_data_folder("sf0.01")), expected
    )


def test_core_numbers_with_two_high_degree_hubs(spark):
    edges_df = spark.range(400_000).selectExpr(
        "'hub ' || id % 2 AS src", "'leaf ' || id div 2 AS dst"
    )
    counts_df = (
        compute_core_numbers(materialize(edges_df))
        .groupBy("degree", "core_number")
        .count()
    )
    assert_rows_equal(counts_df, [(200_000, 2, 2), (2, 2, 200_000)])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 99), min_size=1, max_size=9),
    st.integers(0, 99),
    st.booleans(),
)
def test_blockwise_betweenness_matches_whole_graph_reference(parents, seed, by_paths):
    tree = [(parent % (node + 1), node + 1) for node, parent in enumerate(parents)]
    edges = sorted(
        {
            *build_edges("", tree),
            *generate_random_edges("", len(tree) + 1, seed % len(tree), seed),
        }
    )
    scores = kernels.IncrementalBetweenness(*np.array(edges).astype(int).T, by_paths)
    scores.compute(remaining_ids := np.arange(len(edges)))
    for removed_id in [
        None,
        *(n for n, edge in enumerate(edges) if edge not in build_edges("", tree)),
    ]:
        if removed_id is not None:
            scores.repair(
                remaining_ids := remaining_ids[remaining_ids != removed_id],
                np.array([removed_id]),
            )
        expected = brute_force.betweenness([edges[n] for n in remaining_ids], by_paths)
        assert scores.values[remaining_ids] == pytest.approx(
            [float(expected[edges[n]]) for n in remaining_ids]
        )


def test_blocks_match_node_removal_reference(edge_table, either_way):
    cycle = pairwise([*range(9), 0])
    attached_pairs = [(0, 9), (9, 10), (10, 0), (4, 11), (11, 12)]
    multi_block_edges = build_edges(
        "f", [*cycle, *attached_pairs, *combinations(range(12, 16), 2)]
    )
    edges = (
        multi_block_edges
        + generate_random_edges("r", 40, 48, 3)
        + generate_scale_free_graph(30, 4)
        + SMALL_GRAPH_EDGES
    )
    assert_rows_equal(
        describe_blocks(Graph.of(edge_table(edges))),
        reference_biconnected_components(edges),
    )


def test_task_local_and_join_based_block_weights_match(edge_table, monkeypatch):
    edges_df = Graph.of(
        edge_table(
            generate_scale_free_graph(200, 8)
            + generate_random_edges("r", 40, 48, 3)
            + SMALL_GRAPH_EDGES
        )
    ).edges
    task_local_rows = compute_block_weights(edges_df).drop("n_visits").collect()
    monkeypatch.setattr(tasks, "TASK_EDGES", 16)
    assert_rows_equal(compute_block_weights(edges_df).drop("n_visits"), task_local_rows)


@pytest.mark.parametrize("split", CreditSplit)
def test_large_blocks_sharing_a_node_are_traversed_separately(
    edge_table, monkeypatch, split
):
    def build_dense_block(offset: int) -> list[tuple[int, int]]:
        return [
            (a + offset, b + offset)
            for a, b in combinations(range(7), 2)
            if (a * b + a) % 4
        ]

    edges = build_edges(
        "id:",
        [
            *build_dense_block(0),
            *build_dense_block(6),
            (0, 1),
            (6, 7),
            (6, 9),
            (3, 20),
            (20, 21),
        ],
    )
    expected = brute_force.betweenness(edges, split is CreditSplit.PATHS)
    assert (
        sum(
            n > 6
            for n in Counter(
                row[2:4] for row in reference_biconnected_components(edges)
            ).values()
        )
        == 2
    )
    graph = Graph.of(edge_table(edges))
    monkeypatch.setattr(tasks, "TASK_EDGES", 6)
    scores_df = betweenness(graph.edges, split)
    assert_rows_equal(
        scores_df, [("id:0", *edge, float(score)) for edge, score in expected.items()]
    )


def test_giant_component_of_small_blocks_avoids_full_traversal(spark, monkeypatch):
    n_cliques, members = 5000, range(5)
    clique_pairs = [(f"-{a}", f"-{b}") for a, b in combinations(members, 2)]
    stack_args = (
        ", ".join(f"id || '{a}', id || '{b}'" for a, b in clique_pairs)
        + ", id || '-0', 'hub'"
    )
    edges_df = spark.range(n_cliques).selectExpr(
        "'all' component", f"stack(11, {stack_args}) (src, dst)"
    )
    monkeypatch.setattr(tasks, "TASK_EDGES", 1000)
    monkeypatch.setattr(paths, "steps_between", None)
    n_outside_clique = (n_cliques - 1) * len(members) + 1
    assert_rows_equal(
        betweenness(materialize(edges_df)).groupBy("betweenness").count(),
        [
            (1.0, 6 * n_cliques),
            (n_outside_clique + 1.0, 4 * n_cliques),
            (5.0 * n_outside_clique, n_cliques),
        ],
    )


def test_user_graph_blocks_on_sample_data(spark):
    blocks_df = queries.user_graph_blocks(spark, get_data_folder("sf0.01"))
    assert blocks_df.columns[2:] == [
        *(
            "block_user_1",
            "block_user_2",
            "block_size",
            "is_bridge",
            "is_cut_1",
            "is_cut_2",
        )
    ]
    assert_rows_equal(
        blocks_df,
        reference_biconnected_components(load_edges("sf0.01", "interactions", 7)),
    )


def test_giant_component_bfs_packs_many_roots_per_row(edge_table, monkeypatch):
    graph = Graph.of(edge_table(generate_scale_free_graph(3000, 5)))
    row_counts = []
    task_local_rows = paths.closeness(graph).collect()

    def spy_spread_waves(edges, roots):
        for frontier_df in waves.spread_waves(edges, roots):
            row_counts.append(frontier_df.count())
            yield frontier_df

    monkeypatch.setattr(tasks, "TASK_EDGES", 1000)
    monkeypatch.setattr(paths, "spread_waves", spy_spread_waves)
    assert_rows_equal(paths.closeness(graph), task_local_rows)
    assert 0 < sum(row_counts) < 3000**2 / 100


def test_shortest_paths_with_multiple_root_batches(edge_table, monkeypatch):
    graph = Graph.of(edge_table(generate_random_edges("r", 150, 900, 6)))
    task_local_rows = paths.compute_shortest_paths(graph).collect()
    monkeypatch.setattr(tasks, "TASK_EDGES", 100)
    monkeypatch.setattr(waves, "ROW_WORDS", 2)
    assert_rows_equal(paths.compute_shortest_paths(graph), task_local_rows)


def test_separation_is_exact_in_small_components(edge_table):
    pair_counts_df = estimate_pairs_within_distance(
        Graph.of(edge_table(SMALL_GRAPH_EDGES))
    )
    assert_rows_equal(
        pair_counts_df,
        enumerate(reference_neighbourhood_function(SMALL_GRAPH_EDGES), start=1),
    )


def test_separation_is_within_tolerance_in_large_component(edge_table):
    edges = generate_scale_free_graph(4000, 7) + SMALL_GRAPH_EDGES
    assert_estimates_close(
        estimate_pairs_within_distance(Graph.of(edge_table(edges)), n_samples=4),
        reference_neighbourhood_function(edges),
    )


def test_rater_separation_on_sample_data(spark):
    expected = reference_neighbourhood_function(
        load_edges("sf0.01", "ratings_train", 3)
    )
    assert_estimates_close(
        queries.rater_separation(spark, get_data_folder("sf0.01")), expected
    )
