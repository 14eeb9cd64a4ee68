"""Brute-force reference graph algorithms for small graphs, using exact fractions."""

from collections import Counter, defaultdict
from fractions import Fraction

Edge = tuple[str, str]


def build_adjacency(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def breadth_first_search(adjacency, root: str) -> dict[str, tuple[int, list[str], int]]:
    """Return each reachable node's depth, parents and shortest-path count, in BFS order."""
    visited = {root: (0, [], 1)}
    frontier, depth = {root}, 0
    while frontier:
        depth += 1
        next_frontier = {
            neighbor for node in frontier for neighbor in adjacency[node]
        } - visited.keys()
        for node in next_frontier:
            parents = sorted(adjacency[node] & frontier)
            visited[node] = (
                depth,
                parents,
                sum(visited[parent][2] for parent in parents),
            )
        frontier = next_frontier
    return visited


def betweenness(edges, by_paths: bool, unit=Fraction(1)) -> dict[Edge, Fraction]:
    adjacency = build_adjacency(edges)
    edge_scores = defaultdict(int)
    for root in list(adjacency):
        visited = breadth_first_search(adjacency, root)
        node_credits = defaultdict(int)
        for node, (_, parents, n_paths) in reversed(visited.items()):
            for parent in parents:
                weight, total_weight = (
                    (visited[parent][2], n_paths) if by_paths else (1, len(parents))
                )
                credit = (unit + node_credits[node]) * weight / total_weight
                node_credits[parent] += credit
                edge_scores[min(node, parent), max(node, parent)] += credit / 2
    return edge_scores


def find_connected_components(edges, nodes=()) -> dict[str, str]:
    adjacency, labels = build_adjacency(edges), {}
    for node in sorted({*adjacency, *nodes}):
        if node not in labels:
            labels.update(dict.fromkeys(breadth_first_search(adjacency, node), node))
    return labels


def modularity(edges, labels: dict[str, str]) -> Fraction:
    degree_sums = Counter(labels[node] for edge in edges for node in edge)
    n_internal_edges = sum(labels[src] == labels[dst] for src, dst in edges)
    expected_fraction = sum(
        Fraction(degree_sum, 2 * len(edges)) ** 2 for degree_sum in degree_sums.values()
    )
    return Fraction(n_internal_edges, len(edges)) - expected_fraction


def run_girvan_newman(
    edges, by_paths: bool
) -> tuple[list[tuple], dict[Edge, int], dict[str, str]]:
    """Return the trace, each edge's removal step, and the first partition of maximum modularity."""
    remaining = set(edges)
    nodes = list(build_adjacency(edges))
    trace, removal_steps, partitions = [], {}, []
    max_betweenness, removed = None, set()
    while True:
        labels = find_connected_components(remaining, nodes)
        score = modularity(edges, labels)
        n_components = len(set(labels.values()))
        removal_steps.update(dict.fromkeys(removed, len(trace)))
        counts = len(removed), len(remaining), n_components
        trace.append(
            (
                len(trace),
                max_betweenness and float(max_betweenness),
                *counts,
                float(score),
            )
        )
        partitions.append((score, labels))
        if not remaining:
            return (
                trace,
                removal_steps,
                max(partitions, key=lambda partition: partition[0])[1],
            )
        edge_scores = betweenness(remaining, by_paths)
        max_betweenness = max(edge_scores.values())
        removed = {
            edge for edge, value in edge_scores.items() if value == max_betweenness
        }
        remaining -= removed
