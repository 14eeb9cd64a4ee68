"""NumPy graph kernels that process one size-bounded component within a single task.

The ``*_rows`` functions take a :class:`PackedComponent` and yield batches of result columns. This
module has no imports from the package, so it can be sent to executors that do not have it installed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tolerance, relative to the larger value, within which betweenness values are tied.
TIE = 1e-9
# Approximate number of directed edge visits per multi-source BFS batch.
_BATCH_ARCS = 1_000_000

Rows = Iterator[dict]


class PackedComponent:
    """A packed component whose nodes are indexed in sorted name order."""

    def __init__(self, edges: pa.StructArray, settings: dict):
        self.settings = settings
        self.columns = {
            field.name: column.to_numpy(zero_copy_only=False, writable=True)
            for field, column in zip(edges.type, edges.flatten())
        }
        endpoints = pa.concat_arrays([edges.field("src"), edges.field("dst")])
        names = endpoints.unique().sort()
        self.names = names.to_numpy(zero_copy_only=False)
        self.src, self.dst = (
            pc.index_in(endpoints, names).to_numpy().astype(np.int64).reshape(2, -1)
        )

    def per_node(self, name: str) -> np.ndarray:
        """Return a per-node attribute from the ``src_<name>`` and ``dst_<name>`` edge columns."""
        values = np.zeros(len(self.names), np.int64)
        values[self.src] = self.columns[f"src_{name}"]
        values[self.dst] = self.columns[f"dst_{name}"]
        return values

    def roots(self) -> np.ndarray:
        """Return this task's slice of the requested roots, which default to all nodes."""
        root_names = self.settings.get("roots")
        roots = (
            np.arange(len(self.names))
            if root_names is None
            else self.names.searchsorted(root_names)
        )
        return roots[self.settings["block"] :: self.settings["n_blocks"]]


class MultiSourceBfs:
    """Breadth-first search from several roots at once.

    ``levels``, ``n_paths`` and ``n_parents`` are flat arrays with one entry per (root, node) pair.
    ``layers`` holds the directed edges into each level as three arrays: flat parent indices, flat
    child indices and edge IDs.
    """

    def __init__(
        self, n_nodes: int, src: np.ndarray, dst: np.ndarray, roots: np.ndarray
    ):
        tails = np.concatenate([src, dst])
        heads = np.concatenate([dst, src])
        tail_order = tails.argsort()
        head_offsets = (heads - tails)[tail_order]
        edge_ids = tail_order % len(src)
        degrees = np.bincount(tails, minlength=n_nodes)
        adjacency_ends = degrees.cumsum()

        frontier = np.arange(len(roots)) * n_nodes + roots
        self.roots = roots
        self.levels = np.full(len(roots) * n_nodes, -1, np.int32)
        self.n_paths = np.zeros(len(self.levels))
        self.n_parents = np.zeros(len(self.levels), np.int64)
        self.layers = []
        self.levels[frontier], self.n_paths[frontier] = 0, 1
        child_positions = np.empty(len(self.levels), np.int64)
        while True:
            nodes = frontier % n_nodes
            fanouts = degrees[nodes]
            parents = frontier.repeat(fanouts)
            arcs = (adjacency_ends[nodes] - fanouts.cumsum()).repeat(
                fanouts
            ) + np.arange(len(parents))
            children = parents + head_offsets[arcs]
            unvisited = np.flatnonzero(self.levels[children] < 0)
            if not len(unvisited):
                return
            parents = parents[unvisited]
            children = children[unvisited]
            self.layers.append((parents, children, edge_ids[arcs[unvisited]]))
            self.levels[children] = len(self.layers)
            np.add.at(self.n_paths, children, self.n_paths[parents])
            np.add.at(self.n_parents, children, 1)
            # Deduplicate the children: only one write per child survives the indexed assignment.
            child_positions[children] = positions = np.arange(len(children))
            frontier = children[child_positions[children] == positions]


def run_batched_bfs(
    n_nodes: int, src: np.ndarray, dst: np.ndarray, roots: np.ndarray
) -> Iterator[MultiSourceBfs]:
    """Run BFS from all ``roots``, in batches to bound memory use."""
    batch_size = max(_BATCH_ARCS // (2 * len(src)), 1)
    for start in range(0, len(roots), batch_size):
        yield MultiSourceBfs(n_nodes, src, dst, roots[start : start + batch_size])


def compute_edge_credits(
    weights: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    roots: np.ndarray,
    by_paths: bool,
    tilted: bool = False,
) -> np.ndarray:
    """Compute the credit propagated through each edge towards ``roots``; see :mod:`.betweenness`.

    A node's weight is its multiplicity, both as a root and as a source of credit.
    """
    credits = np.zeros(len(src))
    for bfs in run_batched_bfs(len(weights), src, dst, roots):
        pair_weights = np.outer(weights[bfs.roots], weights).ravel()
        received = np.zeros(len(bfs.levels))
        for depth, (parents, children, edge_ids) in reversed(
            list(enumerate(bfs.layers))
        ):
            base_credit, scale = (1 / max(depth, 1), 2 * depth) if tilted else (1, 1)
            flow = base_credit * pair_weights[children] + received[children]
            if by_paths:
                flow *= bfs.n_paths[parents] / bfs.n_paths[children]
            else:
                flow /= bfs.n_parents[children]
            np.add.at(received, parents, flow)
            np.add.at(credits, edge_ids, scale * flow)
    return credits


def find_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while ((src_labels := labels[src]) != (dst_labels := labels[dst])).any():
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def find_blocks(
    weights: np.ndarray, endpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find a connected graph's biconnected components (blocks) by DFS (Hopcroft and Tarjan 1973).

    ``endpoints`` has shape ``(2, n_edges)``. Returns each edge's block, labelled by one of its
    nodes, and for each endpoint the total weight of the nodes that reach the block through it.
    """
    order = endpoints.ravel().argsort()
    neighbours = endpoints[::-1].ravel()[order].tolist()
    offsets = (
        endpoints.ravel()[order].searchsorted(np.arange(len(weights) + 1)).tolist()
    )
    discovery = [-1] * len(weights)
    lowlink = [0] * len(weights)
    tree = []
    stack = [(0, 0)]
    while stack:
        node, parent = stack.pop()
        if discovery[node] < 0:
            discovery[node] = lowlink[node] = len(tree)
            tree.append((node, parent))
            for neighbour in neighbours[offsets[node] : offsets[node + 1]]:
                if discovery[neighbour] < 0:
                    stack.append((neighbour, node))
                elif discovery[neighbour] < lowlink[node]:
                    lowlink[node] = discovery[neighbour]

    subtree_weights = weights.tolist()
    attached_weights = weights.tolist()
    blocks = list(range(len(weights)))
    for node, parent in reversed(tree[1:]):
        subtree_weights[parent] += subtree_weights[node]
        attached_weights[parent] += subtree_weights[node] * (
            lowlink[node] >= discovery[parent]
        )
        lowlink[parent] = min(lowlink[parent], lowlink[node])
    for node, parent in tree[1:]:
        if lowlink[node] < discovery[parent]:
            blocks[node] = blocks[parent]
    discovery, subtree_weights, attached_weights, blocks = map(
        np.array, (discovery, subtree_weights, attached_weights, blocks)
    )
    labels = blocks[
        np.where(discovery[endpoints[0]] > discovery[endpoints[1]], *endpoints)
    ]
    return labels, np.where(
        blocks[endpoints] == labels,
        attached_weights[endpoints],
        subtree_weights[0] - subtree_weights[labels],
    )


class IncrementalBetweenness:
    """Edge betweenness, updated per biconnected component (block) as edges are removed.

    With either credit-splitting rule, all credit from outside a block enters through one of its
    nodes. A block's values therefore depend only on its own edges and node weights.
    """

    def __init__(self, src: np.ndarray, dst: np.ndarray, by_paths: bool):
        self.values = np.zeros(len(src))
        self.n_visits = 0
        self._ends = np.stack([src, dst])
        self._weights = np.ones_like(self._ends)
        self._blocks = np.zeros(len(src), np.int64)
        self._by_paths = by_paths

    def compute(self, piece: np.ndarray) -> None:
        """Compute betweenness for all edges of the connected subgraph ``piece``."""
        self._weights[:, piece] = 1
        self._compute(piece)

    def repair(self, piece: np.ndarray, removed_edges: np.ndarray) -> None:
        """Recompute the blocks that contained ``removed_edges``. ``piece`` must remain connected."""
        blocks = self._blocks[piece]
        for block in set(self._blocks[removed_edges].tolist()):
            self._compute(piece[blocks == block])

    def _compute(self, edge_ids: np.ndarray) -> None:
        labels, self._weights[:, edge_ids] = find_blocks(*self._graph(edge_ids))
        order = labels.argsort()
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        edge_ids = edge_ids[order]
        self._blocks[edge_ids] = edge_ids[starts].repeat(sizes)
        # A bridge's betweenness is the product of its endpoint weights.
        self.values[edge_ids] = self._weights[:, edge_ids].prod(axis=0)
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            weights, endpoints = self._graph(
                block_edges := edge_ids[start : start + size]
            )
            roots = np.arange(len(weights))
            self.values[block_edges] = (
                compute_edge_credits(weights, *endpoints, roots, self._by_paths) / 2
            )
            self.n_visits += len(weights) * size
        self.n_visits += 2 * (sizes == 1).sum()

    def _graph(self, edge_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node weights and reindexed endpoints of the subgraph with these edges."""
        _, first_indices, endpoints = np.unique(
            self._ends[:, edge_ids], return_index=True, return_inverse=True
        )
        return self._weights[:, edge_ids].ravel()[first_indices], endpoints


def block_rows(component: PackedComponent) -> Rows:
    """Yield each edge's block and endpoint weights; see :func:`.blocks.compute_block_weights`."""
    n_nodes = len(component.names)
    endpoints = np.stack([component.src, component.dst])
    labels, weights = find_blocks(np.ones(n_nodes, np.int64), endpoints)
    block_sizes = np.bincount(np.unique(labels * n_nodes + endpoints) // n_nodes)
    yield {
        **component.columns,
        **dict(zip(("src_weight", "dst_weight"), weights)),
        "block": component.names[labels],
        "n_visits": int(block_sizes[labels].sum()),
    }


def piece_rows(component: PackedComponent) -> Rows:
    """Yield each node with the smallest node in its connected component."""
    labels = find_component_labels(len(component.names), component.src, component.dst)
    yield {"node": component.names, "piece": component.names[labels]}


def credit_rows(component: PackedComponent, by_paths: bool, tilted: bool) -> Rows:
    """Yield each edge with its credit from this task's roots. Node weights default to 1."""
    is_weighted = "src_weight" in component.columns
    weights = (
        component.per_node("weight") if is_weighted else np.ones(len(component.names))
    )
    graph = weights, component.src, component.dst
    credits = compute_edge_credits(*graph, component.roots(), by_paths, tilted)
    yield {
        "src": component.columns["src"],
        "dst": component.columns["dst"],
        "credit": credits,
    }


def path_rows(component: PackedComponent) -> Rows:
    """Yield the BFS level, parents and shortest-path count of each (root, node) pair."""
    names = component.names
    n_nodes = len(component.names)
    for bfs in run_batched_bfs(
        n_nodes, component.src, component.dst, component.roots()
    ):
        parents, children, _ = (np.concatenate(arrays) for arrays in zip(*bfs.layers))
        parent_names = names[parents[np.lexsort((parents, children))] % n_nodes]
        yield {
            "root": names[bfs.roots].repeat(n_nodes),
            "node": np.tile(names, len(bfs.roots)),
            "level": bfs.levels,
            "parents": pa.ListArray.from_arrays(
                np.r_[0, bfs.n_parents.cumsum()], parent_names
            ),
            "n_paths": bfs.n_paths,
        }


def distance_rows(component: PackedComponent) -> Rows:
    """Yield each root with the count, sum and maximum of its distances to the other nodes."""
    n_nodes = len(component.names)
    for bfs in run_batched_bfs(
        n_nodes, component.src, component.dst, component.roots()
    ):
        levels = bfs.levels.reshape(-1, n_nodes)
        yield {
            "node": component.names[bfs.roots],
            "n_reachable": n_nodes - 1,
            "total_distance": levels.sum(axis=1),
            "eccentricity": levels.max(axis=1),
        }


def removal_rows(component: PackedComponent, by_paths: bool, budget: int) -> Rows:
    """Remove highest-betweenness edges until ``budget`` edge visits are used; see :mod:`.divisive`.

    Yields the removed edges with an empty ``piece``, then the edges of each remaining subgraph.
    """
    degrees = component.per_node("degree")
    is_cut = component.columns["is_cut"]
    removed_edges, histories, split_stats = [], [], []
    betweenness = IncrementalBetweenness(component.src, component.dst, by_paths)
    # If a subgraph stayed connected after its last removal, its entry includes the removed edges.
    subgraphs = [(np.arange(len(is_cut)), component.settings["history"], None)]
    while subgraphs and betweenness.n_visits < budget:
        inner_edges, history, cut_edges = subgraphs.pop()
        endpoints = np.stack([component.src[inner_edges], component.dst[inner_edges]])
        nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
        active_edges = inner_edges[~is_cut[inner_edges]]
        if cut_edges is None:
            betweenness.compute(active_edges)
        else:
            betweenness.repair(active_edges, cut_edges)
        max_score = (scores := betweenness.values[active_edges]).max()
        cut_edges = active_edges[scores >= max_score * (1 - TIE)]
        is_cut[cut_edges] = True
        history = [score for score in history if score * (1 - TIE) <= max_score] + [
            max_score
        ]

        is_active = ~is_cut[inner_edges]
        labels = find_component_labels(len(nodes), src[is_active], dst[is_active])
        same_component = labels[src] == labels[dst]
        volumes = [
            int(volume) for volume in np.bincount(labels, degrees[nodes]) if volume
        ]
        square_drop = sum(volumes) ** 2 - sum(volume**2 for volume in volumes)
        removed_edges += cut_edges.tolist()
        histories += [history] * len(cut_edges)
        split_stats += [(len(volumes) - 1, (~same_component).sum(), square_drop)]
        split_stats += [(0, 0, 0)] * (len(cut_edges) - 1)
        for label in set(labels[src[is_active]].tolist()):
            subgraph_edges = inner_edges[same_component & (labels[src] == label)]
            subgraphs.append(
                (subgraph_edges, history, cut_edges if len(volumes) == 1 else None)
            )

    def build_batch(
        edge_ids: list[int], piece: str, histories: list, split_stats: list[tuple]
    ) -> dict:
        stat_columns = zip(
            ("n_new_pieces", "n_separated", "square_drop"), map(list, zip(*split_stats))
        )
        columns = {name: column[edge_ids] for name, column in component.columns.items()}
        return {**columns, **dict(stat_columns), "piece": piece, "history": histories}

    yield build_batch(removed_edges, "", histories, split_stats)
    for inner_edges, history, _ in subgraphs:
        name = f"of {component.names[component.src[inner_edges[0]]]}"
        yield build_batch(
            inner_edges,
            name,
            [history] * len(inner_edges),
            [(0, 0, 0)] * len(inner_edges),
        )
