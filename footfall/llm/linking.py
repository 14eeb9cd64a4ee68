"""Near-duplicate clustering from candidate buckets, without enumerating all pairs in a bucket.

Clusters are the connected components of *all* matching pairs that share a bucket, but a pair is
only compared while its nodes are in different components. Every member is first compared with its
bucket's leader, which resolves a group of near-identical copies in linear time. Members still
outside their bucket's largest component then search the bucket in tiles of bounded size, using a
sketch filter with no false negatives, and emit their nearest candidates until none remain. If node
content is small enough to shuffle with the sketches, a tile emits only verified edges that merge
two components.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, expr

from footfall.llm.arrays import ColumnBatch, map_bounded_batches
from footfall.operators.graph.components import label_components, label_contracted
from footfall.operators.graph.structure import EDGE_COLUMNS
from footfall.plans.joins import (
    join_aggregate,
    join_aggregate_once,
    repartition_across_cores,
)
from footfall.plans.ordering import top_per_group
from footfall.plans.staging import materialize

# The expected number of members on either side of a tile.
TILE_MEMBERS = 512
# Initial candidate limit per member, and the factor by which it grows in each later round.
PROPOSALS = 32

_PROPOSAL = "src bigint, dst bigint, src_class bigint, dst_class bigint, margin bigint"


@dataclass(frozen=True)
class Comparison:
    """Filtering and verification strategy for a similarity join."""

    sketches: DataFrame
    """``(node, sketch, slack)``: a match's sketch Hamming distance is at most its summed slacks."""
    confirm: Callable[[DataFrame], DataFrame]
    """Filters ``(src, dst, ...)`` rows to true matches by comparing the nodes' full content."""
    crowd_size: int
    """A bucket is hot if it has more members than this outside its largest component."""
    split: Callable[[DataFrame], DataFrame]
    """Splits hot buckets without losing matches, returning ``(bucket, node)``."""
    is_linked: Callable[[str, str], bool] | None = None
    """Single-pair equivalent of ``confirm``; requires a ``content`` column in ``sketches``."""


def find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return materialized ``(bucket, node, leader, size)`` rows for buckets with a candidate pair.

    ``entries`` has columns ``(bucket, node, is_indexed)``; a pair needs at least one indexed node.
    """
    buckets = (
        entries.groupBy("bucket")
        .agg(
            expr("min(node) AS leader"),
            expr("count(*) AS size"),
            expr("min(node) < max(node) AND bool_or(is_indexed) AS has_pair"),
        )
        .filter("has_pair")
    )
    return materialize(
        join_aggregate_once(
            entries.drop("is_indexed"), buckets.drop("has_pair"), "bucket"
        )
    )


def assign_components(
    nodes: DataFrame, members: DataFrame, comparison: Comparison
) -> DataFrame:
    """Add each node's ``component``, using matches in the :func:`find_candidate_buckets` output."""
    leader_pairs = (
        members.filter("node != leader")
        .select("leader", "node")
        .toDF(*EDGE_COLUMNS)
        .distinct()
    )
    merges = [label_components(materialize(comparison.confirm(leader_pairs)))]

    def with_components(rows: DataFrame) -> DataFrame:
        return reduce(
            _relabel_components, merges, rows.withColumn("component", col("node"))
        )

    unresolved = _find_unresolved_members(with_components(members.filter("size > 2")))
    is_hot = col("n_loose") > comparison.crowd_size
    if not unresolved.filter(is_hot).isEmpty():
        split_buckets = comparison.split(
            unresolved.filter(is_hot).select("bucket", "node")
        )
        other_buckets = unresolved.filter(~is_hot).select("bucket", "node")
        unresolved = _find_unresolved_members(
            with_components(other_buckets.union(split_buckets))
        )

    n_partners = PROPOSALS
    while not (
        candidate_pairs := _generate_candidate_pairs(unresolved, comparison, n_partners)
    ).isEmpty():
        edges = (
            comparison.confirm(candidate_pairs)
            .select("src_class", "dst_class")
            .toDF(*EDGE_COLUMNS)
        )
        merges.append(materialize(label_contracted(materialize(edges))))
        nodes_at_limit = candidate_pairs.filter(f"position = {n_partners}").selectExpr(
            "src AS node"
        )
        if nodes_at_limit.isEmpty():
            break
        buckets = (
            unresolved.join(nodes_at_limit, "node", "semi").select("bucket").distinct()
        )
        unresolved = _find_unresolved_members(
            _relabel_components(
                join_aggregate(unresolved, buckets, "bucket"), merges[-1]
            )
        )
        n_partners *= PROPOSALS
    return with_components(nodes)


def _relabel_components(rows: DataFrame, merge: DataFrame) -> DataFrame:
    """Replace each ``component`` with its new label from ``merge``, if it has one."""
    joined = rows.join(merge.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return materialized ``(bucket, node, component)`` rows for buckets with multiple components.

    ``is_loose`` flags members outside the bucket's largest component, so every cross-component pair
    includes a loose member. Nodes are deduplicated within each bucket, since several keys can map a
    node to the same bucket and the duplicates would count against other nodes' candidate limits.
    """
    distinct_members = members.select("bucket", "node", "component").distinct()
    buckets = (
        distinct_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("sum(count) AS size"),
            expr("sum(count) - max(count) AS n_loose"),
            expr("max(struct(count, component)).component AS largest"),
        )
        .filter("n_loose > 0")
    )
    members = join_aggregate_once(distinct_members, buckets, "bucket")
    return materialize(members.withColumn("is_loose", expr("component != largest")))


def _generate_candidate_pairs(
    unresolved: DataFrame, comparison: Comparison, n_partners: int
) -> DataFrame:
    """Pair each loose member ``src`` with its nearest candidates ``dst``, ranked by ``position``.

    Each bucket is split into chunks, with loose members (those outside the largest component)
    first. A tile pairs a chunk of loose members with any chunk of the same bucket.
    """
    n_loose_chunks_sql = f"int(ceil(n_loose / {TILE_MEMBERS}))"
    n_largest_chunks_sql = f"int(ceil((size - n_loose) / {TILE_MEMBERS}))"
    chunk_sql = f"IF(is_loose, pmod(hash(node), {n_loose_chunks_sql}), {n_loose_chunks_sql} + pmod(hash(node), {n_largest_chunks_sql}))"
    n_tiles_sql = f"{n_loose_chunks_sql} + IF(is_loose, {n_largest_chunks_sql}, 0)"
    content_sql = "content" if comparison.is_linked else "''"
    member_sql = (
        f"struct(is_loose, node, component, slack, sketch, {content_sql} AS content)"
    )
    replicated_chunks = (
        unresolved.join(comparison.sketches, "node")
        .groupBy(
            "bucket", expr(f"{chunk_sql} AS chunk"), expr(f"{n_tiles_sql} AS n_others")
        )
        .agg(
            expr(f"collect_list({member_sql}) AS members"),
            expr(f"sum(length(sketch) + octet_length({content_sql})) AS n_bytes"),
        )
        .withColumn("other", expr("explode(sequence(0, n_others - 1))"))
        .withColumn("tile", expr("sort_array(array(chunk, other))"))
    )
    tiles = (
        repartition_across_cores(replicated_chunks, "bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(collect_list("members").alias("chunks"), F.sum("n_bytes").alias("n_bytes"))
    )
    search_batch = partial(_search_tiles, n_partners, comparison.is_linked)
    candidate_pairs = map_bounded_batches(tiles, search_batch, _PROPOSAL, by="n_bytes")
    nearest_pairs = top_per_group(
        candidate_pairs.distinct(), ["src"], [desc("margin"), "dst"], n_partners
    )
    return materialize(nearest_pairs.drop("margin"))


def _search_tiles(
    n_partners: int, is_linked: Callable[[str, str], bool] | None, tiles: pa.RecordBatch
) -> ColumnBatch:
    """Compare each loose chunk with the other chunk in its tile, or itself if there is no other."""
    results = [np.empty((5, 0), np.int64)]
    for tile in tiles["chunks"]:
        chunks = [
            [field.to_numpy(zero_copy_only=False) for field in chunk.values.flatten()]
            for chunk in tile
        ]
        for (is_loose, *queries), (_, *targets) in zip(chunks, reversed(chunks)):
            if is_loose[0] and is_linked:
                results.append(_find_spanning_links(queries, targets, is_linked))
            elif is_loose[0]:
                results.append(_find_nearest_candidates(queries, targets, n_partners))
    return dict(
        zip([*EDGE_COLUMNS, "src_class", "dst_class", "margin"], np.hstack(results))
    )


def _find_nearest_candidates(
    queries: list[np.ndarray], targets: list[np.ndarray], n_partners: int
) -> np.ndarray:
    """Return each query's nearest targets in other components that pass the sketch filter."""
    (query_nodes, query_components, *_), (target_nodes, target_components, *_) = (
        queries,
        targets,
    )
    margins = _compute_sketch_margins(queries, targets)
    rows = np.flatnonzero(margins.max(axis=1) >= 0)
    columns = (-margins[rows]).argsort(axis=1)[:, :n_partners]
    rows = rows.repeat(columns.shape[1])
    columns = columns.ravel()
    margins = margins[rows, columns]
    pairs = [
        query_nodes[rows],
        target_nodes[columns],
        query_components[rows],
        target_components[columns],
        margins,
    ]
    return np.stack(pairs)[:, margins >= 0]


def _find_spanning_links(
    queries: list[np.ndarray],
    targets: list[np.ndarray],
    is_linked: Callable[[str, str], bool],
) -> np.ndarray:
    """Return verified edges that form a spanning forest over the components in the two chunks."""
    (query_nodes, query_components, *_, query_contents), (
        target_nodes,
        target_components,
        *_,
        target_contents,
    ) = (queries, targets)
    margins = _compute_sketch_margins(queries, targets)
    is_candidate = (
        np.triu(margins >= 0)
        if np.array_equal(query_nodes, target_nodes)
        else margins >= 0
    )
    labels = np.concatenate([query_components, target_components])
    edges = []
    query_labels = labels[: len(query_nodes)]
    target_labels = labels[len(query_nodes) :]
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        for column in np.flatnonzero(
            is_candidate[row] & (target_labels != query_labels[row])
        ):
            if query_labels[row] != target_labels[column] and is_linked(
                query_contents[row], target_contents[column]
            ):
                labels[labels == target_labels[column]] = query_labels[row]
                edges.append((row, column))
    rows, columns = np.array(edges, np.int64).reshape(-1, 2).T
    endpoints = [
        query_nodes[rows],
        target_nodes[columns],
        query_components[rows],
        target_components[columns],
    ]
    return np.stack([*endpoints, margins[rows, columns]])


def _compute_sketch_margins(
    queries: list[np.ndarray], targets: list[np.ndarray]
) -> np.ndarray:
    """Return summed slack minus sketch distance; negative for pruned or same-component pairs."""
    _, query_components, query_slacks, query_sketches, _ = queries
    _, target_components, target_slacks, target_sketches, _ = targets
    margins = (
        query_slacks[:, None]
        + target_slacks
        - _pairwise_hamming_distances(query_sketches, target_sketches)
    )
    margins[query_components[:, None] == target_components] = -1
    return margins


def _pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, folding each pair to the shorter sketch's length."""
    distances = np.zeros((len(left), len(right)), np.int64)
    for n_bytes in sorted({*map(len, left), *map(len, right)}):
        (rows, folded_left), (columns, folded_right) = _fold_sketches(
            left, n_bytes
        ), _fold_sketches(right, n_bytes)
        for row, sketch in zip(rows, folded_left):
            distances[row, columns] = np.bitwise_count(folded_right ^ sketch).sum(
                axis=1
            )
    return distances


def _fold_sketches(sketches: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """XOR-fold sketches of at least ``n_bytes`` to that length; return their indices and values."""
    indices = np.flatnonzero([len(sketch) >= n_bytes for sketch in sketches])
    n_blocks = np.array(
        [len(sketch) // n_bytes for sketch in sketches[indices]], np.int64
    )
    blocks = np.frombuffer(b"".join(sketches[indices]), np.uint64).reshape(
        -1, n_bytes // 8
    )
    return indices, np.bitwise_xor.reduceat(blocks, n_blocks.cumsum() - n_blocks)
