"""Bit-parallel multi-source BFS with 64 roots per word (Then et al. 2014).

Each root has a ``number`` that is unique within its component. A *wave* is the BFS frontier at one
distance, stored as ``(batch, node, words)``, where ``words`` is the bitset of roots at exactly that
distance from the node. Each edge propagates one row per batch of roots, and bit positions are reused
across components.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from footfall.operators.graph.structure import EDGE_COLUMNS, to_directed_edges
from footfall.plans.staging import materialize

WORD_BITS = 64
# Maximum words per row. Root n maps to bit n % 64 of word n div 64, indexed across batches.
ROW_WORDS = 16


def spread_waves(edges: DataFrame, roots: DataFrame) -> Iterator[DataFrame]:
    """Yield the materialized frontiers at distance 0, 1, ... from the ``(node, number)`` roots."""
    max_root_number = roots.agg(F.max("number")).first()[0] or 0
    word_indices = range(min(max_root_number // WORD_BITS + 1, ROW_WORDS))
    root_mask = f"shiftleft(1L, int(number % {WORD_BITS}))"
    root_words = (
        f"IF(number div {WORD_BITS} % {len(word_indices)} = {i}, {root_mask}, 0)"
        for i in word_indices
    )
    unvisited_words = (
        f"bit_or(IF(is_known, 0, words[{i}])) & ~bit_or(IF(is_known, words[{i}], 0))"
        for i in word_indices
    )
    frontier_words = expr(f"array({', '.join(unvisited_words)}) AS words")
    directed_edges = to_directed_edges(edges.select(EDGE_COLUMNS))
    messages = roots.selectExpr(
        f"number div {WORD_BITS * len(word_indices)} AS batch",
        "node",
        f"array({', '.join(root_words)}) AS words",
        "false AS is_known",
    )
    previous_visited = messages.limit(0)
    while True:
        reached = messages.groupBy("batch", "node").agg(frontier_words)
        frontier = materialize(reached.filter("size(array_remove(words, 0L)) > 0"))
        if frontier.isEmpty():
            return
        yield frontier
        propagated = frontier.join(directed_edges, "node").selectExpr(
            "batch", "other", "words", "false"
        )
        visited = frontier.withColumn("is_known", lit(True))
        # An undirected edge leads back at most one level, so only the last two frontiers are needed.
        messages = visited.union(previous_visited).union(propagated)
        previous_visited = visited


def steps_between(
    edges: DataFrame, frontier: DataFrame, next_frontier: DataFrame
) -> DataFrame:
    """Return each root's shortest-path edges between two frontiers as ``(number, parent, node)``."""
    frontier_edges = (
        frontier.toDF("batch", "parent", "behind")
        .join(
            to_directed_edges(edges.select(EDGE_COLUMNS)).toDF("parent", "node"),
            "parent",
        )
        .join(next_frontier, ["batch", "node"])
        .selectExpr("*", "posexplode(words) AS (place, word)")
        .withColumn("word", expr("word & behind[place]"))
    )
    root_number_expr = f"(batch * size(words) + place) * {WORD_BITS} + bit AS number"
    return (
        frontier_edges.filter("word != 0")
        .withColumn("bit", expr(f"explode(sequence(0, {WORD_BITS - 1}))"))
        .filter("getbit(word, bit) = 1")
        .selectExpr(root_number_expr, "parent", "node")
    )
