"""Community detection by removing the highest-betweenness edges (Girvan and Newman 2002).

The original algorithm is sequential: remove the whole graph's top edges, recompute, repeat. But a
removal only changes betweenness within its own connected subcomponent (``piece``), so subcomponents
can be processed in parallel and the global removal order reconstructed afterwards. If the
subcomponent stays connected, a removal only affects its own block; see :mod:`.blocks`.

The sequential algorithm selects a subcomponent when its top score is the global maximum, and keeps
processing it while its scores are higher still. A removal's position is therefore determined by its
*history*: the suffix minima of the scores removed leading up to it, ending with its own. Sorting
histories, higher scores first and a prefix before its extensions, reproduces the sequential order,
with equal histories in the same round. Modularity is then derived from an integer running sum of
each removal's deltas.
"""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, element_at, expr, isnotnull, lit

from footfall.operators.graph import kernels, tasks
from footfall.operators.graph.betweenness import CreditSplit, betweenness, get_top_edges
from footfall.operators.graph.blocks import compute_block_weights
from footfall.operators.graph.components import Graph, with_group_sizes
from footfall.operators.graph.structure import (
    EDGE_COLUMNS,
    to_directed_edges,
    join_node_attributes,
    compute_degrees,
)
from footfall.plans.joins import join_aggregate
from footfall.plans.ordering import with_running_totals, top_per_group
from footfall.plans.staging import (
    materialize,
    new_scratch_path,
    scratch_scope,
    make_iteration_materializer,
)
from footfall.sources.store import Commit, Store

# A betweenness pass visits each edge once per node of its block. A task spends about this many
# visits (a few seconds) on a subcomponent, then returns the remaining edges. A subcomponent that
# exceeds this budget in a single pass is *oversized*, and its passes are distributed across tasks.
PIECE_VISITS = 200_000_000
# Approximate number of edges per batch (wave). Progress is checkpointed after each batch.
WAVE_EDGES = 200_000_000

_EFFECTS = {
    "n_new_pieces": "bigint",
    "n_separated": "bigint",
    "square_drop": "decimal(38, 0)",
}
_REMOVAL = ["component", *EDGE_COLUMNS, "history", *_EFFECTS]


def girvan_newman(
    graph: Graph, split: CreditSplit = CreditSplit.EQUAL, per_component: bool = False
) -> DataFrame:
    """Run Girvan-Newman end to end and return the result of :meth:`DivisiveRun.best_split`."""
    spark = graph.edges.sparkSession
    removals = remove_all_edges(
        graph, split, Store(spark, new_scratch_path(spark, "division"))
    )
    return DivisiveRun(graph, removals, per_component).best_split()


def remove_top_edges(graph: Graph, split: CreditSplit = CreditSplit.EQUAL) -> DataFrame:
    """Remove each component's top edges and return them with their endpoints' subcomponent sizes."""
    top_edges = materialize(get_top_edges(betweenness(graph.edges, split)))
    subcomponents = with_group_sizes(
        graph.pieces(graph.edges.join(top_edges, EDGE_COLUMNS, "anti")), "piece"
    )
    return join_node_attributes(top_edges, subcomponents, "piece", "size").selectExpr(
        *EDGE_COLUMNS,
        "component",
        "betweenness",
        "src_size",
        "dst_size",
        "src_piece != dst_piece AS separates",
    )


def remove_all_edges(graph: Graph, split: CreditSplit, progress: Store) -> DataFrame:
    """Remove all edges and return one row per edge with the ``history`` of its removal.

    One edge per removal records its deltas: ``n_new_pieces``, ``n_separated`` (original edges whose
    endpoints became disconnected) and ``square_drop`` (the decrease in the sum of the subcomponents'
    squared degree sums). An interrupted run resumes from its last commit to ``progress``.
    """
    if "split" not in progress.notes:
        initial_edges = join_node_attributes(
            graph.edges, materialize(compute_degrees(graph.edges)), "degree"
        ).selectExpr(
            "*",
            "component AS piece",
            "cast(array() AS array<double>) history",
            "false AS is_cut",
        )
        with progress.commit(split=split.value, waves_left=0) as commit:
            _enqueue_components(initial_edges, commit)
    if progress.notes["split"] != split.value:
        raise ValueError(
            f"{progress.path} holds a run with another way to split credit"
        )

    if "oversized" in progress:
        with scratch_scope(progress.spark):
            _split_oversized_components(progress, split)

    while "waiting" in progress or progress.notes["waves_left"]:
        with scratch_scope(progress.spark):
            _run_wave(progress, split)
    return progress.read("removals")


class DivisiveRun:
    """The removals from :func:`remove_all_edges`, ordered and scored by modularity.

    :param per_component: treat each component as a separate graph.
    """

    def __init__(self, graph: Graph, removals: DataFrame, per_component: bool = False):
        self._graph = graph
        self._scope = ["component"] if per_component else []
        self._removals = materialize(_with_removal_order(removals))
        self._states = materialize(_states(graph, self._removals, self._scope))

    def trace(self) -> DataFrame:
        """Return graph statistics after each round, with the initial graph as ``round_number`` 0."""
        return self._states.drop("turn", "score")

    def removal_numbers(self) -> DataFrame:
        """Return ``(src, dst, round_number, betweenness)`` for each edge at the time of removal."""
        join_keys = [*self._scope, "turn"]
        numbered = self._removals.join(
            self._states.select(*join_keys, "round_number"), join_keys
        )
        return numbered.select(*EDGE_COLUMNS, "round_number", "betweenness")

    def best_split(self) -> DataFrame:
        """Return ``(node, component, community, modularity)`` for the earliest best-scoring split."""
        order = [desc("score"), "round_number"]
        if self._scope:
            best = top_per_group(self._states, self._scope, order, 1)
            best = materialize(
                best.selectExpr("component", "turn AS last_turn", "modularity")
            )
            remaining_edges = self._removals.join(best, "component").filter(
                "turn > last_turn"
            )
            communities = self._graph.pieces(remaining_edges).join(best, "component")
        else:
            best = self._states.orderBy(*order).select("turn", "modularity").first()
            last_sort_key, modularity = best or ([], 0.0)
            remaining_edges = self._removals.filter(
                col("turn") > lit(last_sort_key).cast("array<bigint>")
            )
            communities = self._graph.pieces(remaining_edges).withColumn(
                "modularity", lit(modularity)
            )
        return communities.selectExpr(
            "node", "component", "piece AS community", "modularity"
        )


def _run_wave(progress: Store, split: CreditSplit) -> None:
    """Process one batch of ``due`` subcomponents in tasks; requeue unfinished ones in ``waiting``."""
    if not progress.notes["waves_left"]:
        n_batches = max(ceil(progress.read("waiting").count() / WAVE_EDGES), 1)
        with progress.commit(n_waves=n_batches, waves_left=n_batches) as commit:
            commit.rename("waiting", "due")
    batch_index = progress.notes["waves_left"] - 1
    batch = progress.read("due").filter(
        f"pmod(xxhash64(piece), {progress.notes['n_waves']}) = {batch_index}"
    )
    schema = ", ".join(map(" ".join, [*batch.dtypes, *_EFFECTS.items()]))
    packed = tasks.pack(batch, ["component", "piece", "history"])
    options = {"by_paths": split is CreditSplit.PATHS, "budget": PIECE_VISITS}
    result = materialize(
        tasks.run_kernel(packed, kernels.removal_rows, schema, **options)
    )
    with progress.commit(waves_left=batch_index) as commit:
        commit.append("removals", result.filter("piece = ''").select(_REMOVAL))
        if not (remaining_edges := result.filter("piece != ''")).isEmpty():
            commit.append("waiting", remaining_edges.select(batch.columns))
        if not batch_index:
            commit.drop("due")


def _enqueue_components(edges: DataFrame, commit: Commit) -> None:
    """Queue components guaranteed to fit in one task in ``waiting``, the rest in ``oversized``."""
    # Summing 1 / degree over a node's edges gives 1, so this sum is the node count.
    exceeds_budget = expr(
        f"sum(1 / src_degree + 1 / dst_degree) * count(*) > {PIECE_VISITS}"
    )
    small, large = tasks.split_by_size(edges, "piece", exceeds_budget)
    commit.append("waiting", small)
    if large is not None:
        commit.replace("oversized", large)


def _split_oversized_components(progress: Store, split: CreditSplit) -> None:
    """Remove edges from oversized subcomponents until each fits in one task.

    Each iteration checkpoints only the removed edges.
    """

    def remove_and_rescore(scored_edges: DataFrame) -> DataFrame:
        removals, remaining_edges = _remove_once(scored_edges)
        with progress.commit() as commit:
            commit.append("cuts", removals.withColumn("step", lit(progress.version)))
        return _with_betweenness(remaining_edges, split)

    null_columns = {"block": expr("string(NULL)"), "betweenness": expr("double(NULL)")}
    run_iteration = make_iteration_materializer(progress.spark)
    scored_edges = run_iteration(
        lambda: _with_betweenness(
            _get_remaining_components(progress).withColumns(null_columns), split
        )
    )
    while not scored_edges.isEmpty():
        scored_edges = run_iteration(partial(remove_and_rescore, scored_edges))
    with progress.commit() as commit:
        commit.append("waiting", _get_remaining_components(progress))
        if "cuts" in progress:
            commit.append("removals", progress.read("cuts").drop("step"))
        commit.drop("oversized")
        commit.drop("cuts")


def _get_remaining_components(progress: Store) -> DataFrame:
    """Return the subcomponents that remain after applying ``cuts`` to ``oversized``.

    Each subcomponent inherits the history of the latest removal incident to it.
    """
    edges = progress.read("oversized")
    if "cuts" not in progress:
        return edges
    removals = materialize(
        progress.read("cuts").select(*EDGE_COLUMNS, "history", "step")
    )
    nodes = to_directed_edges(edges).select("node", "component").distinct()
    subcomponents = Graph(edges, nodes).pieces(
        edges.join(removals, EDGE_COLUMNS, "anti")
    )
    grouped_removals = (
        to_directed_edges(removals).join(subcomponents, "node").groupBy("piece")
    )
    internal_edges = (
        join_node_attributes(edges.drop("history"), subcomponents, "piece")
        .filter("src_piece = dst_piece")
        .join(removals.drop("history"), EDGE_COLUMNS, "left")
        .withColumns({"piece": col("src_piece"), "is_cut": isnotnull("step")})
    )
    histories = grouped_removals.agg(expr("max_by(history, step) AS history"))
    return join_aggregate(internal_edges, histories, "piece").select(edges.columns)


def _with_betweenness(edges: DataFrame, split: CreditSplit) -> DataFrame:
    """Return the oversized subcomponents, recomputing ``betweenness`` where ``block`` changed."""

    def select_active_edges(subcomponents: DataFrame) -> DataFrame:
        return subcomponents.filter("NOT is_cut").selectExpr(
            "piece AS component", *EDGE_COLUMNS
        )

    edges = materialize(edges)
    previous_scores = edges.select("block", *EDGE_COLUMNS, "betweenness")
    small, large = tasks.split_by_size(edges, "piece")
    blocks = compute_block_weights(select_active_edges(small)).filter(
        f"n_visits > {PIECE_VISITS}"
    )
    if large is not None:
        blocks = blocks.unionByName(compute_block_weights(select_active_edges(large)))
    blocks = materialize(blocks)
    changed_blocks = materialize(
        blocks.join(previous_scores, ["block", *EDGE_COLUMNS], "anti").drop("n_visits")
    )
    scores = previous_scores.join(blocks, ["block", *EDGE_COLUMNS], "semi").union(
        betweenness(changed_blocks.withColumnRenamed("block", "component"), split)
    )
    scored_edges = materialize(
        edges.drop("block", "betweenness").join(scores, EDGE_COLUMNS, "left")
    )
    oversized = (
        scored_edges.filter("betweenness IS NOT NULL").select("piece").distinct()
    )
    return join_aggregate(scored_edges, oversized, "piece", "semi")


def _remove_once(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove each subcomponent's top edges using joins; return the removals and remaining edges.

    A removed edge is retained, flagged ``is_cut``, while its endpoints share a subcomponent.
    """
    active_edges = edges.filter("NOT is_cut").selectExpr(
        "piece AS component", *EDGE_COLUMNS, "betweenness"
    )
    top_edges = materialize(get_top_edges(active_edges).select(*EDGE_COLUMNS, "top"))
    nodes = edges.selectExpr(
        "stack(2, src, src_degree, dst, dst_degree) AS (node, degree)",
        "piece AS component",
    ).distinct()
    retained_edges = active_edges.join(top_edges, EDGE_COLUMNS, "anti")
    subcomponents = (
        Graph(active_edges, nodes)
        .pieces(retained_edges)
        .withColumnRenamed("piece", "part")
    )
    labelled_edges = materialize(
        join_node_attributes(edges, subcomponents, "part").join(
            top_edges, EDGE_COLUMNS, "left"
        )
    )

    node_stats = (
        subcomponents.groupBy(col("component").alias("piece"), "part")
        .agg(expr("cast(sum(degree) AS decimal(18, 0)) AS volume"))
        .groupBy("piece")
        .agg(
            expr("count(*) - 1 AS n_new_pieces"),
            expr("sum(volume) * sum(volume) - sum(volume * volume) AS square_drop"),
        )
    )
    edge_stats = labelled_edges.groupBy("piece").agg(
        expr("count_if(src_part != dst_part) AS n_separated"),
        expr("max(top) AS piece_top"),
        expr("min(struct(src, dst)) FILTER (WHERE top IS NOT NULL) AS bearer"),
    )
    history_expr = f"array_append(filter(history, h -> h * (1 - {kernels.TIE}) <= piece_top), piece_top)"
    updated_edges = join_aggregate(
        labelled_edges, node_stats.join(edge_stats, "piece"), "piece"
    ).withColumn("history", expr(history_expr))
    removals = updated_edges.filter("top IS NOT NULL").selectExpr(
        "component",
        *EDGE_COLUMNS,
        "history",
        *(
            f"cast(IF(struct(src, dst) = bearer, {name}, 0) AS {data_type}) AS {name}"
            for name, data_type in _EFFECTS.items()
        ),
    )
    remaining_edges = updated_edges.filter("src_part = dst_part").withColumns(
        {"piece": col("src_part"), "is_cut": expr("is_cut OR top IS NOT NULL")}
    )
    return removals, remaining_edges.select(*edges.columns)


def _with_removal_order(removals: DataFrame) -> DataFrame:
    """Replace ``history`` with its last value, ``betweenness``, and its sort key, ``turn``.

    Values are bucketed on a log scale, using the tie tolerance as the bucket width. When tied values
    straddle a bucket boundary, the lower-valued bucket takes the ID of the higher-valued one.
    """

    def bucket_expr(value: str) -> str:
        return f"-floor(ln({value}) / {kernels.TIE})"

    removals = removals.withColumn("betweenness", element_at("history", -1))
    buckets = removals.groupBy(expr(f"{bucket_expr('betweenness')} AS cell")).agg(
        expr("max(betweenness) AS highest")
    )
    buckets_to_merge = materialize(
        buckets.join(buckets.selectExpr("cell + 1 AS cell", "highest AS above"), "cell")
        .filter(f"highest >= above * (1 - {kernels.TIE})")
        .selectExpr("cell", "true AS moves_up")
    )
    bucketed = removals.withColumn(
        "turn", expr(f"transform(history, h -> {bucket_expr('h')})")
    )
    bucketed = bucketed.drop("history")
    if buckets_to_merge.isEmpty():
        return bucketed
    merges_by_edge = (
        bucketed.selectExpr(*EDGE_COLUMNS, "explode(turn) AS cell")
        .join(buckets_to_merge, "cell", "semi")
        .groupBy(*EDGE_COLUMNS)
        .agg(expr("collect_set(cell) AS moved"))
    )
    sort_key = expr(
        "transform(turn, cell -> IF(array_contains(moved, cell), cell - 1, cell))"
    )
    return (
        bucketed.join(merges_by_edge, EDGE_COLUMNS, "left")
        .withColumn("turn", sort_key)
        .drop("moved")
    )


def _states(graph: Graph, removals: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute initial and per-round graph statistics. ``score`` is modularity times 4 m**2."""
    volumes = (
        to_directed_edges(graph.edges)
        .groupBy("component")
        .agg(expr("cast(count(*) AS decimal(18, 0)) AS volume"))
    )
    # Represent the initial graph as round 0, whose deltas seed the running totals.
    initial_state = volumes.groupBy(*scope).agg(
        expr("cast(array() AS array<bigint>) AS turn"),
        expr("0L AS n_removed"),
        expr("sum(volume) DIV 2 AS n_original"),
        expr("count(*) AS n_new_pieces"),
        expr("0L AS n_separated"),
        expr("-sum(volume * volume) AS square_drop"),
    )
    round_deltas = removals.groupBy(*scope, "turn").agg(
        expr("max(betweenness) AS top_betweenness"),
        expr("count(*) AS n_removed"),
        expr("0L AS n_original"),
        *(expr(f"sum({name}) AS {name}") for name in _EFFECTS),
    )
    totals = {
        "n_states": lit(1),
        "m": col("n_original"),
        "n_edges": expr("n_original - n_removed"),
        "n_inner": expr("n_original - n_separated"),
        "n_communities": col("n_new_pieces"),
        "squares": -col("square_drop"),
    }
    deltas = round_deltas.unionByName(
        initial_state.filter("n_original > 0"), allowMissingColumns=True
    )
    return (
        with_running_totals(deltas, ["turn"], totals, scope)
        .withColumn("score", expr("4 * cast(m AS decimal(18, 0)) * n_inner - squares"))
        .selectExpr(
            *scope,
            "turn",
            "score",
            "n_states - 1 AS round_number",
            "top_betweenness",
            "n_removed",
            "n_edges",
            "n_communities",
            "double(score) / (4D * m * m) AS modularity",
        )
    )
