"""Jobs that build the graph of users with businesses in common and detect its communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from footfall.operators.graph.betweenness import CreditSplit, betweenness
from footfall.operators.graph.blocks import describe_blocks
from footfall.operators.graph.components import Graph
from footfall.operators.graph.cores import compute_core_numbers
from footfall.operators.graph.divisive import (
    DivisiveRun,
    remove_all_edges,
    girvan_newman,
)
from footfall.operators.graph.separation import estimate_pairs_within_distance
from footfall.operators.graph.structure import (
    EDGE_COLUMNS,
    rename_user_columns,
    build_user_graph,
    build_user_edges,
)
from footfall.operators.profiles import collect_community_members
from footfall.sources import schemas
from footfall.sources.readers import read_csv_records
from footfall.sources.sinks import write_csv, write_json, write_table
from footfall.sources.store import Store


def store_user_graph(
    spark: SparkSession, threshold: int, pairs: str, output: str
) -> DataFrame:
    """Write a table of edges between users with at least ``threshold`` businesses in common."""
    edges = build_user_edges(read_csv_records(spark, pairs, schemas.PAIR), threshold)
    return write_table(rename_user_columns(edges), output)


def find_cores(
    spark: SparkSession, threshold: int, pairs: str, output: str
) -> DataFrame:
    """Write each user's degree and k-core number, to help target community detection."""
    edges = build_user_graph(read_csv_records(spark, pairs, schemas.PAIR), threshold)
    return write_table(rename_user_columns(compute_core_numbers(edges)), output)


def find_blocks(
    spark: SparkSession, threshold: int, pairs: str, output: str
) -> DataFrame:
    """Write each edge's biconnected component, flagging bridges and articulation points."""
    return write_table(
        rename_user_columns(describe_blocks(_read_graph(spark, threshold, pairs))),
        output,
    )


def measure_separation(
    spark: SparkSession, threshold: int, pairs: str, output: str, max_error: float = 0.1
) -> None:
    """Write the approximate number of user pairs within 1, 2, ... hops as CSV."""
    write_csv(
        estimate_pairs_within_distance(
            _read_graph(spark, threshold, pairs), max_error
        ).coalesce(1),
        output,
    )


def rank_edges(
    spark: SparkSession,
    threshold: int,
    pairs: str,
    output: str,
    split: CreditSplit = CreditSplit.EQUAL,
) -> None:
    """Write the user graph's edges as CSV, sorted by descending betweenness, then by user pair."""
    _write_ranked_edges(_read_graph(spark, threshold, pairs), split, output)


def find_communities(
    spark: SparkSession,
    threshold: int,
    pairs: str,
    edges_output: str,
    communities_output: str,
    split: CreditSplit = CreditSplit.EQUAL,
) -> None:
    """Write the ranked edges and the Girvan-Newman communities of the user graph.

    Each community is one JSON line with its members sorted; smaller communities come first.
    """
    graph = _read_graph(spark, threshold, pairs)
    _write_ranked_edges(graph, split, edges_output)
    communities = collect_community_members(
        rename_user_columns(girvan_newman(graph, split))
    )
    write_json(communities.orderBy("size", "community_id"), communities_output)


def trace_division(
    spark: SparkSession,
    threshold: int,
    pairs: str,
    store: str,
    split: CreditSplit = CreditSplit.EQUAL,
) -> DataFrame:
    """Record a full Girvan-Newman run, resuming from the last checkpoint if interrupted.

    Writes the ``trace`` and ``removed_edges`` tables to the store and returns ``trace``.
    """
    checkpoint_store = Store(spark, store)
    source = {"pairs": pairs, "threshold": threshold}
    if "edges" not in checkpoint_store:
        graph = _read_graph(spark, threshold, pairs)
        with checkpoint_store.commit(source=source) as commit:
            commit.replace("edges", graph.edges)
            commit.replace("nodes", graph.nodes)
    if checkpoint_store.notes["source"] != source:
        raise ValueError(
            f"{store} holds a run on other input: {checkpoint_store.notes['source']}"
        )
    graph = Graph(checkpoint_store.read("edges"), checkpoint_store.read("nodes"))
    run = DivisiveRun(graph, remove_all_edges(graph, split, checkpoint_store))
    with checkpoint_store.commit() as commit:
        commit.replace("removed_edges", rename_user_columns(run.removal_numbers()))
        return commit.replace("trace", run.trace())


def _read_graph(spark: SparkSession, threshold: int, pairs: str) -> Graph:
    return Graph.of(
        build_user_graph(read_csv_records(spark, pairs, schemas.PAIR), threshold)
    )


def _write_ranked_edges(graph: Graph, split: CreditSplit, output: str) -> None:
    # Round to 12 significant digits so that ties do not depend on floating-point summation order.
    rounded = expr("double(format_string('%.11e', betweenness))")
    scored_edges = betweenness(graph.edges, split).withColumn("betweenness", rounded)
    write_csv(
        rename_user_columns(
            scored_edges.orderBy(desc("betweenness"), *EDGE_COLUMNS).drop("component")
        ),
        output,
    )
