"""Graph and community queries, where an edge joins users sharing at least seven businesses."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.communities import store_user_graph, trace_division
from footfall.jobs.tracking import track_communities
from footfall.operators import profiles
from footfall.operators.baskets import deduplicate_pairs
from footfall.operators.graph import divisive, modularity, paths, structure
from footfall.operators.graph.betweenness import (
    CreditSplit,
    betweenness,
    estimate_betweenness,
)
from footfall.operators.graph.blocks import describe_blocks
from footfall.operators.graph.components import (
    Graph,
    label_components,
    sweep_thresholds,
    with_group_sizes,
)
from footfall.operators.graph.cores import compute_core_numbers
from footfall.operators.graph.propagation import propagate_labels
from footfall.operators.graph.separation import estimate_pairs_within_distance
from footfall.operators.graph.structure import MIN_SHARED, rename_user_columns
from footfall.plans.ordering import with_row_number
from footfall.plans.staging import materialize, new_scratch_path
from footfall.sources.readers import load_table, load_tables, table_path, table_paths


def user_overlap_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the edges between users, with their shared business counts."""
    interactions_path = table_path(folder, "interactions")
    return store_user_graph(
        spark, MIN_SHARED, interactions_path, new_scratch_path(spark, "edges")
    )


def user_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's adjacency list and triangle count."""
    return rename_user_columns(
        structure.build_adjacency_list(_load_user_graph(spark, folder))
    )


def overlap_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report graph size and connectivity at increasing shared-business thresholds."""
    thresholds = (3, 5, 7, 9)
    edges = structure.build_user_edges(
        load_table(spark, folder, "interactions"), min(thresholds)
    )
    return sweep_thresholds(edges, thresholds)


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's connected component and its size."""
    labels = with_group_sizes(label_components(_load_user_graph(spark, folder)))
    return rename_user_columns(
        labels.selectExpr("node", "component", "size AS component_size")
    )


def user_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute k-core numbers to distinguish the rater graph's dense core from its periphery."""
    return rename_user_columns(
        compute_core_numbers(_load_user_graph(spark, folder, "ratings_train"))
    )


def user_graph_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge's biconnected component, flagging bridges and articulation points."""
    return rename_user_columns(describe_blocks(_graph(spark, folder)))


def rater_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rater pair counts within each distance; an edge needs three shared businesses."""
    edges = structure.build_user_graph(
        load_table(spark, folder, "ratings_train"), min_shared=3
    )
    return estimate_pairs_within_distance(Graph.of(edges))


def bfs_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Run BFS from every user and return distances, parents and shortest path counts."""
    return rename_user_columns(paths.compute_shortest_paths(_graph(spark, folder)))


def user_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's closeness centrality within their connected component."""
    return rename_user_columns(paths.closeness(_graph(spark, folder)))


def edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute edge betweenness, splitting credit equally among a node's parents."""
    return rename_user_columns(
        betweenness(_graph(spark, folder).edges).drop("component")
    )


def path_edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute standard edge betweenness, splitting credit by shortest path counts."""
    return rename_user_columns(
        betweenness(_graph(spark, folder).edges, CreditSplit.PATHS).drop("component")
    )


def approx_edge_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate edge betweenness in the much denser rater graph from sampled BFS roots."""
    estimates = estimate_betweenness(_graph(spark, folder, "ratings_train"))
    return rename_user_columns(estimates.drop("component"))


def top_edge_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each component's highest-betweenness edges and the effect of removing them."""
    removed_edges = rename_user_columns(
        divisive.remove_top_edges(_graph(spark, folder))
    )
    return removed_edges.withColumnsRenamed(
        {"src_size": "size_1", "dst_size": "size_2"}
    )


def girvan_newman_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Girvan-Newman community assignment with the highest modularity."""
    memberships = with_group_sizes(
        divisive.girvan_newman(_graph(spark, folder)), "community"
    )
    return rename_user_columns(
        memberships.selectExpr(
            "node", "community", "size AS community_size", "modularity"
        )
    )


def ordered_communities(spark: SparkSession, folder: str) -> DataFrame:
    """List Girvan-Newman communities and their members, numbered by size, then community ID."""
    communities = profiles.collect_community_members(
        rename_user_columns(divisive.girvan_newman(_graph(spark, folder)))
    )
    numbered = with_row_number(communities, ["size", "community_id"])
    return numbered.select("position", *communities.columns)


def girvan_newman_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the graph after each Girvan-Newman removal step to show where modularity peaks."""
    interactions_path = table_path(folder, "interactions")
    return trace_division(
        spark, MIN_SHARED, interactions_path, new_scratch_path(spark, "division")
    )


def girvan_newman_per_component(spark: SparkSession, folder: str) -> DataFrame:
    """Run Girvan-Newman per component, so small components are split even in a large graph."""
    memberships = divisive.girvan_newman(
        _graph(spark, folder), CreditSplit.PATHS, per_component=True
    )
    return rename_user_columns(memberships)


def community_favourites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three businesses visited by the most members of each Girvan-Newman community."""
    interactions, businesses = load_tables(spark, folder, "interactions", "businesses")
    memberships = girvan_newman_communities(spark, folder)
    return profiles.top_businesses_per_community(
        memberships, deduplicate_pairs(interactions), businesses, n=3
    )


def city_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute modularity by home city to measure how well geography explains the graph."""
    interactions, businesses = load_tables(spark, folder, "interactions", "businesses")
    edges = _load_user_graph(spark, folder)
    home_cities = profiles.infer_home_cities(
        deduplicate_pairs(interactions), businesses
    )
    labels = (
        structure.compute_degrees(edges)
        .join(home_cities.withColumnRenamed("user_id", "node"), "node", "left")
        .selectExpr("node", "coalesce(city, '') AS label")
    )
    scores = modularity.compute_modularity(edges, materialize(labels))
    return scores.withColumnsRenamed({"label": "city", "n_nodes": "n_users"})


def fast_modularity_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities with Louvain, which scales to graphs too large for Girvan-Newman."""
    return rename_user_columns(
        modularity.find_louvain_communities(_graph(spark, folder))
    )


def rater_label_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the dense rater graph with ten iterations of label propagation."""
    labels = with_group_sizes(
        propagate_labels(_load_user_graph(spark, folder, "ratings_train")), "label"
    )
    return labels.selectExpr(
        "node AS user_id",
        "label AS community_id",
        "size AS community_size",
        "is_settled",
    )


def community_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Track how rater communities form, merge, split and dissolve after each batch of ratings."""
    lines_path, ratings_path = table_paths(folder, "rating_lines", "ratings_train")
    return track_communities(
        spark, lines_path, new_scratch_path(spark, "communities"), ratings_path
    )


def _load_user_graph(
    spark: SparkSession, folder: str, table: str = "interactions"
) -> DataFrame:
    return structure.build_user_graph(load_table(spark, folder, table))


def _graph(spark: SparkSession, folder: str, table: str = "interactions") -> Graph:
    return Graph.of(_load_user_graph(spark, folder, table))
