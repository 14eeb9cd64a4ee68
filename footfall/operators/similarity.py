"""Nearest-neighbor search, clustering and same-name listing comparison. All results are exact."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from footfall.operators.contenders import Overlap
from footfall.operators.copies import copy_groups, originals_only, stand_ins
from footfall.operators.graph.components import label_components, with_group_sizes
from footfall.operators.overlap import (
    KEY_PAIR,
    symmetrize_pairs,
    compare_sets,
    jaccard_pairs,
    build_memberships,
    add_column_suffix,
)
from footfall.operators.partners import best_partners
from footfall.plans.joins import join_aggregate, tiled_join
from footfall.plans.staging import materialize

# Minimum Jaccard similarity for two user sets to count as similar.
SIMILARITY_THRESHOLD = 0.5

_LISTING_MATCH_KEY = ["name", "city"]


def users_by_business(df: DataFrame) -> DataFrame:
    """Return the set of users for each business."""
    return build_memberships(df, "business_id", "user_id")


def businesses_by_user(df: DataFrame) -> DataFrame:
    """Return the set of businesses for each user."""
    return build_memberships(df, "user_id", "business_id")


def top_n_by_jaccard(sets: DataFrame, n: int, min_shared: int) -> DataFrame:
    """Find each set's ``n`` nearest neighbors by Jaccard similarity.

    Returns ``(key, position, other, n_shared, similarity)``.
    """

    def rank_neighbors(deduplicated: DataFrame, sizes: DataFrame) -> DataFrame:
        similarity = expr("n_shared / (size + other_size - n_shared)")
        measure = Overlap(relative=True, min_shared=min_shared)
        return best_partners(
            deduplicated, n, min_shared, similarity, sizes, measure=measure
        )

    top_n = _rank_deduplicated(sets, n, rank_neighbors)
    return top_n.selectExpr(
        "key", "position", "other", "n_shared", "score AS similarity"
    )


def top_n_by_overlap(sets: DataFrame, n: int) -> DataFrame:
    """Find each set's ``n`` nearest neighbors by intersection size.

    Returns ``(key, position, other, n_shared, share)``.
    """

    def rank_neighbors(deduplicated: DataFrame, _sizes: DataFrame) -> DataFrame:
        measure = Overlap(relative=False, min_shared=1)
        return best_partners(
            deduplicated, n, measure.min_shared, col("n_shared"), measure=measure
        )

    top_n = _rank_deduplicated(sets, n, rank_neighbors)
    return top_n.selectExpr(
        "key", "position", "other", "n_shared", "n_shared / size AS share"
    )


def cluster_similar_sets(
    sets: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster sets into connected components of the Jaccard similarity graph.

    Returns ``(key, cluster_id, cluster_size, n_links)`` for sets similar to at least one other.
    """
    duplicate_groups = copy_groups(sets)
    edges = materialize(
        jaccard_pairs(originals_only(sets, duplicate_groups), threshold).select(
            *KEY_PAIR
        )
    )
    duplicate_edges = duplicate_groups.filter("key != original").select(
        "original", "key"
    )
    clusters = with_group_sizes(
        label_components(edges.union(duplicate_edges).toDF("src", "dst"))
    )
    external_degrees = (
        symmetrize_pairs(edges)
        .join(duplicate_groups.selectExpr("key AS other", "n_copies"), "other")
        .groupBy(col("key").alias("original"))
        .agg(expr("sum(n_copies) AS n_outside"))
    )
    return (
        join_aggregate(duplicate_groups, external_degrees, "original", "left")
        .join(clusters.withColumnRenamed("node", "key"), "key")
        .selectExpr(
            "key",
            "component AS cluster_id",
            "size AS cluster_size",
            "n_copies - 1 + coalesce(n_outside, 0) AS n_links",
        )
    )


def find_same_name_listings(businesses: DataFrame) -> DataFrame:
    """Return ``(name, city, key, size)`` for listings that share a name and city.

    Matching ignores case and leading or trailing spaces.
    """
    listings = businesses.selectExpr(
        "business_id AS key",
        *(f"lower(trim({column})) AS {column}" for column in _LISTING_MATCH_KEY),
    ).filter("name != '' AND city != ''")
    duplicate_counts = (
        listings.groupBy(*_LISTING_MATCH_KEY)
        .agg(expr("count(*) AS size"))
        .filter("size > 1")
    )
    return join_aggregate(listings, duplicate_counts, _LISTING_MATCH_KEY)


def find_same_name_pairs(businesses: DataFrame) -> DataFrame:
    """Return ``(key_1, key_2)`` for each pair matched by :func:`find_same_name_listings`."""
    listings = find_same_name_listings(businesses)
    left, right = (
        add_column_suffix(listings, side, (*_LISTING_MATCH_KEY, "size"))
        for side in (1, 2)
    )
    pairs = tiled_join(left, right, on=_LISTING_MATCH_KEY, size="size", salt="key_2")
    return pairs.filter("key_1 < key_2").select(*KEY_PAIR)


def compute_same_name_overlap(businesses: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the user overlap of each same-name pair. Duplicate listings have high overlap."""
    return compare_sets(materialize(find_same_name_pairs(businesses)), sets).selectExpr(
        *KEY_PAIR,
        "n_shared",
        "size_1 - n_shared AS n_only_1",
        "size_2 - n_shared AS n_only_2",
        "similarity",
        "n_shared > 0 AND n_shared = least(size_1, size_2) AS is_nested",
    )


def _rank_deduplicated(
    sets: DataFrame, n: int, rank_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Run a top-``n`` search that breaks ties by lowest key, skipping redundant duplicate sets.

    Only the first ``n`` of a group of identical sets can appear in any neighbor list, and all later
    ones have the same neighbors. ``rank_fn`` receives the remaining sets and the sizes of all sets.
    """
    representatives = stand_ins(sets, n + 1)
    redundant_keys = materialize(
        representatives.filter("key != stand_in").select("key")
    )
    top_n = rank_fn(
        sets.join(redundant_keys, "key", "anti"), representatives.select("key", "size")
    )
    return join_aggregate(
        representatives, top_n.withColumnRenamed("key", "stand_in"), "stand_in"
    )
