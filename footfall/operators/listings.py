"""Deduplication of business listings and their ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from footfall.operators.similarity import (
    SIMILARITY_THRESHOLD,
    find_same_name_listings,
    cluster_similar_sets,
)
from footfall.plans.joins import join_aggregate
from footfall.plans.staging import materialize
from footfall.sources.schemas import PAIR_KEY


def find_duplicate_listings(
    businesses: DataFrame, ratings: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``(business_id, survivor_id)``, mapping each duplicate to its surviving listing.

    Two listings are duplicates if they have the same name and city, and the Jaccard similarity of
    their raters is at least ``threshold``. In each connected cluster of duplicates, the listing with
    the most ratings survives, with ties broken by lowest id.

    User ids are qualified by listing name and city, so one similarity join handles all same-name
    groups without generating every pair of a chain's many branches.
    """
    member_expr = "to_json(array(name, city, user_id)) AS member"
    rater_sets = find_same_name_listings(businesses).join(
        ratings.withColumnRenamed("business_id", "key"), "key"
    )
    rater_sets = materialize(rater_sets.selectExpr("key", member_expr))
    rating_counts = rater_sets.groupBy("key").agg(expr("count(*) AS size"))
    clusters = materialize(
        cluster_similar_sets(rater_sets, threshold).join(rating_counts, "key")
    )
    survivors = clusters.groupBy("cluster_id").agg(
        expr("min(struct(-size, key)).key AS survivor")
    )
    duplicates = join_aggregate(clusters, survivors, "cluster_id").filter(
        "key != survivor"
    )
    return duplicates.selectExpr("key AS business_id", "survivor AS survivor_id")


def merge_duplicate_ratings(ratings: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the highest rating per user and surviving business, with the merged ``source_ids``."""
    return (
        ratings.join(duplicates, "business_id", "left")
        .withColumn("source_id", col("business_id"))
        .withColumn("business_id", coalesce("survivor_id", "business_id"))
        .groupBy(PAIR_KEY)
        .agg(
            expr("max(stars) AS stars"),
            expr("sort_array(collect_list(source_id)) AS source_ids"),
        )
    )
