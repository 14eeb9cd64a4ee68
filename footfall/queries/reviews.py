"""Exploratory analysis and ranking queries for reviews."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.reports import sketch_reviews
from footfall.operators import exploration, rankings, sketches
from footfall.plans.staging import new_scratch_path
from footfall.sources.readers import load_table, load_tables, table_path

PAIR_TABLES = (
    "reviews",
    "visits",
    "basket_pairs",
    "interactions",
    "ratings_train",
    "ratings_val",
)


def review_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the reviews in one row, with the top 20 users and businesses by review count."""
    return exploration.summarize_reviews(load_table(spark, folder, "reviews"))


def state_stars_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by the mean star rating across all reviews of their businesses."""
    return rankings.state_ranking(*load_tables(spark, folder, "reviews", "businesses"))


def category_stars_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank business categories by the mean star rating of their reviews."""
    return rankings.rank_categories(
        *load_tables(spark, folder, "reviews", "businesses")
    )


def top_businesses_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most reviewed businesses in each state."""
    return rankings.most_reviewed_per_state(
        *load_tables(spark, folder, "reviews", "businesses")
    )


def user_review_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all users by review count, with distinct businesses, useful reviews and mean stars."""
    return exploration.compute_user_activity(load_table(spark, folder, "reviews"))


def business_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each business's review statistics with the values in the businesses table."""
    return exploration.compute_business_stats(
        *load_tables(spark, folder, "reviews", "businesses")
    )


def state_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review summary statistics for each state."""
    return exploration.summarize_states(
        *load_tables(spark, folder, "reviews", "businesses")
    )


def input_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each user-business table for null IDs, duplicates, unlisted businesses and skew."""
    tables = {name: load_table(spark, folder, name) for name in PAIR_TABLES}
    return exploration.audit_pairs(tables, load_table(spark, folder, "businesses"))


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users and businesses by month, by year and overall.

    The estimates are computed from persisted monthly sketches.
    """
    return sketch_reviews(
        spark, table_path(folder, "reviews"), new_scratch_path(spark, "sketches")
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the users and businesses that each account for at least 0.5% of all reviews."""
    return sketches.find_heavy_hitters(load_table(spark, folder, "reviews"))


def approx_basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate size quantiles of user and business visit baskets, for tuning itemset mining."""
    return sketches.basket_size_quantiles(load_table(spark, folder, "visits"))
