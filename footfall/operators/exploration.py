"""Exact counts and summary statistics for reviews and the user-business pair tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, desc, explode, expr, lit

from footfall.functions.reviews import (
    explode_entity_ids,
    finite_or_null,
    build_review_aggregates,
)
from footfall.plans.ordering import with_row_number
from footfall.plans.staging import union_all
from footfall.sources.schemas import PAIR_KEY

TOP_N = 20


def count_reviews_by(reviews: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n_reviews)`` for every non-null value of column ``key``."""
    return (
        reviews.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(expr("count(*) AS n_reviews"))
    )


def collect_top_counts(counts: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """Return one row with the ``n`` highest counts in array ``top``, breaking ties by lower key."""
    ranked = expr(f"""
        transform(array_sort(collect_list(struct(-n_reviews AS fewer, {key}))),
                  entry -> struct(entry.{key} AS {key}, -entry.fewer AS n_reviews))
        """)
    return counts.orderBy(desc("n_reviews"), key).limit(n).agg(ranked.alias("top"))


def summarize_reviews(reviews: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return a single-row summary of the reviews.

    Includes the useful and five-star review counts, the maximum text length, and the distinct count
    and top ``n`` of both users and businesses.
    """
    summaries = [reviews.agg(*build_review_aggregates()).drop("n_reviews")]
    for entity in ("user", "business"):
        counts = count_reviews_by(reviews, f"{entity}_id")
        # Reference n_reviews so that both branches reuse the same shuffle.
        summaries.append(counts.agg(expr(f"count_if(n_reviews > 0) AS n_{entity}")))
        summaries.append(
            collect_top_counts(counts, f"{entity}_id", n).toDF(f"top{n}_{entity}")
        )
    combined, *remaining = summaries
    for summary in remaining:
        combined = combined.unionByName(summary, allowMissingColumns=True)
    return combined.selectExpr(
        *(f"first({name}, true) AS {name}" for name in combined.columns)
    )


def compute_user_activity(reviews: DataFrame) -> DataFrame:
    """Rank users by review count, with their distinct businesses, useful reviews and mean stars."""
    user_stats = (
        reviews.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_reviews"),
            expr("count(DISTINCT business_id) AS n_businesses"),
            expr("count_if(useful > 0) AS n_useful"),
            avg(finite_or_null("stars")).alias("mean_stars"),
        )
    )
    ranked = with_row_number(user_stats, [desc("n_reviews"), "user_id"])
    return ranked.select("user_id", "position", *user_stats.columns[1:])


def compute_business_stats(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compare computed review metrics with the listed values for each business in either table."""
    review_stats = (
        reviews.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            expr("count(*) AS n_reviews"),
            expr("count(DISTINCT user_id) AS n_users"),
            avg(finite_or_null("stars")).alias("mean_stars"),
        )
    )
    listings = businesses.selectExpr(
        "business_id", "true AS is_listed", "stars", "review_count"
    )
    return review_stats.join(listings, "business_id", "full").selectExpr(
        "business_id",
        "coalesce(is_listed, false) AS is_listed",
        "coalesce(n_reviews, 0) AS n_reviews",
        "coalesce(n_users, 0) AS n_users",
        "mean_stars",
        "double(stars) AS listed_stars",
        "coalesce(n_reviews, 0) - review_count AS count_gap",
    )


def summarize_states(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return review metrics and the most active user for every non-null state.

    Reviews are pre-aggregated per user and per business within each state, so a large state reaches
    the final aggregation as partial sums and distinct counts do not need the raw rows.
    """
    states = businesses.filter("state IS NOT NULL").select("business_id", "state")
    projected_reviews = reviews.selectExpr(
        *PAIR_KEY, "useful", "stars", "length(text) AS n_characters"
    )
    entity_stats = (
        projected_reviews.join(states, "business_id")
        .select("*", explode_entity_ids())
        .groupBy("state", "kind", "id")
        .agg(*build_review_aggregates("n_characters"))
    )
    return entity_stats.groupBy("state").agg(
        *(
            expr(f"sum({name}) FILTER (WHERE kind = 'business') AS {name}")
            for name in ("n_reviews", "n_review_useful", "n_review_5_star")
        ),
        expr("max(n_characters) AS n_characters"),
        expr("count(id) FILTER (WHERE kind = 'user') AS n_user"),
        expr("count(id) FILTER (WHERE kind = 'business') AS n_business"),
        expr(
            "min_by(id, struct(-n_reviews, id)) FILTER (WHERE kind = 'user' AND id IS NOT NULL)"
        ).alias("top_user_id"),
    )


def audit_pairs(tables: Mapping[str, DataFrame], businesses: DataFrame) -> DataFrame:
    """Return one audit row per table: null ids, duplicates, unlisted businesses and key skew."""
    all_pairs = union_all(
        table.select(lit(name).alias("table_name"), *PAIR_KEY)
        for name, table in tables.items()
    )
    has_both_ids = "user_id IS NOT NULL AND business_id IS NOT NULL"
    listings = businesses.selectExpr(
        "'business' AS kind", "business_id AS id", "true AS is_listed"
    )
    key_exprs = (f"IF({has_both_ids}, {key}, NULL) AS {key}" for key in PAIR_KEY)
    entity_stats = (
        all_pairs.selectExpr("table_name", *key_exprs)
        .groupBy("table_name", *PAIR_KEY)
        .agg(expr("count(*) AS n_rows"))
        .select("table_name", "n_rows", explode_entity_ids())
        .groupBy("table_name", "kind", "id")
        .agg(expr("sum(n_rows) AS n_rows"), expr("count(*) AS n_pairs"))
        .join(listings, ["kind", "id"], "left")
    )
    is_user = "kind = 'user' AND id IS NOT NULL"
    is_business = "kind = 'business' AND id IS NOT NULL"
    metrics = {
        "n_rows": "sum(n_rows) FILTER (WHERE kind = 'user')",
        "n_null_id": "sum(n_rows) FILTER (WHERE kind = 'user' AND id IS NULL)",
        "n_pairs": f"sum(n_pairs) FILTER (WHERE {is_user})",
        "n_repeats": f"sum(n_rows - n_pairs) FILTER (WHERE {is_user})",
        "n_users": f"count_if({is_user})",
        "n_businesses": f"count_if({is_business})",
        "n_unlisted": f"count_if({is_business} AND is_listed IS NULL)",
        "max_business_rows": f"max(n_rows) FILTER (WHERE {is_business})",
        "max_basket": f"max(n_pairs) FILTER (WHERE {is_user})",
    }
    # Add a placeholder row per table so that empty tables still produce a row of zeros.
    table_names = businesses.sparkSession.range(1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    return (
        entity_stats.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *(
                expr(f"coalesce({metric}, 0) AS {name}")
                for name, metric in metrics.items()
            )
        )
    )
