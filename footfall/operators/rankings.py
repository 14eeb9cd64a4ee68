"""Rankings of states, categories and businesses.

Reviews are pre-aggregated per business before the join to the business table, so the join handles
one row per business regardless of its review count. Means are review-weighted, not means of means.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr, isnotnull

from footfall.functions.reviews import finite_or_null
from footfall.operators.exploration import TOP_N, count_reviews_by
from footfall.plans.ordering import top_per_group, with_row_number


def aggregate_star_totals(reviews: DataFrame) -> DataFrame:
    """Return ``(business_id, n_reviews, star_sum)`` over reviews with finite stars."""
    return (
        reviews.filter(finite_or_null("stars").isNotNull() & isnotnull("business_id"))
        .groupBy("business_id")
        .agg(expr("count(*) AS n_reviews"), expr("sum(stars) AS star_sum"))
    )


def sum_by(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Group by ``group_cols`` and sum all other columns, preserving their names."""
    sums = (
        expr(f"sum({name}) AS {name}")
        for name in totals.columns
        if name not in group_cols
    )
    return totals.groupBy(*group_cols).agg(*sums)


def state_totals(business_totals: DataFrame, businesses: DataFrame) -> DataFrame:
    """Aggregate per-business totals by state. Null states form their own group."""
    totals_with_state = business_totals.join(
        businesses.select("business_id", "state"), "business_id"
    )
    return sum_by(totals_with_state.drop("business_id"), "state")


def rank_by_stars(totals: DataFrame, label_col: str) -> DataFrame:
    """Replace ``star_sum`` with mean ``stars`` and add a ``position`` rank, highest mean first."""
    means = totals.withColumn("stars", expr("star_sum / n_reviews")).drop("star_sum")
    ranked = with_row_number(means, [desc("stars"), asc_nulls_last(label_col)])
    return ranked.selectExpr("int(position) AS position", *means.columns)


def state_ranking(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank states by mean review stars, returning ``(position, state, stars)``."""
    return rank_by_stars(
        state_totals(aggregate_star_totals(reviews), businesses), "state"
    ).drop("n_reviews")


def explode_categories(businesses: DataFrame) -> DataFrame:
    """Return ``(business_id, category)`` for each distinct non-null category of a business."""
    return businesses.selectExpr(
        "business_id", "explode(array_distinct(categories)) AS category"
    ).filter("category IS NOT NULL")


def rank_categories(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank categories by mean stars. A review counts towards every category of its business."""
    totals_with_category = aggregate_star_totals(reviews).join(
        explode_categories(businesses), "business_id"
    )
    totals = totals_with_category.selectExpr(
        "category", "1L AS n_businesses", "n_reviews", "star_sum"
    )
    return rank_by_stars(sum_by(totals, "category"), "category").select(
        "category", "position", "n_businesses", "n_reviews", "stars"
    )


def most_reviewed_per_state(
    reviews: DataFrame, businesses: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` of ``businesses`` by review count in each state."""
    review_counts = count_reviews_by(reviews, "business_id").join(
        businesses, "business_id"
    )
    top_n = top_per_group(
        review_counts, ["state"], [desc("n_reviews"), "business_id"], n
    )
    return top_n.select("state", "position", "business_id", "name", "n_reviews")
