"""Top-N retrieval from a factor model, using norm-based pruning to avoid scoring every business.

A score is bounded by the product of the two vector norms, so each city's businesses are ranked by
norm. A first pass scores the top few to get a score threshold per user. A second pass scans only as
deep as a business could still reach that threshold (after Teflioudi, Gemulla and Mykytiuk 2015).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, sqrt

from footfall.functions.ratings import dot_product
from footfall.operators.profiles import infer_home_cities
from footfall.operators.recommend.factors import FactorModel
from footfall.plans.joins import join_aggregate, explode_range
from footfall.plans.ordering import top_per_group, with_group_row_number
from footfall.plans.staging import materialize
from footfall.sources.schemas import PAIR_KEY

# Extra candidates scored in the first pass, beyond the minimum needed to fill a top-N list.
FIRST_LOOK = 20
# Number of buckets in a city's norm lookup table per doubling of the search depth.
_STEPS_PER_DOUBLING = 4


def recommend_in_home_city(
    model: FactorModel, ratings: DataFrame, businesses: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` open businesses each user has not rated in their most-rated city."""
    rank = model.settings.rank
    ranked_businesses = _rank_by_vector_norm(model, businesses)
    users = materialize(
        infer_home_cities(ratings, businesses).join(model.side("user"), "user_id")
    )

    def retrieve_top_n(search_depths: DataFrame) -> DataFrame:
        score = dot_product("user_factors", "business_factors", rank).alias("score")
        scored = (
            explode_range(
                search_depths.select("user_id", "city", "user_factors", "depth"),
                "depth",
                "place",
            )
            .join(ranked_businesses, ["city", "place"])
            .select("user_id", "city", "business_id", score)
            .join(ratings, PAIR_KEY, "anti")
        )
        return top_per_group(scored, ["user_id"], [desc("score"), "business_id"], n)

    initial_depth = col("n_in_city") + n + FIRST_LOOK
    thresholds = retrieve_top_n(users.withColumn("depth", initial_depth)).filter(
        f"position = {n}"
    )
    norm_buckets = (
        ranked_businesses.groupBy(
            "city", expr(f"floor({_STEPS_PER_DOUBLING} * log2(place))")
        )
        .agg(expr("struct(max(length) AS length, max(place) AS depth) AS step"))
        .groupBy("city")
        .agg(expr("collect_list(step) AS steps"))
    )
    # A user without a threshold has fewer than n candidates, all scored in the first pass.
    max_depth_expr = (
        "array_max(filter(steps, step -> step.length * length >= score - 1e-9).depth)"
    )
    search_depths = (
        join_aggregate(
            users.join(thresholds.select("user_id", "score"), "user_id", "left"),
            norm_buckets,
            "city",
        )
        .withColumn("length", sqrt(dot_product("user_factors", "user_factors", rank)))
        .withColumn("depth", coalesce(expr(max_depth_expr), initial_depth))
    )
    return retrieve_top_n(search_depths).select(
        "user_id", "position", "city", "business_id", "score"
    )


def _rank_by_vector_norm(model: FactorModel, businesses: DataFrame) -> DataFrame:
    norm = sqrt(
        dot_product("business_factors", "business_factors", model.settings.rank)
    )
    open_businesses = (
        businesses.filter("is_open = 1 AND city IS NOT NULL")
        .join(model.side("business"), "business_id")
        .select("city", "business_id", "business_factors", norm.alias("length"))
    )
    sort_order = [desc("length"), "business_id"]
    return materialize(
        with_group_row_number(open_businesses, ["city"], sort_order, "place")
    )
