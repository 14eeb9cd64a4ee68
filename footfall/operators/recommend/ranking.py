"""Ranking metrics for top-N recommendations, evaluated against held-out ratings."""

from collections.abc import Mapping
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    element_at,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from footfall.plans.joins import join_aggregate_once, explode_range
from footfall.plans.ordering import top_per_group, with_row_number
from footfall.plans.staging import materialize, union_all
from footfall.sources.schemas import PAIR_KEY

# Minimum rating for a business to count as relevant to a user.
MIN_RELEVANT_STARS = 4


def get_relevant_pairs(training: DataFrame, validation: DataFrame) -> DataFrame:
    """Return highly rated validation pairs for known users, excluding pairs seen in training."""
    relevant_pairs = validation.filter(f"stars >= {MIN_RELEVANT_STARS}").join(
        training, PAIR_KEY, "anti"
    )
    known_users = training.select("user_id").distinct()
    return join_aggregate_once(relevant_pairs, known_users, "user_id", "semi").select(
        PAIR_KEY
    )


def recommend_most_rated(training: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Return ``(user_id, position, business_id)``: the most-rated businesses a user has not rated.

    Only ``users`` with training ratings are included, and ties are broken by ascending id. A user
    with r ratings needs only the top ``n + r`` businesses as candidates, so the candidate count is
    bounded by the number of ratings plus the number of requested recommendations.
    """
    counts = training.groupBy("business_id").count()
    ranking = with_row_number(counts, [desc("count"), "business_id"], "rank")
    search_depths = (
        training.groupBy("user_id")
        .agg(expr(f"count(*) + {n} AS depth"))
        .join(users.select("user_id").distinct(), "user_id", "semi")
    )
    candidates = explode_range(search_depths, "depth", "rank").join(ranking, "rank")
    top_n = top_per_group(
        candidates.join(training, PAIR_KEY, "anti"), ["user_id"], ["rank"], n
    )
    return top_n.select("user_id", "position", "business_id")


def evaluate_rankings(
    recommendations: Mapping[str, DataFrame], relevant_pairs: DataFrame, n: int
) -> DataFrame:
    """Compute precision, recall and NDCG at ``n`` for each method's recommendations.

    Recommendations are ``(user_id, position, business_id)`` rows. Metrics are averaged over all
    ``n_users`` in ``relevant_pairs`` and are null if there are none. Users without recommendations
    score 0. ``n_businesses`` counts the distinct businesses recommended to the evaluated users.
    """
    relevant_counts = materialize(
        relevant_pairs.groupBy("user_id").agg(expr("count(*) AS n_liked"))
    )
    n_users = lit(relevant_counts.count()).cast("bigint")
    ideal_dcg_lookup = lit(
        list(accumulate(1 / log2(position + 1) for position in range(1, n + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_lookup, expr(f"int(least(n_liked, {n}))"))
    # Each metric is a sum over a user's hits, so there is no need to collect per-user lists.
    per_hit_terms = {
        "precision": lit(1 / n),
        "recall": 1 / col("n_liked"),
        "ndcg": 1 / F.log2(col("position") + 1) / ideal_dcg,
    }
    metrics = [
        try_divide(zeroifnull(F.sum(term * col("hit"))), n_users).alias(
            f"{name}_at_{n}"
        )
        for name, term in per_hit_terms.items()
    ]
    return union_all(
        df.filter(f"position <= {n}")
        .join(relevant_counts, "user_id")
        .join(relevant_pairs.withColumn("hit", lit(1)), PAIR_KEY, "left")
        .agg(
            lit(method).alias("method"),
            n_users.alias("n_users"),
            *metrics,
            count_distinct("business_id").alias("n_businesses"),
        )
        for method, df in recommendations.items()
    )
