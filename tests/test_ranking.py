"""Tests for recommendation ranking metrics against hand-computed values."""

from math import log2

from footfall.operators.recommend.ranking import (
    recommend_most_rated,
    get_relevant_pairs,
    evaluate_rankings,
)
from footfall.plans.staging import materialize
from footfall.sources.schemas import PAIR, RATING
from tests.support import assert_rows_equal

RANKED_LIST_SCHEMA = "user_id string, position int, business_id string"


def test_relevant_pairs_include_only_unseen_positive_ratings_from_known_users(table):
    train_df = table([("u", "a", 1.0), ("v", "a", 5.0)], RATING)
    val_df = table(
        [("u", "a", 5.0), ("u", "b", 4.0), ("v", "b", 3.5), ("w", "a", 5.0)], RATING
    )
    assert_rows_equal(get_relevant_pairs(train_df, val_df), [("u", "b")])


def test_user_without_recommendations_scores_zero(table):
    relevant_df = table(
        [*(("u", business) for business in "abcd"), ("v", "a"), ("unserved", "a")], PAIR
    )
    rankings = {"u": "axbc", "v": "ya", "unjudged": "z"}
    rows = [
        (user, n + 1, business)
        for user in rankings
        for n, business in enumerate(rankings[user])
    ]
    metrics_df = evaluate_rankings(
        {
            "some": table(rows, RANKED_LIST_SCHEMA),
            "none": table([], RANKED_LIST_SCHEMA),
        },
        relevant_df,
        n=3,
    )
    ndcg_sum = (1 + 1 / 2) / (1 + 1 / log2(3) + 1 / 2) + 1 / log2(3)
    assert metrics_df.columns[2:5] == ["precision_at_3", "recall_at_3", "ndcg_at_3"]
    assert_rows_equal(
        metrics_df,
        [
            ("some", 3, 1 / 3, (2 / 4 + 1) / 3, ndcg_sum / 3, 4),
            ("none", 3, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_recommend_most_rated_excludes_rated_businesses_without_full_cross_join(spark):
    # Each user rates the business with their own ID and 'landmark'. User 0 rates all but the last two.
    ids_expr = "IF(id = 0, sequence(-1L, 99997), array(-1L, id))"
    rated_df = spark.range(100_000).selectExpr(
        "string(id) AS user_id", f"explode({ids_expr}) AS place"
    )
    business_expr = (
        "IF(place < 0, 'landmark', format_string('%05d', place)) AS business_id"
    )
    train_df = materialize(rated_df.selectExpr("user_id", business_expr))
    rankings_df = materialize(recommend_most_rated(train_df, train_df, n=3))
    assert rankings_df.count() == 3 * 100_000 - 1
    sorted_rows = (
        rankings_df.filter("user_id IN ('0', '1')")
        .orderBy("user_id", "position")
        .collect()
    )
    assert [row.business_id for row in sorted_rows] == [
        "99998",
        "99999",
        "00002",
        "00003",
        "00004",
    ]
