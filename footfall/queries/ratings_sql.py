"""Plain SQL equivalents of the queries in :mod:`.ratings`."""

from footfall.queries.similarity_sql import overlaps_sql


def _clean_ratings_sql(table: str) -> str:
    return f"""
        SELECT user_id, business_id, max(stars) AS stars FROM {table}
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL
    """


_PEARSON = """
    CASE WHEN min(a.stars) < max(a.stars) AND min(b.stars) < max(b.stars)
         THEN round(corr(a.stars, b.stars), 9) END
"""

_RATINGS_CTE = f"""
    WITH training AS MATERIALIZED (
        SELECT *, avg(stars) OVER (PARTITION BY user_id) AS user_mean,
               avg(stars) OVER (PARTITION BY business_id) AS business_mean,
               stars - user_mean AS deviation
        FROM ({_clean_ratings_sql("ratings_train")})
    ), asked AS MATERIALIZED (
        FROM ({_clean_ratings_sql("ratings_val")})
        LEFT JOIN (SELECT user_id, user_mean, count(*) AS n_user
                   FROM training GROUP BY ALL) USING (user_id)
        LEFT JOIN (SELECT business_id, business_mean, count(*) AS n_business
                   FROM training GROUP BY ALL) USING (business_id)
        LEFT JOIN (SELECT user_id, business_id, stars AS own_stars
                   FROM training) USING (user_id, business_id)
    ), user_weights AS (
        SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS n_corated,
               sqrt(sum(a.deviation ** 2) * sum(b.deviation ** 2)) AS divisor,
               coalesce(round(sum(a.deviation * b.deviation) / nullif(divisor, 0), 9), 0) AS weight
        FROM training a JOIN training b USING (business_id) GROUP BY a.user_id, b.user_id
    ), item_weights AS (
        SELECT a.business_id, b.business_id AS other_id, count(*) AS n_corated, {_PEARSON} AS weight
        FROM training a JOIN training b USING (user_id)
        WHERE a.business_id != b.business_id GROUP BY ALL
    )
"""

_USER_NEIGHBOURS_CTE = f"""
    {_RATINGS_CTE}, raters AS (
        SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                                     ORDER BY weight DESC, round(deviation, 9) DESC, neighbour_id
               )::INT AS position
        FROM (
            SELECT user_id, business_id, neighbour_id, coalesce(weight, 0) AS weight, deviation
            FROM asked
            JOIN (SELECT business_id, user_id AS neighbour_id, deviation FROM training)
                USING (business_id)
            LEFT JOIN user_weights USING (user_id, neighbour_id)
        )
    )
"""

_ITEM_NEIGHBOURS_CTE = f"""
    {_RATINGS_CTE}, corated AS (
        SELECT asked.user_id, asked.business_id, b.business_id AS other_id,
               true AS is_corated, {_PEARSON} AS correlation
        FROM asked
        JOIN training a ON a.business_id = asked.business_id AND a.user_id != asked.user_id
        JOIN training b ON b.user_id = a.user_id
        SEMI JOIN training own ON own.user_id = asked.user_id AND own.business_id = b.business_id
        GROUP BY ALL
    ), rated AS (
        SELECT user_id, business_id, other_stars, other_mean, coalesce(correlation, 0) AS weight,
               is_corated AND correlation IS NULL AS is_undefined,
               row_number() OVER (PARTITION BY user_id, business_id
                                  ORDER BY coalesce(correlation, 0) DESC, other_id) AS position
        FROM asked
        JOIN (SELECT user_id, business_id AS other_id, stars AS other_stars,
                     business_mean AS other_mean FROM training) USING (user_id)
        LEFT JOIN corated USING (user_id, business_id, other_id)
        WHERE other_id != business_id
    ), bases AS (
        SELECT asked.user_id, business_id, avg(other.stars) AS base
        FROM asked JOIN training other USING (business_id)
        WHERE other.user_id != asked.user_id GROUP BY ALL
    )
"""


def _weighted_mean_sql(neighbours: str, value_expr: str, condition: str) -> str:
    """Build SQL adding ``shift`` to ``asked``: the weighted mean over the filtered neighbours."""
    return f"""
        asked LEFT JOIN (
            SELECT user_id, business_id,
                   sum(weight * ({value_expr})) / nullif(sum(abs(weight)), 0) AS shift
            FROM {neighbours} WHERE {condition} GROUP BY ALL
        ) USING (user_id, business_id)
    """


def _error_metrics_sql(method: str, predictions_sql: str) -> str:
    return f"""
        SELECT '{method}' AS method, count(*) AS n_pairs,
               sqrt(avg((prediction - stars) ** 2)) AS rmse, avg(abs(prediction - stars)) AS mae,
               count(*) FILTER (round(abs(prediction - stars), 6) >= 2) AS n_far
        FROM ({predictions_sql})
    """


DENSE_ID_DICTIONARY = """
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS dense_id,
           bool_or(is_training) AS in_training
    FROM (
        SELECT unnest(['user', 'business']) AS kind, unnest([user_id, business_id]) AS id, *
        FROM (SELECT *, true AS is_training FROM ratings_train
              UNION ALL SELECT *, false FROM ratings_val)
    )
    WHERE id IS NOT NULL GROUP BY kind, id
"""

RATING_DEVIATIONS = (
    f"{_RATINGS_CTE} SELECT * REPLACE (round(deviation, 9) AS deviation) FROM training"
)

COLD_START_SPLIT = f"""
    {_RATINGS_CTE}
    SELECT user_id, business_id,
           CASE WHEN own_stars IS NOT NULL THEN 'seen'
                WHEN n_user IS NULL AND n_business IS NULL THEN 'both_new'
                WHEN n_user IS NULL THEN 'new_user'
                WHEN n_business IS NULL THEN 'new_business' ELSE 'warm' END AS kind,
           coalesce(n_user, 0) AS n_user_ratings, coalesce(n_business, 0) AS n_business_ratings
    FROM asked
"""

MEAN_BASELINE_RMSE = f"""
    {_RATINGS_CTE}, segments AS (
        SELECT *, (SELECT avg(stars) FROM training) AS global_mean,
               unnest(['all', if(n_user > 0 AND n_business > 0, 'warm', 'cold')]) AS segment
        FROM asked
    ), errors AS (
        SELECT segment, unnest(['constant', 'global_mean', 'user_mean', 'business_mean']) AS method,
               unnest([3, global_mean, user_mean, business_mean]) AS estimate, stars
        FROM segments
    )
    SELECT method, segment, count(*) AS n_pairs,
           sqrt(avg((coalesce(estimate, 3) - stars) ** 2)) AS rmse,
           avg(abs(coalesce(estimate, 3) - stars)) AS mae
    FROM errors GROUP BY ALL
"""

USER_USER_WEIGHTS = f"""
    {_RATINGS_CTE}
    SELECT user_id AS user_id_1, neighbour_id AS user_id_2, n_corated, weight
    FROM user_weights WHERE user_id < neighbour_id AND n_corated >= 3
"""

ITEM_ITEM_WEIGHTS = f"""
    {_RATINGS_CTE}
    SELECT business_id AS business_id_1, other_id AS business_id_2, n_corated, weight
    FROM item_weights WHERE business_id < other_id AND n_corated >= 2
"""

USER_CF_PREDICTIONS = f"""
    {_USER_NEIGHBOURS_CTE}
    SELECT user_id, business_id, stars,
           CASE WHEN own_stars IS NULL AND n_user > 0 AND n_business > 0
                THEN greatest(1, least(5, user_mean + coalesce(shift, 0)))
                ELSE coalesce(own_stars, user_mean, business_mean, 3) END AS prediction
    FROM {_weighted_mean_sql("raters", "deviation", "position <= 30")}
"""

USER_CF_ALL_NEIGHBOURS = f"""
    {_USER_NEIGHBOURS_CTE}
    SELECT user_id, business_id, stars,
           CASE WHEN n_user > 0 AND n_business > 0 THEN round(user_mean + coalesce(shift, 0), 9)
                ELSE 3 END AS prediction
    FROM {_weighted_mean_sql("raters", "deviation", "true")}
"""

USER_CF_NEIGHBOURS = f"""
    {_USER_NEIGHBOURS_CTE}
    SELECT user_id, business_id, position, neighbour_id, weight, round(deviation, 9) AS deviation
    FROM raters ANTI JOIN training USING (user_id, business_id) WHERE position <= 30 AND weight > 0
"""

_DEFINED_ITEM_NEIGHBOURS = (
    "rated ANTI JOIN (FROM rated WHERE is_undefined) USING (user_id, business_id)"
)
ITEM_CF_PREDICTIONS = f"""
    {_ITEM_NEIGHBOURS_CTE}
    SELECT user_id, business_id, stars,
           CASE WHEN n_user > 0 AND n_business > 0
                THEN round(coalesce(base, 0) + coalesce(shift, 0), 9) ELSE 3 END AS prediction
    FROM {_weighted_mean_sql(_DEFINED_ITEM_NEIGHBOURS, "other_stars", "position <= 5")}
    LEFT JOIN bases USING (user_id, business_id)
"""

ITEM_CF_CENTRED_PREDICTIONS = f"""
    {_ITEM_NEIGHBOURS_CTE}
    SELECT user_id, business_id, stars,
           CASE WHEN n_user > 0 AND base IS NOT NULL
                THEN greatest(1, least(5, base + coalesce(shift, 0))) ELSE 3 END AS prediction
    FROM {_weighted_mean_sql("rated", "other_stars - other_mean", "position <= 5")}
    LEFT JOIN bases USING (user_id, business_id)
"""

ITEM_CF_SIMILAR_NEIGHBOURS = f"""
    {_RATINGS_CTE}, neighbours AS (
        SELECT user_id, key_1 AS business_id, count(*) AS n,
               sum(similarity * stars) / sum(similarity) AS estimate
        FROM {overlaps_sql("training")} JOIN training ON business_id = key_2
        WHERE similarity >= 0.5 GROUP BY user_id, key_1
    )
    SELECT user_id, business_id, stars, coalesce(n, 0) AS n_neighbours,
           coalesce(estimate, business_mean, user_mean, 3) AS prediction
    FROM asked LEFT JOIN neighbours USING (user_id, business_id)
"""

ITEM_CF_TOP_RECOMMENDATIONS = f"""
    {_RATINGS_CTE}, neighbours AS (
        FROM item_weights WHERE n_corated >= 3 AND weight > 0
        QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, other_id) <= 5
    ), scores AS (
        SELECT user_id, other_id AS business_id, round(sum(weight * stars), 9) AS score
        FROM training JOIN neighbours USING (business_id) GROUP BY user_id, other_id
    )
    SELECT user_id, (row_number() OVER by_score)::INT AS position, business_id, score
    FROM scores ANTI JOIN training USING (user_id, business_id)
    WINDOW by_score AS (PARTITION BY user_id ORDER BY score DESC, business_id)
    QUALIFY position <= 10
"""

RECOMMENDATION_RANKING_REPORT = f"""
    WITH rated AS MATERIALIZED ({_clean_ratings_sql("ratings_train")}), likes AS MATERIALIZED (
        SELECT user_id, business_id
        FROM ({_clean_ratings_sql("ratings_val")})
        ANTI JOIN rated USING (user_id, business_id) SEMI JOIN rated AS own USING (user_id)
        WHERE stars >= 4
    ), judged AS (
        SELECT user_id, count(*) AS n_liked FROM likes GROUP BY user_id
    ), lists AS MATERIALIZED (
        SELECT 'item_cf' AS method, user_id, position, business_id
        FROM ({ITEM_CF_TOP_RECOMMENDATIONS}) SEMI JOIN judged USING (user_id)
        UNION ALL
        SELECT 'popular', user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY n DESC, business_id) AS position,
               business_id
        FROM (FROM judged, (SELECT business_id, count(*) AS n FROM rated GROUP BY business_id))
        ANTI JOIN rated USING (user_id, business_id) QUALIFY position <= 10
    ), hits AS (
        SELECT method, user_id, count(*) AS n_hits, sum(1 / log2(position + 1)) AS gain
        FROM lists JOIN likes USING (user_id, business_id) GROUP BY ALL
    ), methods AS (
        SELECT unnest(['item_cf', 'popular']) AS method
    )
    SELECT method, count(user_id) AS n_users,
           avg(coalesce(n_hits, 0) / 10) FILTER (n_liked > 0) AS precision_at_10,
           avg(coalesce(n_hits, 0) / n_liked) AS recall_at_10,
           avg(coalesce(gain, 0)
               / list_sum([1 / log2(n + 2) FOR n IN range(least(n_liked, 10))]))
               FILTER (n_liked > 0) AS ndcg_at_10,
           (SELECT count(DISTINCT business_id) FROM lists WHERE lists.method = methods.method)
               AS n_businesses
    FROM methods LEFT JOIN judged ON true LEFT JOIN hits USING (method, user_id) GROUP BY method
"""

CF_ERROR_REPORT = " UNION ALL ".join(
    [
        _error_metrics_sql("user_cf_predictions", USER_CF_PREDICTIONS),
        _error_metrics_sql("user_cf_all_neighbours", USER_CF_ALL_NEIGHBOURS),
        _error_metrics_sql("item_cf_predictions", ITEM_CF_PREDICTIONS),
        _error_metrics_sql("item_cf_centred_predictions", ITEM_CF_CENTRED_PREDICTIONS),
    ]
)
