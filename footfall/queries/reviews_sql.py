"""Plain SQL equivalents of the queries in :mod:`.reviews`."""

from footfall.queries.reviews import PAIR_TABLES

STATE_POSITION = (
    "row_number() OVER (ORDER BY sum(stars) / count(*) DESC, state NULLS LAST)::INT"
)

_REVIEWS_WITH_STATE = (
    "(SELECT r.*, state FROM reviews r JOIN businesses USING (business_id))"
)


def _top_twenty_sql(key: str) -> str:
    return f"""
        SELECT coalesce(list({{'{key}': {key}, 'n_reviews': n}} ORDER BY n DESC, {key}), [])
        FROM (SELECT {key}, count(*) AS n FROM reviews WHERE {key} IS NOT NULL
              GROUP BY ALL ORDER BY n DESC, {key} LIMIT 20)
    """


def _audit_sql(table: str) -> str:
    non_null_rows = (
        f"(FROM {table} WHERE user_id IS NOT NULL AND business_id IS NOT NULL)"
    )
    return f"""
        SELECT '{table}' AS table_name,
               (SELECT count(*) FROM {table}) AS n_rows,
               (SELECT count(*) FROM {table}) - count(*) AS n_null_id,
               count(DISTINCT (user_id, business_id)) AS n_pairs,
               count(*) - n_pairs AS n_repeats,
               count(DISTINCT user_id) AS n_users,
               count(DISTINCT business_id) AS n_businesses,
               (SELECT count(DISTINCT business_id)
                FROM {non_null_rows} ANTI JOIN businesses USING (business_id)) AS n_unlisted,
               (SELECT coalesce(max(n), 0) FROM (
                    SELECT count(*) AS n FROM {non_null_rows} GROUP BY business_id
               )) AS max_business_rows,
               (SELECT coalesce(max(n), 0) FROM (
                    SELECT count(DISTINCT business_id) AS n FROM {non_null_rows} GROUP BY user_id
               )) AS max_basket
        FROM {non_null_rows}
    """


REVIEW_EXPLORATION_REPORT = f"""
    SELECT count(*) FILTER (useful > 0) AS n_review_useful,
           count(*) FILTER (stars = 5) AS n_review_5_star,
           max(length(text))::INT AS n_characters,
           count(DISTINCT user_id) AS n_user,
           ({_top_twenty_sql("user_id")}) AS top20_user,
           count(DISTINCT business_id) AS n_business,
           ({_top_twenty_sql("business_id")}) AS top20_business
    FROM reviews
"""

STATE_STARS_RANKING = f"""
    SELECT {STATE_POSITION} AS position, state, avg(stars) AS stars
    FROM {_REVIEWS_WITH_STATE} WHERE isfinite(stars) GROUP BY state
"""

CATEGORY_STARS_RANKING = """
    WITH labels AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses)
    SELECT category,
           row_number() OVER (ORDER BY sum(stars) / count(*) DESC, category)::INT AS position,
           count(DISTINCT business_id) AS n_businesses, count(*) AS n_reviews, avg(stars) AS stars
    FROM reviews JOIN labels USING (business_id)
    WHERE isfinite(stars) AND category IS NOT NULL GROUP BY category
"""

TOP_BUSINESSES_PER_STATE = """
    SELECT state, (row_number() OVER by_reviews)::INT AS position,
           business_id, name, count(*) AS n_reviews
    FROM reviews JOIN businesses USING (business_id)
    GROUP BY state, business_id, name
    WINDOW by_reviews AS (PARTITION BY state ORDER BY count(*) DESC, business_id)
    QUALIFY position <= 20
"""

USER_REVIEW_ACTIVITY = """
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS position,
           count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
           count(*) FILTER (useful > 0) AS n_useful,
           avg(stars) FILTER (isfinite(stars)) AS mean_stars
    FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

BUSINESS_REVIEW_STATS = """
    SELECT business_id, b.business_id IS NOT NULL AS is_listed,
           count(review_id) AS n_reviews, count(DISTINCT user_id) AS n_users,
           avg(r.stars) FILTER (isfinite(r.stars)) AS mean_stars,
           b.stars::DOUBLE AS listed_stars, count(review_id) - any_value(review_count) AS count_gap
    FROM reviews r FULL JOIN businesses b USING (business_id)
    WHERE business_id IS NOT NULL GROUP BY ALL
"""

STATE_REVIEW_SUMMARY = f"""
    SELECT state, count(*) AS n_reviews, count(*) FILTER (useful > 0) AS n_review_useful,
           count(*) FILTER (stars = 5) AS n_review_5_star, max(length(text))::INT AS n_characters,
           count(DISTINCT user_id) AS n_user, count(DISTINCT business_id) AS n_business,
           (SELECT user_id FROM {_REVIEWS_WITH_STATE} other
            WHERE other.state = own.state AND user_id IS NOT NULL
            GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1) AS top_user_id
    FROM {_REVIEWS_WITH_STATE} own WHERE state IS NOT NULL GROUP BY state
"""

INPUT_QUALITY_AUDIT = " UNION ALL ".join(map(_audit_sql, PAIR_TABLES))
