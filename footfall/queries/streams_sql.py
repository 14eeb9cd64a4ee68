"""Plain SQL equivalents of the final results of the queries in :mod:`.streams`."""

from footfall.queries.deliveries_sql import VALID_RATING_LINES, VALID_REVIEW_LINES
from footfall.queries.graph_sql import USER_OVERLAP_EDGES
from footfall.queries.itemsets_sql import WATCHED_SET_SUPPORT
from footfall.queries.reviews_sql import STATE_POSITION
from footfall.queries.similarity_sql import EXACT_SIMILAR_BUSINESSES

STREAM_REVIEW_TOTALS = """
    SELECT CASE WHEN strftime(try_cast(date[:10] AS DATE), '%Y-%m-%d') = date[:10] THEN date[:7]
                ELSE 'unknown' END AS month,
           count(*) AS n_reviews, count(*) FILTER (useful > 0) AS n_review_useful,
           count(*) FILTER (stars = 5) AS n_review_5_star, max(length(text))::INT AS n_characters
    FROM reviews GROUP BY ALL
"""

STREAM_TOP_REVIEWED = """
    SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, id)::INT AS position,
           id, count(*) AS n_reviews
    FROM (SELECT unnest(['user', 'business']) AS kind, unnest([user_id, business_id]) AS id
          FROM reviews)
    WHERE id IS NOT NULL GROUP BY kind, id QUALIFY position <= 20
"""

STREAM_STATE_RANKING = f"""
    SELECT {STATE_POSITION} AS position, state, count(*) AS n_reviews, avg(stars) AS stars
    FROM (SELECT DISTINCT review_id, r.stars, state
          FROM reviews r JOIN businesses USING (business_id))
    WHERE isfinite(stars) GROUP BY state
"""

STREAM_REVIEW_LANDING = f"""
    SELECT min(line_id) AS line_id, review_id, user_id, business_id, stars, date,
           count(*) AS n_deliveries
    FROM {VALID_REVIEW_LINES} GROUP BY line, review_id, user_id, business_id, stars, date
"""

STREAM_BUSINESS_MEANS = f"""
    SELECT business_id, count(*) AS n_users, avg(stars) AS mean_stars,
           sum(n_lines - 1)::BIGINT AS n_replaced
    FROM (SELECT user_id, business_id, arg_max(stars, line_id) AS stars, count(*) AS n_lines
          FROM {VALID_RATING_LINES} GROUP BY ALL)
    GROUP BY business_id
"""

STREAM_WATCHED_SETS = (
    f"SELECT set_id, size, support FROM ({WATCHED_SET_SUPPORT}) WHERE is_frequent"
)

STREAM_SIMILAR_BUSINESSES = f"""
    SELECT business_id_1, business_id_2, similarity FROM ({EXACT_SIMILAR_BUSINESSES})
"""

STREAM_OVERLAP_EDGES = f"SELECT user_id_1, user_id_2 FROM ({USER_OVERLAP_EDGES})"
