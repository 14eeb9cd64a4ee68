"""Plain SQL equivalents of the queries in :mod:`.similarity`."""

from footfall.queries.deliveries_sql import VALID_RATING_LINES


def _sets_sql(table: str, key: str = "business_id", member: str = "user_id") -> str:
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY key) AS size
        FROM (SELECT DISTINCT {key} AS key, {member} AS member FROM {table}
              WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
    )"""


def overlaps_sql(table: str, key: str = "business_id", member: str = "user_id") -> str:
    """Build SQL for the Jaccard similarity of every pair of overlapping sets, in both orders."""
    return f"""(
        SELECT a.key AS key_1, b.key AS key_2, a.size AS size_1, b.size AS size_2,
               count(*) AS n_shared, a.size + b.size - count(*) AS n_either,
               n_shared / n_either AS similarity
        FROM {_sets_sql(table, key, member)} a JOIN {_sets_sql(table, key, member)} b USING (member)
        WHERE a.key != b.key GROUP BY a.key, b.key, a.size, b.size
    )"""


EXACT_SIMILAR_BUSINESSES = f"""
    SELECT key_1 AS business_id_1, key_2 AS business_id_2, n_shared, n_either, similarity
    FROM {overlaps_sql("ratings_train")} WHERE key_1 < key_2 AND 2 * n_shared >= n_either
"""

SIMILAR_USERS = f"""
    SELECT key_1 AS user_id_1, key_2 AS user_id_2, n_shared, similarity
    FROM {overlaps_sql("interactions", "user_id", "business_id")}
    WHERE key_1 < key_2 AND least(size_1, size_2) >= 3 AND 2 * n_shared >= n_either
"""

NEAREST_BUSINESSES = f"""
    SELECT key_1 AS business_id,
           row_number() OVER (PARTITION BY key_1 ORDER BY similarity DESC, key_2)::INT AS position,
           key_2 AS other_id, n_shared, similarity
    FROM {overlaps_sql("ratings_train")} WHERE n_shared >= 2 QUALIFY position <= 5
"""

ALSO_VISITED = f"""
    SELECT key_1 AS business_id,
           row_number() OVER (PARTITION BY key_1 ORDER BY n_shared DESC, key_2)::INT AS position,
           key_2 AS other_id, n_shared, n_shared / size_1 AS share
    FROM {overlaps_sql("visits")} QUALIFY position <= 5
"""

_ALL_RATINGS = f"(FROM ratings_train UNION ALL BY NAME FROM {VALID_RATING_LINES})"
SIMILAR_PAIR_CHANGES = f"""
    SELECT key_1 AS business_id_1, key_2 AS business_id_2,
           coalesce(earlier.similarity, 0) AS similarity_before,
           later.similarity AS similarity_after,
           CASE WHEN similarity_before < 0.5 THEN 'added'
                WHEN similarity_after < 0.5 THEN 'removed' ELSE 'changed' END AS change
    FROM {overlaps_sql(_ALL_RATINGS)} later
    LEFT JOIN {overlaps_sql("ratings_train")} earlier USING (key_1, key_2)
    WHERE key_1 < key_2 AND similarity_before != similarity_after
      AND greatest(similarity_before, similarity_after) >= 0.5
"""

SIMILAR_BUSINESS_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM {overlaps_sql("ratings_train")} WHERE similarity >= 0.5),
    reached AS (
        SELECT key_1 AS business_id, key_1 AS other FROM links
        UNION SELECT business_id, key_2 FROM reached JOIN links ON other = key_1
    )
    SELECT business_id, min(other) AS cluster_id, count(*) AS cluster_size,
           (SELECT count(*) FROM links WHERE key_1 = business_id) AS n_links
    FROM reached GROUP BY business_id
"""

DUPLICATE_LISTING_OVERLAP = f"""
    WITH listings AS (
        SELECT business_id, lower(trim(name, ' ')) AS name, lower(trim(city, ' ')) AS city,
               coalesce(list(member) FILTER (member IS NOT NULL), []) AS audience
        FROM businesses LEFT JOIN {_sets_sql("ratings_train")} ON key = business_id GROUP BY ALL
    )
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2,
           len(list_intersect(a.audience, b.audience)) AS n_shared,
           len(a.audience) - n_shared AS n_only_1, len(b.audience) - n_shared AS n_only_2,
           n_shared / nullif(n_shared + n_only_1 + n_only_2, 0) AS similarity,
           n_shared > 0 AND least(n_only_1, n_only_2) = 0 AS is_nested
    FROM listings a JOIN listings b USING (name, city)
    WHERE a.business_id < b.business_id AND name != '' AND city != ''
"""

DOUBLE_LISTING_MERGE = f"""
    WITH RECURSIVE rated AS MATERIALIZED (
        SELECT user_id, business_id, max(stars) AS stars FROM ratings_train
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL
    ), listings AS (
        SELECT business_id, lower(trim(name, ' ')) AS name, lower(trim(city, ' ')) AS city
        FROM businesses
    ), doubles AS MATERIALIZED (
        SELECT key_1, key_2 FROM listings a JOIN listings b USING (name, city)
        JOIN {overlaps_sql("rated")} ON key_1 = a.business_id AND key_2 = b.business_id
        WHERE similarity >= 0.5 AND name != '' AND city != ''
    ), reached AS (
        SELECT business_id AS member, count(*) AS n_ratings, business_id FROM rated GROUP BY ALL
        UNION SELECT member, n_ratings, key_2 FROM reached JOIN doubles ON business_id = key_1
    ), survivors AS (
        SELECT business_id, first(member ORDER BY n_ratings DESC, member) AS survivor
        FROM reached GROUP BY business_id
    )
    SELECT user_id, survivor AS business_id, max(stars) AS stars,
           list(rated.business_id ORDER BY rated.business_id) AS source_ids
    FROM rated JOIN survivors USING (business_id) GROUP BY user_id, survivor
"""
