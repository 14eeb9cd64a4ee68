"""Plain SQL equivalents of the queries in :mod:`.itemsets`."""

from footfall.queries.deliveries_sql import RATING_CSV_INGEST


def _baskets_sql(
    table: str, basket: str = "user_id", item: str = "business_id", scope: str = "0"
) -> str:
    return f"""
        SELECT DISTINCT {scope} AS scope, {basket} AS basket, {item} AS item FROM {table}
        WHERE {basket} IS NOT NULL AND {item} IS NOT NULL AND {scope} IS NOT NULL
    """


def _large_baskets_sql(baskets_query: str) -> str:
    return f"FROM ({baskets_query}) QUALIFY count(*) OVER (PARTITION BY scope, basket) > 70"


def _frequent_itemsets_cte(baskets_query: str, support_predicate: str) -> str:
    """Build the ``baskets`` CTE and the ``frequent`` CTE, which lists each itemset's baskets.

    ``support_predicate`` may reference ``support`` and the basket counts ``n_scope`` and ``n_all``.
    """
    return f"""
        WITH RECURSIVE baskets AS MATERIALIZED (
            SELECT *, count(DISTINCT basket) OVER (PARTITION BY scope) AS n_scope,
                   count(DISTINCT basket) OVER () AS n_all
            FROM ({baskets_query})
        ), frequent AS (
            SELECT scope, n_scope, n_all,
                   [item] AS items, list(basket) AS cover, count(*) AS support
            FROM baskets GROUP BY scope, n_scope, n_all, item HAVING {support_predicate}
            UNION ALL
            SELECT scope, n_scope, n_all,
                   list_append(prefix, item), list(basket), count(*) AS support
            FROM (SELECT scope, items AS prefix, unnest(cover) AS basket FROM frequent)
            JOIN baskets USING (scope, basket)
            WHERE item > prefix[-1]
            GROUP BY scope, n_scope, n_all, prefix, item HAVING {support_predicate}
        )
    """


_ITEMSET_COLUMNS = "array_to_string(items, ',') AS itemset, len(items)::INT AS size"
_SMALL_ITEMSETS_CTE = _frequent_itemsets_cte(
    _baskets_sql("basket_pairs"), "support >= 7"
)
_LARGE_ITEMSETS_CTE = _frequent_itemsets_cte(
    _large_baskets_sql(_baskets_sql("visits")), "support >= 50"
)
_RULES_CTE = f"""
    {_SMALL_ITEMSETS_CTE}, rules AS (
        SELECT rest.items, rest.cover, consequent, whole.support,
               whole.support / rest.support AS confidence,
               confidence / (single.support / single.n_all) AS lift
        FROM (SELECT items, support, unnest(items) AS consequent FROM frequent) whole
        JOIN frequent rest ON rest.items = [item FOR item IN whole.items IF item != consequent]
        JOIN frequent single ON single.items = [consequent]
        WHERE 2 * whole.support >= rest.support
    )
"""

FREQUENT_BUSINESS_SETS = (
    f"{_SMALL_ITEMSETS_CTE} SELECT {_ITEMSET_COLUMNS}, support FROM frequent"
)

FREQUENT_USER_SETS = f"""
    {_frequent_itemsets_cte(_baskets_sql("basket_pairs", "business_id", "user_id"), "support >= 7")}
    SELECT {_ITEMSET_COLUMNS}, support FROM frequent
"""

FREQUENT_SETS_LARGE_BASKETS = (
    f"{_LARGE_ITEMSETS_CTE} SELECT {_ITEMSET_COLUMNS}, support FROM frequent"
)

_ALL_VISITS = (
    f"(FROM visits UNION ALL SELECT user_id, business_id FROM ({RATING_CSV_INGEST}))"
)
FREQUENT_SET_REFRESH = f"""
    {_frequent_itemsets_cte(_large_baskets_sql(_baskets_sql(_ALL_VISITS)), "support >= 50")}, earlier AS (
        SELECT basket, list(item) AS held FROM ({_large_baskets_sql(_baskets_sql("visits"))}) GROUP BY basket
    )
    SELECT {_ITEMSET_COLUMNS}, count(*) FILTER (list_has_all(held, items)) AS support_before,
           count(*) AS support_after,
           CASE WHEN support_before < 50 THEN 'added'
                WHEN support_before < support_after THEN 'grown' ELSE 'kept' END AS change
    FROM (SELECT items, unnest(cover) AS basket FROM frequent) LEFT JOIN earlier USING (basket)
    GROUP BY items
"""

_STATE_BASKETS = _baskets_sql(
    "visits JOIN businesses USING (business_id)",
    scope="nullif(upper(trim(state, ' ')), '')",
)
FREQUENT_SETS_PER_STATE = f"""
    {_frequent_itemsets_cte(_large_baskets_sql(_STATE_BASKETS), "support >= 50")}
    SELECT scope AS state, {_ITEMSET_COLUMNS}, support FROM frequent
"""

LARGE_USER_BASKETS = f"""
    SELECT basket AS user_id, count(*)::INT AS size, list(item ORDER BY item) AS business_ids
    FROM ({_large_baskets_sql(_baskets_sql("visits"))}) GROUP BY basket
"""

_CHUNKED_BASKETS = f"""
    SELECT dense_rank() OVER (ORDER BY basket) % 2 AS scope, basket, item
    FROM ({_baskets_sql("basket_pairs")})
"""
SON_CANDIDATE_ITEMSETS = f"""
    {_frequent_itemsets_cte(_CHUNKED_BASKETS, "support * n_all >= 7 * n_scope")},
    candidates AS (SELECT items, count(*)::INT AS n_chunks FROM frequent GROUP BY items),
    contained AS (
        SELECT items, n_chunks, basket
        FROM (SELECT *, unnest(items) AS item FROM candidates) JOIN baskets USING (item)
        GROUP BY items, n_chunks, basket HAVING count(*) = len(items)
    )
    SELECT {_ITEMSET_COLUMNS}, n_chunks, count(*) AS support, count(*) >= 7 AS is_frequent
    FROM contained GROUP BY items, n_chunks
"""

WATCHED_SET_SUPPORT = f"""
    WITH watched AS (
        SELECT set_id, list_distinct(coalesce(business_ids, [])) AS items FROM watched_sets
    ), contained AS (
        SELECT set_id, basket
        FROM (SELECT set_id, len(items) AS size, unnest(items) AS item FROM watched)
        JOIN ({_baskets_sql("visits")}) USING (item)
        GROUP BY set_id, basket, size HAVING count(*) = size
    )
    SELECT set_id, len(items)::INT AS size, CASE WHEN size > 0 THEN count(basket) END AS support,
           count(basket) >= 50 AS is_frequent
    FROM watched LEFT JOIN contained USING (set_id) GROUP BY set_id, items
"""

ITEMSET_SUPPORT_SWEEP = f"""
    {_LARGE_ITEMSETS_CTE}
    SELECT min_support, len(items)::INT AS size, count(*) AS n_itemsets,
           len(list_distinct(flatten(list(items)))) AS n_businesses, max(support) AS max_support
    FROM frequent JOIN (SELECT unnest([50, 60, 75, 100]) AS min_support) ON support >= min_support
    GROUP BY ALL
"""

CLOSED_MAXIMAL_ITEMSETS = f"""
    {_LARGE_ITEMSETS_CTE}, compared AS (
        SELECT own.items, own.support, max(other.support) AS best_superset
        FROM frequent own
        LEFT JOIN (SELECT items, support, unnest(items) AS item FROM frequent) other
          ON other.item = own.items[1]
         AND len(other.items) > len(own.items) AND list_has_all(other.items, own.items)
        GROUP BY ALL
    )
    SELECT {_ITEMSET_COLUMNS}, support, best_superset IS NULL AS is_maximal
    FROM compared WHERE best_superset IS DISTINCT FROM support
"""

ASSOCIATION_RULES = f"""
    {_RULES_CTE}
    SELECT array_to_string(items, ',') AS antecedent, consequent, support, confidence, lift
    FROM rules
"""

RULE_RECOMMENDATIONS = f"""
    {_RULES_CTE}, suggestions AS (
        SELECT basket, item, max(confidence) AS confidence, count(*) AS n_rules
        FROM (SELECT unnest(cover) AS basket, consequent AS item, confidence FROM rules)
        ANTI JOIN baskets USING (basket, item) GROUP BY ALL
    )
    SELECT basket AS user_id,
           row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, item)::INT AS position,
           item AS business_id, confidence, n_rules
    FROM suggestions QUALIFY position <= 5
"""

_USER_CATEGORIES = """
    (SELECT user_id, unnest(categories) AS name FROM reviews JOIN businesses USING (business_id))
"""
FREQUENT_CATEGORY_SETS = f"""
    {_frequent_itemsets_cte(_baskets_sql(_USER_CATEGORIES, item="name"), "20 * support >= n_all")}
    SELECT array_to_string(items, '|') AS itemset, len(items)::INT AS size, support,
           support / n_all AS share
    FROM frequent
"""
