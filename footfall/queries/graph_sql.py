"""Plain SQL equivalents of the queries in :mod:`.graph`, where SQL can express them."""

from footfall.queries.similarity_sql import overlaps_sql


def _edges_sql(table: str) -> str:
    pairs = overlaps_sql(table, "user_id", "business_id")
    return f"(SELECT key_1 AS node, key_2 AS other, n_shared FROM {pairs})"


_DIRECTED_EDGES_CTE = f"WITH RECURSIVE arcs AS MATERIALIZED (FROM {_edges_sql('interactions')} WHERE n_shared >= 7)"

# The waves CTE has one row per root and level, holding the BFS frontier and the visited nodes.
_BFS_CTE = f"""
    {_DIRECTED_EDGES_CTE}, waves AS (
        SELECT DISTINCT node AS root, 0 AS level, [node] AS wave, [node] AS seen FROM arcs
        UNION ALL
        SELECT root, level + 1, list(DISTINCT other), seen || list(DISTINCT other)
        FROM (SELECT root, level, seen, unnest(wave) AS node FROM waves) JOIN arcs USING (node)
        WHERE NOT list_contains(seen, other) GROUP BY root, level, seen
    ), levels AS MATERIALIZED (SELECT root, unnest(wave) AS node, level FROM waves),
    steps AS MATERIALIZED (
        SELECT near.root, near.node AS parent, far.node
        FROM levels near JOIN arcs USING (node)
        JOIN levels far ON far.root = near.root AND far.node = other AND far.level = near.level + 1
    ), paths AS (
        SELECT root, node, 1::DOUBLE AS n_paths FROM levels WHERE level = 0
        UNION ALL
        SELECT steps.root, steps.node, sum(n_paths)
        FROM paths JOIN steps ON steps.root = paths.root AND parent = paths.node GROUP BY ALL
    )
"""


def _betweenness_sql(weight: str) -> str:
    """Build edge betweenness SQL, splitting each node's credit among its parents by ``weight``."""
    return f"""
        {_BFS_CTE}, shares AS MATERIALIZED (
            SELECT steps.*,
                   {weight} / sum({weight}) OVER (PARTITION BY steps.root, steps.node) AS share
            FROM steps JOIN paths ON steps.root = paths.root AND parent = paths.node
        ), flows AS (
            SELECT root, node, parent, share AS flow FROM shares
            UNION ALL
            SELECT shares.root, shares.node, shares.parent, sum(flow * share)
            FROM flows JOIN shares ON shares.root = flows.root AND shares.node = flows.parent
            GROUP BY ALL
        )
        SELECT least(node, parent) AS user_id_1, greatest(node, parent) AS user_id_2,
               sum(flow) / 2 AS betweenness
        FROM flows GROUP BY ALL
    """


USER_OVERLAP_EDGES = f"""
    {_DIRECTED_EDGES_CTE} SELECT node AS user_id_1, other AS user_id_2, n_shared FROM arcs WHERE node < other
"""

USER_ADJACENCY = f"""
    {_DIRECTED_EDGES_CTE}
    SELECT node AS user_id, count(*) AS degree, list(other ORDER BY other) AS neighbours,
           (SELECT count(*) FROM arcs a JOIN arcs b USING (node)
            JOIN arcs c ON c.node = a.other AND c.other = b.other
            WHERE a.node = own.node AND a.other < b.other) AS n_triangles
    FROM arcs own GROUP BY node
"""

OVERLAP_THRESHOLD_SWEEP = f"""
    WITH RECURSIVE thresholds AS (SELECT unnest([3, 5, 7, 9]) AS threshold),
    arcs AS MATERIALIZED (FROM {_edges_sql("interactions")} JOIN thresholds ON n_shared >= threshold),
    reached AS (
        SELECT threshold, node AS root, node FROM arcs
        UNION SELECT threshold, root, other FROM reached JOIN arcs USING (threshold, node)
    ), nodes AS (
        SELECT threshold, root, min(node) AS component, count(*) AS size FROM reached GROUP BY ALL
    )
    SELECT threshold, count(root) AS n_nodes,
           (SELECT count(*) // 2 FROM arcs WHERE arcs.threshold = thresholds.threshold) AS n_edges,
           count(DISTINCT component) AS n_components, coalesce(max(size), 0) AS largest_component
    FROM thresholds LEFT JOIN nodes USING (threshold) GROUP BY threshold
"""

CONNECTED_COMPONENTS = f"""
    {_BFS_CTE}
    SELECT root AS user_id, min(node) AS component_id, count(*) AS component_size
    FROM levels GROUP BY root
"""

BFS_LEVELS = f"""
    {_BFS_CTE}
    SELECT root AS root_id, node AS user_id, level,
           coalesce(list(parent ORDER BY parent) FILTER (level > 0), []) AS parents, n_paths
    FROM levels JOIN paths USING (root, node) LEFT JOIN steps USING (root, node) GROUP BY ALL
"""

USER_CLOSENESS = f"""
    {_BFS_CTE}
    SELECT root AS user_id, count(*) - 1 AS n_reachable, sum(level)::BIGINT AS total_distance,
           max(level) AS eccentricity, n_reachable / total_distance AS closeness
    FROM levels GROUP BY root
"""

EDGE_BETWEENNESS = _betweenness_sql("1")

PATH_EDGE_BETWEENNESS = _betweenness_sql("n_paths")

TOP_EDGE_REMOVAL = f"""
    WITH RECURSIVE valued AS MATERIALIZED (
        SELECT user_id_1, user_id_2, component_id, betweenness,
               betweenness >= (1 - 1e-9) * max(betweenness) OVER component AS is_top
        FROM ({EDGE_BETWEENNESS}) JOIN ({CONNECTED_COMPONENTS}) ON user_id = user_id_1
        WINDOW component AS (PARTITION BY component_id)
    ), ends AS MATERIALIZED (
        SELECT user_id_1 AS node, user_id_2 AS other, is_top FROM valued
        UNION ALL SELECT user_id_2, user_id_1, is_top FROM valued
    ), reached AS (
        SELECT node AS root, node FROM ends WHERE is_top
        UNION SELECT root, other FROM reached JOIN ends USING (node) WHERE NOT is_top
    )
    SELECT * EXCLUDE (is_top),
           (SELECT count(*) FROM reached WHERE root = user_id_1) AS size_1,
           (SELECT count(*) FROM reached WHERE root = user_id_2) AS size_2,
           NOT EXISTS (FROM reached WHERE root = user_id_1 AND node = user_id_2) AS separates
    FROM valued WHERE is_top
"""

CITY_MODULARITY = f"""
    {_DIRECTED_EDGES_CTE}, homes AS (
        SELECT user_id, city FROM interactions JOIN businesses USING (business_id)
        WHERE city IS NOT NULL GROUP BY user_id, city
        QUALIFY 1 = row_number() OVER (
            PARTITION BY user_id ORDER BY count(DISTINCT business_id) DESC, city)
    ), cities AS (
        SELECT coalesce(own.city, '') AS city, count(DISTINCT node) AS n_users,
               count(*) FILTER (coalesce(own.city, '') = coalesce(far.city, '')) // 2 inner_edges,
               count(*) AS degree_sum
        FROM arcs
        LEFT JOIN homes own ON own.user_id = node LEFT JOIN homes far ON far.user_id = other
        GROUP BY ALL
    )
    SELECT *, sum(contribution) OVER () AS modularity
    FROM (SELECT *, 2 * inner_edges / sum(degree_sum) OVER ()
                    - (degree_sum / sum(degree_sum) OVER ()) ** 2 AS contribution FROM cities)
"""

RATER_LABEL_COMMUNITIES = f"""
    WITH RECURSIVE arcs AS MATERIALIZED (FROM {_edges_sql("ratings_train")} WHERE n_shared >= 7),
    voters AS MATERIALIZED (SELECT node, other FROM arcs UNION SELECT node, node FROM arcs),
    labels AS (
        SELECT DISTINCT 0 AS n_votes, node, node AS community_id FROM arcs
        UNION ALL
        SELECT n_votes + 1, node, arg_min(community_id, (-n, community_id))
        FROM (SELECT n_votes, voters.node, community_id, count(*) AS n
              FROM labels JOIN voters ON other = labels.node WHERE n_votes < 10 GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT node AS user_id, latest.community_id,
           count(*) OVER (PARTITION BY latest.community_id) AS community_size,
           latest.community_id = earlier.community_id AS is_settled
    FROM labels latest JOIN labels earlier USING (node)
    WHERE latest.n_votes = 10 AND earlier.n_votes = 9
"""
