"""User and community profiles based on the businesses they visit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from footfall.plans.ordering import top_per_group


def infer_home_cities(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``(user_id, city, n_in_city)``: each user's most common city in distinct ``pairs``."""
    pairs_with_city = pairs.join(
        businesses.select("business_id", "city").dropna(), "business_id"
    )
    counts = pairs_with_city.groupBy("user_id", "city").agg(
        expr("count(*) AS n_in_city")
    )
    return top_per_group(counts, ["user_id"], [desc("n_in_city"), "city"], 1).drop(
        "position"
    )


def top_businesses_per_community(
    members: DataFrame, pairs: DataFrame, businesses: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` businesses visited by the most members of each non-singleton community.

    :param members: ``(user_id, community_id, community_size)``
    """
    counts = (
        pairs.join(members.filter("community_size > 1"), "user_id")
        .groupBy("community_id", "community_size", "business_id")
        .agg(expr("count(*) AS n_members"))
    )
    top_n = top_per_group(
        counts, ["community_id"], [desc("n_members"), "business_id"], n
    )
    return top_n.join(
        businesses.select("business_id", "name"), "business_id", "left"
    ).selectExpr(
        "community_id",
        "position",
        "business_id",
        "name",
        "n_members",
        "n_members / community_size AS share",
    )


def collect_community_members(members: DataFrame) -> DataFrame:
    """Return ``(community_id, size, members)`` with the members sorted for output."""
    return members.groupBy("community_id").agg(
        expr("count(*) AS size"), expr("sort_array(collect_list(user_id)) AS members")
    )
