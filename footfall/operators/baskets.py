"""Market baskets, stored as distinct non-null ``(basket, item)`` rows to avoid oversized rows."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    expr,
    monotonically_increasing_id,
)

from footfall.functions.reviews import normalize_state_code
from footfall.operators.rankings import explode_categories
from footfall.plans.grouping import build_numbered_groups
from footfall.plans.joins import join_aggregate
from footfall.plans.staging import materialize
from footfall.sources.schemas import PAIR_KEY

# (basket, item) columns per case: 1 groups businesses by user, 2 groups users by business.
BASKET_COLUMNS_BY_CASE = {1: ("user_id", "business_id"), 2: ("business_id", "user_id")}
# Allowed probability that an itemset's sampled relative support falls outside the error bound.
_FAILURE_PROB_PER_ITEMSET = 1e-9


def deduplicate_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs, dropping rows with a null id."""
    non_null_pairs = df.filter("user_id IS NOT NULL AND business_id IS NOT NULL")
    return non_null_pairs.select(*PAIR_KEY).distinct()


def build_baskets(pairs: DataFrame, case: int = 1) -> DataFrame:
    """Build baskets from user-business pairs. ``case`` selects the basket and item columns."""
    if case not in BASKET_COLUMNS_BY_CASE:
        raise ValueError(f"unknown case {case!r}: 1 mines businesses and 2 mines users")
    basket_col, item_col = BASKET_COLUMNS_BY_CASE[case]
    return deduplicate_pairs(pairs).selectExpr(
        f"{basket_col} AS basket", f"{item_col} AS item"
    )


def filter_by_group_size(df: DataFrame, key: str, size_threshold: int) -> DataFrame:
    """Keep rows whose non-null ``key`` occurs strictly more than ``size_threshold`` times."""
    qualifying_keys = (
        df.groupBy(key).count().filter(f"count > {size_threshold}").select(key)
    )
    return join_aggregate(df, qualifying_keys, key, "semi")


def build_large_baskets(
    pairs: DataFrame, size_threshold: int, numbered: bool = False
) -> DataFrame:
    """Build baskets for users with strictly more than ``size_threshold`` distinct businesses.

    :param numbered: use numeric basket ids, which are cheaper to shuffle than user ids. The result
        is then not materialized and is meant to feed directly into the next shuffle.
    """
    pairs = pairs.dropna(subset=PAIR_KEY)
    groups = build_numbered_groups(
        pairs, ["user_id"], "business_id", size_threshold + 1, read_once=numbered
    )
    return groups.select("number" if numbered else "user_id", "business_id").toDF(
        "basket", "item"
    )


def collect_basket_items(baskets: DataFrame) -> DataFrame:
    """Aggregate baskets into ``(basket, size, items)`` rows for output, with items sorted."""
    return baskets.groupBy("basket").agg(
        expr("int(count(*)) AS size"), expr("sort_array(collect_list(item)) AS items")
    )


def get_pairs_by_state(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct ``(state, user_id, business_id)`` of the listed businesses that name a state."""
    pairs_with_state = deduplicate_pairs(pairs).join(_states(businesses), "business_id")
    return pairs_with_state.select("state", *PAIR_KEY)


def index_business_listings(businesses: DataFrame) -> DataFrame:
    """Return materialized ``(item, state, key)``, with a surrogate key per business and state."""
    listings = _states(businesses).distinct().withColumnRenamed("business_id", "item")
    return materialize(listings.withColumn("key", monotonically_increasing_id()))


def build_large_state_baskets(
    pairs: DataFrame, listings: DataFrame, size_threshold: int
) -> DataFrame:
    """Build one numbered basket per user and state, as ``(state, basket, item)`` rows.

    Items are the surrogate keys from :func:`index_business_listings`. Users are prefiltered with
    :func:`build_large_baskets`, since a per-state basket can only exceed ``size_threshold`` if the
    user's overall basket does.
    """
    state_items = build_large_baskets(pairs, size_threshold, numbered=True).join(
        listings, "item"
    )
    state_items = materialize(state_items.select("state", "basket", "key"))
    groups = build_numbered_groups(
        state_items, ["basket", "state"], "key", size_threshold + 1
    )
    return groups.selectExpr("state", "number AS basket", "key AS item")


def build_category_baskets(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build one basket per user from the categories of the businesses they reviewed."""
    review_categories = reviews.filter("user_id IS NOT NULL").join(
        explode_categories(businesses), "business_id"
    )
    return review_categories.selectExpr(
        "user_id AS basket", "category AS item"
    ).distinct()


def count_baskets(baskets: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return baskets.select("basket").distinct().count()


def sample_baskets(
    df: DataFrame, key: str, to_baskets: Callable[[DataFrame], DataFrame], error: float
) -> DataFrame:
    """Sample baskets by key hash to estimate any itemset's relative support to within ``error``.

    The sample size comes from Hoeffding's bound and is independent of the input size, so
    ``to_baskets`` processes only a fraction of a large input. Small inputs are used in full.
    """
    min_sample_size = math.log(2 / _FAILURE_PROB_PER_ITEMSET) / (2 * error**2)
    hash_fraction = expr(f"pmod(xxhash64({key}), {1 << 40}) / {1 << 40}")
    sample_rate = (
        1.2 * min_sample_size / max(df.agg(approx_count_distinct(key)).first()[0], 1)
    )
    while True:
        sample = materialize(to_baskets(df.filter(hash_fraction < sample_rate)))
        # Some keys may produce no basket, so check the actual sample size.
        if sample_rate >= 1 or count_baskets(sample) >= min_sample_size:
            return sample
        sample_rate *= 2


def find_containing_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return ``(items, basket)`` for each distinct, non-empty itemset and basket containing it.

    Only baskets with the itemset's rarest item are candidates, so a frequent item costs one lookup
    per candidate rather than a scan of all its baskets.
    """
    return _match_itemsets_to_baskets(itemsets, baskets, _count_item_supports(baskets))


def count_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``support``, the number of baskets containing all of a row's sorted, distinct ``items``.

    Support is computed once for duplicate itemsets, and is null for an empty itemset.
    """
    item_supports = _count_item_supports(baskets)
    multi_item_sets = itemsets.filter("size(items) > 1").select("items").distinct()
    supports = (
        _match_itemsets_to_baskets(multi_item_sets, baskets, item_supports)
        .groupBy("items")
        .agg(expr("count(*) AS support"))
        .unionByName(item_supports.selectExpr("array(item) AS items", "support"))
    )
    with_support = itemsets.join(supports, "items", "left")
    return with_support.withColumn(
        "support", expr("IF(size(items) > 0, coalesce(support, 0), NULL)")
    )


def normalize_watched_sets(watched_sets: DataFrame) -> DataFrame:
    """Return ``(set_id, items)`` with each watched set's distinct non-null business ids, sorted."""
    return watched_sets.selectExpr(
        "set_id",
        "sort_array(array_distinct(array_compact(coalesce(business_ids, array())))) AS items",
    )


def filter_to_itemset_items(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep the rows of ``baskets`` whose item occurs in at least one itemset."""
    return join_aggregate(
        baskets,
        itemsets.selectExpr("explode(items) AS item").distinct(),
        "item",
        "semi",
    )


def _states(businesses: DataFrame) -> DataFrame:
    return businesses.select(
        "business_id", normalize_state_code().alias("state")
    ).dropna()


def _count_item_supports(baskets: DataFrame) -> DataFrame:
    return materialize(baskets.groupBy("item").agg(expr("count(*) AS support")))


def _match_itemsets_to_baskets(
    itemsets: DataFrame, baskets: DataFrame, item_supports: DataFrame
) -> DataFrame:
    itemsets_with_rarest = materialize(
        itemsets.selectExpr("items", "explode(items) AS item")
        .join(item_supports, "item", "left")
        .groupBy("items")
        .agg(expr("min_by(item, struct(coalesce(support, 0), item)) AS rarest"))
        .withColumn("itemset", monotonically_increasing_id())
    )
    matches = (
        itemsets_with_rarest.join(
            baskets.selectExpr("basket", "item AS rarest"), "rarest"
        )
        .selectExpr(
            "itemset", "basket", "size(items) AS size", "explode(items) AS item"
        )
        .join(baskets, ["basket", "item"], "semi")
        .groupBy("itemset", "basket", "size")
        .count()
        .filter("count = size")
    )
    return matches.join(itemsets_with_rarest, "itemset").select("items", "basket")
