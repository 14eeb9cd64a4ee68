"""Frequent itemset mining, producing ``(items, support)`` rows with sorted ``items``.

Mining is level-wise (Apriori; Agrawal and Srikant 1994). Each itemset is extended from its least
frequent item, so a very frequent item is never a prefix. Between levels, each basket is projected
onto its *tail*: the items that can still extend a frequent prefix. Identical tails are merged into
one weighted row. Items are encoded as numeric keys, and only the frequent itemsets are decoded.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    explode,
    expr,
    lit,
    size,
)

from footfall.operators.baskets import (
    count_baskets,
    count_support,
    filter_by_group_size,
)
from footfall.operators.overlap import overlap_pairs, add_column_suffix
from footfall.plans.grouping import Loads, build_numbered_groups
from footfall.plans.joins import join_aggregate, repartition_across_cores
from footfall.plans.ordering import with_row_number
from footfall.plans.staging import materialize, union_all

# Count all remaining levels in one pass when the row count is within either this multiple of a
# single level's or the fixed row limit (where another pass is not worth its overhead), provided
# no tail is too long to enumerate its subsets.
FINAL_PASS_MAX_COST_RATIO = 4
FINAL_PASS_MAX_ROWS = 300_000
FINAL_PASS_MAX_TAIL_LENGTH = 16


def frequent_itemsets(
    baskets: DataFrame,
    min_support: int,
    scope: Sequence[str] = (),
    loads: Loads | None = None,
) -> DataFrame:
    """Return all itemsets, of any size, that occur in at least ``min_support`` baskets.

    :param scope: columns that partition the baskets into groups mined independently in one run.
        Each basket must belong to exactly one group.
    :param loads: load statistics for ``item`` and ``scope``. If given, ``baskets`` is scanned only
        once.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    frequent_rows = build_numbered_groups(
        baskets, ["item", *scope], "basket", min_support, loads
    )
    frequent_items = frequent_rows.selectExpr(
        *scope, "item", "size AS support", "number AS key"
    )
    frequent_items = materialize(frequent_items.distinct())
    # The baskets containing each frequent item. An item has a different key in each scope group.
    covers = frequent_rows.selectExpr("number AS key", "basket AS member")
    pairs = _find_frequent_pairs(frequent_items, covers, min_support)
    levels = [pairs.selectExpr("array(rarer, other) AS items", "support")]
    tails = _build_initial_tails(pairs, covers)
    while not _can_finish_in_one_pass(tails):
        level, tails = _mine_next_level(tails, min_support)
        levels.append(level)
    levels.append(_mine_remaining_levels(tails, min_support))
    singletons = frequent_items.selectExpr(*scope, "array(item) AS items", "support")
    return singletons.unionByName(
        decode_itemsets(union_all(levels), frequent_items.drop("support"), scope)
    )


def decode_itemsets(
    itemsets: DataFrame, item_lookup: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Map the keys in each itemset back to items using ``item_lookup``, ``(key, item, *scope)``."""
    return (
        itemsets.selectExpr("items AS keys", "support", "explode(items) AS key")
        .join(item_lookup, "key")
        .groupBy(*scope, "keys", "support")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .select(*scope, "items", "support")
    )


def mine_by_relative_support(
    baskets: DataFrame, min_relative_support: Fraction
) -> DataFrame:
    """Return ``(items, support, share)`` for itemsets in at least the given fraction of baskets."""
    n_baskets = max(count_baskets(baskets), 1)
    itemsets = frequent_itemsets(baskets, ceil(min_relative_support * n_baskets))
    return itemsets.withColumn("share", col("support") / n_baskets)


def find_son_candidates(
    baskets: DataFrame, min_support: int, n_chunks: int
) -> DataFrame:
    """Run SON (Savasere, Omiecinski and Navathe 1995) and return ``(items, n_chunks, support)``.

    Sorted baskets are assigned to chunks round-robin. The first pass finds the itemsets that reach
    the proportionally scaled ``min_support`` in any chunk, and the second counts their support over
    all baskets. Thresholds are compared as integers, so no itemset is lost to rounding.
    """
    numbered_baskets = with_row_number(baskets.select("basket").distinct(), ["basket"])
    n_baskets = max(numbered_baskets.count(), 1)
    chunk_thresholds = [
        ceil(Fraction(min_support * len(range(chunk, n_baskets, n_chunks)), n_baskets))
        for chunk in range(min(n_chunks, n_baskets))
    ]
    chunks = numbered_baskets.selectExpr(
        "basket", f"int((position - 1) % {n_chunks}) AS chunk"
    )
    local_itemsets = frequent_itemsets(
        baskets.join(chunks, "basket"), min(chunk_thresholds), ["chunk"]
    )
    candidates = (
        local_itemsets.filter(col("support") >= lit(chunk_thresholds)[col("chunk")])
        .groupBy("items")
        .agg(expr("int(count(*)) AS n_chunks"))
    )
    return count_support(materialize(candidates), baskets)


def leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Return ``(rest, item, support)`` for each item removed from an itemset of two or more items."""
    return (
        itemsets.filter("size(items) > 1")
        .withColumn("item", explode("items"))
        .selectExpr("array_remove(items, item) AS rest", "item", "support")
    )


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no superset with equal support.

    ``is_maximal`` flags those with no frequent superset at all.
    """
    supersets = leave_one_out_subsets(itemsets).groupBy(col("rest").alias("items"))
    return (
        itemsets.join(
            supersets.agg(expr("max(support) AS best_superset")), "items", "left"
        )
        .filter("NOT best_superset <=> support")
        .selectExpr("items", "support", "best_superset IS NULL AS is_maximal")
    )


def sweep_support_thresholds(
    baskets: DataFrame, thresholds: Sequence[int], loads: Loads | None = None
) -> DataFrame:
    """Count the frequent itemsets and their distinct items per support threshold and itemset size."""
    return (
        frequent_itemsets(baskets, min(thresholds), loads=loads)
        .withColumn("min_support", explode(lit(list(thresholds))))
        .filter("support >= min_support")
        .selectExpr("*", "size(items) AS size", "posexplode(items) AS (place, item)")
        .groupBy("min_support", "size")
        .agg(
            expr("count_if(place = 0) AS n_itemsets"),
            expr("count(DISTINCT item) AS n_items"),
            expr("max(support) AS max_support"),
        )
    )


def format_itemsets(itemsets: DataFrame, separator: str = ",") -> DataFrame:
    """Replace the ``items`` array with a delimited ``itemset`` string and a ``size`` column."""
    items_index = itemsets.columns.index("items")
    return itemsets.select(
        *itemsets.columns[:items_index],
        array_join("items", separator).alias("itemset"),
        size("items").alias("size"),
        *itemsets.columns[items_index + 1 :],
    )


def sort_itemsets(itemsets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add a ``size`` column and sort by ``scope``, then size, then items."""
    return itemsets.selectExpr("size(items) AS size", "*").orderBy(
        *scope, "size", "items"
    )


def _find_frequent_pairs(
    frequent_items: DataFrame, covers: DataFrame, min_support: int
) -> DataFrame:
    """Find frequent pairs with the overlap join, which avoids exploding an item's largest baskets."""
    sort_keys = frequent_items.selectExpr("key", "struct(support, key) AS entry")
    return materialize(
        overlap_pairs(covers, min_support)
        .join(add_column_suffix(sort_keys, 1), "key_1")
        .join(add_column_suffix(sort_keys, 2), "key_2")
        .selectExpr(
            "least(entry_1, entry_2).key AS rarer",
            "greatest(entry_1, entry_2).key AS other",
            "n_shared AS support",
        )
    )


def _build_initial_tails(pairs: DataFrame, covers: DataFrame) -> DataFrame:
    """Build the tail of each single-item prefix in each basket that contains it.

    The tail holds the basket's more frequent items that form a frequent pair with the prefix. An
    item with only one such extension cannot prefix a larger itemset, so its baskets are skipped.
    """
    extensions = (
        filter_by_group_size(pairs, "rarer", 1)
        .selectExpr("stack(2, rarer, other, other, NULL) AS (key, other)")
        .groupBy("key")
        .agg(expr("collect_list(other) AS others"))
    )
    item_rows = join_aggregate(covers, extensions, "key")
    loads = Loads.of(covers, ["member"])
    if not loads.hot_slots:
        # Partition by basket so that looking up extensions needs no additional shuffle.
        item_rows = item_rows.repartition(loads.n_tasks, "member")
    tails = (
        item_rows.selectExpr(
            "member", "key AS rarer", "explode(array_append(others, key)) AS key"
        )
        .withColumn("is_held", expr("any(key = rarer) OVER (PARTITION BY member, key)"))
        .filter("is_held AND key != rarer")
        .groupBy("rarer", "member")
        .agg(expr("sort_array(collect_list(key)) AS tail"))
    )
    return _merge_tails(
        tails.selectExpr("array(rarer) AS prefix", "tail", "1L AS weight")
    )


def _merge_tails(tails: DataFrame) -> DataFrame:
    """Merge identical tails of each prefix, summing their weights.

    Single-item tails are dropped because each tail item has already been counted with its prefix.
    """
    grouped_tails = tails.filter("size(tail) > 1").groupBy("prefix", "tail")
    return materialize(grouped_tails.agg(expr("sum(weight) AS weight")))


def _can_finish_in_one_pass(tails: DataFrame) -> bool:
    max_tail_length, final_pass_rows, next_level_rows = tails.selectExpr(
        "max(size(tail))", "sum(pow(2, size(tail)))", "sum(pow(size(tail), 2) / 2)"
    ).first()
    if max_tail_length is None:
        return True
    return max_tail_length <= FINAL_PASS_MAX_TAIL_LENGTH and final_pass_rows <= max(
        FINAL_PASS_MAX_ROWS, FINAL_PASS_MAX_COST_RATIO * next_level_rows
    )


def _mine_next_level(tails: DataFrame, min_support: int) -> tuple[DataFrame, DataFrame]:
    """Extend each prefix by each tail item; return the next level's frequent itemsets and tails."""
    extended = tails.selectExpr("*", "posexplode(tail) AS (place, item)").selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(tail, place + 2, size(tail)) AS tail",
        "weight",
    )
    level = materialize(
        extended.withColumn("item", explode("tail"))
        .groupBy("prefix", "item")
        .agg(expr("sum(weight) AS support"))
        .filter(f"support >= {min_support}")
    )
    extensions = level.groupBy("prefix").agg(expr("collect_list(item) AS extensions"))
    pruned = join_aggregate(
        extended, extensions.filter("size(extensions) > 1"), "prefix"
    )
    return (
        level.selectExpr("array_append(prefix, item) AS items", "support"),
        _merge_tails(pruned.withColumn("tail", array_intersect("tail", "extensions"))),
    )


def _mine_remaining_levels(tails: DataFrame, min_support: int) -> DataFrame:
    """Mine all remaining levels by counting each prefix with every tail subset of size two or more."""
    itemset_expr = "concat(prefix, filter(tail, (item, place) -> getbit(choice, place) = 1)) AS items"
    return (
        repartition_across_cores(tails, "prefix", "tail")
        .withColumn(
            "choice", expr("explode(sequence(3, shiftleft(1, size(tail)) - 1))")
        )
        .filter("bit_count(choice) > 1")
        .selectExpr(itemset_expr, "weight")
        .groupBy("items")
        .agg(expr("sum(weight) AS support"))
        .filter(f"support >= {min_support}")
    )
