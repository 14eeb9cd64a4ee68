"""Incremental maintenance of the frequent itemsets of large baskets as rows are appended.

A row becomes *eligible* for mining when it is added to a large basket, or its basket becomes large.
Support never decreases, and it increases only for itemsets that are contained in the basket of a
newly eligible row and include that row's item. Only the frequent items of those baskets are
therefore mined again.

The ``baskets`` table stores all baskets as lists of ``items``, bucketed by basket. A basket has one
row per part and per append, and its id is the minimum ``number`` of those rows. The ``covers``
table is an inverted index from each item to the ids of its large baskets, so the item ids in a
large basket are never shuffled again. The ``frequent`` table is sorted by itemset size, then items.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from footfall.operators.baskets import count_support, filter_to_itemset_items
from footfall.operators.itemsets import frequent_itemsets, sort_itemsets
from footfall.plans.grouping import Loads, collect_group_parts, with_group_totals
from footfall.plans.joins import join_aggregate, get_shuffle_partitions
from footfall.plans.ordering import with_row_number
from footfall.plans.staging import materialize
from footfall.sources.keyed import lookup
from footfall.sources.store import Commit

# Baskets added after the initial load get negative ids, with the store version above these low bits.
_SERIAL_BITS = 36


def initialize_itemsets(
    commit: Commit, baskets: DataFrame, size_threshold: int, min_support: int
) -> None:
    """Store ``baskets`` and the frequent itemsets of those with more than ``size_threshold`` items.

    ``baskets`` may contain duplicate rows.
    """
    basket_parts = _create_list_table(commit, "baskets", baskets, "basket", "item")
    large_baskets = with_group_totals(basket_parts, ["basket"]).filter(
        f"size > {size_threshold}"
    )
    eligible_rows = large_baskets.selectExpr(
        "number AS basket", "explode(items) AS item"
    )
    covers = _create_list_table(commit, "covers", eligible_rows, "item", "basket")
    candidate_rows = _explode_covers(
        covers.filter(f"is_split OR size >= {min_support}")
    )
    commit.replace(
        "frequent",
        sort_itemsets(materialize(frequent_itemsets(candidate_rows, min_support))),
    )


def update_itemsets(
    commit: Commit, batch: DataFrame, size_threshold: int, min_support: int
) -> DataFrame:
    """Append ``batch`` to the stored baskets and update the frequent itemsets.

    Returns ``(items, support_before, support_after, change)`` for every itemset that is now
    frequent. ``change`` is ``added`` (newly frequent), ``grown`` (support increased) or ``kept``
    (unchanged).
    """
    if "covers" not in commit:
        # Migrate a store that still uses the legacy layout of one row per basket and item.
        initialize_itemsets(commit, commit.read("baskets"), size_threshold, min_support)
        commit.drop("counted")
    previous_covers = commit.read("covers")
    eligible_rows = _append_basket_rows(commit, materialize(batch), size_threshold)
    new_covers = commit.append(
        "covers", _collect_lists(eligible_rows, ["item"], "basket")
    )

    affected_rows = _get_affected_item_rows(
        commit.read("covers"), new_covers, min_support
    )
    mined = frequent_itemsets(affected_rows, min_support).selectExpr(
        "*", "explode(items) AS item"
    )
    updated_itemsets = materialize(
        _semi_join_on("item", mined, new_covers).select("items", "support").distinct()
    )

    stored_itemsets = commit.read("frequent").select("items", "support")
    new_itemsets = materialize(
        updated_itemsets.join(stored_itemsets, "items", "anti").select("items")
    )
    previous_covers = _explode_covers(
        materialize(filter_to_itemset_items(previous_covers, new_itemsets))
    )
    changes = materialize(
        stored_itemsets.unionByName(count_support(new_itemsets, previous_covers))
        .withColumnRenamed("support", "support_before")
        .join(updated_itemsets, "items", "left")
        .selectExpr(
            "items",
            "support_before",
            "coalesce(support, support_before) AS support_after",
        )
    )
    current_itemsets = changes.selectExpr("items", "support_after AS support")
    commit.replace("frequent", sort_itemsets(current_itemsets))
    change_expr = f"""CASE WHEN support_before < {min_support} THEN 'added'
                      WHEN support_before < support_after THEN 'grown'
                      ELSE 'kept' END AS change"""
    return changes.selectExpr("*", change_expr)


def _append_basket_rows(
    commit: Commit, batch: DataFrame, size_threshold: int
) -> DataFrame:
    """Append the rows not yet stored and return the newly eligible rows, keyed by numeric basket id."""
    small_part_items = expr(f"IF(size <= {size_threshold}, items, NULL) AS items")
    basket_parts = lookup(
        commit, "baskets", batch, columns=["basket", "number", "size", small_part_items]
    )
    basket_parts = materialize(basket_parts)
    agg_exprs = expr("min(number) AS number"), expr("sum(size) AS n_before")
    basket_stats = materialize(basket_parts.groupBy("basket").agg(*agg_exprs))
    new_baskets = batch.select("basket").distinct().join(basket_stats, "basket", "anti")
    id_expr = f"-{commit.store.version << _SERIAL_BITS}L - position"
    basket_stats = basket_stats.union(
        with_row_number(new_baskets, ["basket"]).selectExpr("basket", id_expr, "0L")
    )
    batch = materialize(batch.join(basket_stats, "basket"))

    small_basket_rows = basket_parts.drop("number").join(
        basket_stats.filter(f"n_before <= {size_threshold}"), "basket"
    )
    small_basket_rows = materialize(
        small_basket_rows.selectExpr("number", "explode(items) AS item")
    )
    lookup_keys = _collect_lists(
        batch.filter(f"n_before > {size_threshold}"), ["item"], "number"
    )
    lookup_keys = materialize(lookup_keys.select("item", "is_split", "numbers"))
    covers = commit.read("covers", buckets=commit.buckets_of("covers", lookup_keys))
    # For a split list, use the whole cover to avoid a many-to-many join between their parts.
    lookup_keys = lookup_keys.selectExpr(
        "item", "IF(is_split, NULL, numbers) AS numbers"
    ).distinct()
    large_basket_rows = join_aggregate(covers, lookup_keys, "item").selectExpr(
        "explode(coalesce(array_intersect(baskets, numbers), baskets)) AS number",
        "item",
    )
    new_rows = materialize(
        batch.join(
            small_basket_rows.union(large_basket_rows), ["number", "item"], "anti"
        )
    )
    new_parts = _collect_lists(
        new_rows.withColumnRenamed("number", "own"), ["basket", "own"], "item"
    )
    commit.append("baskets", new_parts.withColumn("number", col("own")).drop("own"))

    large_baskets = (
        new_rows.groupBy("number", "n_before")
        .count()
        .filter(f"n_before + count > {size_threshold}")
    )
    eligible_rows = _semi_join_on(
        "number",
        small_basket_rows.union(new_rows.select(small_basket_rows.columns)),
        large_baskets,
    )
    return materialize(eligible_rows.toDF("basket", "item"))


def _get_affected_item_rows(
    covers: DataFrame, new_covers: DataFrame, min_support: int
) -> DataFrame:
    """Return all rows of the frequent items that occur in any basket listed in ``new_covers``."""
    item_supports = covers.groupBy("item").agg(expr("sum(size) AS support"))
    frequent_items = item_supports.filter(f"support >= {min_support}")
    item_keys = frequent_items.select(
        "item", monotonically_increasing_id().alias("key")
    )
    covers = materialize(
        join_aggregate(covers.select("item", "baskets"), item_keys, "item")
    )
    item_baskets = covers.selectExpr("key", "explode(baskets) AS basket")
    return _explode_covers(
        materialize(
            _semi_join_on(
                "key",
                covers,
                _semi_join_on("basket", item_baskets, _explode_covers(new_covers)),
            )
        )
    )


def _create_list_table(
    commit: Commit, table_name: str, df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Create a bucketed table of lists, writing each bucket from the task that aggregates it."""
    loads = Loads.of(df, [key_col])
    loads = replace(
        loads, n_tasks=max(loads.n_tasks, get_shuffle_partitions(commit.spark))
    )
    lists = _collect_lists(df, [key_col], value_col, loads)
    return commit.replace(table_name, lists, [key_col], loads.n_tasks, is_dealt=True)


def _collect_lists(
    df: DataFrame, group_cols: list[str], value_col: str, loads: Loads | None = None
) -> DataFrame:
    parts = collect_group_parts(
        df, group_cols, value_col, loads or Loads.of(df, group_cols)
    )
    return parts.withColumnRenamed("values", f"{value_col}s")


def _explode_covers(covers: DataFrame) -> DataFrame:
    return covers.selectExpr("explode(baskets) AS basket", "item")


def _semi_join_on(join_key: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` that have a match in ``right`` on ``join_key``."""
    return join_aggregate(left, right.select(join_key).distinct(), join_key, "semi")
