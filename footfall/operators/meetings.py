"""Block-partitioned set overlap counting that avoids shuffling one row per pair.

Two sets *co-occur* once in the posting list of each member they share. Sets are assigned to blocks,
and each posting list is replicated to every block that contains one of its sets. A block therefore
sees all co-occurrences of its sets and can prune pairs before emitting them as rows.

Sets with the same longest posting list are co-located, as they tend to share other lists too. This
only reduces replication: results do not depend on the block assignment.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    size,
    sort_array,
    struct,
)

from footfall.operators import tallies
from footfall.plans.grouping import build_numbered_groups
from footfall.plans.joins import get_shuffle_partitions
from footfall.plans.ordering import with_row_number
from footfall.plans.staging import materialize

cloudpickle.register_pickle_by_value(tallies)

# Target number of co-occurrences per block. A set that exceeds this is too large for any block.
BLOCK_MEETINGS = 1_000_000
# Approximate maximum number of blocks per task, so their posting lists can be sorted in memory.
TASK_BLOCKS = 8


def encode_members(sets: DataFrame, min_sets: int = 1) -> DataFrame:
    """Encode members as numeric ids and return materialized ``(key, member, n_sets)`` rows."""
    groups = build_numbered_groups(sets, ["member"], "key", min_sets)
    return groups.selectExpr("key", "number AS member", "size AS n_sets")


def assign_set_blocks(
    rows: DataFrame, max_sets: int, *agg_exprs: Column
) -> tuple[DataFrame, int]:
    """Return ``(key, block, *agg_exprs)`` for the sets in any posting list, and the block count.

    ``block`` is null for a set with too many co-occurrences.

    :param rows: ``(key, member, n_sets)``; members of more than ``max_sets`` sets have no posting
        list.
    :param agg_exprs: additional aggregates to compute for each set.
    """
    non_hub_filter = f"FILTER (WHERE n_sets <= {max_sets})"
    n_cooccurrences = F.expr(f"sum(n_sets) {non_hub_filter} AS n_meetings")
    n_blocks = (rows.agg(n_cooccurrences).first()[0] or 0) // BLOCK_MEETINGS + 1
    colocation_key = F.expr(
        f"max(shiftleft(bigint(n_sets), 32) + hash(member)) {non_hub_filter} AS home"
    )
    fits_in_block = f"n_meetings <= {BLOCK_MEETINGS}"
    n_salts_expr = f"sum(IF({fits_in_block}, n_meetings, 0)) OVER (PARTITION BY home) DIV {BLOCK_MEETINGS} + 1"
    block_expr = f"pmod(xxhash64(home, pmod(hash(key), {n_salts_expr})), {n_blocks})"
    set_stats = (
        rows.groupBy("key")
        .agg(n_cooccurrences, colocation_key, *agg_exprs)
        .filter("home IS NOT NULL")
    )
    assignments = set_stats.withColumn(
        "block", F.expr(f"IF({fits_in_block}, {block_expr}, NULL)")
    )
    return assignments.drop("n_meetings", "home"), n_blocks


def group_by_block(rows: DataFrame, block_col: str, n_blocks: int) -> GroupedData:
    """Group rows by block, scaling the partition count so that task size stays bounded."""
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession), n_blocks // TASK_BLOCKS
    )
    return rows.repartition(n_partitions, block_col).groupBy(block_col)


def count_shared_members(
    rows: DataFrame,
    max_sets: int,
    min_shared: int,
    top_k: int | None = None,
    relative: bool = False,
) -> DataFrame:
    """Return ``(key, other, n_shared, size, other_size)`` for co-occurring sets with enough overlap.

    Members of more than ``max_sets`` sets are *hubs*, which count toward the overlap but have no
    posting list. Each pair is returned once, except pairs in which both sets have at least
    ``min_shared`` hubs; the caller must handle those.

    :param rows: the result of :func:`encode_members`.
    :param top_k: if given, instead return at least the top ``top_k`` matches of every set among all
        sets it co-occurs with. Matches are ranked by overlap, or by Jaccard similarity if
        ``relative``. Ties are broken by lowest key.
    """
    hubs_expr = F.expr(
        f"collect_list(member) FILTER (WHERE n_sets > {max_sets}) AS hubs"
    )
    set_stats, n_blocks = assign_set_blocks(
        rows, max_sets, F.expr("count(*) AS size"), hubs_expr
    )
    set_stats = with_row_number(
        set_stats, ["block", "key"] if top_k is None else ["key"], "id"
    )
    set_stats = set_stats.withColumn("n_hubs", size("hubs"))

    # Oversized sets are counted per posting list in blocks with negative ids, then summed afterwards.
    salt_expr = f"pmod(hash(id), n_sets * n_sets DIV {BLOCK_MEETINGS} + 1)"
    block_expr = (
        f"coalesce(block, -1 - pmod(xxhash64(member, {salt_expr}), {n_blocks}))"
    )
    fields = ["id", "n_hubs", *(["size"] if relative else [])]
    max_values = set_stats.select(*map(F.max, fields)).first()
    downcast_cols = (
        col(name).cast(_smallest_int_type(max_value or 0))
        for name, max_value in zip(fields, max_values)
    )
    # When each pair is emitted once, a set is compared only with later sets, so the posting list
    # can start at the block's first set.
    start_expr = "int(array_position(blocks, block))" if top_k is None else "1"
    in_block_expr = "transform(blocks, each -> each = block)"
    array_exprs = {"is_own": in_block_expr, **{name: name for name in fields}}
    slice_exprs = (
        f"slice({expr}, {start_expr}, size(blocks)) AS {name}"
        for name, expr in array_exprs.items()
    )
    posting_lists = (
        rows.filter(f"n_sets BETWEEN 2 AND {max_sets}")
        .join(set_stats, "key")
        .select("member", F.expr(f"{block_expr} AS block"), *downcast_cols)
        .repartition("member")
        .groupBy("member")
        .agg(sort_array(collect_list(struct(*fields, "block"))).alias("entries"))
        .selectExpr("entries.block AS blocks", *(f"entries.{name}" for name in fields))
        .withColumn("block", explode(array_distinct("blocks")))
        .selectExpr("block", *slice_exprs)
    )
    partial_counts = group_by_block(posting_lists, "block", n_blocks).applyInArrow(
        lambda block_table: tallies.count_cooccurrences(
            block_table, min_shared, top_k, relative
        ),
        tallies.COUNTS,
    )
    set_lookup = set_stats.select("id", "key", "size", "hubs")
    return (
        partial_counts.groupBy("id", "other_id", "headroom")
        .agg(F.expr("sum(n_listed) AS n_listed"))
        .filter(f"n_listed + headroom >= {min_shared}")
        .join(set_lookup, "id")
        .join(
            set_lookup.toDF("other_id", "other", "other_size", "other_hubs"), "other_id"
        )
        .withColumn(
            "n_shared", F.expr("n_listed + size(array_intersect(hubs, other_hubs))")
        )
        .filter(f"n_shared >= {min_shared}")
        .select("key", "other", "n_shared", "size", "other_size")
    )


def _smallest_int_type(max_value: int) -> str:
    """Return the smallest integer type that can hold ``max_value``.

    Posting lists are heavily replicated, so narrower types reduce shuffle size.
    """
    limits = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}
    return next((name for name, limit in limits.items() if max_value < limit), "bigint")
