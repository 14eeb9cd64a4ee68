"""Exact joins of sets by what they have in common.

A family of sets is a DataFrame of distinct, non-null ``(key, member)`` rows. Joining it to itself
on ``member`` would pair up everyone who shares the most popular member. The joins here order the
members from rare to popular and match sets on their rarer members only: two sets that overlap
enough must meet there (prefix filtering; Chaudhuri et al. 2006, Xiao et al. 2008). Plain counts of
all pairs need that only among sets with many hubs; the rest are counted by :mod:`.meetings`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from footfall.functions.ratings import PairwiseSumTerms, build_sum_aggregates
from footfall.operators.meetings import encode_members, count_shared_members
from footfall.plans.joins import join_aggregate, tiled_join
from footfall.plans.ordering import top_per_group
from footfall.plans.staging import materialize

KEY_PAIR = ["key_1", "key_2"]

# At most this many of a set's most popular members are compared apart instead of being joined on.
MAX_SUFFIX_LENGTH = 12
# A member of more sets than this is a hub, whose sets are not gathered in one list.
MAX_POSTING_LIST_SIZE = 1024
# Sets are compared as arrays of about this many members; a larger set is cut into several.
MEMBERS_PER_CHUNK = 4096
# A member's code has its popularity, on a log scale, above this many bits of serial number.
_SERIAL_BITS = 54
# Members of equal popularity are dealt to this many tiers, which keeps a set's prefix short.
_SUBTIERS = 16
# A set's parity map has this many words of 64 bits.
_PARITY_WORDS = 4
# Keeps a product such as 0.1 * 30 from being rounded up past the whole number that it stands for.
_EPSILON = 1e-9


def build_memberships(rows: DataFrame, key: str, member: str) -> DataFrame:
    """The family of sets that two columns describe, without null ids and repeats."""
    return (
        rows.selectExpr(f"{key} AS key", f"{member} AS member")
        .filter("key IS NOT NULL AND member IS NOT NULL")
        .distinct()
    )


def add_column_suffix(
    rows: DataFrame, suffix: str | int, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One side of a self-join: all columns but those in ``keep`` get ``_suffix`` appended."""
    return rows.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in rows.columns)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Each ``(key_1, key_2, ...)`` row as two ``(key, other, ...)`` rows."""
    figures = (name for name in pairs.columns if name not in KEY_PAIR)
    return pairs.selectExpr(
        "stack(2, key_1, key_2, key_2, key_1) AS (key, other)", *figures
    )


def rename_pair_keys(pairs: DataFrame, name: str) -> DataFrame:
    """Rename ``key_1`` and ``key_2`` to ``name_1`` and ``name_2``."""
    return pairs.withColumnsRenamed({"key_1": f"{name}_1", "key_2": f"{name}_2"})


def overlap_pairs(
    sets: DataFrame,
    min_shared: int,
    touched: DataFrame | None = None,
    sums: PairwiseSumTerms | None = None,
) -> DataFrame:
    """``(key_1, key_2, n_shared)`` of all sets with at least ``min_shared`` members in common.

    :param touched: distinct keys; only pairs with at least one of them are searched for.
    :param sums: terms of the two sets' ``value`` columns to add up over the shared members. Which
        set plays x and which y is the same for all terms of a pair, but otherwise open.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    if sums or touched is not None:
        return _prefix_filter_pairs(sets, min_shared, touched, sums or {})
    rows = encode_members(sets, min_sets=2)
    pairs = count_shared_members(rows, MAX_POSTING_LIST_SIZE, min_shared).selectExpr(
        "least(key, other) AS key_1", "greatest(key, other) AS key_2", "n_shared"
    )
    n_hubs = rows.filter(f"n_sets > {MAX_POSTING_LIST_SIZE}").groupBy("key").count()
    crowd = n_hubs.filter(f"count >= {min_shared}").select("key")
    if crowd.isEmpty():
        return pairs
    in_crowd = join_aggregate(rows.drop("n_sets"), crowd, "key", "semi")
    return pairs.union(_prefix_filter_pairs(in_crowd, min_shared, None, {}))


def _prefix_filter_pairs(
    sets: DataFrame, min_shared: int, touched: DataFrame | None, sums: PairwiseSumTerms
) -> DataFrame:
    """:func:`overlap_pairs` by a join on the sets' rarer members.

    Each set puts aside its ``min_shared - 1`` most popular members; the most popular one left is
    its boundary. Of two sets, the one with the higher boundary looks up its remaining members in
    the other. What it put aside can only be among what the other put aside, so intersecting those
    two short lists completes the count without a second pass.
    """
    n_aside = min(min_shared - 1, MAX_SUFFIX_LENGTH)
    rows = sets if sums else sets.withColumn("value", lit(True))
    rows = rows.join(_encode_shared_members(sets, touched), "member")
    heads = _assign_set_ids(_build_set_suffixes(rows, n_aside), touched)
    rows = rows.join(heads, "key").drop("key", "member", "aside")
    # Each bit that only x's mask has stands for a member that x put aside and y lacks.
    headroom = expr(f"{n_aside} - bit_count(mask_x & ~mask_y) AS headroom")
    matched = (
        _join_on_member(rows.filter("code <= boundary"), rows)
        .filter("boundary_x > boundary_y OR (boundary_x = boundary_y AND id_x > id_y)")
        .groupBy("id_x", "id_y", headroom)
        .agg(
            expr("count(*) AS n_matched"),
            *build_sum_aggregates(sums, "value_x", "value_y"),
        )
        .filter(f"n_matched + headroom >= {min_shared}")
    )
    lists = heads.selectExpr(
        "id", "key", "aside.code AS codes", "map_from_entries(aside) AS aside"
    )
    pairs = (
        matched.join(add_column_suffix(lists, "x"), "id_x")
        .join(add_column_suffix(lists, "y"), "id_y")
        .withColumn("also", array_intersect("codes_x", "codes_y"))
        .withColumn("n_shared", expr("n_matched + size(also)"))
        .filter(f"n_shared >= {min_shared}")
    )
    return pairs.select(*_ordered_keys(), "n_shared", *_add_suffix_terms(sums))


def jaccard_pairs(
    sets: DataFrame, threshold: float, touched: DataFrame | None = None
) -> DataFrame:
    """``(key_1, key_2, n_shared, n_either, similarity)`` of all sets at or above ``threshold``.

    The larger set of such a pair shares ``threshold`` of its members, and the smaller one
    ``2 * threshold / (1 + threshold)``. Their rarest common member therefore has at least that
    many members at or above it in popularity, and only such members are joined on. They are found
    from a short histogram per set, so no set is ever sorted in one place.

    Each member also flips one bit of its sets' parity maps. Two sets differ in at least as many
    members as their maps do in bits, which rules most matches out before they are shuffled (bitmap
    filter; Sandes et al. 2020).

    :param touched: distinct keys; only pairs with at least one of them are searched for.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    tier = expr(f"shiftright(code, {_SERIAL_BITS}) * {_SUBTIERS} + code % {_SUBTIERS}")
    coded = sets.join(_encode_shared_members(sets, touched), "member", "left").drop(
        "member"
    )
    rows = materialize(coded.hint("rebalance", "key").sortWithinPartitions("key"))
    rows = rows.withColumn("tier", tier)
    parities = _build_parity_bitmaps(rows)
    heads = _assign_set_ids(
        _compute_tier_limits(rows, threshold).join(parities, "key"), touched
    )
    rows = materialize(rows.filter("code IS NOT NULL").join(heads, "key").drop("key"))
    words = parities.columns[1:]
    columns = ("code", "n_sets", "id", "is_touched", "size", *words)
    n_differing = " + ".join(f"bit_count({word}_x ^ {word}_y)" for word in words)
    may_differ = (1 - threshold) / (1 + threshold) + _EPSILON
    candidates = (
        _join_on_member(
            rows.filter("tier <= as_smaller").select(*columns),
            rows.filter("tier <= as_larger").select(*columns),
        )
        .filter("size_x < size_y OR (size_x = size_y AND id_x < id_y)")
        .filter(f"size_x >= {threshold - _EPSILON}D * size_y")
        .filter(f"{n_differing} <= {may_differ}D * (size_x + size_y)")
        .selectExpr(
            "id_x AS key_1", "id_y AS key_2", "size_x AS size_1", "size_y AS size_2"
        )
        .distinct()
    )
    compared = compare_sets_with_sizes(
        candidates, rows.selectExpr("id AS key", "code AS member", "size")
    )
    return (
        compared.filter(col("similarity") >= threshold)
        .join(heads.selectExpr("id AS key_1", "key AS key_x"), "key_1")
        .join(heads.selectExpr("id AS key_2", "key AS key_y"), "key_2")
        .withColumn("n_either", expr("size_1 + size_2 - n_shared"))
        .select(*_ordered_keys(), "n_shared", "n_either", "similarity")
    )


def compare_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(key_1, key_2, size_1, size_2, n_shared, similarity)`` of the given distinct pairs.

    An unknown key is an empty set, and the similarity of two empty sets is null.
    """
    wanted = pairs.selectExpr("explode(array(key_1, key_2)) AS key").distinct()
    sizes = materialize(
        sets.groupBy("key").agg(expr("count(*) AS size")).join(wanted, "key")
    )
    sized = (
        pairs.select(*KEY_PAIR)
        .join(add_column_suffix(sizes, 1), "key_1", "left")
        .join(add_column_suffix(sizes, 2), "key_2", "left")
        .fillna(0, ["size_1", "size_2"])
    )
    return compare_sets_with_sizes(sized, sets.join(sizes, "key"))


def compare_sets_with_sizes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """:func:`compare_sets` for pairs that carry ``size_1`` and ``size_2`` and sets with ``size``.

    A set is hashed into a power of two of chunks. Each chunk of the larger set then falls within
    one chunk of the smaller, so the chunks' intersections add up to the sets' intersection.
    """

    def n_chunks(size: str) -> str:
        return (
            f"shiftleft(1, int(ceil(log2(greatest({size} / {MEMBERS_PER_CHUNK}, 1)))))"
        )

    chunks = materialize(
        sets.groupBy(
            "key", expr(f"pmod(hash(member), {n_chunks('size')}) AS chunk")
        ).agg(collect_list("member").alias("members"))
    )
    columns = [*KEY_PAIR, "size_1", "size_2"]
    finest = n_chunks("greatest(size_1, size_2)")
    return (
        pairs.selectExpr(*columns, f"explode(sequence(0, {finest} - 1)) AS chunk")
        .selectExpr(
            *columns, *(f"chunk % {n_chunks(f'size_{n}')} AS chunk_{n}" for n in (1, 2))
        )
        .join(add_column_suffix(chunks, 1), ["key_1", "chunk_1"], "left")
        .join(add_column_suffix(chunks, 2), ["key_2", "chunk_2"], "left")
        .withColumn("shared", array_intersect("members_1", "members_2"))
        .groupBy(*columns)
        .agg(expr("coalesce(sum(array_size(shared)), 0) AS n_shared"))
        .withColumn(
            "similarity", expr("try_divide(n_shared, size_1 + size_2 - n_shared)")
        )
    )


def _encode_shared_members(sets: DataFrame, touched: DataFrame | None) -> DataFrame:
    """``(member, n_sets, code)`` of members that can link two sets. Codes grow with popularity."""
    code = f"shiftleft(floor(8 * log2(n_sets)), {_SERIAL_BITS}) + monotonically_increasing_id()"
    counts = (
        _flag_touched(sets, touched)
        .groupBy("member")
        .agg(expr("count(*) AS n_sets"), expr("any(is_touched) AS is_reachable"))
        .filter("n_sets > 1 AND is_reachable")
        .drop("is_reachable")
    )
    return materialize(counts.withColumn("code", expr(code)))


def _build_set_suffixes(rows: DataFrame, n_aside: int) -> DataFrame:
    """``(key, aside, mask, boundary)``: a set's most popular members, listed and hashed to bits."""
    is_aside = f"FILTER (WHERE position <= {n_aside})"
    return (
        top_per_group(rows, ["key"], [desc("code")], n_aside + 1)
        .groupBy("key")
        .agg(
            expr(f"collect_list(struct(code, value)) {is_aside} AS aside"),
            expr(
                f"coalesce(bit_or(shiftleft(1L, hash(code) & 63)) {is_aside}, 0) AS mask"
            ),
            expr(f"max(code) FILTER (WHERE position > {n_aside}) AS boundary"),
        )
        .filter("boundary IS NOT NULL")
    )


def _add_suffix_terms(sums: PairwiseSumTerms) -> list[Column]:
    """The sums with the terms of ``also`` added, as a generator so that no filter repeats it."""
    if not sums:
        return []

    def add_terms(totals: Column, code: Column) -> Column:
        x = col("aside_x")[code]
        y = col("aside_y")[code]
        return struct(
            *((totals[name] + term(x, y)).alias(name) for name, term in sums.items())
        )

    return [inline(array(aggregate("also", struct(*sums), add_terms)))]


def _compute_tier_limits(rows: DataFrame, threshold: float) -> DataFrame:
    """``(key, size, as_larger, as_smaller)``: up to which tier a set is joined on, in each role."""
    of_set = Window.partitionBy("key")

    def last_tier(share: float) -> str:
        return f"max(tier) FILTER (WHERE at_or_above >= {share - _EPSILON}D * size)"

    return (
        rows.groupBy("key", "tier")
        .count()
        .withColumn(
            "at_or_above", F.sum("count").over(of_set.orderBy(desc_nulls_last("tier")))
        )
        .withColumn("size", F.sum("count").over(of_set))
        .groupBy("key", "size")
        .agg(
            expr(f"{last_tier(threshold)} AS as_larger"),
            expr(f"{last_tier(2 * threshold / (1 + threshold))} AS as_smaller"),
        )
        .filter("as_larger IS NOT NULL")
    )


def _ordered_keys() -> list[Column]:
    return [
        expr("least(key_x, key_y) AS key_1"),
        expr("greatest(key_x, key_y) AS key_2"),
    ]


def _assign_set_ids(heads: DataFrame, touched: DataFrame | None) -> DataFrame:
    """Add a compact ``id`` and the flag ``is_touched`` to a table with one row per set."""
    return materialize(
        _flag_touched(heads, touched).withColumn("id", monotonically_increasing_id())
    )


def _flag_touched(rows: DataFrame, touched: DataFrame | None) -> DataFrame:
    if touched is None:
        return rows.withColumn("is_touched", lit(True))
    marks = touched.selectExpr("key", "true AS is_touched")
    return rows.join(marks, "key", "left").fillna(False, ["is_touched"])


def _build_parity_bitmaps(rows: DataFrame) -> DataFrame:
    """``key`` and the words of each set's parity map."""
    bit = f"pmod(hash(code), {64 * _PARITY_WORDS})"
    words = (
        expr(
            f"bit_xor(IF({bit} DIV 64 = {n}, shiftleft(1L, {bit} % 64), 0)) AS parity_{n}"
        )
        for n in range(_PARITY_WORDS)
    )
    return rows.filter("code IS NOT NULL").groupBy("key").agg(*words)


def _join_on_member(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join rows of sets x and y on their member's ``code``; two untouched sets never meet."""
    common = ("code", "n_sets")
    wanted = expr("explode(IF(is_touched_x, array(true, false), array(true)))")
    return tiled_join(
        add_column_suffix(probes, "x", common).withColumn("is_touched_y", wanted),
        add_column_suffix(targets, "y", common),
        on=["code", "is_touched_y"],
        size="n_sets",
        salt="id_y",
    )
