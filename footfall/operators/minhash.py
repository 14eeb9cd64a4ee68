"""MinHash and banded locality-sensitive hashing (Broder 1997; Indyk and Motwani 1998)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    try_divide,
    zip_with,
)

from footfall.operators.copies import copy_groups, originals_only
from footfall.operators.meetings import encode_members
from footfall.operators.overlap import (
    KEY_PAIR,
    compare_sets_with_sizes,
    jaccard_pairs,
    add_column_suffix,
)
from footfall.plans.grouping import build_numbered_groups
from footfall.plans.joins import join_aggregate, tiled_join
from footfall.plans.staging import materialize, run_concurrently

SEED = 20_240_101
HASH_FUNCTION = "xxhash64(xxhash64(seed, member), position)"
# Hot buckets, those with more sets than this, use the exact join instead of pairwise comparison.
CROWDED_BUCKET = 200


@dataclass(frozen=True)
class BandLayout:
    """LSH banding parameters. Sets are candidates if their signatures match in all rows of any band."""

    n_bands: int = 20
    n_rows: int = 2

    @property
    def n_hashes(self) -> int:
        """The signature length this layout requires."""
        return self.n_bands * self.n_rows

    def buckets(self, signature_col: str) -> str:
        """Return SQL for a signature's array of buckets. No two bands or layouts share a bucket."""
        minhash_exprs = [
            f"{signature_col}[{position}]" for position in range(self.n_hashes)
        ]
        bucket_exprs = (
            f"xxhash64({self.n_bands}, {start}, {', '.join(minhash_exprs[start : start + self.n_rows])})"
            for start in range(0, self.n_hashes, self.n_rows)
        )
        return f"array({', '.join(bucket_exprs)})"


DEFAULT_LAYOUT = BandLayout()


def signatures(sets: DataFrame, n_hashes: int, seed: int = SEED) -> DataFrame:
    """Compute MinHash ``(key, size, signature)`` in one aggregation, hashing each member's text once."""
    minhash_sql = ", ".join(
        f"min(xxhash64(hashed, {position}))" for position in range(n_hashes)
    )
    return (
        sets.selectExpr("key", f"xxhash64({seed}L, member) AS hashed")
        .groupBy("key")
        .agg(expr("count(*) AS size"), expr(f"array({minhash_sql}) AS signature"))
    )


def build_band_buckets(
    set_signatures: DataFrame, layouts: Sequence[BandLayout]
) -> DataFrame:
    """Return ``(key, size, layout, bucket, n_sets)`` for buckets that contain more than one set.

    ``layout`` is the index into ``layouts``.
    """
    buckets_sql = ", ".join(layout.buckets("signature") for layout in layouts)
    buckets = set_signatures.selectExpr(
        "key", "size", f"posexplode(array({buckets_sql})) AS (layout, buckets)"
    ).selectExpr("struct(key, size) AS entry", "layout", "explode(buckets) AS bucket")
    shared_buckets = build_numbered_groups(
        buckets, ["layout", "bucket"], "entry", min_size=2
    )
    return shared_buckets.selectExpr(
        "entry.key", "entry.size", "layout", "bucket", "size AS n_sets"
    )


def compute_band_stats(set_signatures: DataFrame, layout: BandLayout) -> DataFrame:
    """Return the bucket count, largest bucket size and candidate pair count for each band."""
    return (
        set_signatures.selectExpr(
            f"posexplode({layout.buckets('signature')}) AS (band, bucket)"
        )
        .groupBy("band", "bucket")
        .agg(expr("count(*) AS n_sets"))
        .groupBy("band")
        .agg(
            expr("count(*) AS n_buckets"),
            expr("max(n_sets) AS largest_bucket"),
            expr("sum(n_sets * (n_sets - 1) DIV 2) AS n_pairs"),
        )
    )


def generate_bucket_pairs(buckets: DataFrame) -> DataFrame:
    """Return ``(layout, key_1, key_2, size_1, size_2, n_bands)`` for set pairs sharing a bucket."""
    left = add_column_suffix(buckets, 1, ("bucket", "n_sets", "layout"))
    right = add_column_suffix(buckets.drop("layout"), 2, ("bucket", "n_sets"))
    return (
        tiled_join(left, right, on=["bucket"], size="n_sets", salt="key_2")
        .filter("key_1 < key_2")
        .groupBy("layout", *KEY_PAIR, "size_1", "size_2")
        .agg(expr("int(count(*)) AS n_bands"))
    )


def find_candidate_pairs(
    sets: DataFrame, layout: BandLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``(key_1, key_2, n_bands)`` for all unverified candidate pairs that match in any band."""
    set_signatures = materialize(signatures(sets, layout.n_hashes))
    return generate_bucket_pairs(build_band_buckets(set_signatures, [layout])).select(
        *KEY_PAIR, "n_bands"
    )


def similar_pairs(
    sets: DataFrame, threshold: float, layout: BandLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return ``(key_1, key_2, similarity)`` for candidates whose exact Jaccard reaches ``threshold``.

    One very frequent member can skew a large fraction of all sets into the same bucket. These hot
    buckets are not expanded into pairs: their sets go through the exact join, and the resulting
    pairs are kept if they match in a band. The result is the same either way.
    """
    set_signatures = materialize(signatures(sets, layout.n_hashes))
    buckets = build_band_buckets(set_signatures, [layout])
    candidates = generate_bucket_pairs(
        buckets.filter(f"n_sets <= {CROWDED_BUCKET}")
    ).filter(expr("least(size_1, size_2) / greatest(size_1, size_2)") >= threshold)
    scored_pairs = compare_sets_with_sizes(
        candidates, sets.join(set_signatures.select("key", "size"), "key")
    )
    verified_pairs = scored_pairs.filter(col("similarity") >= threshold).select(
        *KEY_PAIR, "similarity"
    )
    hot_buckets = buckets.filter(f"n_sets > {CROWDED_BUCKET}")
    if hot_buckets.isEmpty():
        return verified_pairs
    exact_pairs = jaccard_pairs(
        materialize(sets.join(hot_buckets, "key", "semi")), threshold
    )
    set_buckets = set_signatures.selectExpr(
        "key", f"{layout.buckets('signature')} AS buckets"
    )
    band_matches = (
        exact_pairs.join(add_column_suffix(set_buckets, 1), "key_1")
        .join(add_column_suffix(set_buckets, 2), "key_2")
        .filter("arrays_overlap(buckets_1, buckets_2)")
    )
    return verified_pairs.unionByName(
        band_matches.select(*verified_pairs.columns)
    ).distinct()


def count_candidates(buckets: DataFrame) -> DataFrame:
    """Count the pairs :func:`generate_bucket_pairs` would return, as ``(layout, n_candidates)``.

    Sets with the same hot buckets form an equivalence class. Pairs that share a hot bucket are
    counted by multiplying their class sizes, and only the remaining pairs are enumerated.
    """
    shared_cols = ("layout", "bucket", "n_classes")
    hot_buckets_by_set = materialize(
        buckets.filter(f"n_sets > {CROWDED_BUCKET}")
        .groupBy("layout", "key")
        .agg(expr("sort_array(collect_list(bucket)) AS crowds"))
    )
    small_bucket_counts = (
        generate_bucket_pairs(buckets.filter(f"n_sets <= {CROWDED_BUCKET}"))
        .join(
            add_column_suffix(hot_buckets_by_set, 1, shared_cols),
            ["layout", "key_1"],
            "left",
        )
        .join(
            add_column_suffix(hot_buckets_by_set, 2, shared_cols),
            ["layout", "key_2"],
            "left",
        )
        .filter("arrays_overlap(crowds_1, crowds_2) IS NOT TRUE")
        .selectExpr("layout", "1L AS n")
    )
    classes = (
        hot_buckets_by_set.groupBy("layout", "crowds")
        .count()
        .withColumn("bucket", explode("crowds"))
    )
    class_counts = classes.groupBy("bucket").agg(expr("count(*) AS n_classes"))
    classes = join_aggregate(classes, class_counts, "bucket")
    left, right = (add_column_suffix(classes, side, shared_cols) for side in (1, 2))
    n_pairs_expr = (
        "IF(crowds_1 = crowds_2, count_1 * (count_1 - 1) DIV 2, count_1 * count_2) AS n"
    )
    hot_bucket_counts = (
        tiled_join(
            left, right, on=["layout", "bucket"], size="n_classes", salt="crowds_2"
        )
        .filter(
            "crowds_1 <= crowds_2 AND bucket = array_min(array_intersect(crowds_1, crowds_2))"
        )
        .selectExpr("layout", n_pairs_expr)
    )
    return (
        small_bucket_counts.union(hot_bucket_counts)
        .groupBy("layout")
        .agg(expr("sum(n) AS n_candidates"))
    )


def build_recall_report(
    sets: DataFrame, threshold: float, layouts: Sequence[BandLayout]
) -> DataFrame:
    """Report the candidate count, measured recall and theoretical recall for each layout."""
    spark = sets.sparkSession
    set_signatures = signatures(sets, max(layout.n_hashes for layout in layouts))
    set_signatures = materialize(
        set_signatures.withColumn("id", monotonically_increasing_id())
    )
    # The report contains no set keys or members, so later steps shuffle numeric ids instead.
    encoded_sets = encode_members(sets).join(set_signatures, "key")
    sets = materialize(encoded_sets.selectExpr("id AS key", "member"))
    set_signatures = set_signatures.selectExpr("id AS key", "size", "signature")
    true_pairs, candidate_counts = run_concurrently(
        spark,
        lambda: _weighted_similar_pairs(sets, threshold),
        lambda: dict(
            count_candidates(build_band_buckets(set_signatures, layouts)).collect()
        ),
    )

    def build_metrics_expr(index: int, layout: BandLayout) -> str:
        collision_prob_expr = (
            f"1 - pow(1 - pow(similarity, {layout.n_rows}), {layout.n_bands})"
        )
        return f"""
            struct({layout.n_bands} AS n_bands, {layout.n_rows} AS n_rows,
                   coalesce(sum(n), 0) AS n_true, sum(n * ({collision_prob_expr})) / sum(n) AS expected_recall,
                   {candidate_counts.get(index, 0)}L AS n_candidates,
                   coalesce(sum(n) FILTER (WHERE is_found[{index}]), 0) AS n_found)
        """

    buckets_sql = ", ".join(layout.buckets("signature") for layout in layouts)
    set_buckets = set_signatures.selectExpr("key", f"array({buckets_sql}) AS buckets")
    return (
        true_pairs.join(add_column_suffix(set_buckets, 1), "key_1")
        .join(add_column_suffix(set_buckets, 2), "key_2")
        .withColumn("is_found", zip_with("buckets_1", "buckets_2", arrays_overlap))
        .selectExpr(
            f"array({', '.join(starmap(build_metrics_expr, enumerate(layouts)))}) AS layouts"
        )
        .select(inline("layouts"))
        .withColumn("recall", try_divide("n_found", "n_true"))
    )


def _weighted_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(key_1, key_2, similarity, n)`` for similar pairs, deduplicating identical sets.

    Each row represents the ``n`` pairs between two groups of identical sets, or within one group.
    """
    duplicate_groups = copy_groups(sets)
    weights = duplicate_groups.filter("key = original").select("key", "n_copies")
    cross_group_pairs = (
        jaccard_pairs(originals_only(sets, duplicate_groups), threshold)
        .join(add_column_suffix(weights, 1), "key_1")
        .join(add_column_suffix(weights, 2), "key_2")
        .selectExpr(*KEY_PAIR, "similarity", "n_copies_1 * n_copies_2 AS n")
    )
    duplicated_sets = weights.filter("n_copies > 1")
    return cross_group_pairs.union(
        duplicated_sets.selectExpr(
            "key", "key", "1D", "n_copies * (n_copies - 1) DIV 2"
        )
    )
