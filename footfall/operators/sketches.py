"""Approximate aggregations using fixed-size sketches, for when exact counts are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from footfall.functions.reviews import explode_entity_ids, parse_review_month
from footfall.operators.baskets import deduplicate_pairs

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000
# Per-partition sketches are merged into at most this many groups before the final merge.
_MERGE_PARTITIONS = 512


def build_monthly_sketches(reviews: DataFrame) -> DataFrame:
    """Return the review count and HyperLogLog sketches of users and businesses for each month.

    Undated reviews are grouped under a null month.
    """

    def build_sketch_expr(column: str) -> str:
        hashed = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_agg({hashed}, {_REGISTER_BITS})"

    return reviews.groupBy(parse_review_month().alias("month")).agg(
        expr("count(*) AS n_reviews"),
        expr(f"{build_sketch_expr('user_id')} AS users"),
        expr(f"{build_sketch_expr('business_id')} AS businesses"),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct-count estimates per month, per year and for ``all``."""
    aggregations = [
        expr("coalesce(sum(n_reviews), 0) AS n_reviews"),
        expr("hll_sketch_estimate(hll_union_agg(users)) AS n_user"),
        expr("hll_sketch_estimate(hll_union_agg(businesses)) AS n_business"),
    ]
    period_estimates = (
        sketches.filter("month IS NOT NULL")
        .withColumn("period", expr("explode(array(month, left(month, 4)))"))
        .groupBy("period")
        .agg(*aggregations)
    )
    return period_estimates.unionByName(
        sketches.agg(lit("all").alias("period"), *aggregations)
    )


def find_heavy_hitters(
    reviews: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return ``(kind, id, n_reviews)`` for users and businesses in at least ``min_share`` of rows.

    Uses one scan and no shuffle by id. Counts are off by at most ``error`` times the row count,
    so ids with a share as low as ``min_share - 2 * error`` may also be reported.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and below half of min_share")
    n_reported = math.ceil(1 / (min_share - 2 * error)) + 1
    n_tracked = max(math.ceil(4 / error), n_reported)
    partial_sketches = reviews.groupBy(spark_partition_id() % _MERGE_PARTITIONS).agg(
        expr("count(*) AS n_rows"),
        expr(f"approx_top_k_accumulate(user_id, {n_tracked}) AS users"),
        expr(f"approx_top_k_accumulate(business_id, {n_tracked}) AS businesses"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_reported}) AS top"
    return (
        partial_sketches.selectExpr(
            "*", "stack(2, 'user', users, 'business', businesses) AS (kind, sketch)"
        )
        .groupBy("kind")
        .agg(expr("sum(n_rows) AS n_rows"), expr(top_k_expr))
        .selectExpr("n_rows", "kind", "inline(top) AS (id, n_reviews)")
        .filter(f"id IS NOT NULL AND n_reviews >= {min_share - error} * n_rows")
        .drop("n_rows")
    )


def basket_size_quantiles(
    pairs: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the number of businesses per user and users per business."""
    sizes = (
        deduplicate_pairs(pairs)
        .select(explode_entity_ids())
        .groupBy("kind", "id")
        .agg(expr("count(*) AS size"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    stats_by_kind = sizes.groupBy("kind").agg(
        expr("count(*) AS n_baskets"),
        expr("max(size) AS max_size"),
        percentile_approx("size", probabilities, _PERCENTILE_ACCURACY).alias("sizes"),
    )
    size_by_percentile = map_from_arrays(lit(list(percentiles)), "sizes")
    return stats_by_kind.select(
        "*", explode(size_by_percentile).alias("percentile", "size")
    ).select("kind", "percentile", "n_baskets", "max_size", "size")
