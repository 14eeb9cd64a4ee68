"""Record version resolution for deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from footfall.functions.ratings import is_valid_rating
from footfall.functions.reviews import date_sort_key
from footfall.plans.ordering import top_per_group
from footfall.sources.schemas import PAIR_KEY


def mark_as_snapshot(records: DataFrame) -> DataFrame:
    """Set a null ``line_id`` so that the records rank as older than any incoming line."""
    return records.withColumn("line_id", expr("bigint(NULL)"))


def select_newer_versions(
    existing: DataFrame, incoming: DataFrame, key: list[str], version: Column
) -> DataFrame:
    """Return the latest incoming record per key, unless the existing version is at least as high.

    ``version`` is a struct expression valid on both tables; a null field ranks lowest.
    """
    latest = top_per_group(incoming, key, [version.desc()], 1)
    return (
        latest.join(existing.select(*key, version.alias("stored_version")), key, "left")
        .filter(isnull("stored_version") | (version > col("stored_version")))
        .select(*incoming.columns)
    )


def merge_with_change_type(
    existing: DataFrame,
    updates: DataFrame,
    key: list[str],
    tracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` and label each row with its ``change`` type.

    Adds a ``previous_x`` column for each column ``x`` in ``tracked_columns``.
    """
    previous_exprs = [f"{name} AS previous_{name}" for name in tracked_columns]
    previous_values = existing.selectExpr(*key, *previous_exprs, "'updated' AS change")
    changed = updates.join(previous_values, key, "left").fillna("inserted", ["change"])
    unchanged = existing.join(updates, key, "anti").selectExpr(
        "*", *previous_exprs, "'kept' AS change"
    )
    return changed.unionByName(unchanged)


def get_latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review and the valid review count for each user-business pair."""
    valid_reviews = (
        reviews.filter(is_valid_rating(col("stars")))
        .dropna(subset=PAIR_KEY)
        .select(*PAIR_KEY, date_sort_key().alias("rank"), "review_id", "stars")
        .distinct()
    )
    return (
        valid_reviews.groupBy(*PAIR_KEY)
        .agg(
            expr("max(struct(rank, review_id, stars)) AS last"),
            expr("count(*) AS n_reviews"),
        )
        .select(*PAIR_KEY, "last.stars", "last.review_id", "n_reviews")
    )
