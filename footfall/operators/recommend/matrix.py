"""Rating cleanup, per-user and per-business statistics, and id encoding."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct

from footfall.functions.ratings import ROUNDING_DECIMALS, MAX_STARS, MIN_STARS
from footfall.functions.reviews import explode_entity_ids
from footfall.plans.grouping import Loads
from footfall.plans.joins import join_aggregate
from footfall.plans.ordering import with_row_number
from footfall.plans.staging import materialize
from footfall.sources.schemas import PAIR_KEY

KINDS = ("user", "business")


def clean_ratings(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop null ids and out-of-range stars, then deduplicate to the highest rating per pair.

    :param extra_cols: additional columns to keep; must be functionally dependent on the pair.
    """
    return (
        df.filter("user_id IS NOT NULL AND business_id IS NOT NULL")
        .filter(f"stars BETWEEN {MIN_STARS}D AND {MAX_STARS}D")
        .groupBy(*PAIR_KEY, *extra_cols)
        .agg(expr("max(stars) AS stars"))
    )


def clean_and_sort_ratings(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_ratings` and sort by the pair key without an additional shuffle.

    Clustering by user keeps map-side aggregation effective for any number of users and helps the id
    column compress. Range partitioning splits a user with too many ratings for one task.
    """
    return clean_ratings(df.repartitionByRange(*PAIR_KEY)).sortWithinPartitions(
        *PAIR_KEY
    )


def compute_rating_means(ratings: DataFrame) -> DataFrame:
    """Return ``(kind, id, n_ratings, mean)`` for every user and business.

    If all ratings for an id are equal, the mean is exactly that value, so deviations are exactly 0.
    """
    return (
        ratings.select("stars", explode_entity_ids())
        .groupBy("kind", "id")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("IF(min(stars) = max(stars), min(stars), avg(stars)) AS mean"),
        )
    )


def select_means_for_kind(means: DataFrame, kind: str) -> DataFrame:
    """Select one kind from :func:`compute_rating_means`, as ``user_id``, ``user_mean``, etc."""
    aliases = {
        "id": f"{kind}_id",
        "code": kind,
        "n_ratings": f"n_{kind}_ratings",
        "mean": f"{kind}_mean",
    }
    columns = (
        f"{old} AS `{new}`" for old, new in aliases.items() if old in means.columns
    )
    return means.filter(f"kind = '{kind}'").selectExpr(*columns)


def with_means(pairs: DataFrame, means: DataFrame) -> DataFrame:
    """Left-join materialized :func:`compute_rating_means` on both ids; unknown ids get nulls."""
    for kind in KINDS:
        pairs = pairs.join(select_means_for_kind(means, kind), f"{kind}_id", "left")
    return pairs


def compute_deviations(ratings: DataFrame, means: DataFrame) -> DataFrame:
    """Add user and business means, and ``deviation``: the rating minus the user's mean."""
    deviation = expr(f"round(stars - user_mean, {ROUNDING_DECIMALS})")
    return with_means(ratings, means).withColumn("deviation", deviation)


def user_profiles(centred_ratings: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_deviations` output into ``(user_id, user_mean, deviations)``.

    ``deviations`` is a map keyed by business id.
    """
    entries = "sort_array(collect_list(struct(business_id, deviation)))"
    return centred_ratings.groupBy("user_id", "user_mean").agg(
        expr(f"map_from_entries({entries}) AS deviations")
    )


def assign_dense_ids(training: DataFrame, validation: DataFrame) -> DataFrame:
    """Return ``(kind, id, dense_id, in_training)``, numbering each kind's sorted ids from 0."""
    ids = (
        training.select(explode_entity_ids(), lit(True).alias("in_training"))
        .unionByName(
            validation.select(explode_entity_ids(), lit(False).alias("in_training"))
        )
        .filter("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(expr("max(in_training) AS in_training"))
    )
    numbered = with_row_number(ids, ["kind", "id"])
    n_businesses = numbered.filter("kind = 'business'").count()
    dense_id = f"position - 1 - IF(kind = 'user', {n_businesses}, 0) AS dense_id"
    return numbered.selectExpr("kind", "id", dense_id, "in_training")


def translate(
    df: DataFrame, id_mapping: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Map both id columns between ``id`` and ``dense_id`` using :func:`assign_dense_ids` output."""
    mapped = df
    for kind in KINDS:
        id_col = f"{kind}_id"
        lookup = id_mapping.filter(f"kind = '{kind}'").selectExpr(
            f"{source_col} AS {id_col}", target_col
        )
        mapped = mapped.join(lookup, id_col, "left").withColumn(id_col, col(target_col))
        mapped = mapped.select(*df.columns)
    return mapped


@dataclass
class RatingMatrix:
    """Training ratings with ids encoded as order-preserving integer codes."""

    means: DataFrame
    """Output of :func:`compute_rating_means` with the ``code`` of each id."""
    ratings: DataFrame
    """``user`` and ``business`` codes, ``stars``, and the user and business counts and means."""

    @classmethod
    def of(cls, ratings: DataFrame, clean: bool = False) -> "RatingMatrix":
        """Encode the materialized output of :func:`clean_ratings`, with one shuffle per id column.

        :param clean: accept uncleaned stored rows and clean them as part of the first shuffle.
        """
        user_means, user_encoded = _encode_ids(
            ratings.select(*PAIR_KEY, "stars"), "user", "business_id", clean
        )
        max_user_code = user_means.agg(F.max("code")).first()[0] or 0
        business_means, encoded = _encode_ids(
            user_encoded, "business", "user", codes_after=max_user_code
        )
        return cls(user_means.union(business_means), encoded)

    @cached_property
    def totals(self) -> Row:
        """Global ``n_ratings`` and ``mean``; the mean is null if there are no ratings."""
        return self.ratings.selectExpr(
            "count(*) AS n_ratings", "avg(stars) AS mean"
        ).first()

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Add codes, counts, means and the training rating (``own_stars``) to id pairs."""
        training_ratings = self.ratings.select(*KINDS, col("stars").alias("own_stars"))
        return with_means(pairs, self.means).join(training_ratings, list(KINDS), "left")


def _encode_ids(
    df: DataFrame, kind: str, salt_col: str, clean: bool = False, codes_after: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return one kind's encoded means, and ``df`` with that id replaced by code, count and mean.

    Codes are assigned while ratings are grouped by id, which avoids a join back to the ratings.
    Hot keys are split into several groups by ``salt_col``.
    """
    id_col = f"{kind}_id"
    loads = Loads.of(df, [id_col])
    # Spark would constant-fold an unused part column, then reshuffle for each subsequent step.
    group_cols = [id_col, "part"] if loads.hot_slots else [id_col]
    partitioned = df.withColumn("part", loads.part([id_col], salt_col))
    partitioned = partitioned.repartitionByRange(loads.n_tasks, *group_cols)
    grouped = (
        (clean_ratings(partitioned, *group_cols[1:]) if clean else partitioned)
        .groupBy(group_cols)
        .agg(
            collect_list(struct(*df.drop(id_col).columns)).alias("entries"),
            expr("count(*) AS n_ratings"),
            *(expr(f"{stat}(stars) AS {stat}") for stat in ("sum", "min", "max")),
        )
    )
    parts = with_row_number(grouped, group_cols).withColumn("first", col("position"))
    if loads.hot_slots:
        agg_funcs = {
            "first": "min",
            "n_ratings": "sum",
            "sum": "sum",
            "min": "min",
            "max": "max",
        }
        hot_parts = parts.filter("part IS NOT NULL")
        hot_totals = hot_parts.groupBy(id_col).agg(
            *(expr(f"{fn}({c}) AS {c}") for c, fn in agg_funcs.items())
        )
        hot_parts = materialize(
            join_aggregate(hot_parts.drop(*agg_funcs), hot_totals, id_col)
        )
        parts = parts.filter("part IS NULL").unionByName(hot_parts)
    mean = expr("IF(min = max, min, sum / n_ratings)")
    parts = parts.withColumns({"code": col("first") + codes_after, "mean": mean})
    first_parts = parts.filter("position = first")
    entity_cols = (
        f"code AS `{kind}`",
        f"n_ratings AS n_{kind}_ratings",
        f"mean AS {kind}_mean",
    )
    return (
        first_parts.selectExpr(
            f"'{kind}' AS kind", f"{id_col} AS id", "n_ratings", "mean", "code"
        ),
        parts.selectExpr(*entity_cols, "inline(entries)"),
    )
