"""Streaming jobs that maintain review metrics, rankings and deduplicated review tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, expr, lit
from pyspark.sql.types import BinaryType, StructField, StructType

from footfall.functions.reviews import (
    explode_entity_ids,
    build_review_aggregates,
    parse_review_month,
)
from footfall.operators.exploration import TOP_N
from footfall.operators.rankings import (
    rank_by_stars,
    aggregate_star_totals,
    state_totals,
    sum_by,
)
from footfall.plans.ordering import top_per_group
from footfall.plans.staging import materialize
from footfall.sources import schemas
from footfall.sources.deliveries import accepted, parse_review_lines, rejected
from footfall.sources.readers import read_json_records
from footfall.sources.store import Commit, Store
from footfall.streaming.runner import (
    FileFormat,
    follow,
    follow_together,
    read_line_stream,
    read_stream,
)

_TOP_SCHEMA = "kind string, position int, id string, n_reviews bigint"
_RANKING_SCHEMA = "position int, state string, n_reviews bigint, stars double"
_VERSION_SCHEMA = StructType([StructField("digest", BinaryType()), *schemas.REVIEW])
_DELIVERIES_SCHEMA = "digest binary, line_id bigint, n_deliveries bigint"
_DIGEST_EXPR = "unhex(sha2(line, 256)) AS digest"


def follow_review_totals(
    spark: SparkSession,
    reviews: str,
    store: str,
    every: int = 0,
    file_format: FileFormat = FileFormat.AUTO,
) -> DataFrame:
    """Maintain monthly review metrics in the ``months`` table. Late data is never dropped."""
    table_store = Store(spark, store)
    month = coalesce(parse_review_month(), lit("unknown")).alias("month")
    reviews_df = read_stream(spark, reviews, schemas.REVIEW, file_format)
    metrics_df = reviews_df.groupBy(month).agg(*build_review_aggregates())

    def process_batch(months_df: DataFrame, commit: Commit) -> None:
        commit.replace("months", months_df)

    follow(metrics_df, table_store, process_batch, every, "complete").awaitTermination()
    return table_store.read("months", metrics_df.schema)


def follow_top_reviewed(
    spark: SparkSession,
    reviews: str,
    store: str,
    every: int = 0,
    file_format: FileFormat = FileFormat.AUTO,
) -> DataFrame:
    """Maintain the top 20 users and top 20 businesses by review count in the ``top`` table."""
    table_store = Store(spark, store)
    counts_df = (
        read_stream(spark, reviews, schemas.PAIR, file_format)
        .select(explode_entity_ids())
        .filter("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(expr("count(*) AS n_reviews"))
    )

    def process_batch(updated_df: DataFrame, commit: Commit) -> None:
        # Counts never decrease, so only IDs updated in this batch can displace the current top N.
        candidates_df = (
            updated_df.unionByName(
                table_store.read("top", _TOP_SCHEMA).drop("position")
            )
            .groupBy("kind", "id")
            .agg(expr("max(n_reviews) AS n_reviews"))
        )
        top_df = top_per_group(
            candidates_df, ["kind"], [desc("n_reviews"), "id"], TOP_N
        )
        commit.replace("top", top_df.select("kind", "position", "id", "n_reviews"))

    follow(counts_df, table_store, process_batch, every, "update").awaitTermination()
    return table_store.read("top", _TOP_SCHEMA)


def follow_state_ranking(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    store: str,
    every: int = 0,
    file_format: FileFormat = FileFormat.AUTO,
) -> DataFrame:
    """Maintain the ``ranking`` table of states, deduplicating reviews by ``review_id``."""
    table_store = Store(spark, store)
    businesses_df = read_json_records(spark, businesses, schemas.BUSINESS)
    deduplicated_df = (
        read_stream(spark, reviews, schemas.REVIEW, file_format)
        .select("review_id", "business_id", "stars")
        .dropDuplicates(["review_id"])
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        deltas_df = state_totals(aggregate_star_totals(batch_df), businesses_df)
        totals_df = sum_by(
            deltas_df.unionByName(table_store.read("totals", deltas_df.schema)), "state"
        )
        commit.replace(
            "ranking", rank_by_stars(commit.replace("totals", totals_df), "state")
        )

    follow(deduplicated_df, table_store, process_batch, every).awaitTermination()
    return table_store.read("ranking", _RANKING_SCHEMA)


def follow_review_lines(
    spark: SparkSession, lines: str, store: str, every: int = 0
) -> DataFrame:
    """Write deduplicated valid review lines to ``versions`` and invalid lines to ``quarantine``.

    Streaming state counts the deliveries of each distinct line, so a version is new if all of them
    are in the current batch. Batches are therefore append-only and read no stored tables.
    ``deliveries`` gets one row per version per batch, with its first line ID and count in that batch.
    """
    table_store = Store(spark, store)
    lines_df = read_line_stream(spark, lines)
    digest_state_df = lines_df.groupBy(expr(_DIGEST_EXPR)).agg(
        expr("count(*) AS n_deliveries")
    )

    def process_batch(batch_df: DataFrame, state_df: DataFrame, commit: Commit) -> None:
        parsed_df = materialize(parse_review_lines(batch_df))
        versions_df = materialize(_deduplicate_versions(parsed_df))
        new_versions_df = versions_df.join(state_df, state_df.columns, "semi")
        commit.append("versions", new_versions_df.select(_VERSION_SCHEMA.names))
        commit.append(
            "deliveries", versions_df.select("digest", "line_id", "n_deliveries")
        )
        commit.append("quarantine", rejected(parsed_df))

    follow_together(
        [lines_df, digest_state_df], table_store, process_batch, every
    ).awaitTermination()
    deliveries_df = (
        table_store.read("deliveries", _DELIVERIES_SCHEMA)
        .groupBy("digest")
        .agg(expr("min(line_id) AS line_id"), expr("sum(n_deliveries) AS n_deliveries"))
    )
    return table_store.read("versions", _VERSION_SCHEMA).join(deliveries_df, "digest")


def _deduplicate_versions(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate identical valid lines into one version, keyed by the line's SHA-256 digest."""
    return (
        accepted(parsed_df, keep=["line"])
        .groupBy(expr(_DIGEST_EXPR), *schemas.REVIEW.names)
        .agg(expr("min(line_id) AS line_id"), expr("count(*) AS n_deliveries"))
    )
