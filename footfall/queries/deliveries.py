"""Queries that ingest incoming batches, upsert them into stored tables and export mining inputs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import ingest, refresh, upserts
from footfall.plans.staging import new_scratch_path
from footfall.sources.readers import table_path, table_paths


def review_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each incoming review line, with the record if accepted."""
    input_path = table_path(folder, "review_lines")
    return ingest.ingest_reviews(spark, input_path, new_scratch_path(spark, "reviews"))


def business_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each incoming listing line, with the record if accepted."""
    input_path = table_path(folder, "business_lines")
    return ingest.ingest_businesses(
        spark, input_path, new_scratch_path(spark, "businesses")
    )


def rating_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each incoming rating line, with the rating if accepted."""
    input_path = table_path(folder, "rating_lines")
    return ingest.ingest_ratings(spark, input_path, new_scratch_path(spark, "ratings"))


def review_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and edited reviews and return every review with its change type."""
    input_path, snapshot_path = table_paths(folder, "review_lines", "reviews")
    merged = upserts.upsert_reviews(
        spark, input_path, new_scratch_path(spark, "reviews"), snapshot_path
    )
    return merged.select(
        "review_id", "user_id", "business_id", "stars", "text", "date", "change"
    )


def business_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming listings and return every business with its change type."""
    input_path, snapshot_path = table_paths(folder, "business_lines", "businesses")
    merged = upserts.upsert_businesses(
        spark, input_path, new_scratch_path(spark, "businesses"), snapshot_path
    )
    return merged.select(
        "business_id",
        "name",
        "city",
        "state",
        "is_open",
        "categories",
        "previous_state",
        "change",
    )


def rating_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected ratings and return every training rating with its change type."""
    input_path, snapshot_path = table_paths(folder, "rating_lines", "ratings_train")
    return upserts.upsert_ratings(
        spark, input_path, new_scratch_path(spark, "ratings"), snapshot_path
    )


def state_ranking_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply incoming reviews and listings to the stored totals and return the state ranking."""
    totals_path = new_scratch_path(spark, "state-totals")
    refresh.start_state_totals(
        spark, *table_paths(folder, "reviews", "businesses"), totals_path
    )
    input_paths = table_paths(folder, "review_lines", "business_lines")
    return refresh.refresh_state_ranking(spark, totals_path, *input_paths)


def state_basket_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each state's user-business review pairs and read them back from the exported files."""
    input_paths = table_paths(folder, "reviews", "businesses")
    return ingest.export_state_pairs(
        spark, *input_paths, new_scratch_path(spark, "state-pairs")
    )


def latest_ratings_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each user's latest rating of each business for the rating jobs."""
    reviews_path = table_path(folder, "reviews")
    return ingest.export_latest_ratings(
        spark, reviews_path, new_scratch_path(spark, "ratings")
    )
