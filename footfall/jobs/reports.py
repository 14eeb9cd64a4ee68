"""Reports on the review dump."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.exploration import summarize_reviews
from footfall.operators.rankings import state_ranking
from footfall.operators.sketches import (
    estimate_distinct_by_period,
    build_monthly_sketches,
)
from footfall.sources import schemas
from footfall.sources.readers import read_json_records
from footfall.sources.sinks import write_csv, write_json, write_table

N_STATES_SHOWN = 5


def explore_reviews(spark: SparkSession, reviews: str, output: str) -> None:
    """Write summary statistics for the reviews as a single JSON object."""
    write_json(
        summarize_reviews(read_json_records(spark, reviews, schemas.REVIEW)), output
    )


def rank_states(
    spark: SparkSession, reviews: str, businesses: str, output: str
) -> None:
    """Write the states as CSV, sorted by descending mean rating, and show the top five."""
    ranking = state_ranking(
        read_json_records(spark, reviews, schemas.REVIEW),
        read_json_records(spark, businesses, schemas.BUSINESS),
    )
    sorted_states = ranking.orderBy("position").select("state", "stars")
    write_csv(sorted_states, output)
    sorted_states.limit(N_STATES_SHOWN).show(truncate=False)


def sketch_reviews(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Write mergeable sketches of each month's distinct users and businesses.

    Returns the distinct counts estimated from the stored sketches per month, per year and overall.
    """
    sketches = build_monthly_sketches(read_json_records(spark, reviews, schemas.REVIEW))
    return estimate_distinct_by_period(write_table(sketches, output))
