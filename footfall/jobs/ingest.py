"""Jobs that ingest raw lines and export reviews as input files for the mining jobs.

Each ingest job parses every line once and writes two partitions: ``outcome=accepted`` for typed
records and ``outcome=quarantined`` for invalid lines with their raw text and status. It returns
the rows of both partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from footfall.operators.baskets import get_pairs_by_state
from footfall.operators.versions import get_latest_ratings
from footfall.sources import schemas
from footfall.sources.deliveries import (
    parse_business_lines,
    parse_rating_files,
    parse_review_lines,
)
from footfall.sources.publishing import Publication
from footfall.sources.readers import read_json_records, read_lines
from footfall.sources.sinks import read_written_csv, write_csv, write_table


def ingest_reviews(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Ingest review JSON lines into a typed table and quarantine invalid lines."""
    return _write_landing_table(parse_review_lines(read_lines(spark, lines)), output)


def ingest_businesses(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Ingest business listing JSON lines into a typed table and quarantine invalid lines."""
    return _write_landing_table(parse_business_lines(read_lines(spark, lines)), output)


def ingest_ratings(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Ingest rating CSV files with headers into a typed table and quarantine non-rating lines."""
    return _write_landing_table(parse_rating_files(read_lines(spark, lines)), output)


def export_state_pairs(
    spark: SparkSession, reviews: str, businesses: str, destination: str
) -> DataFrame:
    """Export the user-business pairs from reviews as CSV, partitioned by state.

    Writes to ``DESTINATION/pairs``, with one ``state=XX`` partition per state. A rerun overwrites
    the entire export. Returns a DataFrame read back from the written files.
    """
    pairs = get_pairs_by_state(
        read_json_records(spark, reviews, schemas.REVIEW),
        read_json_records(spark, businesses, schemas.BUSINESS),
    )
    publication = Publication(spark, destination, "pairs")
    with publication.replace() as staging_path:
        write_csv(pairs, staging_path, partition_by=["state"])
    return read_written_csv(spark, publication.path, pairs.schema)


def export_latest_ratings(spark: SparkSession, reviews: str, output: str) -> DataFrame:
    """Export each user's latest rating of each business as CSV.

    Returns the ratings along with the source review of each.
    """
    ratings = get_latest_ratings(read_json_records(spark, reviews, schemas.REVIEW))
    write_csv(ratings.select(*schemas.RATING.names), output)
    return ratings


def _write_landing_table(parsed: DataFrame, output: str) -> DataFrame:
    classified = parsed.withColumns(
        {
            "line": expr("IF(status = 'ok', NULL, line)"),
            "outcome": expr("IF(status = 'ok', 'accepted', 'quarantined')"),
        }
    )
    landing_table = write_table(classified, output, partition_by=["outcome"])
    return landing_table.drop("file_name", "line", "outcome")
