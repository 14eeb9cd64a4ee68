"""Ingest raw text files from landing directories and track per-file statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from footfall.operators.rankings import sum_by
from footfall.plans.joins import join_aggregate
from footfall.plans.staging import materialize, run_concurrently, union_all
from footfall.sources.deliveries import (
    accepted,
    parse_business_lines,
    parse_rating_files,
    parse_review_lines,
)
from footfall.sources.keyed import lookup, upsert
from footfall.sources.schemas import LINE
from footfall.sources.store import Commit, Store
from footfall.streaming.runner import follow_together, read_text_stream

# Maps each feed to its parser and target table.
FEEDS = {
    "review": (parse_review_lines, "reviews"),
    "business": (parse_business_lines, "businesses"),
    "rating": (parse_rating_files, "ratings"),
}

_FILE_KEY = ["feed", "file_name"]
_DEDUP_KEY = ["feed", "digest"]
_DIGEST_EXPR = "unhex(sha2(line, 256)) AS digest"
_HEADERS_SCHEMA = "feed string, digest binary"
_CLAIMS_SCHEMA = "feed string, digest binary, file_name string"
_FILE_STATS_SCHEMA = """
    feed string, file_name string,
    n_lines bigint, n_ok bigint, n_header bigint, n_rejected bigint, n_redelivered bigint
"""


def follow_drop_folders(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    ratings: str,
    store: str,
    every: int = 0,
) -> DataFrame:
    """Ingest or quarantine each incoming line, and maintain per-file counts in the ``files`` table.

    Reviews and businesses are JSON Lines; ratings are CSV with a header. Files are UTF-8 with LF,
    CR or CRLF line endings and may be compressed. Each file must be added by an atomic rename. It
    is read once and identified by its path relative to its landing directory. Empty files and names
    starting with ``_`` or ``.`` are skipped. The directories may be empty.

    Valid lines are appended to ``reviews``, ``businesses`` and ``ratings``, and invalid ones to
    ``quarantine``, each with its ``file_name`` and line number (``line_id``). A valid line counts
    as redelivered if it duplicates a valid line earlier in the same file, or in a file of the same
    feed whose name sorts earlier, even if that file arrives later.
    """
    table_store = Store(spark, store)
    lines_df = union_all(
        read_text_stream(spark, folder).withColumn("feed", lit(feed))
        for feed, folder in zip(FEEDS, (reviews, businesses, ratings))
    )
    digest_state_df = lines_df.groupBy("feed", expr(_DIGEST_EXPR)).agg(
        expr("count(*) AS n_so_far"), expr("min(file_name) AS least_file")
    )
    follow_together(
        [lines_df, digest_state_df], table_store, _ingest_batch, every, numbered=True
    ).awaitTermination()
    return table_store.read("files", _FILE_STATS_SCHEMA)


def _ingest_batch(arrived: DataFrame, texts: DataFrame, commit: Commit) -> None:
    lines_df = _assign_line_ids(arrived)

    def ingest_feed(feed: str) -> DataFrame:
        parse, table_name = FEEDS[feed]
        parsed_df = materialize(
            parse(lines_df.filter(col("feed") == feed).select(LINE.names))
        )
        commit.append(table_name, accepted(parsed_df, keep=["file_name"]))
        return parsed_df.select(lit(feed).alias("feed"), *LINE.names, "status")

    feeds = [row.feed for row in arrived.select("feed").distinct().collect()]
    if feeds:
        line_status_df = union_all(
            run_concurrently(
                commit.spark, *(partial(ingest_feed, feed) for feed in feeds)
            )
        )
        commit.append(
            "quarantine", line_status_df.filter("status NOT IN ('ok', 'header')")
        )
        _update_file_stats(
            line_status_df, _append_claims(line_status_df, texts, commit), commit
        )


def _assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_id`` per file. Only a file's per-block counts go to a single task."""
    block_key = [*_FILE_KEY, "block"]
    running_total = F.sum("n_lines").over(
        Window.partitionBy(_FILE_KEY).orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy(block_key)
        .agg(expr("max(row) AS last_row"), expr("count(*) AS n_lines"))
        .select(*block_key, (running_total - col("last_row")).alias("shift"))
    )
    return join_aggregate(lines_df, offsets_df, block_key).withColumn(
        "line_id", expr("row + shift")
    )


def _append_claims(
    line_status_df: DataFrame, texts: DataFrame, commit: Commit
) -> DataFrame:
    """Append a row to ``claims`` for each distinct valid line whose owning file is new or changed.

    The owner is the first file by name with a valid copy; ``former`` is the previous owner.
    ``texts``, the per-digest streaming state, resolves lines that are new or occur in a file that
    sorts earlier. Existing claims are read only for out-of-order files and for lines also seen as
    a header, since those may not be valid records in the first file that contains them.
    """
    headers_df = line_status_df.filter("status = 'header'").selectExpr(
        "feed", _DIGEST_EXPR
    )
    headers_df = commit.replace(
        "headers", headers_df.union(commit.read("headers", _HEADERS_SCHEMA)).distinct()
    )
    candidates_df = materialize(
        line_status_df.groupBy("feed", expr(_DIGEST_EXPR))
        .agg(
            expr("min(file_name) FILTER (WHERE status = 'ok') file_name"),
            expr("count(*) n"),
        )
        .filter("file_name IS NOT NULL")
        .join(texts, _DEDUP_KEY)
        .join(headers_df.withColumn("was_header", lit(True)), _DEDUP_KEY, "left")
        .filter("file_name = least_file OR was_header")
    )
    existing_df = lookup(
        commit, "claims", candidates_df.filter("n < n_so_far"), _CLAIMS_SCHEMA
    )
    previous_owners_df = existing_df.groupBy(_DEDUP_KEY).agg(
        F.min("file_name").alias("former")
    )
    claims_df = candidates_df.select(*_DEDUP_KEY, "file_name").join(
        previous_owners_df, _DEDUP_KEY, "left"
    )
    return commit.append(
        "claims", claims_df.filter("former IS NULL OR file_name < former"), _DEDUP_KEY
    )


def _update_file_stats(
    line_status_df: DataFrame, claims_df: DataFrame, commit: Commit
) -> None:
    """Upsert counts into ``files`` for new files and for files that lost ownership of a line.

    Every valid copy of a line counts as redelivered, except one in the file that sorts first.
    """
    line_counts_df = line_status_df.selectExpr(
        *_FILE_KEY,
        "1L AS n_lines",
        "bigint(status = 'ok') AS n_ok",
        "bigint(status = 'header') AS n_header",
        "bigint(status NOT IN ('ok', 'header')) AS n_rejected",
        "bigint(status = 'ok') AS n_redelivered",
    )
    adjustments_df = claims_df.selectExpr(
        "feed", "stack(2, file_name, -1L, former, 1L) AS (file_name, n_redelivered)"
    )
    deltas_df = line_counts_df.unionByName(
        adjustments_df.dropna(), allowMissingColumns=True
    )
    deltas_df = materialize(sum_by(deltas_df, *_FILE_KEY))
    existing_df = lookup(commit, "files", deltas_df, _FILE_STATS_SCHEMA)
    upsert(
        commit,
        "files",
        sum_by(existing_df.unionByName(deltas_df), *_FILE_KEY),
        _FILE_KEY,
    )
