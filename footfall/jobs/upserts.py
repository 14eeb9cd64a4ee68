"""Jobs that upsert incoming batches into stored tables.

Each stored record keeps its source ``line_id``, so a replayed or out-of-order batch cannot
overwrite newer data. Only buckets containing the batch's keys are read, and only buckets with
changed records are rewritten. ``initial`` is the path of the snapshot used to bootstrap the table
and is ignored once the table exists. Each job returns the merged table with the change type of
every record.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from footfall.functions.reviews import date_sort_key
from footfall.operators.recommend.matrix import clean_ratings
from footfall.operators.versions import (
    mark_as_snapshot,
    merge_with_change_type,
    select_newer_versions,
)
from footfall.plans.staging import materialize
from footfall.sources import schemas
from footfall.sources.deliveries import (
    accepted,
    parse_business_lines,
    parse_rating_lines,
    parse_review_lines,
)
from footfall.sources.keyed import lookup, upsert
from footfall.sources.readers import read_csv_records, read_json_records, read_lines
from footfall.sources.store import Store


@dataclass(frozen=True)
class _TableSpec:
    name: str
    key: list[str]
    read_dump: Callable[[SparkSession, str], DataFrame]
    parse: Callable[[DataFrame], DataFrame]
    version: Callable[[], Column] = lambda: struct("line_id")
    compared: Sequence[str] = ()


_REVIEWS = _TableSpec(
    "reviews",
    ["review_id"],
    lambda spark, path: read_json_records(spark, path, schemas.REVIEW).distinct(),
    parse_review_lines,
    version=lambda: struct(date_sort_key(), "line_id"),
)
_BUSINESSES = _TableSpec(
    "businesses",
    ["business_id"],
    lambda spark, path: read_json_records(spark, path, schemas.BUSINESS),
    parse_business_lines,
    compared=["state"],
)
_RATINGS = _TableSpec(
    "ratings",
    schemas.PAIR_KEY,
    lambda spark, path: clean_ratings(read_csv_records(spark, path, schemas.RATING)),
    parse_rating_lines,
    compared=["stars"],
)


def upsert_reviews(
    spark: SparkSession, lines: str, store: str, initial: str = ""
) -> DataFrame:
    """Upsert reviews, keeping the latest version by date and breaking ties by ``line_id``."""
    return _upsert(_REVIEWS, lines, Store(spark, store), initial)


def upsert_businesses(
    spark: SparkSession, lines: str, store: str, initial: str = ""
) -> DataFrame:
    """Upsert businesses, replacing each record in full with its latest version by ``line_id``."""
    return _upsert(_BUSINESSES, lines, Store(spark, store), initial)


def upsert_ratings(
    spark: SparkSession, lines: str, store: str, initial: str = ""
) -> DataFrame:
    """Upsert ratings, keeping the latest ``stars`` by ``line_id`` for each user-business pair."""
    merged_df = _upsert(_RATINGS, lines, Store(spark, store), initial)
    return merged_df.withColumn(
        "change", expr("IF(stars = previous_stars, 'kept', change)")
    )


def _upsert(spec: _TableSpec, lines: str, store: Store, initial: str) -> DataFrame:
    incoming_df = materialize(
        accepted(spec.parse(read_lines(store.spark, lines, ledger=store)))
    )
    if initial and spec.name not in store:
        with store.commit() as commit:
            snapshot_df = spec.read_dump(store.spark, initial).dropna(subset=spec.key)
            commit.replace(spec.name, mark_as_snapshot(snapshot_df), spec.key)
    existing_df = store.read(spec.name, incoming_df.schema)
    with store.commit() as commit:
        matched_df = lookup(store, spec.name, incoming_df, incoming_df.schema)
        updates_df = select_newer_versions(
            matched_df, incoming_df, spec.key, spec.version()
        )
        upserted_df = upsert(commit, spec.name, updates_df, spec.key)
    return merge_with_change_type(
        existing_df, upserted_df, spec.key, spec.compared
    ).drop("line_id")
