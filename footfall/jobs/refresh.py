"""Jobs that refresh the state ranking incrementally, without rescanning the review dump.

Totals are stored per business, so a change of state reassigns all of that business's reviews.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from footfall.operators.rankings import (
    rank_by_stars,
    aggregate_star_totals,
    state_totals,
    sum_by,
)
from footfall.operators.versions import mark_as_snapshot, select_newer_versions
from footfall.plans.staging import materialize
from footfall.sources import schemas
from footfall.sources.deliveries import (
    accepted,
    parse_business_lines,
    parse_review_lines,
)
from footfall.sources.keyed import lookup, upsert
from footfall.sources.readers import read_json_records, read_lines
from footfall.sources.store import Commit, Store

_REVIEW_KEY = ["review_id"]
_BUSINESS_KEY = ["business_id"]


def start_state_totals(
    spark: SparkSession, reviews: str, businesses: str, store: str
) -> None:
    """Initialize or reset the store with the review dump's totals and each business's state."""
    review_dump = read_json_records(spark, reviews, schemas.REVIEW)
    listings = read_json_records(spark, businesses, schemas.BUSINESS)
    with Store(spark, store).commit() as commit:
        commit.replace(
            "dump_ids", review_dump.select("review_id").distinct(), _REVIEW_KEY
        )
        commit.replace(
            "totals",
            aggregate_star_totals(review_dump).selectExpr("*", "0L AS n_added"),
            _BUSINESS_KEY,
        )
        commit.replace(
            "states",
            mark_as_snapshot(listings.select("business_id", "state")),
            _BUSINESS_KEY,
        )
        commit.drop("added")


def refresh_state_ranking(
    spark: SparkSession, store: str, review_lines: str = "", business_lines: str = ""
) -> DataFrame:
    """Merge incoming reviews and listings into the store and recompute the ``ranking`` table.

    Updates to reviews in the original dump are ignored, and replaying a batch has no effect.
    """
    table_store = Store(spark, store)
    batches = [
        (merge_fn, read_lines(spark, path, ledger=table_store))
        for merge_fn, path in (
            (_merge_reviews, review_lines),
            (_update_business_states, business_lines),
        )
        if path
    ]
    with table_store.commit() as commit:
        for merge_fn, lines in batches:
            merge_fn(commit, lines)
        ranking = rank_by_stars(
            state_totals(commit.read("totals"), commit.read("states")), "state"
        )
        return commit.replace("ranking", ranking)


def _merge_reviews(commit: Commit, lines: DataFrame) -> None:
    key = _REVIEW_KEY
    incoming = accepted(parse_review_lines(lines)).select(
        *key, "line_id", "business_id", "stars"
    )
    incoming = materialize(incoming)
    existing = lookup(commit, "added", incoming, incoming.schema)
    updates = select_newer_versions(existing, incoming, key, struct("line_id"))
    not_in_dump = updates.join(lookup(commit, "dump_ids", incoming), key, "anti")
    upserted = upsert(commit, "added", not_in_dump, key)

    def to_deltas(reviews: DataFrame, sign: int) -> DataFrame:
        return reviews.selectExpr(
            "business_id",
            f"{sign}L AS n_reviews",
            f"{sign} * stars AS star_sum",
            f"{sign}L AS n_added",
        )

    deltas = to_deltas(upserted, 1).union(
        to_deltas(existing.join(upserted, key, "semi"), -1)
    )
    deltas = sum_by(deltas, "business_id")
    affected_totals = lookup(commit, "totals", deltas)
    upsert(
        commit,
        "totals",
        sum_by(affected_totals.unionByName(deltas), "business_id"),
        _BUSINESS_KEY,
    )


def _update_business_states(commit: Commit, lines: DataFrame) -> None:
    key = _BUSINESS_KEY
    incoming = materialize(
        accepted(parse_business_lines(lines)).select(*key, "state", "line_id")
    )
    updates = select_newer_versions(
        lookup(commit, "states", incoming), incoming, key, struct("line_id")
    )
    upsert(commit, "states", updates, key)
