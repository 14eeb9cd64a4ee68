"""Incremental maintenance of set similarity joins over append-only sets.

A pair can only change if one of its sets gained a member, so only those pairs are recomputed. The
store holds the memberships twice, as ``members`` by key and as the inverted index ``holders`` by
member, plus each member's frequency in ``popularity``. A batch looks up only the sets it updates and
their candidate matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from footfall.operators.overlap import (
    KEY_PAIR,
    compare_sets,
    jaccard_pairs,
    overlap_pairs,
)
from footfall.plans.joins import join_aggregate
from footfall.plans.ordering import with_group_row_number
from footfall.plans.staging import materialize, run_concurrently
from footfall.sources.keyed import lookup, upsert
from footfall.sources.store import Commit, Store

MEMBERS_SCHEMA = "key string, member string"
SIMILAR_PAIRS_SCHEMA = "key_1 string, key_2 string, similarity double"
EDGES_SCHEMA = "key_1 string, key_2 string"
_POPULARITY_SCHEMA = "member string, n_sets bigint"
# If the updated sets hold this fraction of all rows, candidate lookup costs more than it saves.
BROAD_BATCH_FRACTION = 0.25


def refresh_similar_pairs(
    commit: Commit, incoming: DataFrame, threshold: float
) -> None:
    """Append new memberships and apply the resulting upserts and deletes to ``similar_pairs``."""
    # Any previous or new match shares at least this fraction of the set's existing members.
    sets, updated_keys = _append_memberships(
        commit, incoming, min_shared=f"floor({threshold}D * earlier_size)"
    )
    current_pairs = jaccard_pairs(sets, threshold, updated_keys).select(
        *KEY_PAIR, "similarity"
    )
    stale_pairs = None
    if updated_keys is not None:
        current_pairs = materialize(current_pairs)
        stale_pairs = (
            lookup(commit, "similar_pairs", sets.selectExpr("key AS key_1"))
            .selectExpr(*KEY_PAIR, "explode(array(key_1, key_2)) AS key")
            .join(updated_keys, "key", "semi")
            .select(*KEY_PAIR)
            .subtract(current_pairs.select(*KEY_PAIR))
        )
    upsert(
        commit,
        "similar_pairs",
        current_pairs,
        KEY_PAIR,
        deleted=stale_pairs,
        bucket_by=["key_1"],
    )


def append_new_edges(commit: Commit, incoming: DataFrame, min_shared: int) -> None:
    """Append new memberships and add pairs whose overlap now reaches ``min_shared`` to ``edges``."""
    sets, updated_keys = _append_memberships(commit, incoming, str(min_shared))
    edges = overlap_pairs(sets, min_shared, updated_keys).select(*KEY_PAIR)
    if updated_keys is not None:
        edges = materialize(edges)
        edges = edges.join(lookup(commit, "edges", edges), KEY_PAIR, "anti")
    commit.append("edges", edges, bucket_by=KEY_PAIR)


def diff_similar_pairs(
    sets_before: DataFrame,
    pairs_before: DataFrame,
    sets_after: DataFrame,
    pairs_after: DataFrame,
) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` pairs with their similarity before and after."""
    changed_pairs = materialize(
        pairs_before.withColumnRenamed("similarity", "before")
        .join(pairs_after.withColumnRenamed("similarity", "after"), KEY_PAIR, "full")
        .filter("NOT before <=> after")
        .selectExpr(
            *KEY_PAIR,
            "nvl2(before, nvl2(after, 'changed', 'removed'), 'added') AS change",
        )
    )

    def compute_similarity(sets: DataFrame, output_col: str) -> DataFrame:
        similarities = compare_sets(changed_pairs, sets)
        return similarities.selectExpr(
            *KEY_PAIR, f"coalesce(similarity, 0) AS {output_col}"
        )

    before, after = run_concurrently(
        changed_pairs.sparkSession,
        lambda: compute_similarity(sets_before, "similarity_before"),
        lambda: compute_similarity(sets_after, "similarity_after"),
    )
    return before.join(after, KEY_PAIR).join(changed_pairs, KEY_PAIR)


def _append_memberships(
    commit: Commit, incoming: DataFrame, min_shared: str
) -> tuple[DataFrame, DataFrame | None]:
    """Append unseen memberships and return the sets to compare and the keys of the updated sets.

    Uses prefix filtering: a set that shares ``min_shared`` members with an updated set must share
    one outside its ``min_shared - 1`` most frequent, so those are skipped in the ``holders`` lookup.
    On the initial load, all sets are returned and the keys are None.
    """
    store = commit.store
    if is_initial_load := "members" not in store:
        inserted = commit.append("members", incoming, ["key"])
    else:
        incoming = materialize(incoming)
        existing = materialize(lookup(store, "members", incoming))
        inserted = commit.append(
            "members", incoming.join(existing, ["key", "member"], "anti"), ["key"]
        )
    count_deltas = inserted.selectExpr("member", "1L AS n_sets")

    def compute_popularity(df: DataFrame) -> DataFrame:
        counts = lookup(store, "popularity", df, _POPULARITY_SCHEMA).union(count_deltas)
        return counts.groupBy("member").agg(F.sum("n_sets").alias("n_sets"))

    commit.append("holders", inserted, ["member"])
    upsert(commit, "popularity", compute_popularity(inserted), ["member"])
    if is_initial_load:
        return inserted, None

    updated_keys = materialize(inserted.select("key").distinct())
    if _is_broad_batch(store, updated_keys, existing):
        return commit.read("members"), updated_keys
    existing = existing.join(updated_keys, "key", "semi")
    updated_sets = existing.unionByName(inserted)
    ranked = with_group_row_number(
        join_aggregate(updated_sets, compute_popularity(updated_sets), "member"),
        ["key"],
        [desc("n_sets"), "member"],
    )
    previous_sizes = existing.groupBy("key").agg(expr("count(*) AS earlier_size"))
    prefix_members = join_aggregate(ranked, previous_sizes, "key", "left").filter(
        f"position >= coalesce({min_shared}, 0)"
    )
    candidate_keys = (
        lookup(store, "holders", prefix_members).select("key").union(updated_keys)
    )
    return (
        materialize(lookup(store, "members", candidate_keys).unionByName(inserted)),
        updated_keys,
    )


def _is_broad_batch(store: Store, updated_keys: DataFrame, existing: DataFrame) -> bool:
    """Return whether a batch updates every bucket and has already read much of the table."""
    if len(store.buckets_of("members", updated_keys)) < store.n_buckets("members"):
        return False
    return existing.count() >= BROAD_BATCH_FRACTION * store.read("members").count()
