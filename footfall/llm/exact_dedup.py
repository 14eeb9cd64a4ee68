"""Exact document deduplication using a minimal perfect hash index of historical digests.

The index is a regular table with one row per shard. Each row holds the shard's hash function and
its slots, and each slot stores a full SHA-256 digest and the locator of its canonical document
(the ``winner``).
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import to_list_array, flatten_to_bytes
from footfall.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    WHITESPACE_PATTERN,
    materialize_with_cleanup,
    select_keyed_texts,
)
from footfall.llm.perfect_hash import PerfectHash
from footfall.plans.joins import join_aggregate, join_aggregate_once
from footfall.plans.staging import materialize

# Target number of digests per shard and per lookup batch. A shard takes about 1 MB.
SHARD_DIGESTS = 16_384

_LOCATOR = f"struct<doc_id bigint, {DOC_KEY_SCHEMA}>"
_SHARD = f"""
    shard bigint, level_sizes array<int>, bits binary,
    digests array<binary>, winners array<{_LOCATOR}>
"""
# The canonical document has the longest text, with ties broken by the smallest id.
_WINNER = """
    min_by(struct(doc_id, id_key, text_key), struct(-n_chars, doc_id IS NULL, doc_id, text_key))
    AS winner
"""


@dataclass(frozen=True)
class DedupHistory:
    """Previously seen documents and their index, as returned by :func:`build_index`."""

    docs: DataFrame
    index: DataFrame


def build_index(docs: DataFrame) -> DataFrame:
    """Build an index of the distinct texts in ``docs``, for use in a :class:`DedupHistory`."""
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _build_index_shards(_compute_digests(select_keyed_texts(docs))),
    )


def find_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns ``(DOC_KEY, doc_id, keep_id, group_size, kept, digest, is_indexed)`` for every row. A
    text found in ``history`` is a duplicate of the canonical document stored there, and is kept
    only if it is that same document. Other texts are deduplicated against each other. Without a
    history, the index is built from ``docs``. The canonical document of a group has the most code
    points, with ties broken by the smallest id.

    Each duplicate is compared byte by byte with its canonical document before it is dropped.
    ``group_size`` counts the rows of ``docs``. Null and blank texts form one group. At most one
    copy of a duplicated row is kept.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs)

    def group_duplicates() -> DataFrame:
        rows = materialize(
            _compute_digests(texts).withColumn("row", monotonically_increasing_id())
        )
        index = (
            materialize(_build_index_shards(rows)) if history is None else history.index
        )
        index_hits = _lookup_digests(
            materialize(rows.select("digest").distinct()), index
        )
        joined = materialize(join_aggregate_once(rows, index_hits, "digest", "left"))
        unmatched = _with_canonical_rows(joined.where("winner IS NULL"), "digest")
        matched = joined.where("winner IS NOT NULL").withColumn("is_indexed", lit(True))
        all_texts = (
            texts if history is None else texts.union(select_keyed_texts(history.docs))
        )
        return _with_group_stats(
            _verify_duplicates(matched.unionByName(unmatched), all_texts)
        )

    return materialize_with_cleanup(docs.sparkSession, group_duplicates)


def _normalised_text() -> Column:
    return regexp_replace("text", f"{WHITESPACE_PATTERN}+", "")


def _digest_of(normalised: Column) -> Column:
    return unhex(sha2(normalised, 256))


def _compute_digests(texts: DataFrame) -> DataFrame:
    return texts.select(
        *DOC_KEY,
        "doc_id",
        length("text").alias("n_chars"),
        _digest_of(_normalised_text()).alias("digest"),
    )


def _digest_partition_id(n_parts: int) -> Column:
    return pmod(xxhash64("digest"), lit(n_parts))


def _build_index_shards(rows: DataFrame) -> DataFrame:
    """Build the index shards for the distinct digests in ``rows``."""
    canonical_rows = materialize(rows.groupBy("digest").agg(expr(_WINNER)))
    n_shards = max(math.ceil(canonical_rows.count() / SHARD_DIGESTS), 1)
    schema = to_arrow_schema(StructType.fromDDL(_SHARD))

    def build_shard(group_key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        keys = _digests_to_uint64(entries["digest"])
        perfect_hash = PerfectHash.of(keys)
        slots = entries.take(perfect_hash.slots(keys).argsort())
        columns = {
            name: [value]
            for name, value in {"shard": group_key[0], **asdict(perfect_hash)}.items()
        }
        for name in ("digest", "winner"):
            columns[f"{name}s"] = to_list_array(
                slots[name].combine_chunks(), [len(slots)]
            )
        return pa.table(columns, schema)

    shards = canonical_rows.withColumn("shard", _digest_partition_id(n_shards)).groupBy(
        "shard"
    )
    return shards.applyInArrow(build_shard, _SHARD).withColumn(
        "n_shards", lit(n_shards)
    )


def _lookup_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``(digest, winner)`` for each of the distinct ``digests`` found in the index.

    Lookups run in bounded batches, each cogrouped with a replica of the one shard it needs.
    """
    n_shards = index.agg(F.max("n_shards")).first()[0] or 1
    n_batches = n_shards * max(
        math.ceil(digests.count() / (n_shards * SHARD_DIGESTS)), 1
    )
    shard_replicas = index.withColumn(
        "batch", expr(f"explode(sequence(shard, {n_batches - 1}L, {n_shards}L))")
    )
    return (
        digests.withColumn("batch", _digest_partition_id(n_batches))
        .groupBy("batch")
        .cogroup(shard_replicas.groupBy("batch"))
        .applyInArrow(_probe_shard, f"digest binary, winner {_LOCATOR}")
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up ``probes`` in the shard and return the slots whose stored digest matches."""
    slots = pa.table(
        {name: pc.list_flatten(shard[f"{name}s"]) for name in ("digest", "winner")}
    )
    if not len(probes) or not len(shard):
        return slots.slice(0, 0)
    perfect_hash = PerfectHash(
        shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
    )
    keys = _digests_to_uint64(probes["digest"])
    slot_ids = perfect_hash.slots(keys)
    return slots.take(
        slot_ids[
            (slot_ids >= 0)
            & (_digests_to_uint64(slots["digest"])[slot_ids] == keys).all(axis=1)
        ]
    )


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length digests to a uint64 matrix with one row per digest."""
    return (
        flatten_to_bytes(digests.combine_chunks())[0]
        .view("<u8")
        .reshape(len(digests), -1)
    )


def _with_canonical_rows(rows: DataFrame, by: str) -> DataFrame:
    """Assign a canonical document to each group of column ``by``, without using the index."""
    canonical_rows = rows.groupBy(by).agg(expr(_WINNER), lit(False).alias("is_indexed"))
    return join_aggregate(rows.drop("winner", "is_indexed"), canonical_rows, by)


def _verify_duplicates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each candidate duplicate with its canonical text, and regroup any mismatches."""
    duplicate_pairs = materialize(
        candidates.where("id_key != winner.id_key OR text_key != winner.text_key")
        .selectExpr(
            *DOC_KEY,
            "winner.id_key AS winner_id_key",
            "winner.text_key AS winner_text_key",
        )
        .distinct()
    )
    canonical_key = [f"winner_{name}" for name in DOC_KEY]
    # The key set grows with the corpus, so use a shuffle hash join; it also avoids sorting texts.
    required_keys = (
        duplicate_pairs.select(DOC_KEY)
        .union(duplicate_pairs.select(canonical_key))
        .distinct()
        .hint("shuffle_hash")
    )
    contents = join_aggregate_once(texts, required_keys, DOC_KEY, "semi").select(
        *DOC_KEY, _normalised_text().alias("content")
    )
    contents = materialize(contents.distinct())
    mismatches = materialize(
        duplicate_pairs.join(contents, DOC_KEY)
        .join(contents.toDF(*canonical_key, "expected"), canonical_key, "left")
        .where("content IS DISTINCT FROM expected")
        .select(*DOC_KEY, "content")
    )
    if mismatches.isEmpty():
        return candidates
    regrouped = _with_canonical_rows(
        candidates.join(mismatches, DOC_KEY), "content"
    ).drop("content")
    return candidates.join(mismatches, DOC_KEY, "anti").unionByName(regrouped)


def _with_group_stats(assignments: DataFrame) -> DataFrame:
    """Add each group's size, and mark at most one row of its canonical document as kept."""
    group_stats = assignments.groupBy("winner").agg(
        expr("count(*) AS group_size"),
        expr(
            "min(row) FILTER (WHERE struct(doc_id, id_key, text_key) = winner) AS kept_row"
        ),
    )
    return join_aggregate_once(assignments, group_stats, "winner").selectExpr(
        *DOC_KEY,
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "row <=> kept_row AS kept",
        "digest",
        "is_indexed",
    )
