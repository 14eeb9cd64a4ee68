"""Word-level substring deduplication by counting the Rabin-Karp hashes of all sliding windows."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from footfall.llm.arrays import (
    ColumnBatch,
    map_bounded_batches,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.documents import (
    DOC_KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    materialize_with_cleanup,
    select_keyed_texts,
)
from footfall.llm.hashing import RabinKarp, mix, hash_words
from footfall.llm.sieve import to_shuffle_batches, count_and_salt_hashes
from footfall.llm.spans import complement_spans, merge_spans, spans_within, total_length
from footfall.plans.joins import get_shuffle_partitions
from footfall.plans.staging import materialize, union_all

# Upper bounds on the windows counted per task and on the number of counting tasks per pass.
WINDOWS_PER_TASK = 8_000_000
TASKS_PER_PASS = 500_000

# A shuffle batch holds, in columnar form, the windows that one input batch sends to one partition.
_SHUFFLE_BATCH_SCHEMA = """
    part int, hash array<bigint>, n_places array<tinyint>, number array<bigint>, start array<int>
"""
# Exceeds the word count of any text, so a base offset below it plus a word position fits in an int.
_OFFSET_RANGE = 1 << 30
_WORD_WITH_SPACE_PATTERN = (
    f"(?:^{WHITESPACE_PATTERN}+)?{WORD_PATTERN}{WHITESPACE_PATTERN}*"
)


def remove_repeated_words(
    docs: DataFrame, window: int = 35, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Returns ``(doc_id, n_words, n_removed, spans, text)`` for every row. ``spans`` are the maximal
    removed intervals as zero-based word positions, and ``text`` is the remainder with its original
    whitespace. All occurrences are removed, including those within one document, so no tie-breaking
    is needed and duplicate rows are all emptied. Null, empty or shorter texts are left unchanged.

    Two windows match if their 64-bit hashes are equal and a second hash assigns them to the same
    partition. For a task that counts ``n`` windows, the false positive rate is thus ``n / 2**64``.
    The number of tasks scales with the corpus to keep ``n`` below :data:`WINDOWS_PER_TASK`. The
    hashes are split into at least ``passes`` shards, which are counted sequentially. More passes
    trade extra scans of the input for lower disk usage and do not affect the result.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be positive")
    texts = _with_doc_hash_and_offset(docs)
    removal_spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_removal_spans(texts, window, passes)
    )
    # Use a shuffle hash join to avoid sorting the texts.
    doc_spans = spans_within(coalesce("spans", array()), col("origin"), size("words"))
    tokenized = (
        texts.join(removal_spans.hint("shuffle_hash"), "number", "left")
        .withColumn(
            "words", regexp_extract_all("text", lit(_WORD_WITH_SPACE_PATTERN), 0)
        )
        .withColumn("spans", doc_spans)
    )
    retained_fragments = transform(
        complement_spans(tokenized.spans, size("words")),
        lambda gap: array_join(
            F.slice("words", gap["start"] + 1, gap["end"] - gap["start"]), ""
        ),
    )
    return tokenized.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        total_length(tokenized.spans).alias("n_removed"),
        "spans",
        when(size("spans") > 0, array_join(retained_fragments, ""))
        .otherwise(tokenized.text)
        .alias("text"),
    )


def _with_doc_hash_and_offset(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, number, origin)``, used to map windows back to their documents.

    ``number`` is a document hash, so a few collisions are expected in a very large corpus. Word
    positions are shifted by ``origin``, a base offset derived from a second hash, so that the spans
    of one colliding document fall outside the range of the other.
    """
    base_offset = pmod("text_key", lit(_OFFSET_RANGE)).cast("int").alias("origin")
    return select_keyed_texts(docs).select(
        "doc_id", "text", _doc_hash().alias("number"), base_offset
    )


def _doc_hash() -> Column:
    return xxhash64(*DOC_KEY)


def _find_removal_spans(texts: DataFrame, window: int, passes: int) -> DataFrame:
    """Return ``(number, spans)`` for the documents that contain a repeated window."""
    # A word and its trailing space take at least two bytes.
    max_windows = (texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) / 2
    passes = max(passes, ceil(max_windows / WINDOWS_PER_TASK / TASKS_PER_PASS))
    n_parts = max(
        get_shuffle_partitions(texts.sparkSession),
        ceil(max_windows / WINDOWS_PER_TASK / passes),
    )
    find_starts = partial(
        _find_repeated_window_starts, texts, window, n_shares=passes, n_parts=n_parts
    )
    shard_results = [materialize(find_starts(shard)) for shard in range(passes)]
    starts_by_doc = (
        union_all(shard_results)
        .groupBy("number")
        .agg(expr("sort_array(flatten(collect_list(starts))) AS starts"))
    )
    ends = transform("starts", lambda start: start + window)
    return starts_by_doc.select(
        "number", merge_spans(starts_by_doc.starts, ends).alias("spans")
    )


def _find_repeated_window_starts(
    texts: DataFrame, window: int, share: int, n_shares: int, n_parts: int
) -> DataFrame:
    """Return ``(number, starts)`` for the repeated windows in hash shard ``share``."""
    partition_hashes = partial(
        _partition_window_hashes, RabinKarp(), window, share, n_shares, n_parts
    )
    return (
        map_bounded_batches(
            texts.drop("doc_id"), partition_hashes, _SHUFFLE_BATCH_SCHEMA
        )
        .repartitionById(n_parts, "part")
        .select("part", inline(arrays_zip("hash", "n_places", "number", "start")))
        .withColumn("total", F.sum("n_places").over(Window.partitionBy("hash", "part")))
        .filter("total > 1")
        .groupBy("number")
        .agg(collect_set("start").alias("starts"))
    )


def _partition_window_hashes(
    hasher: RabinKarp,
    window: int,
    share: int,
    n_shares: int,
    n_parts: int,
    rows: pa.RecordBatch,
) -> ColumnBatch:
    """Hash all windows in a batch of documents and partition those in shard ``share``."""
    word_hashes, n_words = hash_words(rows["text"])
    n_windows = np.maximum(n_words - window + 1, 0)
    doc_offsets = lengths_to_offsets(n_words)[:-1]
    positions = concat_ranges(doc_offsets, n_windows)
    partition_keys = mix(hasher.windows(word_hashes[0], window)[positions])
    in_shard = partition_keys % n_shares == share
    positions = positions[in_shard]
    partition_keys = partition_keys[in_shard] // n_shares
    row_indices = np.arange(len(rows)).repeat(n_windows)[in_shard]
    hashes = hasher.windows(word_hashes[1], window)[positions]

    occurrence_counts, salts = count_and_salt_hashes(hashes)
    columns = {
        "hash": (hashes + salts).view(np.int64),
        "n_places": occurrence_counts,
        "number": rows["number"].to_numpy()[row_indices],
        "start": (
            positions + (rows["origin"].to_numpy() - doc_offsets)[row_indices]
        ).astype(np.int32),
    }
    return to_shuffle_batches(partition_keys + salts, n_parts, columns)
