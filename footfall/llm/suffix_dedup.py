"""Byte-level exact substring deduplication using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned into
many small arrays such that equal *windows* (the first ``length`` bytes of a suffix) are always
co-located. A window's *anchor* is its minimizer: the minimum hash among its shorter substrings, or
n-grams. Adjacent windows usually share an anchor and are shuffled together as one *segment* of
text. A segment whose anchor occurs only once contains no duplicates. The remaining segments are
grouped by anchor, and their suffixes are sorted and compared byte by byte.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)

from footfall.llm.arrays import (
    ColumnBatch,
    flatten_to_bytes,
    map_bounded_batches,
    concat_ranges,
    run_start_mask,
)
from footfall.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialize_with_cleanup,
    select_keyed_texts,
)
from footfall.llm.hashing import RabinKarp
from footfall.llm.spans import merge_spans, total_length
from footfall.llm.suffix_array import compute_lcp_array, sort_suffixes
from footfall.plans.joins import join_aggregate_once, repartition_across_cores
from footfall.plans.staging import materialize

# Maximum distinct segments per anchor in a suffix array. Anchors above this limit are treated as
# skewed, and their segments are repartitioned using longer n-grams.
ANCHOR_SEGMENTS = 512
# Anchors for a long text are computed in chunks of this many windows.
PIECE_WINDOWS = 1 << 16

_SEGMENT = ["anchor", "segment_key"]


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    Returns ``(doc_id, n_bytes, n_removed, spans, kept, text)`` for every row. ``spans`` are the
    maximal removed intervals and ``kept`` holds the remaining bytes. ``text`` is ``kept`` decoded,
    with U+FFFD replacing partially removed characters. All occurrences are removed, including
    overlapping ones and those within one document, so no tie-breaking is needed and duplicate rows
    are all emptied. Null, empty or shorter texts are left unchanged, and matches never cross
    document boundaries.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_keyed_texts(docs).select(
        *DOC_KEY, "doc_id", col("text").cast("binary").alias("bytes")
    )
    gram_sizes = sorted({max(length // 4, 1), length - length // 8, length})
    texts_with_counts = texts.selectExpr(*DOC_KEY, "bytes", "1L AS copies")
    removal_spans = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(texts_with_counts, length, gram_sizes),
    )
    # Use a shuffle hash join to avoid sorting the texts.
    texts_with_spans = texts.join(
        removal_spans.hint("shuffle_hash"), DOC_KEY, "left"
    ).select("doc_id", coalesce("spans", array()).alias("spans"), "bytes")
    schema = "doc_id bigint, spans array<struct<start: int, end: int>>, kept binary"
    deduplicated = map_bounded_batches(
        texts_with_spans, _remove_spans, schema, by="bytes"
    )
    n_removed = total_length(deduplicated.spans)
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        "spans",
        "kept",
        make_valid_utf8(deduplicated.kept.cast("string")).alias("text"),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, gram_sizes: list[int]
) -> DataFrame:
    """Return ``(DOC_KEY, spans)`` for the ``(DOC_KEY, bytes, copies)`` rows with a repeated window.

    The segments of a skewed anchor contain every occurrence of their windows, so they are searched
    recursively as a separate corpus, using the next of ``gram_sizes``. The last size is a whole
    window, at which no anchor is skewed.
    """
    gram, *remaining_gram_sizes = gram_sizes
    occurrences = materialize(_find_shared_segments(texts, length, gram))
    segments = materialize(
        occurrences.groupBy(*_SEGMENT, "bytes").agg(F.sum("copies").alias("copies"))
    )
    is_skewed = (col("count") > ANCHOR_SEGMENTS) & lit(bool(remaining_gram_sizes))
    skewed_anchors = materialize(segments.groupBy("anchor").count().filter(is_skewed))
    runs = _search_suffix_arrays(
        segments.join(skewed_anchors, "anchor", "anti"), length
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = segments.join(skewed_anchors, "anchor", "semi").toDF(
            *DOC_KEY, "bytes", "copies"
        )
        skewed_spans = _find_repeated_spans(
            materialize(skewed_segments), length, remaining_gram_sizes
        )
        runs = runs.union(skewed_spans.select(*DOC_KEY, inline("spans")))
    run_expr = "struct(offset + start AS start, offset + end AS end)"
    runs_by_doc = (
        join_aggregate_once(occurrences, runs, _SEGMENT)
        .groupBy(DOC_KEY)
        .agg(expr(f"sort_array(collect_set({run_expr})) AS runs"))
    )
    return runs_by_doc.select(
        *DOC_KEY,
        merge_spans(runs_by_doc.runs["start"], runs_by_doc.runs["end"]).alias("spans"),
    )


def _find_shared_segments(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the location and bytes of each segment whose anchor occurs more than once."""
    segment_bounds = materialize(
        map_bounded_batches(
            texts.filter(F.length("bytes") >= length),
            partial(_compute_segment_bounds, RabinKarp(), length, gram),
            f"{DOC_KEY_SCHEMA}, offset int, size int, anchor bigint, n_places bigint",
            by="bytes",
        )
    )
    shared_anchors = (
        segment_bounds.groupBy("anchor")
        .agg(F.sum("n_places").alias("total"))
        .filter("total > 1")
    )
    candidate_bounds = (
        join_aggregate_once(
            segment_bounds, shared_anchors.select("anchor"), "anchor", "semi"
        )
        .groupBy(DOC_KEY)
        .agg(expr("sort_array(collect_set(struct(offset, size, anchor))) AS outlines"))
    )
    schema = f"{DOC_KEY_SCHEMA}, copies bigint, offset int, anchor bigint, bytes binary"
    occurrences = map_bounded_batches(
        join_aggregate_once(texts, candidate_bounds, DOC_KEY),
        _extract_segments,
        schema,
        by="bytes",
    )
    return occurrences.withColumn("segment_key", xxhash64("bytes"))


def _search_suffix_arrays(segments: DataFrame, length: int) -> DataFrame:
    """Return ``(anchor, segment_key, start, end)`` for the repeated runs in distinct segments."""
    groups = (
        repartition_across_cores(segments, "anchor")
        .groupBy("anchor")
        .agg(
            expr(
                "collect_list(struct(anchor, segment_key, bytes, copies)) AS segments"
            ),
            # The weight scales with window length because comparing two suffixes copies both windows.
            expr(
                f"sum(length(bytes) - {length - 1}) * {max(length // 16, 8)} AS weight"
            ),
        )
    )
    schema = "anchor bigint, segment_key bigint, start int, end int"
    return map_bounded_batches(
        groups, partial(_find_repeated_runs, length), schema, by="weight"
    )


def _compute_segment_bounds(
    hasher: RabinKarp, length: int, gram: int, rows: pa.RecordBatch
) -> ColumnBatch:
    """Split texts into segments. ``n_places`` exceeds 1 if the anchor is known to repeat."""
    row_indices, chunk_results = [], []
    for row_index, text in enumerate(rows["bytes"].to_pylist()):
        for offset in range(0, len(text) - length + 1, PIECE_WINDOWS):
            chunk = np.frombuffer(text, np.uint8)[
                offset : offset + PIECE_WINDOWS + length - 1
            ]
            run_starts, *rest = _find_anchor_runs(
                hasher.windows(chunk, gram), length - gram + 1
            )
            row_indices += [row_index] * len(run_starts)
            chunk_results.append((run_starts + offset, *rest))
    offsets, n_windows, anchors, has_repeated_anchor = map(
        np.concatenate, zip(*chunk_results)
    )
    return {
        **{name: rows[name].take(row_indices) for name in DOC_KEY},
        "offset": offsets,
        "size": n_windows + length - 1,
        "anchor": anchors.view(np.int64),
        "n_places": rows["copies"].to_numpy()[row_indices] + has_repeated_anchor,
    }


def _find_anchor_runs(hashes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows of ``width`` hashes that share an anchor.

    Returns each run's first window, window count and anchor, and whether the anchor occurs at more
    than one position in the run. Only such a run can exceed ``width``, in which case it is split.
    """
    # Pack each position into the low bits of its hash, so the sliding minimum gives the argmin too.
    # Every chunk reserves as many bits as the longest; otherwise equal windows could get different
    # anchors.
    position_bits = (PIECE_WINDOWS + width - 1).bit_length()
    minima = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    positions = (minima & (1 << position_bits) - 1).view(np.int64)
    anchors = hashes[positions]
    bounds = [*np.flatnonzero(run_start_mask(anchors)).tolist(), len(anchors)]
    run_starts = np.array(
        [n for start, end in pairwise(bounds) for n in range(start, end, width)]
    )
    run_ends = np.append(run_starts[1:], len(anchors))
    return (
        run_starts,
        run_ends - run_starts,
        anchors[run_starts],
        positions[run_starts] != positions[run_ends - 1],
    )


def _extract_segments(rows: pa.RecordBatch) -> ColumnBatch:
    """Explode the segment bounds in ``outlines`` into one row per segment, with its bytes."""
    texts = rows["bytes"].to_pylist()
    row_indices = pc.list_parent_indices(rows["outlines"])
    offsets, sizes, anchors = rows["outlines"].flatten().flatten()
    slices = zip(
        *(column.to_numpy().tolist() for column in (row_indices, offsets, sizes))
    )
    return {
        **{name: rows[name].take(row_indices) for name in (*DOC_KEY, "copies")},
        "offset": offsets,
        "anchor": anchors,
        "bytes": [
            texts[row_index][offset : offset + size]
            for row_index, offset, size in slices
        ],
    }


def _find_repeated_runs(length: int, groups: pa.RecordBatch) -> ColumnBatch:
    """Build one suffix array over a batch of anchor groups and return the repeated runs."""
    anchors, segment_keys, segment_bytes, copies = (
        groups["segments"].flatten().flatten()
    )
    text, offsets = flatten_to_bytes(segment_bytes)
    n_windows = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    suffix_array = sort_suffixes(text, starts, length)
    match_indices = np.flatnonzero(
        compute_lcp_array(text, suffix_array, length) == length
    )

    is_repeated = np.zeros(len(text), bool)
    is_repeated[starts] = (copies.to_numpy() > 1).repeat(n_windows)
    is_repeated[suffix_array[match_indices]] = is_repeated[
        suffix_array[match_indices + 1]
    ] = True
    repeated_starts = np.flatnonzero(is_repeated)
    segment_indices = np.arange(len(segment_bytes)).repeat(n_windows)[
        is_repeated[starts]
    ]
    # Gaps and islands: this value is constant within a run and increases at a gap or a new segment.
    is_run_start = run_start_mask(
        repeated_starts - np.arange(len(repeated_starts)) + segment_indices
    )
    segment_indices = segment_indices[is_run_start]
    return {
        "anchor": anchors.take(segment_indices),
        "segment_key": segment_keys.take(segment_indices),
        "start": repeated_starts[is_run_start] - offsets[segment_indices],
        "end": repeated_starts[np.roll(is_run_start, -1)]
        - offsets[segment_indices]
        + length,
    }


def _remove_spans(rows: pa.RecordBatch) -> ColumnBatch:
    """Return the bytes of each text that fall outside its spans."""
    retained_bytes = []
    for text, spans in zip(rows["bytes"].to_pylist(), rows["spans"].to_pylist()):
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        retained_bytes.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return {"kept": retained_bytes}
