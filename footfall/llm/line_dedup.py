"""Exact and fuzzy line deduplication using a partition-based edit distance join.

If a line is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged (Li, Deng, Wang
and Feng 2011). Each distinct line is therefore indexed by its segments and its length. To find
candidates, a line probes the index for each compatible length, using only the few substrings at
positions where a matching segment could occur.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    monotonically_increasing_id,
    split,
)

from footfall.llm.arrays import (
    ColumnBatch,
    to_binary_array,
    map_bounded_batches,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialize_with_cleanup,
    select_keyed_texts,
)
from footfall.llm.edit_distance import is_within_edit_distance
from footfall.llm.hashing import RabinKarp, mix, build_parity_sketch
from footfall.llm.linking import Comparison, find_candidate_buckets, assign_components
from footfall.llm.sieve import find_duplicate_hashes
from footfall.operators.graph.structure import join_node_attributes
from footfall.plans.joins import join_aggregate_once
from footfall.plans.staging import materialize, union_all

# Buckets with more unresolved lines than this are split on segments of the lines' remaining text.
HOT_BUCKET_LINES = 256
# One edit changes up to n n-grams, so short n-grams give the tightest bound on edit distance.
_SKETCH_NGRAM_SIZE = 2

_LINE_POSITION_SQL = (
    "struct(doc_id IS NULL AS lacks_id, doc_id, text_key, id_key, line_no)"
)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 10
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first in each cluster.

    Lines are delimited by ``\\n``. Two lines match if their edit distance in code points is at most
    ``max_edits`` and at most one per ``chars_per_edit`` characters of the shorter line. Clusters
    are connected components, and each keeps the line with the lowest document id and line number.

    Returns ``(doc_id, n_lines, n_exact, n_near, removed, text)`` for every row. Each entry in
    ``removed`` has the zero-based ``line_no``, the ``keep_id`` and ``keep_line_no`` of the retained
    line, and ``is_exact``, which is true if the two lines are identical. Blank lines are always
    kept, and a null text counts as a blank line. Rows with the same id and text are treated as one
    document and get the same result; ties between different texts with the same id are broken by
    text hash.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if max_edits < 0 or chars_per_edit < 1:
        raise ValueError(
            "max_edits must not be negative, and chars_per_edit must be positive"
        )
    texts = select_keyed_texts(docs)
    removals = materialize_with_cleanup(
        docs.sparkSession, lambda: _removals(texts, max_edits, chars_per_edit)
    )
    doc_lines = texts.join(removals, DOC_KEY, "left").select(
        "doc_id",
        coalesce("removed", array()).alias("removed"),
        split("text", "\n").alias("lines"),
    )
    kept_line_numbers_sql = (
        "array_except(sequence(0, size(lines) - 1), removed.line_no)"
    )
    return doc_lines.selectExpr(
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(array_remove(removed.is_exact, false))) AS n_exact",
        "bigint(size(array_remove(removed.is_exact, true))) AS n_near",
        "removed",
        f"array_join(transform({kept_line_numbers_sql}, number -> lines[number]), '\\n') AS text",
    )


def build_probe_plan(max_edits: int) -> list[tuple[int, int, int]]:
    """Return a line's index probes as ``(shorter_by, segment, shift)``, its own segments first.

    A matching line has at least one unchanged segment with no more edits on either side than there
    are segments on that side. This bounds how far the segment can have shifted.
    """
    plan = [
        (shorter_by, segment, shift)
        for shorter_by in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shorter_by - shift) <= max_edits - segment
    ]
    return sorted(plan, key=lambda probe: probe[0] != 0 or probe[2] != 0)


def _removals(texts: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """Return ``(DOC_KEY, removed)`` for documents with at least one line to remove."""
    index_batch = partial(_index_lines, RabinKarp(), max_edits, chars_per_edit)
    schema = (
        f"{DOC_KEY_SCHEMA}, doc_id bigint, line_no int, digest binary, hashes binary"
    )
    occurrences = materialize(map_bounded_batches(texts, index_batch, schema))
    lines = materialize(
        occurrences.groupBy("digest")
        .agg(
            expr(f"min({_LINE_POSITION_SQL}) AS first"),
            expr("count(*) AS n_places"),
            expr("any_value(hashes) AS hashes"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    n_hashes = lines.count() * len(build_probe_plan(max_edits))
    entries = materialize(
        find_duplicate_hashes(lines.select("node", "hashes"), n_hashes)
    )
    is_indexed_sql = f"number <= {max_edits} AS is_indexed"
    members = find_candidate_buckets(
        entries.selectExpr("hash AS bucket", "node", is_indexed_sql)
    )
    candidates = members.selectExpr("node", "true AS is_candidate").distinct()
    # Most lines occur once and have no near-duplicate candidates, so filter them out early.
    possible_duplicates = materialize(
        lines.drop("hashes")
        .join(candidates, "node", "left")
        .filter("n_places > 1 OR is_candidate")
    )
    candidate_lines = _fetch_lines(texts, possible_duplicates.filter("is_candidate"))
    clustered = assign_components(
        possible_duplicates,
        members,
        _build_edit_distance_comparison(candidate_lines, max_edits, chars_per_edit),
    )
    canonical_lines = clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    removal_sql = """struct(line_no, keeper.doc_id AS keep_id, keeper.line_no AS keep_line_no,
                      first = keeper AS is_exact)"""
    return (
        occurrences.join(
            join_aggregate_once(clustered, canonical_lines, "component"), "digest"
        )
        .filter(f"{_LINE_POSITION_SQL} != keeper")
        .groupBy(DOC_KEY)
        .agg(expr(f"sort_array(collect_set({removal_sql})) AS removed"))
    )


def _fetch_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(node, line)``, reading each line's text from its first occurrence."""
    line_refs = lines.groupBy("first.id_key", "first.text_key").agg(
        expr("collect_list(struct(first.line_no, node)) AS wanted")
    )
    matched_docs = join_aggregate_once(texts, line_refs, DOC_KEY).select(
        "text", "wanted"
    )
    return map_bounded_batches(
        matched_docs, _extract_lines, "node bigint, line string"
    ).distinct()


def _build_edit_distance_comparison(
    candidates: DataFrame, max_edits: int, chars_per_edit: int
) -> Comparison:
    """Build a ``Comparison`` that matches ``(node, line)`` candidates by edit distance."""
    schema = "node bigint, line string, sketch binary"
    lines = materialize(
        map_bounded_batches(
            candidates, partial(_compute_sketches, RabinKarp()), schema, by="line"
        )
    )

    def is_linked(*pair: str) -> bool:
        return is_within_edit_distance(
            *pair, min(max_edits, min(map(len, pair)) // chars_per_edit)
        )

    def verify_batch(rows: pa.RecordBatch) -> ColumnBatch:
        line_columns = rows["src_line"].to_pylist(), rows["dst_line"].to_pylist()
        return {"is_linked": list(map(is_linked, *line_columns))}

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        schema = ", ".join(map(" ".join, [*pairs.dtypes, ("is_linked", "boolean")]))
        verified = map_bounded_batches(
            join_node_attributes(pairs, lines, "line"),
            verify_batch,
            schema,
            by="src_line",
        )
        return verified.filter("is_linked").drop("is_linked")

    return Comparison(
        lines.selectExpr(
            "node", "sketch", f"{_SKETCH_NGRAM_SIZE * max_edits} slack", "line content"
        ),
        verify_pairs,
        HOT_BUCKET_LINES,
        partial(_split_hot_buckets, lines, max_edits, chars_per_edit),
        is_linked,
    )


def _split_hot_buckets(
    lines: DataFrame, max_edits: int, chars_per_edit: int, crowds: DataFrame
) -> DataFrame:
    """Split the hot buckets in ``crowds`` without losing matches, returning ``(bucket, node)``.

    Removing a shared segment from two matching lines preserves their edit distance, so the join is
    repeated on the remaining text (``rest``) in every bucket that is still hot. A line gets one
    entry for each possible length difference from a shorter or equal-length match (``surplus``),
    and is indexed where that difference is 0.
    """
    entries = (
        lines.join(crowds.select("node").distinct(), "node")
        .selectExpr(
            "node", "line AS rest", f"explode(sequence(0, {max_edits})) AS surplus"
        )
        .withColumn("bucket", expr("bigint(length(rest) - surplus)"))
        .withColumn(
            "n_edits", expr(f"int(least({max_edits}, bucket div {chars_per_edit}))")
        )
        .filter("n_edits >= greatest(surplus, 1)")
    )
    final_buckets = []
    while True:
        entries = materialize(entries)
        buckets = entries.groupBy("bucket").agg(
            expr("count(*) AS size"), expr("min(surplus) = 0 AS is_indexed")
        )
        candidate_buckets = buckets.filter("size > 1 AND is_indexed").select(
            "bucket", "size"
        )
        members = materialize(join_aggregate_once(entries, candidate_buckets, "bucket"))
        is_hot = expr(f"size > {HOT_BUCKET_LINES} AND length(rest) - surplus > n_edits")
        final_buckets.append(members.filter(~is_hot).select("bucket", "node"))
        if members.filter(is_hot).isEmpty():
            return union_all(final_buckets)
        entries = _bucket_by_segments(_strip_common_affixes(members.filter(is_hot)))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``, preserving edit distances."""

    def common_prefix_length(text_sql: str) -> Column:
        char_matches_sql = f"zip_with(split(min({text_sql}), ''), split(max({text_sql}), ''), (x, y) -> x <=> y)"
        return expr(
            f"int(array_position(array_append({char_matches_sql}, false), false)) - 1"
        )

    affix_lengths = entries.groupBy("bucket").agg(
        common_prefix_length("rest").alias("head"),
        common_prefix_length("reverse(rest)").alias("tail"),
    )
    stripped = expr(
        "substring(rest, head + 1, greatest(length(rest) - head - tail, surplus))"
    )
    return join_aggregate_once(entries, affix_lengths, "bucket").withColumn(
        "rest", stripped
    )


def _bucket_by_segments(entries: DataFrame) -> DataFrame:
    """Bucket each entry once per :func:`build_probe_plan` probe, removing the probed substring."""
    start_sql, end_sql = (
        f"(length(rest) - surplus) * (segment + {n}) div (n_edits + 1)" for n in (0, 1)
    )
    return (
        entries.withColumn("segment", expr("explode(sequence(0, n_edits))"))
        .withColumn("shift", expr("explode(sequence(-segment, segment))"))
        .selectExpr(
            "*", f"int({start_sql}) + shift AS start", f"int({end_sql}) + shift AS end"
        )
        .filter(
            "abs(surplus - shift) <= n_edits - segment AND start >= 0 AND end <= length(rest)"
        )
        .selectExpr(
            "node",
            "concat(left(rest, start), substring(rest, end + 1)) AS rest",
            "surplus",
            "xxhash64(bucket, segment, substring(rest, start + 1, end - start)) AS bucket",
            "n_edits",
        )
        .distinct()
    )


def _index_lines(
    hasher: RabinKarp, max_edits: int, chars_per_edit: int, rows: pa.RecordBatch
) -> ColumnBatch:
    """Return one row per non-blank line, with its digest and :func:`build_probe_plan` hashes."""
    doc_lines = pc.split_pattern(rows["text"], "\n")
    n_lines = pc.list_value_length(doc_lines).to_numpy()
    lines = doc_lines.flatten()
    non_blank_indices = np.flatnonzero(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines))
    )
    doc_indices = np.arange(len(rows)).repeat(n_lines)[non_blank_indices]
    lines = lines.take(non_blank_indices)
    encoded = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)

    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    shorter_by, segment, shift = np.array(build_probe_plan(max_edits)).T
    indexed_length = lengths[:, None] - shorter_by
    start = indexed_length * segment // (max_edits + 1) + shift
    end = indexed_length * (segment + 1) // (max_edits + 1) + shift
    is_valid = (
        (indexed_length >= chars_per_edit) & (start >= 0) & (end <= lengths[:, None])
    )
    substring_hashes = hasher.stretches(
        _to_code_points(b"".join(encoded).decode()),
        (lengths_to_offsets(lengths)[:-1, None] + start)[is_valid],
        (end - start)[is_valid],
    )
    index_id = (indexed_length * (max_edits + 1) + segment)[is_valid]
    return {
        **{name: rows[name].take(doc_indices) for name in (*DOC_KEY, "doc_id")},
        "line_no": concat_ranges(0, n_lines)[non_blank_indices],
        "digest": list(map(xxhash.xxh3_128_digest, encoded)),
        "hashes": to_binary_array(
            mix(substring_hashes).view(np.int64) ^ index_id, is_valid.sum(axis=1)
        ),
    }


def _extract_lines(rows: pa.RecordBatch) -> ColumnBatch:
    lines = [text.split("\n") for text in rows["text"].to_pylist()]
    line_numbers, nodes = rows["wanted"].flatten().flatten()
    positions = zip(
        pc.list_parent_indices(rows["wanted"]).to_pylist(), line_numbers.to_pylist()
    )
    return {"node": nodes, "line": [lines[row][line_no] for row, line_no in positions]}


def _compute_sketches(hasher: RabinKarp, rows: pa.RecordBatch) -> ColumnBatch:
    ngram_hashes = (
        hasher.windows(_to_code_points(line), _SKETCH_NGRAM_SIZE)
        for line in rows["line"].to_pylist()
    )
    return {"sketch": [build_parity_sketch(mix(hashes)) for hashes in ngram_hashes]}


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
