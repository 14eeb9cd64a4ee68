"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each *window* of a benchmark item is represented as a set of (shingle, offset) pairs. A document
span containing ``required`` of a window's ``n`` shingles must contain at least one of any
``n - required + 1`` of them (Chaudhuri, Ganti and Kaushik 2006). Only that many are used as join
keys, choosing the rarest in the corpus; these form the window's *prefix*. Candidates are kept if
the window fits within the document bounds, and are then verified against the actual words.

Almost all corpus shingles are absent from the benchmark. A size-bounded Bloom filter drops most of
them before the shuffle, with no false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    inline,
    row_number,
    sort_array,
    split,
    struct,
)

from footfall.llm.arrays import (
    ColumnBatch,
    to_list_array,
    flatten_to_bytes,
    map_bounded_batches,
    concat_ranges,
)
from footfall.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    materialize_with_cleanup,
    select_keyed_texts,
)
from footfall.llm.hashing import RabinKarp, mix
from footfall.llm.spans import merge_spans, total_length
from footfall.plans.joins import join_aggregate_once
from footfall.plans.staging import materialize

# Maximum Bloom filter size in 64-bit cells (16 MB), enough for tens of millions of shingles. A
# larger benchmark sends more false positives to the join but does not affect the result.
FILTER_CELLS = 1 << 21

# Byte normalization table: lowercases A-Z and maps non-alphanumeric ASCII to 0.
_FOLDED = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)
_PROBES = "array<struct<shingle: bigint, place: int, n_before: int, context: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find word spans in ``docs`` that match a window of a benchmark item ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any ``window`` consecutive words of an item, or the whole item if it is shorter. It matches a
    document span of equal length if at least a ``containment`` fraction of its shingles appear at
    the same offsets. A value of 1 requires an exact match; lower values allow word substitutions.

    Returns ``(*DOC_KEY, doc_id, n_words, n_hit, spans, item_ids)`` for every row. ``spans`` are the
    merged match intervals as zero-based word offsets, and ``n_hit`` is their total length.
    ``item_ids`` are the distinct ids of the matched items, as sorted strings.

    Null or empty text in either table has no words. An item with a null id contributes spans but is
    not listed, and items that share an id are listed once. Duplicate rows each get the same result.
    Long texts are processed in full, extra columns are ignored, an empty benchmark matches nothing,
    and empty ``docs`` produces no rows.
    """
    if not (1 <= shingle_words <= window and 0 < containment <= 1):
        raise ValueError(
            "a shingle must fit into a window, and containment must be a share"
        )
    texts_df = select_keyed_texts(docs)

    def compute_matches() -> DataFrame:
        items = benchmark.selectExpr(
            "string(item_id) AS item_id", "coalesce(text, '') AS text"
        )
        extract_windows = partial(
            _extract_item_windows, RabinKarp(), window, shingle_words
        )
        schema = "item_id string, window string, size int, shingles array<bigint>"
        windows_df = materialize(
            map_bounded_batches(items, extract_windows, schema).distinct()
        )
        widths = windows_df.selectExpr(
            f"collect_set(least(size, {shingle_words}))"
        ).first()[0]
        prefixes = materialize(
            _build_prefix_index(windows_df, texts_df, widths, containment)
        )
        extract_probes = partial(
            _extract_probes,
            _ShingleScanner(RabinKarp(), widths, _build_bloom_filter(prefixes)),
            window,
        )
        schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, n_words bigint, probes {_PROBES}"
        scanned = materialize(map_bounded_batches(texts_df, extract_probes, schema))
        return _summarise_contamination(
            scanned, materialize(_occurrences(scanned, prefixes)), windows_df
        )

    return materialize_with_cleanup(docs.sparkSession, compute_matches)


def _build_prefix_index(
    windows_df: DataFrame, texts_df: DataFrame, widths: list[int], containment: float
) -> DataFrame:
    """Index the prefix shingles that occur in the corpus.

    Returns ``(shingle, window, size, n_shingles, required, offset)``.
    """
    threshold = Fraction(containment).limit_denominator(10**6)
    ceil_numerator = (
        f"(size(shingles) * {threshold.numerator}L + {threshold.denominator - 1})"
    )
    shingles_df = (
        windows_df.drop("item_id")
        .distinct()
        .selectExpr(
            "window",
            "size",
            "size(shingles) AS n_shingles",
            f"greatest({ceil_numerator} div {threshold.denominator}, 1) AS required",
            "posexplode(shingles) AS (offset, shingle)",
        )
    )
    bloom_filter = _build_bloom_filter(
        windows_df.select(explode("shingles").alias("shingle"))
    )
    count_shingles = partial(
        _count_shingles, _ShingleScanner(RabinKarp(), widths, bloom_filter)
    )
    frequencies_df = (
        map_bounded_batches(
            texts_df.select("text"), count_shingles, "shingle bigint, frequency bigint"
        )
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    frequency_window = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        join_aggregate_once(shingles_df, frequencies_df, "shingle", "left")
        .withColumn("rarity", row_number().over(frequency_window))
        .filter("rarity <= n_shingles - required + 1 AND frequency > 0")
        .drop("rarity", "frequency")
    )


def _occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``(*DOC_KEY, window, start, end)`` for in-bounds candidates that pass verification."""
    width_expr = "size - n_shingles + 1"
    overlap_expr = f"""filter(sequence(1, n_shingles),
                        first -> slice(found, first, {width_expr}) = slice(wanted, first, {width_expr}))"""
    return (
        scanned.select(*DOC_KEY, "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .withColumn("start", expr("place - offset"))
        .filter("size <= n_words AND start BETWEEN 0 AND n_words - size")
        .withColumn(
            "found", expr("slice(split(context, ' '), n_before - offset + 1, size)")
        )
        .withColumn("wanted", split("window", " "))
        .filter(
            f"IF(n_before < offset, false, found = wanted OR size({overlap_expr}) >= required)"
        )
        .selectExpr(*DOC_KEY, "window", "start", "start + size AS end")
    )


def _summarise_contamination(
    scanned: DataFrame, matches_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    matched_items_df = join_aggregate_once(
        windows_df.select("window", "item_id"),
        matches_df.select(*DOC_KEY, "window").distinct(),
        "window",
    )
    intervals_df = matches_df.select(*DOC_KEY, struct("start", "end").alias("place"))
    summary_df = (
        intervals_df.unionByName(
            matched_items_df.drop("window"), allowMissingColumns=True
        )
        .groupBy(DOC_KEY)
        .agg(
            expr("sort_array(collect_set(place)) AS places"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    spans = merge_spans(
        summary_df.places["start"], sort_array(summary_df.places["end"])
    )
    summary_df = summary_df.select(*DOC_KEY, spans.alias("spans"), "item_ids")
    return (
        join_aggregate_once(scanned.drop("probes"), summary_df, DOC_KEY, "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumn("n_hit", total_length(col("spans")))
        .select(*DOC_KEY, "doc_id", "n_words", "n_hit", "spans", "item_ids")
    )


def _build_bloom_filter(rows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each ``shingle`` in ``rows`` sets two bits of a cell."""
    n_cells = min(8 << rows.count().bit_length(), FILTER_CELLS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in (0, 6)
    )
    cell_idx = expr(f"shiftright(shingle, 12) & {n_cells - 1} AS cell")
    nonzero_cells = (
        rows.groupBy(cell_idx).agg(expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


class _TokenizedTexts:
    """A batch of texts tokenized into words, indexed consecutively across the batch."""

    def __init__(self, hasher: RabinKarp, texts: pa.Array):
        data, offsets = flatten_to_bytes(texts)
        # Insert a separator before each text and after the last so that no word spans two texts.
        self._bytes = np.insert(_FOLDED[data], offsets, 0)
        self._bounds = np.flatnonzero(np.diff(self._bytes > 0)) + 1
        starts = self._bounds[::2]
        ends = self._bounds[1::2]
        self._hasher = hasher
        self._hashes = mix(hasher.stretches(self._bytes, starts, ends - starts))
        self.firsts = starts.searchsorted(offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.firsts)

    def shingles(self, width: int) -> np.ndarray:
        """Hash every shingle of ``width`` words, including those that cross text boundaries."""
        return mix(self._hasher.windows(self._hashes, width)).view(np.int64)

    def shingles_at(self, word_indices: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return the :meth:`shingles` hashes at ``word_indices``, each with its own width."""
        return mix(self._hasher.stretches(self._hashes, word_indices, widths)).view(
            np.int64
        )

    def joined(self, word_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given word ranges as space-separated strings."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._bounds)),
            pa.py_buffer(self._bytes),
        ]
        separators_and_words = pa.Array.from_buffers(
            pa.large_string(), len(self._bounds), buffers
        )
        words = separators_and_words.take(
            2 * concat_ranges(word_indices, lengths) + 1
        ).cast(pa.string())
        return pc.binary_join(to_list_array(words, lengths), " ")


@dataclass(frozen=True)
class _ShingleScanner:
    """Finds shingles of the given widths that pass a Bloom filter."""

    hasher: RabinKarp
    widths: list[int]
    cells: np.ndarray

    def scan(self, words: _TokenizedTexts) -> np.ndarray:
        """Return four rows (text index, word index, width, hash) for the hits, sorted by text."""
        hits = [np.empty((4, 0), np.int64)]
        for width in self.widths:
            hashes = words.shingles(width)
            cells = self.cells[hashes >> 12 & len(self.cells) - 1]
            word_indices = np.flatnonzero(
                cells >> (hashes & 63) & cells >> (hashes >> 6 & 63) & 1
            )
            text_indices = words.firsts.searchsorted(word_indices, "right") - 1
            candidates = np.stack(
                [
                    text_indices,
                    word_indices,
                    np.full_like(word_indices, width),
                    hashes[word_indices],
                ]
            )
            hits.append(
                candidates[:, word_indices + width <= words.firsts[text_indices + 1]]
            )
        hits = np.hstack(hits)
        return hits[:, hits[0].argsort(kind="stable")]


def _extract_item_windows(
    hasher: RabinKarp, window: int, shingle_words: int, items: pa.RecordBatch
) -> ColumnBatch:
    words = _TokenizedTexts(hasher, items["text"])
    sizes = np.minimum(words.counts, window)
    n_windows = (words.counts - sizes + 1) * (sizes > 0)
    item_indices = np.arange(len(items)).repeat(n_windows)
    window_starts = concat_ranges(words.firsts[:-1], n_windows)
    sizes = sizes[item_indices]
    widths = np.minimum(sizes, shingle_words)
    n_shingles = sizes - widths + 1
    shingles = words.shingles_at(
        concat_ranges(window_starts, n_shingles), widths.repeat(n_shingles)
    )
    return {
        "item_id": items["item_id"].take(item_indices),
        "window": words.joined(window_starts, sizes),
        "size": sizes,
        "shingles": to_list_array(shingles, n_shingles),
    }


def _count_shingles(scanner: _ShingleScanner, rows: pa.RecordBatch) -> ColumnBatch:
    *_, hashes = scanner.scan(_TokenizedTexts(scanner.hasher, rows["text"]))
    return dict(zip(["shingle", "frequency"], np.unique(hashes, return_counts=True)))


def _extract_probes(
    scanner: _ShingleScanner, window: int, rows: pa.RecordBatch
) -> ColumnBatch:
    """Extract each text's candidate prefix shingles, with context covering all enclosing windows."""
    words = _TokenizedTexts(scanner.hasher, rows["text"])
    text_indices, word_indices, widths, hashes = scanner.scan(words)
    context_starts = np.maximum(
        word_indices + widths - window, words.firsts[text_indices]
    )
    context_ends = np.minimum(word_indices + window, words.firsts[text_indices + 1])
    fields = {
        "shingle": hashes,
        "place": word_indices - words.firsts[text_indices],
        "n_before": word_indices - context_starts,
        "context": words.joined(context_starts, context_ends - context_starts),
    }
    probes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    n_probes = np.bincount(text_indices, minlength=len(rows))
    return {"n_words": words.counts, "probes": to_list_array(probes, n_probes)}
