"""Group rare spelling variants under a more frequent word at edit distance 1.

Two distinct words are *neighbours* (one insertion, deletion or substitution apart) if and only if
their common prefix and suffix lengths sum to at least the longer word's length minus one. Tasks
check this on dense tiles, comparing one block of padded code point rows against another.

Candidate pairs are limited by blocking. If the common prefix of two neighbours ends within a
*window* of the longer word, they are identical before and after that window. Each word is therefore
split into two windows and grouped by the characters outside each one. Oversized groups are split by
halving their window again. Every pair of neighbours is found in exactly one group.
"""

from collections.abc import Iterator
from math import isqrt
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from footfall.llm.arrays import (
    ColumnBatch,
    map_bounded_batches,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.documents import materialize_with_cleanup
from footfall.plans.joins import repartition_across_cores
from footfall.plans.staging import materialize, union_all

# Word characters: ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
# Larger groups are split, down to a one-character window, which has at most one word per letter.
GROUP_WORDS = 128
# Maximum number of words on each side of a tile.
BLOCK_WORDS = 16
# Approximate maximum number of code points compared in one array operation.
TILE_CELLS = 1 << 21

_GROUP = ["length", "low", "high", "outside"]
_PADDING = -1


def extract_letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``(doc_id, word)`` for every maximal run of at least ``min_length`` :data:`LETTERS`.

    Only A to Z are lowercased. Null and empty texts produce no rows, long texts are not truncated,
    and duplicate rows each produce their own runs. IDs may be null, and other columns are ignored.
    """
    runs = regexp_extract_all("text", lit(f"{LETTERS}{{{max(min_length, 1)},}}+"), 0)
    lowercased = translate("run", ascii_uppercase, ascii_lowercase)
    # translate() is slow and most runs have no uppercase letters, so skip it where possible.
    word = when(col("run").rlike("[A-Z]"), lowercased).otherwise(col("run"))
    return docs.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Map each spelling variant in a corpus to its much more frequent canonical spelling.

    ``occurrences`` has one row per ``word`` occurrence, as returned by :func:`extract_letter_runs`.
    Only non-null words with at least ``min_length`` code points and ``min_count`` occurrences are
    included.

    Returns ``(word, form, root, n, n_near, form_n)`` for every word. ``n`` is its frequency and
    ``n_near`` its number of neighbours. ``form`` is the most frequent neighbour (ties broken by
    code point order) if it occurs at least ``ratio`` times as often; otherwise ``form`` and
    ``form_n`` are null. ``root`` is the end of the ``form`` chain, or the word itself if it has
    no form.

    Long words are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if min(min_length, min_count) < 1 or ratio < 2:
        raise ValueError(
            "min_length and min_count must be positive, and ratio at least 2"
        )

    def build_variant_groups() -> DataFrame:
        vocabulary = materialize(
            occurrences.filter(F.length("word") >= min_length)
            .groupBy("word")
            .agg(expr("count(*) AS n"))
            .filter(f"n >= {min_count}")
        )
        neighbours = (
            _find_similar_words(vocabulary)
            .groupBy("word")
            .agg(
                expr("sum(n_near) AS n_near"),
                expr("min(struct(-other_n AS rank, other, other_n)) AS best"),
            )
        )
        is_variant = f"best.other_n >= {ratio} * n"
        forms = vocabulary.join(neighbours, "word", "left").selectExpr(
            "word",
            f"IF({is_variant}, best.other, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({is_variant}, best.other_n, NULL) AS form_n",
        )
        resolved_df = _with_roots(materialize(forms), min_count, ratio)
        return resolved_df.select("word", "form", "root", "n", "n_near", "form_n")

    return materialize_with_cleanup(occurrences.sparkSession, build_variant_groups)


def _find_similar_words(vocabulary: DataFrame) -> DataFrame:
    """Return ``(word, n_near, other, other_n)``: neighbour count and top neighbour per group."""
    # Key each word by its length and length + 1 so it is also compared with words one longer.
    entries = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS length"
    ).selectExpr("*", "0 AS low", "length AS high")
    candidate_dfs = []
    while True:
        split_df = _split_windows_in_half(entries)
        group_sizes = split_df.filter("high - low > 1").groupBy(_GROUP).count()
        oversized_groups = materialize(group_sizes.filter(f"count > {GROUP_WORDS}"))
        candidate_dfs.append(split_df.join(oversized_groups, _GROUP, "anti"))
        if oversized_groups.isEmpty():
            return _search_groups(union_all(candidate_dfs))
        entries = materialize(split_df.join(oversized_groups, _GROUP, "semi"))


def _split_windows_in_half(entries: DataFrame) -> DataFrame:
    """Emit a row per half of each entry's window, with a hash of the characters ``outside`` it."""
    middle = "shiftright(low + high, 1)"
    halves = f"stack(2, low, {middle}, {middle}, high) AS (low, high)"
    return (
        entries.selectExpr("word", "n", "length", halves)
        .filter("low < high")
        .withColumn(
            "outside", expr("xxhash64(left(word, low), right(word, length - high))")
        )
    )


def _search_groups(entries: DataFrame) -> DataFrame:
    groups = (
        repartition_across_cores(entries, *_GROUP)
        .groupBy(_GROUP)
        .agg(expr("collect_list(struct(word, n)) AS members"))
        .filter("size(members) > 1")
        .withColumn("weight", expr("bigint(size(members)) * (length + size(members))"))
    )
    schema = "word string, n_near bigint, other string, other_n bigint"
    return map_bounded_batches(groups, _compare_group_members, schema, by="weight")


def _with_roots(forms: DataFrame, min_count: int, ratio: int) -> DataFrame:
    """Add the ``root`` column by pointer jumping.

    Frequency grows at least ``ratio``-fold per hop, so a few iterations cover the longest chain.
    """
    pointers = forms.filter("form IS NOT NULL").select(
        "word", col("form").alias("root")
    )
    max_count = forms.agg(F.max("form_n")).first()[0] or 0
    n_hops = 1
    while min_count * ratio ** (n_hops + 1) <= max_count:
        joined_df = pointers.join(pointers.toDF("root", "further"), "root", "left")
        pointers = materialize(
            joined_df.selectExpr("word", "coalesce(further, root) AS root")
        )
        n_hops *= 2
    return forms.join(pointers, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )


def _compare_group_members(groups: pa.RecordBatch) -> ColumnBatch:
    """For each word with neighbours in its group, return their count and the most frequent one."""
    words, counts = groups["members"].flatten().flatten()
    group_ids = np.arange(len(groups)).repeat(pc.list_value_length(groups["members"]))
    lengths, lows, highs = (groups[name].to_numpy()[group_ids] for name in _GROUP[:3])
    word_lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<i4")
    starts = lengths_to_offsets(word_lengths)

    pairs = []
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        padded = _build_padded_code_points(
            code_points, starts[rows], word_lengths[rows], length
        )
        for left_rows, right_rows, prefix_lengths in _find_single_edit_pairs(
            padded, group_ids[rows]
        ):
            left_rows = rows[left_rows]
            right_rows = rows[right_rows]
            in_group = (lows[left_rows] <= prefix_lengths) & (
                prefix_lengths < highs[left_rows]
            )
            in_group &= (
                np.maximum(word_lengths[left_rows], word_lengths[right_rows]) == length
            )
            pairs.append(np.stack([left_rows, right_rows])[:, in_group])
    pairs = np.hstack(pairs)

    sort_keys = [("n", "descending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"n": counts, "word": words}), sort_keys
    ).to_numpy()
    best_ranks = np.full(len(words), len(words))
    np.minimum.at(best_ranks, pairs.ravel(), order.argsort()[pairs[::-1].ravel()])
    matched_rows, n_neighbours = np.unique(pairs, return_counts=True)
    best_rows = order[best_ranks[matched_rows]]
    return {
        "word": words.take(matched_rows),
        "n_near": n_neighbours,
        "other": words.take(best_rows),
        "other_n": counts.take(best_rows),
    }


def _build_padded_code_points(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return padded forward and reversed code points, indexed ``[position, direction, word]``."""
    positions = np.arange(width)[:, None]
    indices = np.stack([starts + positions, starts + lengths - 1 - positions], axis=1)
    return np.where(
        (positions < lengths)[:, None], code_points.take(indices, mode="clip"), _PADDING
    )


def _find_single_edit_pairs(
    padded: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row pairs at edit distance 1 within sorted ``groups``, with common prefix lengths."""
    width, _, n_rows = padded.shape
    block_size = min(max(isqrt(TILE_CELLS // width), 1), BLOCK_WORDS, n_rows)
    blocks = np.arange(-(-n_rows // block_size) * block_size).reshape(-1, block_size)
    # Compare each block with itself and with any later blocks that its last group extends into.
    last_groups = groups.take(blocks[:, -1], mode="clip")
    block_ids = np.arange(len(blocks))
    tiles_per_block = (
        (groups.searchsorted(last_groups, "right") - 1) // block_size - block_ids + 1
    )
    tiles = np.stack(
        [block_ids.repeat(tiles_per_block), concat_ranges(block_ids, tiles_per_block)]
    )

    tiles_per_batch = max(TILE_CELLS // (width * block_size * block_size), 1)
    for start in range(0, tiles.shape[1], tiles_per_batch):
        left_blocks, right_blocks = blocks[tiles[:, start : start + tiles_per_batch]]
        left_chars, right_chars = (
            padded.take(rows, axis=2, mode="clip")
            for rows in (left_blocks, right_blocks)
        )
        cumulative_match = np.logical_and.accumulate(
            left_chars[..., :, None] == right_chars[..., None, :]
        )
        prefix_lengths, suffix_lengths = cumulative_match.sum(axis=0, dtype=np.int32)
        tile, left, right = np.nonzero(prefix_lengths + suffix_lengths >= width - 1)
        left_rows = left_blocks[tile, left]
        right_rows = right_blocks[tile, right]
        is_pair = (left_rows < right_rows) & (right_rows < n_rows)
        is_pair[is_pair] = groups[left_rows[is_pair]] == groups[right_rows[is_pair]]
        yield left_rows[is_pair], right_rows[is_pair], prefix_lengths[
            tile, left, right
        ][is_pair]
