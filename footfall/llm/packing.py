"""Packing tokenized documents into as few training sequences as possible.

``split_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns each piece a sequence
and offset, and ``assemble_sequences`` concatenates their token ids. Token ids are stored in binary
columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from footfall.llm import bin_packing
from footfall.llm.arrays import (
    ColumnBatch,
    to_binary_array,
    map_bounded_batches,
    concat_ranges,
)
from footfall.llm.documents import materialize_with_cleanup, select_keyed_texts
from footfall.llm.tokens import Encoder, load_default_tokenizer
from footfall.plans.ordering import with_group_row_number

SEQUENCE_TOKENS = 2048

_RUN_COLUMNS = [
    "length",
    "first",
    "last",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are
    split, and only the first piece may be shorter than ``capacity``. ``start`` is the piece's token
    offset within the document. A null or empty text yields one piece containing only ``end_id``,
    and duplicate rows each yield their own pieces.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    split_batch = partial(
        _tokenize_and_split,
        Encoder(tokenizer or load_default_tokenizer()),
        capacity,
        end_id,
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_bounded_batches(
        select_keyed_texts(docs).select("doc_id", "text"), split_batch, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    The whole corpus is solved as one bin packing problem over the length histogram: sequences that
    provably belong to an optimal packing are fixed, and the remainder is packed by best fit. Each
    piece is then assigned by its rank among pieces of the same length. Ranks are ordered by row
    hash, so results are deterministic. Offsets start at 0 and leave no gaps.
    """
    spark = pieces.sparkSession
    keyed_pieces = pieces.select(
        monotonically_increasing_id().alias("row"),
        "length",
        xxhash64(struct("*")).alias("hash"),
        struct("*").alias("piece"),
    )
    rows = materialize_with_cleanup(spark, lambda: keyed_pieces)

    def assign_sequences() -> DataFrame:
        is_valid_length = col("length").between(1, capacity)
        length_counts = dict(
            rows.groupBy(when(is_valid_length, col("length"))).count().collect()
        )
        if None in length_counts:
            raise ValueError(f"every length must be between 1 and {capacity}")
        # Safe to broadcast: each length adds only a few patterns, so capacity bounds the size.
        runs = broadcast(
            spark.createDataFrame(
                _build_assignment_runs(bin_packing.pack(length_counts, capacity))
            )
        )
        return (
            with_group_row_number(rows.drop("piece"), ["length"], ["hash", "row"])
            .join(runs, "length")
            .filter("position BETWEEN first AND last")
            .selectExpr(
                "row",
                "first_sequence + (position - first) div per_sequence AS sequence_id",
                "first_offset + (position - first) % per_sequence * length AS offset",
            )
        )

    packed_piece = col("piece")
    for name in ("sequence_id", "offset"):
        packed_piece = packed_piece.withField(name, col(name))
    return (
        rows.join(materialize_with_cleanup(spark, assign_sequences), "row")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces in offset order, returning ``(sequence_id, length, ids)``."""
    return packed_pieces.groupBy("sequence_id").agg(
        expr("sum(length) AS length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )


def _tokenize_and_split(
    encoder: Encoder, capacity: int, end_id: int, rows: pa.RecordBatch
) -> ColumnBatch:
    token_ids, offsets = encoder.encode(rows["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    doc_indices = np.arange(len(rows)).repeat(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    ends = (n_tokens - (n_pieces - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": starts,
        "length": ends - starts,
        "ids": to_binary_array(token_ids, ends - starts),
    }


def _build_assignment_runs(patterns: list[bin_packing.BinPattern]) -> pa.Table:
    """Map rank ranges (``first`` to ``last``) of same-length pieces to each pattern's sequences."""
    runs, n_assigned, n_sequences = [], Counter(), 0
    for length_counts, n_bins in patterns:
        offset = 0
        for length, n_per_sequence in length_counts.items():
            first_rank = n_assigned[length] + 1
            n_assigned[length] += n_per_sequence * n_bins
            runs.append(
                (
                    length,
                    first_rank,
                    n_assigned[length],
                    n_sequences,
                    n_per_sequence,
                    offset,
                )
            )
            offset += n_per_sequence * length
        n_sequences += n_bins
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS
    )
