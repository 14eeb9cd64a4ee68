"""Test tokenization, dominance reduction against exhaustive search, and a packing round trip."""

import os
import random
from collections import Counter
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.bin_packing import best_fit_decreasing, fix_dominant_bins, pack
from footfall.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from footfall.llm.tokens import Encoder, load_default_tokenizer
from tests.llm.corpus import build_doc_rows, generate_prose
from tests.support import assert_rows_equal


@cache
def fewest_bins(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    if not sizes:
        return 0
    open_bin_costs = (
        fewest_bins(sizes[:n] + sizes[n + 1 :], capacity, room - size)
        for n, size in enumerate(sizes)
        if size <= room
    )
    return min(
        [1 + fewest_bins(sizes[1:], capacity, capacity - sizes[0]), *open_bin_costs]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(8)
    parts = [*"  \n\n\t\xa0\x85 \x1c\x7f'saéß1,.!<日😀я", "re", "The", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    ids, offsets = Encoder(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def expand_bin_patterns(patterns: list) -> list[list[int]]:
    return [list(sizes.elements()) for sizes, n_bins in patterns for _ in range(n_bins)]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = fix_dominant_bins(Counter(sizes), 30)
    n_bins = len(expand_bin_patterns(fixed)) + fewest_bins(
        tuple(sorted(remaining.elements())), 30
    )
    assert n_bins == fewest_bins(tuple(sorted(sizes)), 30)
    bins = expand_bin_patterns(pack(Counter(sizes), 30))
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    bins = [[99], [70, 30], [50, 25, 22], [20]]
    fixed, remaining = fix_dominant_bins(Counter(chain(*bins)), 100)
    assert (expand_bin_patterns(fixed), remaining) == (bins, {})
    assert fix_dominant_bins(Counter([4, 3, 2, 1]), 100) == ([], Counter([1, 2, 3, 4]))


def test_best_fit_selects_fullest_bin():
    assert expand_bin_patterns(best_fit_decreasing(Counter([12, 9, 9, 2]), 20)) == [
        [9, 9, 2],
        [12],
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
def test_best_fit_on_counts_matches_per_item_reference(counts):
    loads = []
    for size in sorted(Counter(counts).elements(), reverse=True):
        if best_load := max((load for load in loads if load + size <= 40), default=0):
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(counts, 40)))
    ) == sorted(loads)


def test_pattern_count_is_bounded_for_trillions_of_items():
    counts = {size: 10**12 // (size + 50) for size in range(1, 2049)}
    patterns = pack(counts, 2048)
    lower_bound = sum(size * n for size, n in counts.items()) / 2048
    assert (
        len(patterns) < 3 * 2048
        and lower_bound <= sum(n for _, n in patterns) < 1.0001 * lower_bound
    )


def test_packing_round_trip_preserves_every_document(documents):
    boundary_texts = [" a" * 2047, " a" * 2048, " a" * 4095]
    rows = build_doc_rows(
        boundary_texts + [generate_prose(n, n * n % 500) for n in range(300)]
    )
    packed = pack_pieces(split_into_pieces(documents(rows)))
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    tokenizer = Tokenizer.from_file(load_default_tokenizer())
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            expected.append(
                (doc_id, piece, start := max(end - 2048, 0), ids[start:end])
            )

    def unpack_piece(row):
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        return *row[:3], ids[row.offset : row.offset + row.length].tolist()

    assert_rows_equal(map(unpack_piece, packed.collect()), expected)
    n_tokens = sum(len(piece[-1]) for piece in expected)
    assert sum(row.length for row in sequences.values()) == n_tokens
    assert all(len(row.ids) // 4 == row.length <= 2048 for row in sequences.values())
    assert len(sequences) <= n_tokens / 2048 + 1


def test_rejects_piece_exceeding_capacity(table):
    with pytest.raises(Exception, match="between 1 and 10"):
        pack_pieces(table([(11,)], "length bigint"), capacity=10)
