"""Tests for suffix sorting, and for byte deduplication against brute-force substring counts."""

import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import suffix_dedup
from footfall.llm.suffix_array import compute_lcp_array, sort_suffixes
from footfall.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import build_doc_rows, generate_prose
from tests.support import assert_rows_equal


def reference_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    window_counts = Counter(
        text[n : n + length] for _, text in texts for n in range(len(text))
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), len(text) - len(deduped_bytes), spans, deduped_bytes)
        )
    return results


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 97, 255]), st.booleans()), min_size=1),
    st.data(),
)
def test_sorts_any_suffix_subset_to_any_depth(flagged_bytes, data):
    text = bytes(byte for byte, _ in flagged_bytes)
    depth = data.draw(st.integers(1, len(text)))
    starts = [
        n
        for n, (_, is_selected) in enumerate(flagged_bytes)
        if is_selected and n + depth <= len(text)
    ]
    array = np.frombuffer(text, np.uint8)
    sorted_starts = sort_suffixes(array, np.array(starts, np.int64), depth)
    prefixes = [text[start : start + depth] for start in sorted_starts]
    assert sorted(sorted_starts) == starts and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(array, sorted_starts, depth).tolist() == expected_lcp


def test_removes_duplicates_of_at_least_400_bytes(documents):
    passage = re.sub("[^ -~]", "", generate_prose(0, 200))
    rows = build_doc_rows(
        [
            f"A{passage[:400]}B",
            f"C{passage[:400]}",
            f"D{passage[500:899]}E",
            f"F{passage[500:899]}G",
            f"{generate_prose(1, 80)} {generate_prose(2, 90)} {generate_prose(1, 80)}",
            "z" * 400,
            "y" * 401,
            "xw" * 200 + "x",
            "é" * 200 + "è" + generate_prose(3, 10),
            # If concatenated, these two documents would duplicate the prefix of the next one.
            generate_prose(4, 100)[:250],
            generate_prose(4, 100)[250:500],
            generate_prose(4, 100),
        ]
    )
    result = remove_repeated_bytes(documents(rows)).collect()
    assert_rows_equal([row[:-1] for row in result], reference_suffix_dedup(rows, 400))
    assert all(row.text == row.kept.decode(errors="replace") for row in result)


@pytest.mark.parametrize("n_before", [210, 211, 1000, suffix_dedup.PIECE_WINDOWS - 1])
def test_detects_duplicate_regardless_of_document_length(documents, n_before):
    # The hashes of this window's n-grams differ only in their lowest bits.
    window = "g" + "_" * 399
    prefix = re.sub("[^ -~]", "", generate_prose(0, n_before))[:n_before]
    rows = [(0, window, "s0"), (1, prefix + window, "s0")]
    result = remove_repeated_bytes(documents(rows)).collect()
    assert [row.n_removed for row in result] == [400, 400]
    assert_rows_equal([row[:-1] for row in result], reference_suffix_dedup(rows, 400))


@pytest.mark.parametrize("length", [1, 24])
def test_matches_reference_with_skewed_anchors_and_chunked_documents(
    documents, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_SEGMENTS", 2)
    monkeypatch.setattr(suffix_dedup, "PIECE_WINDOWS", 100)
    rng = random.Random(5)
    fragments = [generate_prose(n, 2) for n in range(12)] + ["a" * 20, "b"]
    rows = build_doc_rows(
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(40)
    )
    result_df = remove_repeated_bytes(documents(rows), length)
    assert_rows_equal(result_df.drop("text"), reference_suffix_dedup(rows, length))
