"""Test circulant MinHash, and check near-duplicate groups against an all-pairs comparison."""

from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import linking, near_dedup
from footfall.llm.hashing import mix, build_parity_sketch
from footfall.llm.near_dedup import (
    CirculantMinHash,
    compute_min_bands,
    find_near_duplicates,
)
from tests.brute_force import find_connected_components
from tests.llm.corpus import (
    id_sort_key,
    build_doc_rows,
    generate_prose,
    replace_random_words,
    tokenize,
)
from tests.support import assert_rows_equal

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "group_size", "kept"]


def counted(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


@cache
def corpus() -> list[tuple]:
    # On 3-word shingles: Jaccard similarity at and just below 17/20, and a chain with dissimilar ends.
    borderline = [counted(0, 22), counted(0, 19), counted(100, 121), counted(100, 118)]
    chain = [counted(1000 + 5 * n, 1100 + 5 * n) for n in range(25)]
    short_texts = [
        "Two Words",
        "two\twords",
        "two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a a",
    ]
    variants = [
        replace_random_words(generate_prose(0, 150), n, n % 7) for n in range(70)
    ]
    boilerplate = [
        f"{generate_prose(1, 100)} {generate_prose(200 + n // 2, 40)} {n}"
        for n in range(60)
    ]
    return build_doc_rows(
        borderline + chain[::2] + short_texts + variants + boilerplate + chain[1::2]
    )


def reference_near_dedup(
    rows: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    tokenized = (
        tokenize((text or "").encode().lower().decode()) for _, text, _ in rows
    )
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * len(left | right)
    ]
    groups = defaultdict(list)
    for index, component_id in find_connected_components(
        edges, range(len(rows))
    ).items():
        groups[component_id].append(
            (id_sort_key(rows[index][0]), len(shingle_sets[index]))
        )
    return [
        (sort_key[1], n_shingles, min(group)[0][1], len(group), rank == 0)
        for group in groups.values()
        for rank, (sort_key, n_shingles) in enumerate(sorted(group))
    ]


def hashes(start: int, end: int) -> np.ndarray:
    return mix(np.arange(start, end, dtype=np.uint64))


@pytest.mark.parametrize(
    ("shift", "similarity"), [(0, 1), (100, 0.8), (600, 0.2), (900, 0)]
)
def test_minhash_estimates_jaccard_similarity(shift, similarity):
    minhash = CirculantMinHash(3000, seed=1)
    matches = minhash.signature(hashes(0, 900)) == minhash.signature(
        hashes(shift, 900 + shift)
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.03)
    assert matches.reshape(-1, 6).all(axis=1).mean() == pytest.approx(
        similarity**6, abs=0.06
    )


def test_band_count_is_minimal_for_false_negative_rate():
    n_bands = compute_min_bands(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** n_bands <= 1e-6 < (1 - 0.85**6) ** (n_bands - 1)


def test_sketch_distance_is_lower_bound_on_symmetric_difference():
    spans = [(0, 0), (0, 3), (0, 120), (5, 140), (0, 1000), (40, 1030), (10, 1100)]
    sketches = np.array([build_parity_sketch(hashes(*span)) for span in spans], object)
    exact = np.array(
        [[len({*range(*left)} ^ {*range(*right)}) for right in spans] for left in spans]
    )
    bounds = linking._pairwise_hamming_distances(sketches, sketches[3:])
    assert (bounds <= exact[:, 3:]).all() and bounds[4, 2] > 0.8 * exact[4, 5]


def test_groups_match_all_pairs_reference(documents):
    assert_rows_equal(
        find_near_duplicates(documents(corpus())).select(RESULT_COLUMNS),
        reference_near_dedup(corpus(), 5, 80),
    )


def test_groups_match_reference_with_skewed_buckets(documents, monkeypatch):
    monkeypatch.setattr(linking, "TILE_MEMBERS", 6)
    monkeypatch.setattr(near_dedup, "CROWDED_DOCUMENTS", 4)
    monkeypatch.setattr(near_dedup, "RARE_SHINGLE_DOCUMENTS", 6)
    monkeypatch.setattr(linking, "PROPOSALS", 3)
    result = find_near_duplicates(documents(corpus()), shingle_words=3, threshold=0.85)
    assert_rows_equal(
        result.select(RESULT_COLUMNS), reference_near_dedup(corpus(), 3, 85)
    )
