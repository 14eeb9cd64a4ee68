"""Tests for spelling variant grouping against a brute-force reference. All words are synthetic."""

import random
import re
from collections import Counter

import pytest

from footfall.llm import spelling
from footfall.llm.spelling import group_spelling_variants, extract_letter_runs
from tests.llm.corpus import build_doc_rows
from tests.support import assert_rows_equal


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[a-zÀ-ÿ]+", lowercased)


def reference_spelling_groups(
    tokens: list[str], min_length=7, min_count=2, ratio=10
) -> list[tuple]:
    counts = {
        w: n
        for w, n in Counter(tokens).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {word: set() for word in counts}
    deletion_index = {}
    for word in counts:
        for pos in range(len(word)):
            deletion = word[:pos] + word[pos + 1 :]
            for neighbour in [
                *deletion_index.setdefault((pos, hash(deletion)), []),
                *counts.keys() & {deletion},
            ]:
                neighbours[word].add(neighbour)
                neighbours[neighbour].add(word)
            deletion_index[pos, hash(deletion)].append(word)

    def find_preferred_form(word):
        best = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        return best if best and counts[best] >= ratio * counts[word] else None

    def find_root(word):
        return (
            find_root(find_preferred_form(word)) if find_preferred_form(word) else word
        )

    return [
        (
            w,
            find_preferred_form(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(find_preferred_form(w)),
        )
        for w, n in counts.items()
    ]


@pytest.fixture
def words(table):
    return lambda tokens: table(
        ((word, 0, 0) for word in tokens), "word string, n int, length int"
    )


def test_handles_all_edit_types_ties_and_chains(words):
    word_counts = {
        "spelling": 2000,
        "spellink": 200,
        "spelink": 20,
        "spelinks": 2,
        "dwelling": 2000,
        "swelling": 3,
        "sepllink": 2,
        "spelin": 9,
        "smelling": 1,
    }
    expected = [
        ("spelling", None, "spelling", 2000, 2, None),
        ("spellink", "spelling", "spelling", 200, 2, 2000),
        ("spelink", "spellink", "spelling", 20, 2, 200),
        ("spelinks", "spelink", "spelling", 2, 1, 20),
        ("dwelling", None, "dwelling", 2000, 1, None),
        ("swelling", "dwelling", "dwelling", 3, 2, 2000),
        ("sepllink", None, "sepllink", 2, 0, None),
    ]
    assert_rows_equal(
        group_spelling_variants(words([*Counter(word_counts).elements(), None, None])),
        expected,
    )


@pytest.mark.parametrize(("group_words", "tile_cells"), [(10_000, 1 << 21), (3, 40)])
def test_dense_vocabulary_matches_reference_regardless_of_tiling(
    words, monkeypatch, group_words, tile_cells
):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "TILE_CELLS", tile_cells)
    rng = random.Random(1)
    vocabulary = [
        "".join(rng.choices("abé😀", k=rng.randint(1, 6))) for _ in range(900)
    ]
    tokens = [word for word in vocabulary for _ in range(rng.choice([1, 1, 2, 5, 11]))]
    assert_rows_equal(
        group_spelling_variants(words(tokens), 1, 1, 2),
        reference_spelling_groups(tokens, 1, 1, 2),
    )


def test_common_prefix_does_not_create_oversized_groups(words, monkeypatch):
    group_sizes = []
    original_search = spelling._search_groups

    def spy_search_groups(entries_df):
        group_sizes.extend(
            row["count"]
            for row in entries_df.groupBy(spelling._GROUP).count().collect()
        )
        return original_search(entries_df)

    monkeypatch.setattr(spelling, "_search_groups", spy_search_groups)
    rng = random.Random(2)
    tokens = [
        "alongcommonstem" + "".join(rng.choices("abcdefgh", k=4)) for _ in range(9000)
    ]
    assert_rows_equal(
        group_spelling_variants(words(tokens)), reference_spelling_groups(tokens)
    )
    assert max(group_sizes) <= spelling.GROUP_WORDS


def test_handles_edge_case_documents_and_very_long_words(documents):
    long_word = "ab" * 4_000
    texts = [
        "Étrange×Word ÉTRANGE×WORD étrange×word, étrange×word1 Strasse_STRASSE straße",
        f"{long_word} " * 20 + f"{long_word[:777]}{long_word[778:]}-" * 2,
    ]
    rows = build_doc_rows(texts)
    expected = reference_spelling_groups(
        [word for _, text, _ in rows for word in tokenize(text)]
    )
    assert {"Étrange×word", "étrange×word", "strasse"} <= {row[0] for row in expected}
    assert long_word in {row[1] for row in expected}
    assert_rows_equal(
        group_spelling_variants(extract_letter_runs(documents(rows), 7)), expected
    )


def test_empty_input_returns_expected_columns_and_no_rows(documents):
    grouped_df = group_spelling_variants(extract_letter_runs(documents([])))
    assert grouped_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert grouped_df.isEmpty()
