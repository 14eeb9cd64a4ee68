"""Test benchmark decontamination against brute-force window matching. All texts are synthetic."""

import random
import re
from math import ceil

import pytest

from footfall.llm import decontamination
from footfall.llm.decontamination import find_contamination
from footfall.llm.documents import DOC_KEY
from tests.llm.corpus import build_doc_rows, generate_prose, replace_random_words
from tests.support import assert_rows_equal


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_decontamination(
    rows, items, window=10, shingle_words=3, containment=1.0
) -> list[tuple]:
    def build_shingles(words):
        width = min(len(words), shingle_words)
        return {(n, *words[n : n + width]) for n in range(len(words) - width + 1)}

    def build_window_shingles(words, size):
        return [
            build_shingles(words[n : n + size]) for n in range(len(words) - size + 1)
        ]

    windows_by_size = {}
    for item_id, text in items:
        if size := min(len(tokenize(text)), window):
            windows = build_window_shingles(tokenize(text), size)
            windows_by_size.setdefault(size, []).extend(
                (item_id, item_shingles) for item_shingles in windows
            )
    expected = []
    for doc_id, text, _ in rows:
        words, hits, matched_ids = tokenize(text), set(), set()
        for size, windows in windows_by_size.items():
            for start, doc_shingles in enumerate(build_window_shingles(words, size)):
                for item_id, item_shingles in windows:
                    if len(item_shingles & doc_shingles) >= ceil(
                        containment * len(item_shingles)
                    ):
                        hits.update(range(start, start + size))
                        matched_ids.add(item_id)
        starts = hits - {n + 1 for n in hits}
        ends = {n + 1 for n in hits} - hits
        spans = list(zip(sorted(starts), sorted(ends)))
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                spans,
                sorted(map(str, matched_ids - {None})),
            )
        )
    return expected


@pytest.fixture
def benchmark(table):
    schema = "item_id bigint, text string, window int, size int"
    return lambda items: table(((*item, 0, 0) for item in items), schema)


BENCHMARK_ITEMS = [
    (10, generate_prose(100, 25)),
    (9, generate_prose(100, 14).upper()),
    (2, generate_prose(101, 30)),
    (2, "Only four words here"),
    (3, "x"),
    (3, "x"),
    (None, "日本語 endoftext"),
    (4, None),
    (5, " ?! "),
    (6, " ".join(generate_prose(9012, 12_000).split()[-12:])),
]


@pytest.mark.parametrize("filter_cells", [decontamination.FILTER_CELLS, 1])
def test_injected_passages_and_edge_cases_match_reference(
    documents, benchmark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", filter_cells)
    passage = tokenize(generate_prose(101, 30))
    texts = [
        f"{generate_prose(1, 40)} {generate_prose(100, 25)} {generate_prose(2, 40)}",
        "_".join(passage[:10]).capitalize(),
        " ".join(passage[:9]),
        " ".join(passage[9:18]),
        " -- ".join(passage[20:] + passage[3:15] + ["x"] + passage[:10]),
        "ONLY four, words; here only four words here only four words",
        "only four",
        "words here",
    ]
    rows = build_doc_rows(texts)
    expected = reference_decontamination(rows, BENCHMARK_ITEMS)
    assert [row[2] for row in expected[:8]] == [25, 10, 0, 0, 33, 8, 0, 0]
    assert_rows_equal(
        find_contamination(documents(rows), benchmark(BENCHMARK_ITEMS)).drop(*DOC_KEY),
        expected,
    )


@pytest.mark.parametrize(
    ("window", "width", "containment"), [(6, 2, 1.0), (7, 1, 0.75)]
)
def test_matches_reference_when_no_shingle_is_rare(
    documents, benchmark, window, width, containment
):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(150)]
    rows = [(n, text, "") for n, text in enumerate(texts[6:])]
    items = list(enumerate(texts[:6]))
    result = find_contamination(
        documents(rows), benchmark(items), window, width, containment
    )
    assert_rows_equal(
        result.drop(*DOC_KEY),
        reference_decontamination(rows, items, window, width, containment),
    )


def test_lower_containment_threshold_detects_edited_item(documents, benchmark):
    item = " ".join(tokenize(generate_prose(7, 10)))
    docs = documents([(1, replace_random_words(item, 1, 1), "")])
    results = [
        find_contamination(docs, benchmark([(1, item)]), containment=c)
        for c in (1, 0.6)
    ]
    assert [result.first().n_hit for result in results] == [0, 10]


def test_common_shingles_are_not_used_as_join_keys(documents, benchmark, monkeypatch):
    n_probes = []
    original_occurrences = decontamination._occurrences

    def record_probe_count(scanned, prefixes):
        n_probes.append(scanned.selectExpr("sum(size(probes))").first()[0])
        return original_occurrences(scanned, prefixes)

    monkeypatch.setattr(decontamination, "_occurrences", record_probe_count)
    phrase = "which of the following is the best"
    rows = [(n, f"{phrase} answer to {n}", "") for n in range(300)]
    result = find_contamination(
        documents(rows), benchmark([(1, f"{phrase} answer to 7")])
    )
    assert_rows_equal(result.filter("n_hit > 0").select("doc_id"), [(7,)])
    assert n_probes[0] < 10


def test_empty_benchmark_produces_no_matches(documents, benchmark):
    result = find_contamination(documents([(1, "two words", "")]), benchmark([]))
    assert_rows_equal(result.drop(*DOC_KEY), [(1, 2, 0, [], [])])
