"""Test license notice detection and SPDX expression parsing. All notices are synthetic."""

import random
import re

import pytest

from footfall.llm.license_scan import NOTICE_PHRASES, SPDX_TAG, find_licenses
from footfall.llm.license_terms import RESTRICTION_SCORES, parse_spdx_expression
from tests.llm.corpus import build_doc_rows
from tests.support import assert_rows_equal


def find_notice_positions(text: str | None) -> tuple[int, list[tuple]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, phrase)
        for phrase in NOTICE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(matches)


@pytest.mark.parametrize(
    ("expression", "families", "restriction"),
    [
        ("mit", "mit", RESTRICTION_SCORES["mit"]),
        ("gpl-2.0+ or mit */ and agpl-3.0", "gpl mit", RESTRICTION_SCORES["mit"]),
        (
            "mit or apache-2.0 and gpl-3.0-only",
            "apache gpl mit",
            RESTRICTION_SCORES["mit"],
        ),
        (
            "(mit or apache-2.0) and gpl-3.0-or-later",
            "apache gpl mit",
            RESTRICTION_SCORES["gpl"],
        ),
        (
            "agpl-3.0 and gpl-2.0 with classpath-exception-2.0",
            "agpl gpl",
            RESTRICTION_SCORES["agpl"],
        ),
        (
            "gpl-2.0 with classpath-exception-2.0 and cc0-1.0",
            "gpl public-domain",
            0.525,
        ),
        ("cc-by-nc-sa-4.0 is what applies", "cc-by-nc", RESTRICTION_SCORES["cc-by-nc"]),
        ("mit) and gpl-2.0", "mit", RESTRICTION_SCORES["mit"]),
        ("mit\nand gpl-2.0", "mit", RESTRICTION_SCORES["mit"]),
        ("licenseref-own or bsd-3-clause", "bsd unknown", RESTRICTION_SCORES["bsd"]),
        *((text, "unknown", 0.95) for text in ["", "mit or", "(mit", "()", "and mit"]),
    ],
)
def test_parses_spdx_expressions(expression, families, restriction):
    terms, _ = parse_spdx_expression(expression.encode())
    assert sorted(terms.families) == families.split()
    assert terms.restriction == pytest.approx(restriction)


def test_parses_deeply_nested_expression():
    terms, end = parse_spdx_expression(b"(" * 5000 + b"mit" + b")" * 5000 + b" rest")
    assert (terms.families, end) == ({"mit"}, 10_003)


def test_detects_license_notices_and_spdx_tags(documents):
    expected_by_text = {
        "// SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT\ncode": (
            "cc-by cc-by-nc mit",
            0.1,
        ),
        "é GNU Lesser General\n * Public_License": ("gpl lgpl", 0.5),
        "ALL rights... reserved! spdx-license-identifier:(isc)": ("isc reserved", 1.0),
        "An SPDX license identifier names a licence": ("", 0.0),
        "acc by, cc bye, cc by, cc2 by": ("", 0.0),
    }
    rng = random.Random(7)
    vocabulary = (
        "cc CC by nc all rights reserved general public license mit é 7".split()
    )
    random_texts = (
        "".join(word + rng.choice(" -\n_") for word in rng.choices(vocabulary, k=400))
        for _ in range(30)
    )
    rows = build_doc_rows([*expected_by_text, *random_texts])
    results = find_licenses(documents(rows)).collect()
    assert_rows_equal(
        [
            (
                *row[:2],
                sorted(match[:2] for match in row.matches if match.phrase != SPDX_TAG),
            )
            for row in results
        ],
        [(doc_id, *find_notice_positions(text)) for doc_id, text, _ in rows],
    )
    by_id = {row.doc_id: (" ".join(row.labels), row.score) for row in results}
    assert [by_id[n] for n in range(len(expected_by_text))] == list(
        expected_by_text.values()
    )
