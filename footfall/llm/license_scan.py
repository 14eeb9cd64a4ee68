"""Detect license notices and SPDX tags in a single pass of an Aho-Corasick automaton."""

from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.llm.arrays import ColumnBatch, map_bounded_batches
from footfall.llm.documents import select_keyed_texts
from footfall.llm.license_terms import RESTRICTION_SCORES, parse_spdx_expression

# Maps each license notice phrase to its license family.
NOTICE_PHRASES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "cc0": "public-domain",
    "into the public domain": "public-domain",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "attribution noncommercial": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "attribution sharealike": "cc-by-sa",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "free documentation license": "gfdl",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
}
SPDX_TAG = "spdx license identifier"

# Words consist of ASCII alphanumerics and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

_FINDINGS_SCHEMA = """
    doc_id bigint, n_words bigint,
    matches array<struct<word: bigint, phrase: string, labels: array<string>, restriction: double>>
"""


def find_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Scan for licenses and return ``(doc_id, n_words, matches, labels, score)`` for every row.

    A phrase matches wherever its words appear consecutively, ignoring ASCII case and any ASCII
    separators between them. Each match has its zero-based starting ``word`` index, its ``phrase``,
    its ``labels`` and their ``restriction``; for an SPDX tag these come from the expression that
    follows. A match nested in a longer phrase or an expression has a null restriction, so only the
    enclosing match is scored.

    ``labels`` holds the sorted, distinct labels of all matches. ``score`` is the maximum
    restriction, from 0 to 1, and is 0 for texts with no match, including null and empty ones. Rows
    are scanned independently, so duplicate rows get the same result.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    automaton = ahocorasick.Automaton()
    for phrase, family in {**notices, SPDX_TAG: None}.items():
        words = phrase.encode().lower().translate(_SEPARATORS_TO_SPACES).split()
        automaton.add_word(_join_words(words), (phrase, len(words), family))
    automaton.make_automaton()
    texts = select_keyed_texts(docs).select("doc_id", col("text").cast("binary"))
    return map_bounded_batches(
        texts, partial(_scan, automaton), _FINDINGS_SCHEMA
    ).selectExpr(
        "*",
        "sort_array(array_distinct(flatten(matches.labels))) AS labels",
        "coalesce(array_max(matches.restriction), 0) AS score",
    )


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(automaton: ahocorasick.Automaton, rows: pa.RecordBatch) -> ColumnBatch:
    n_words, matches = [], []
    for text in map(bytes.lower, rows["text"].to_pylist()):
        words = text.translate(_SEPARATORS_TO_SPACES).split()
        n_words.append(len(words))
        hits = sorted(
            _find_phrase_hits(automaton, _join_words(words)),
            key=lambda hit: (hit[0], -hit[1]),
        )
        matches.append(list(_resolve_matches(text, hits)) if hits else [])
    return {"n_words": n_words, "matches": matches}


def _find_phrase_hits(
    automaton: ahocorasick.Automaton, normalised_text: str
) -> Iterator[tuple]:
    """Yield ``(start_word, end_word, phrase, family)`` for every phrase occurrence."""
    n_words, prev_offset = 0, 0
    for end_offset, (phrase, length, family) in automaton.iter(normalised_text):
        n_words = n_words + normalised_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        yield n_words - length, n_words, phrase, family


def _resolve_matches(text: bytes, hits: list[tuple]) -> Iterator[tuple]:
    """Yield license matches for ``hits``, which must be sorted by start position, longest first."""
    in_word = np.frombuffer(
        text.translate(_SEPARATORS_TO_SPACES) + b" ", np.uint8
    ) != ord(" ")
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    max_end_word = 0
    for start_word, end_word, phrase, family in hits:
        labels = [family]
        restriction = RESTRICTION_SCORES.get(family, RESTRICTION_SCORES["unknown"])
        if family is None:
            colon_offset = int(word_ends[end_word - 1])
            if not text.startswith(b":", colon_offset):
                continue
            terms, end_offset = parse_spdx_expression(text, colon_offset + 1)
            labels = sorted(terms.families)
            restriction = terms.restriction
            end_word = word_ends.searchsorted(end_offset, side="right")
        yield start_word, phrase, labels, (
            restriction if end_word > max_end_word else None
        )
        max_end_word = max(max_end_word, end_word)
