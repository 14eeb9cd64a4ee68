"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id_key text_key row size words kept spans node copies length piece origin".split()
)

_SYLLABLES = (
    "an ble co de er fu ga hi is jo ka lo mé nu or pa qui rö sa te ul vi wa ñe".split()
)
_FUNCTION_WORDS = "the of and to in is that with".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate prose-like text that differs for each seed."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(map(str.__add__, words, separators)).rstrip()


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Return ``text`` with ``n_changes`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for idx in rng.sample(range(len(words)), n_changes):
        words[idx] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def build_doc_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build one document row per text, followed by the edge-case rows."""
    return [
        (doc_id, text, f"s{doc_id % 3}") for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_ROWS


EDGE_CASE_ROWS = [
    (9001, None, "s0"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "s1"),
    (9004, "x", "s1"),
    (9005, "😀 é  İ \x00\x1f\x85 日本語 <|endoftext|>", "é"),
    (None, generate_prose(9006, 90), None),
    (None, generate_prose(9007, 70), "s2"),
    (None, None, None),
    (9008, generate_prose(9008, 100), "s0"),
    (9008, generate_prose(9008, 100), "s0"),
    (9009, generate_prose(9009, 80), "s1"),
    (9009, generate_prose(9010, 80), "s1"),
    (-(2**63), generate_prose(9011, 60), "s2"),
    (2**63 - 1, generate_prose(9006, 90), "s2"),
    (9012, "\n " + generate_prose(9012, 12_000) + " ", "s0"),
    (9013, "ab" * 4_000, "s1"),
]
