"""Tests for secret detection. All keys and passwords are synthetic test data."""

import random
import re

import pytest

from footfall.llm import randomness, secret_scan
from footfall.llm.secret_scan import find_secrets
from tests.llm.corpus import build_doc_rows, generate_prose
from tests.support import assert_rows_equal

NON_RANDOM_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "zwerchfellstumpfwink",
    "AbstractSingletonProxyFactoryBean",
    "INTERNATIONALIZATIONSETTINGS",
    "state-of-the-art-performance",
    "usr/local/share/applications",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "a0a0a0a0a0a0a0a0a0a0a0",
    "12345678901234567890123",
]


def generate_random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def find_known_secret_spans(text: str | None) -> list[tuple]:
    keyword_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "password|passwd|secret|token|api_?key"
    )
    rules = [
        (
            "assign",
            f"({keyword_pattern})[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("encoding", randomness.ALPHABETS)
@pytest.mark.parametrize("length", [20, 40, 200])
def test_random_tokens_have_low_rejection_rate(encoding, length):
    rng = random.Random(length)
    p_values = [
        randomness.randomness_p_value(
            generate_random_token(rng, encoding, length), encoding
        )
        for _ in range(1000)
    ]
    assert (
        sum(p < 0.05 for p in p_values) < 80 and sum(p < 0.001 for p in p_values) < 10
    )


def test_each_randomness_test_detects_its_target_pattern():
    alphabet = randomness.ALPHABETS["hex"]
    assert randomness.uniformity_p_value("0f" * 20, alphabet) < 1e-9
    assert randomness.uniformity_p_value(alphabet * 2, alphabet) == 1
    assert randomness.char_class_p_value("0123456789" * 3, alphabet) < 1e-6
    assert (
        randomness.runs([0, 15] * 20, 16)
        < 1e-6
        > randomness.runs([0] * 20 + [15] * 20, 16)
    )
    assert randomness.serial_correlation_p_value(list(range(64)), 64) < 1e-9


@pytest.mark.parametrize(
    ("statistic", "freedom"), [(3.841, 1), (5.991, 2), (24.996, 15)]
)
def test_chi_squared_tail_at_known_critical_values(statistic, freedom):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        0.05, abs=1e-4
    )


def test_infers_narrowest_encoding():
    expected = {
        "0a": "hex",
        "0A": "upper-hex",
        "Z2": "base32",
        "zZ": "base62",
        "a+": "base64",
    }
    assert {token: randomness.infer_encoding(token) for token in expected} == expected
    assert randomness.infer_encoding("a+_") is None


def test_detects_known_patterns_and_random_tokens(documents):
    rng = random.Random(1)
    keys = [
        generate_random_token(rng, encoding, 32)
        for encoding in [*randomness.ALPHABETS] * 25
    ]
    pattern_texts = [
        "😀 PassWord\" : 'hunter22 token=short ApiKey=secret=abcdef",
        "token=token =abcdefgh ſecret=abcdefgh api_Key=abcdefgh passwd\t=abcdefgh",
        f"AKIA{'X' * 15} AKIA{'7' * 16} {'a' * 23} secret:{'f0' * 12}",
    ]
    non_random_texts = [
        f"{generate_prose(n, 20)} {token}." for n, token in enumerate(NON_RANDOM_TOKENS)
    ]
    rows = build_doc_rows(
        [f"é {key} ends" for key in keys] + non_random_texts + pattern_texts
    )
    findings = find_secrets(documents(rows)).collect()

    assert_rows_equal(
        [
            (row.doc_id, [span for span in row.spans if span.kind != "random"])
            for row in findings
        ],
        [(doc_id, find_known_secret_spans(text)) for doc_id, text, _ in rows],
    )
    random_spans = [
        (row[0], *span[1:])
        for row in findings
        for span in row.spans
        if span.kind == "random"
    ]
    assert len(random_spans) >= 0.95 * len(keys)
    assert set(random_spans) <= {(doc_id, 2, 34) for doc_id in range(len(keys))}


def test_detects_keys_once_in_mixed_encoding_tokens(documents):
    # These keys and URLs are synthetic test data.
    rng = random.Random(3)
    token_a, token_b, token_c = (
        generate_random_token(rng, "base62", 24) for _ in range(3)
    )
    cases = [
        ("https://example.com/d/", f"{token_a[:10]}-_{token_b[:10]}", "/view"),
        ("é sk_live_", f"{token_a[:9]}+/{token_b[:9]}", " ends"),
        # The key contains a substring long enough to be a candidate in the other encoding.
        ("sk_live_", f"{token_a[:5]}+{token_b}/{token_c[:5]}", ""),
        # The key is nested in a non-random candidate.
        (f"my_app/{'downloads/' * 9}", token_a, "/view"),
        # Two random candidates overlap.
        ("", f"{token_a}+{token_b}_{token_c}", ""),
        # The path and the key's first half form a candidate that also passes the randomness tests.
        ("https://example.", f"com/files/{token_a[:10]}-_{token_b[:10]}", "/view"),
    ]
    negative_cases = [
        f"sk_live_{token_a[:9]}+/{token_b[:8]}",
        "usr/local/share/applications/state-of-the-art-performance",
    ]
    texts = [*map("".join, cases), *negative_cases]
    findings_df = find_secrets(
        documents([(n, text, "s0") for n, text in enumerate(texts)])
    )
    assert_rows_equal(
        [(row.doc_id, *span) for row in findings_df.collect() for span in row.spans],
        [
            (n, "random", len(prefix), len(prefix + key))
            for n, (prefix, key, _) in enumerate(cases)
        ],
    )


def test_borderline_token_detection_depends_on_its_family(documents):
    rng = random.Random(2)

    def generate_borderline_token(length):
        tokens = iter(lambda: generate_random_token(rng, "base62", length), None)
        return next(
            token
            for token in tokens
            if 0.01 < randomness.randomness_p_value(token, "base62") < 0.03
        )

    key_family = [
        generate_borderline_token(70),
        *(generate_random_token(rng, "base62", 70) for _ in range(100)),
    ]
    identifier_family = [
        generate_borderline_token(40),
        *(f"{'SomeLongName' * 3}{n}" for n in range(100)),
    ]
    findings_df = find_secrets(
        documents(build_doc_rows(key_family + identifier_family))
    )
    n_spans = {row.doc_id: len(row.spans) for row in findings_df.collect()}
    assert (n_spans[0], n_spans[len(key_family)]) == (1, 0)


def test_family_cutoffs_match_benjamini_hochberg(spark, table):
    rng, tokens, expected = random.Random(9), [], {}
    for family, n_low_p_values in {"none": 0, "few": 5, "many": 150}.items():
        buckets = [rng.randrange(60, 200) for _ in range(n_low_p_values)]
        buckets = sorted(
            buckets + [rng.randrange(60) for _ in range(200)], reverse=True
        )
        tokens += [
            (family, n, 10 ** (-(bucket + 0.5) / 50))
            for n, bucket in enumerate(buckets)
        ]
        for rank, bucket in enumerate(buckets, start=1):
            if 10 ** (-bucket / 50) <= 0.05 * rank / len(buckets):
                expected[family] = bucket
    with_duplicates_df = table(
        tokens + tokens[-1:] * 900, "family string, hash bigint, p_value double"
    )
    assert (
        spark.range(1)
        .select(secret_scan._compute_family_cutoffs(with_duplicates_df, 0.05))
        .first()[0]
        == expected
    )
    assert "many" in expected and "none" not in expected
