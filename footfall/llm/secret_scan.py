"""Secret detection using regex patterns and statistical randomness tests."""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    count_distinct,
    create_map,
    desc,
    floor,
    inline,
    least,
    lit,
    log10,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from footfall.llm.arrays import ColumnBatch, map_bounded_batches
from footfall.llm.documents import materialize_with_cleanup, select_keyed_texts
from footfall.llm.randomness import infer_encoding, randomness_p_value
from footfall.llm.spans import merge_spans
from footfall.plans.staging import materialize

# Maps each known secret kind to (regex, capture group, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_TOKEN_KIND = "random"

# P-values are rounded up into log-scale bins, this many per power of ten, so they can be counted.
_BINS_PER_DECADE = 50
_MAX_BIN = 30 * _BINS_PER_DECADE

_MATCH_SCHEMA = "struct<start: int, rank: int, end: int>"
_FINDINGS_SCHEMA = f"""
    doc_id bigint, matches array<{_MATCH_SCHEMA}>,
    tokens array<struct<match: {_MATCH_SCHEMA}, hash: bigint, family: string, p_value: double>>
"""


def find_secrets(
    docs: DataFrame, min_length: int = 20, error_rate: float = 0.05
) -> DataFrame:
    """Return ``(doc_id, spans)`` per row, with each span ``(kind, start, end)`` in code points.

    Spans for :data:`SECRET_PATTERNS` cover the full match, and are leftmost and non-overlapping
    within a kind. In addition, each token of at least ``min_length`` encoding characters is tested
    for randomness and reported as ``random`` unless the tests reject it. Spans are sorted by start,
    then by kind (pattern order, with ``random`` last). Null and empty texts have no spans, and
    duplicate rows get the same spans.

    No encoding mixes ``+/`` with ``-_``, so a run containing both is split into its maximal base64
    and base64url substrings. Overlapping or adjacent random tokens are merged into one span.

    Test power increases with token length, so tokens are grouped into families by encoding and
    similar length. The Benjamini-Hochberg procedure runs on each family's distinct tokens across
    the corpus, bounding the false discovery rate (the expected fraction of rejected tokens that
    are actually random) by ``error_rate``.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_length < 2 or not 0 < error_rate < 1:
        raise ValueError(
            "min_length must be at least 2, and error_rate between 0 and 1"
        )
    texts = select_keyed_texts(docs).select("doc_id", "text")

    def detect_secrets() -> DataFrame:
        findings_df = materialize(
            map_bounded_batches(texts, partial(_scan, min_length), _FINDINGS_SCHEMA)
        )
        cutoffs = _compute_family_cutoffs(
            findings_df.select(inline("tokens")), error_rate
        )

        def get_match_if_random(token: Column) -> Column:
            cutoff = try_element_at(cutoffs, token.family)
            return when(
                cutoff.isNull() | (_p_value_bin(token.p_value) < cutoff), token.match
            )

        classified_df = findings_df.withColumn(
            "random", array_compact(transform("tokens", get_match_if_random))
        )
        matches = concat("matches", _merge_random_matches(classified_df.random))
        return classified_df.select(
            "doc_id", transform(sort_array(matches), _match_to_span).alias("spans")
        )

    return materialize_with_cleanup(docs.sparkSession, detect_secrets)


def _merge_random_matches(matches: Column) -> Column:
    """Merge overlapping or adjacent random token matches."""
    spans = merge_spans(sort_array(matches["start"]), sort_array(matches["end"]))
    rank = lit(len(SECRET_PATTERNS))
    return transform(
        spans, lambda span: struct(span.start, rank, span.end).cast(_MATCH_SCHEMA)
    )


def _match_to_span(match: Column) -> Column:
    kind = lit([*SECRET_PATTERNS, RANDOM_TOKEN_KIND])[match.rank]
    return struct(
        kind.alias("kind"), match.start.alias("start"), match.end.alias("end")
    )


def _p_value_bin(p_value: Column) -> Column:
    """Return the log-scale bin index of a p-value. Smaller p-values get higher indices."""
    return least(floor(-log10(p_value) * _BINS_PER_DECADE), lit(_MAX_BIN))


def _compute_family_cutoffs(tokens: DataFrame, error_rate: float) -> Column:
    """Map each family to the bin at or above which its tokens are rejected as non-random.

    The map has at most one entry per encoding and power-of-two length bucket.
    """
    family_window = Window.partitionBy("family")
    bins_df = tokens.groupBy("family", _p_value_bin(tokens.p_value).alias("step")).agg(
        count_distinct("hash").alias("n_tokens")
    )
    rank = F.sum("n_tokens").over(family_window.orderBy(desc("step")))
    critical_value = error_rate * rank / F.sum("n_tokens").over(family_window)
    tested_df = bins_df.withColumn(
        "passes", F.pow(10, -bins_df.step / _BINS_PER_DECADE) <= critical_value
    )
    cutoffs = tested_df.filter("passes").groupBy("family").agg(F.min("step")).collect()
    entries = (lit(value) for cutoff in cutoffs for value in cutoff)
    return create_map(*entries).cast("map<string, bigint>")


def _scan(min_length: int, rows: pa.RecordBatch) -> ColumnBatch:
    texts = rows["text"].to_pylist()
    return {
        "matches": [_match_secret_patterns(text) for text in texts],
        "tokens": [_score_tokens(text, min_length) for text in texts],
    }


def _match_secret_patterns(text: str) -> list[tuple]:
    return [
        (match.start(), rank, match.end())
        for rank, (pattern, group, min_length) in enumerate(SECRET_PATTERNS.values())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def _score_tokens(text: str, min_length: int) -> list[tuple]:
    scored_tokens = []
    for match, encoding in _find_tokens(text, min_length):
        token = match[0]
        family = f"{encoding} {len(token).bit_length()}"
        signed_hash = xxhash.xxh3_64_intdigest(token.encode()) - (1 << 63)
        match_fields = match.start(), len(SECRET_PATTERNS), match.end()
        scored_tokens.append(
            (match_fields, signed_hash, family, randomness_p_value(token, encoding))
        )
    return scored_tokens


def _find_tokens(text: str, min_length: int) -> Iterator[tuple[re.Match, str]]:
    """Yield ``(match, encoding)`` for each candidate token.

    A run that fits no single encoding is split into maximal substrings that do.
    """
    for run in re.finditer(f"[A-Za-z0-9+/_-]{{{min_length},}}", text):
        if encoding := infer_encoding(run[0]):
            yield run, encoding
            continue
        for symbols in ("+/", "_-"):
            pattern = re.compile(f"[A-Za-z0-9{symbols}]{{{min_length},}}")
            for submatch in pattern.finditer(text, *run.span()):
                yield submatch, infer_encoding(submatch[0])
