"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule is a labeling function that votes for or against a document, or abstains. No rule has a
veto: votes are weighted by rule accuracy, which is estimated from agreement across the corpus.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    ifnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
    zip_with,
)

from footfall.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    materialize_with_cleanup,
    select_keyed_texts,
    split_words,
)
from footfall.llm.label_model import LabelModel
from footfall.plans.staging import materialize

# Common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for with as was on be by this are from have
    der die das und den dem des von zu mit ist nicht ein eine auf für im sich
    le la les de et un une du en que qui est dans pour pas sur par au
    el los las y del se por con una para no es al lo
""".split()

_WINDOW_WORDS = 3
# Matches from the first character that is not a letter or common punctuation to the word's end.
_IRREGULAR_WORD_PATTERN = r"""[^a-z\s\p{L}\p{M}.,;:?'’"()-]\S*"""


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates over the columns of :func:`compute_quality_metrics`.

    The rule abstains if neither predicate holds.
    """

    name: str
    objects: str
    approves: str

    def vote(self) -> Column:
        """Return the vote (-1 reject, 1 accept, 0 abstain) as a column named after the rule."""
        vote = (
            f"CASE WHEN {self.objects} THEN -1 WHEN {self.approves} THEN 1 ELSE 0 END"
        )
        return expr(vote).alias(self.name)


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule(
        "capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"
    ),
    QualityRule(
        "odd_words", "n_odd_words > 0.3 * n_words", "n_odd_words < 0.15 * n_words"
    ),
    QualityRule(
        "stop_words",
        "n_words >= 50 AND n_stop_words < 0.05 * n_words",
        "n_stop_words BETWEEN greatest(0.15 * n_words, 1) AND 0.6 * n_words",
    ),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "n_words > 0 AND word_chars BETWEEN 3.5 * n_words AND 8 * n_words",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.4 * n_lines",
        "n_lines > 2 AND n_dup_lines = 0",
    ),
    # The vocabulary of prose grows roughly with the square root of its length, or faster.
    QualityRule(
        "vocabulary",
        "n_words >= 50 AND n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Score the quality of each document and flag whether to keep it.

    Returns the columns of :func:`compute_quality_metrics` plus ``votes, probability, base_failed,
    kept``. ``probability`` is the posterior probability that the document is good. ``base_failed``
    is true if the document has fewer than ``min_words`` words (including null and empty texts), or
    more than ``max_repeat_percent`` of its words are in repeated phrases. Other documents are kept
    if their probability is at least ``threshold``. Duplicate rows each contribute to the model fit
    and get the same result.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    rule_names = [rule.name for rule in rules]

    def compute_scores() -> DataFrame:
        metrics_df = materialize(compute_quality_metrics(docs))
        votes_df = metrics_df.select("*", *(rule.vote() for rule in rules))
        failure_condition = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
        return votes_df.select(
            *metrics_df.columns,
            struct(*rule_names).alias("votes"),
            LabelModel.fit(votes_df, rule_names)
            .probability_good()
            .alias("probability"),
            expr(failure_condition).alias("base_failed"),
        ).withColumn("kept", ~col("base_failed") & (col("probability") >= threshold))

    return materialize_with_cleanup(docs.sparkSession, compute_scores)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``(DOC_KEY, doc_id)`` and the per-row metrics used by the rules, without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by three-word windows that occur more than once in the text.
    """
    # Give each array its own column so it is computed once per row rather than once per use.
    tokenized_df = select_keyed_texts(docs).select(
        *DOC_KEY,
        "doc_id",
        split_words("text").alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("text", lit(_IRREGULAR_WORD_PATTERN)).alias("n_odd_words"),
    )
    tokenized_df = (
        tokenized_df.withColumn("chars", array_join("words", ""))
        .withColumn("marks", _sorted_window_hashes(tokenized_df.words))
        .withColumn(
            "windows", _sorted_candidate_windows(tokenized_df.words, col("marks"))
        )
        .withColumn("repeats", _repeated_window_starts(col("windows")))
    )

    def count_chars_excluding(character_class: str) -> Column:
        return length(regexp_replace("chars", f"[{character_class}]+", ""))

    metrics = {
        "n_words": size("words"),
        "word_chars": length("chars"),
        "n_symbols": count_chars_excluding("^#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(tokenized_df.repeats),
        "n_lines": size("lines"),
        "n_letters": length("chars") - count_chars_excluding(r"\p{L}\p{M}"),
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_odd_words": tokenized_df.n_odd_words,
        "n_stop_words": size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_distinct_words": size(array_distinct("words")),
    }
    metric_columns = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    return tokenized_df.select(*DOC_KEY, "doc_id", *metric_columns)


def _sorted_window_hashes(words: Column) -> Column:
    """Pack each window's hash (high 32 bits) and start (low 32 bits) into a sorted bigint array."""

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*_window_words(words, start)), 32) + start

    return sort_array(transform(words, pack_hash_and_start))


def _sorted_candidate_windows(words: Column, packed_hashes: Column) -> Column:
    """Return sorted windows with duplicate hashes, each serialized as its words and start index."""

    def serialize_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        # Pad incomplete trailing windows with empty strings so they match no other window.
        padded = (ifnull(word, lit("")) for word in _window_words(words, start))
        return concat_ws(" ", *padded, start.cast("string"))

    candidates = _filter_adjacent_duplicates(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    return sort_array(transform(candidates, serialize_window))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start indices of duplicate windows. ``windows`` must be sorted."""
    repeated = _filter_adjacent_duplicates(
        windows, lambda w: substring_index(w, " ", _WINDOW_WORDS)
    )
    return sort_array(
        transform(repeated, lambda w: substring_index(w, " ", -1).cast("int"))
    )


def _window_words(words: Column, start: Column) -> list[Column]:
    return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, i: Column) -> Column:
        return (key(item) == key(get(items, i - 1))) | (
            key(item) == key(get(items, i + 1))
        )

    return F.filter(items, has_adjacent_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by possibly overlapping windows, given their sorted starts."""
    next_starts = F.slice(starts, 2, size(starts))
    gaps = zip_with(starts, next_starts, lambda start, next_start: next_start - start)
    window_size = lit(_WINDOW_WORDS)
    return aggregate(gaps, lit(0), lambda total, gap: total + least(gap, window_size))
