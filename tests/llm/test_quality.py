"""Test quality rules and the label model that weights them. Low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from footfall.llm.label_model import LabelModel
from footfall.llm.quality import compute_quality_metrics, score_quality
from footfall.llm.queries import quality_rules
from tests.llm.corpus import build_doc_rows, generate_prose, tokenize
from tests.support import assert_rows_equal, get_data_folder, get_final_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_CORRUPTORS = [
    lambda words: "### ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(word for word in words[:4] for _ in range(30)),
]


def reference_quality_counts(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    frequencies = Counter(trigrams)
    covered = {
        n + k
        for n, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )
    return *counts, len(words) < 50 or 100 * len(covered) > 50 * len(words)


def test_computes_metrics_and_flags_low_quality_documents(documents):
    clean = [generate_prose(n, 50 + 7 * n) for n in range(80)]
    with_dollar_signs = [
        " ".join(
            "$" * (n % 8 == 0) + word for n, word in enumerate(tokenize(clean[40]))
        )
    ]
    corrupted = [
        TEXT_CORRUPTORS[n % 4](tokenize(generate_prose(100 + n, 150)))
        for n in range(24)
    ]
    repeated_span = " ".join(f"w{n}" for n in range(15))
    edge_cases = [
        "a a a a",
        "a b c a b c\n \n \nx\r\nx\nx\na b 1 a b",
        " ".join(f"v{n}" for n in range(49)),
        f"{repeated_span} {' '.join(f'v{n}' for n in range(30))} {repeated_span}",
        f"{repeated_span} {' '.join(f'v{n}' for n in range(29))} {repeated_span}",
    ]
    rows = build_doc_rows(clean + with_dollar_signs + corrupted + edge_cases)
    scored = score_quality(documents(rows))
    assert_rows_equal(
        scored.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(doc_id, *reference_quality_counts(text)) for doc_id, text, _ in rows],
    )
    by_id = {row.doc_id: row for row in scored.collect()}
    assert [by_id[n].kept for n in range(105)] == [True] * 81 + [False] * 24
    assert by_id[80].votes.symbols == -1
    assert not any(row.kept and row.base_failed for row in by_id.values())


def test_label_model_recovers_accuracies_without_labels(table):
    rng = random.Random(3)
    accuracies = {"a": (0.95, 0.9), "b": (0.9, 0.6), "c": (0.7, 0.8), "d": (0.98, 0.5)}

    def sample_votes():
        label = 1 if rng.random() < 0.7 else -1
        return [
            (
                0
                if rng.random() < 0.2
                else label if rng.random() < accuracy[label < 0] else -label
            )
            for accuracy in accuracies.values()
        ]

    votes = table((sample_votes() for _ in range(20_000)), "a int, b int, c int, d int")
    model = LabelModel.fit(votes, list(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for rule, accuracy in accuracies.items():
        assert (model.on_good[rule], model.on_bad[rule]) == pytest.approx(
            accuracy, abs=0.04
        )


def test_predictions_agree_with_held_out_labels(spark):
    data_dir = get_data_folder("sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = (
        quality_rules(spark, data_dir).where("NOT base_failed").join(labels, "doc_id")
    )
    confusion = Counter(map(tuple, predictions.select("quality", "kept").collect()))
    assert confusion[1, True] > 50 * confusion[1, False]
    assert confusion[1, True] + confusion[0, False] > 0.94 * confusion.total()


def test_metrics_plan_has_no_python_udf_or_shuffle(documents):
    plan = get_final_plan(compute_quality_metrics(documents(build_doc_rows([]))))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
