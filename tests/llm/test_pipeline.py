"""Test the corpus pipeline, both per stage and end to end."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from footfall.plans.staging import materialize, run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    build_doc_rows,
    generate_prose,
    replace_random_words,
    tokenize,
)
from tests.support import assert_rows_equal

CLEAN_TEXTS = [generate_prose(n, 150 + n) for n in range(150)]
# Synthetic data: low-quality text, an exact duplicate longer than its original, and a near duplicate.
INJECTED_BAD_TEXTS = [
    "### ".join(tokenize(generate_prose(500, 80))),
    f"{CLEAN_TEXTS[1]}\n",
    replace_random_words(CLEAN_TEXTS[2], 0, 1),
]
VALID_EDGE_CASE_IDS = [None, None, 9008, 9008, 9009, 9009, -(2**63), 2**63 - 1, 9012]


@pytest.fixture(scope="module")
def stages(spark, documents, tmp_path_factory):
    """Run the pipeline once and return each stage's input rows, followed by the final output."""
    data_dir = tmp_path_factory.mktemp("tables")
    stage_inputs = []
    documents(build_doc_rows(CLEAN_TEXTS + INJECTED_BAD_TEXTS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        wrapped_stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", wrapped_stages)
        packed = corpus_pipeline.run(spark, str(data_dir)).collect()
    return [*stage_inputs, packed]


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_expected_documents(stages):
    _, filtered, exact_deduped, near_deduped, _, _ = map(ids, stages)
    assert filtered == Counter([*range(150), 151, 152, *VALID_EDGE_CASE_IDS])
    assert filtered - exact_deduped == Counter([1, 9008, None])
    assert exact_deduped - near_deduped == Counter([152])


def test_stages_before_packing_preserve_columns_and_values(stages):
    for before, after in zip(stages, stages[1:-1]):
        assert (
            set(after) <= set(before)
            and after[0].asDict().keys() == before[0].asDict().keys()
        )


def test_mix_matches_source_weights(stages):
    word_counts = Counter()
    for row in stages[-2]:
        word_counts[row.source] += len(tokenize(row.text))
    total = sum(len(tokenize(row.text)) for row in stages[-3])
    assert [word_counts["s1"], word_counts["s2"]] == pytest.approx(
        [total / 3, total / 2], abs=200
    )
    assert max(ids(stages[-2]).values()) == 3


def test_every_mixed_row_is_packed(stages):
    assert ids(row for row in stages[-1] if row.piece == 0) == ids(stages[-2])
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in stages[-1]
    )


def test_stages_return_no_rows_when_all_documents_are_rejected(spark, documents):
    docs = documents([(1, None, None), (None, "too short", "s")])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        assert_rows_equal(docs, [])


def test_each_stage_handles_edge_cases_in_isolation(spark, documents):
    docs = documents(EDGE_CASE_ROWS)
    stage_calls = (
        partial(stage, spark, docs, "") for _, stage in corpus_pipeline.STAGES
    )
    filtered, exact_deduped, near_deduped, mixed, packed = (
        df.collect() for df in run_concurrently(spark, *stage_calls)
    )
    input_ids = ids(docs.collect())
    assert ids(filtered) == Counter(VALID_EDGE_CASE_IDS)
    assert input_ids - ids(exact_deduped) == Counter([9001, 9002, None, None, 9008])
    assert input_ids - ids(near_deduped) == Counter([None, 9008])
    assert all(tokenize(row.text) for row in mixed) and None in {
        row.source for row in mixed
    }
    assert ids(row for row in packed if row.piece == 0) == input_ids
