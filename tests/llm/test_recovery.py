"""Tests that the corpus queries return the same rows after recovering from shuffle output loss."""

import pytest

import corpus_pipeline
from footfall.llm import conversations, queries, spelling
from tests.llm.corpus import build_doc_rows, generate_prose, replace_random_words
from tests.llm.test_conversations import SCHEMA, generate_noisy_rows
from tests.llm.test_queries import EXPECTED_SCHEMAS, write_corpus
from tests.support import assert_rows_equal, collect_concurrently


def grouped_spellings(spark, folder):
    return spelling.group_spelling_variants(
        spelling.extract_letter_runs(queries.load_documents(spark, folder)), 4
    )


def repaired_conversations(spark, _folder):
    # The turns are synthetic test data. The last conversation is too long for one segment.
    turns_df = spark.createDataFrame(generate_noisy_rows([3, 8, 20, 1200]), SCHEMA)
    return conversations.build_repair_report(
        conversations.repair_conversations(turns_df), turns_df
    )


QUERIES = {
    "pipeline": corpus_pipeline.run,
    "repaired_conversations": repaired_conversations,
    "grouped_spellings": grouped_spellings,
    **{name: getattr(queries, name) for name in EXPECTED_SCHEMAS},
}


@pytest.fixture(scope="module")
def runs(spark, documents, tmp_path_factory):
    """Return results of a baseline run and a run with shuffle loss, on a corpus with many ties."""
    originals = [generate_prose(seed, 200) for seed in range(30)]
    near_duplicates = [
        replace_random_words(originals[seed % 5], seed, 1 + seed % 4)
        for seed in range(30)
    ]
    texts = originals + originals[:10] * 2 + near_duplicates
    folder = write_corpus(
        documents(build_doc_rows(texts)), tmp_path_factory.mktemp("tables")
    )
    baseline = collect_concurrently(spark, QUERIES, folder)
    return baseline, collect_concurrently(spark, QUERIES, folder, jobs_per_loss=12)


@pytest.mark.parametrize("name", QUERIES)
def test_shuffle_loss_does_not_change_results(runs, name):
    baseline, recovered = (run[name].result() for run in runs)
    assert baseline
    assert_rows_equal(recovered, baseline)
