"""Tests for the standard corpus queries on the sample dataset and on empty input."""

import hashlib
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from tokenizers import Tokenizer

from footfall.llm import queries, queries_sql
from footfall.llm.tokens import load_default_tokenizer
from tests.llm.corpus import generate_prose
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support import assert_rows_equal, get_data_folder

EXPECTED_SCHEMAS = {
    "secret_scan": "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string, n_random bigint",
    "quality_rules": "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, probability double",
    "line_dedup": "n_lines bigint, n_exact bigint, n_near bigint, removed "
    "array<struct<line_no:int,keep_id:bigint,keep_line_no:int,is_exact:boolean>>, text string",
    "suffix_array_dedup": "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
    "text string",
    "exact_dedup": "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    "source_mixing": "size bigint, source_size bigint, target double, taken bigint, source string",
    "minhash_dedup": "n_shingles bigint, component_id bigint, kept boolean, group_size bigint",
    "license_scan": "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    "sequence_packing": "piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    "substring_dedup": "n_words bigint, n_removed bigint, kept_sha256 string",
    "benchmark_decontamination": "n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
}
QUERIES_WITH_SQL = [
    name for name in EXPECTED_SCHEMAS if hasattr(queries_sql, name.upper())
]


def prefetch_query_results(spark, folder, query_names):
    """Run the named queries concurrently, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(getattr(queries, name), spark, folder)
            for name in query_names
        }


def write_corpus(docs_df, path) -> str:
    """Write the documents table and a benchmark table of the first three documents' prefixes."""
    docs_df.write.parquet(f"{path}/documents.parquet")
    benchmark_df = docs_df.filter("doc_id < 3").selectExpr(
        "doc_id AS item_id", "left(text, 150) AS text"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def on_given_table(spark):
    return prefetch_query_results(spark, get_data_folder("sf0.001"), QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_empty_table(spark, documents, tmp_path_factory):
    return prefetch_query_results(
        spark,
        write_corpus(documents([]), tmp_path_factory.mktemp("empty")),
        EXPECTED_SCHEMAS,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(on_given_table, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(
                f"{get_data_folder('sf0.001')}/{table}.parquet"
            ).create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper()))
        assert on_given_table[name].result().columns == expected.columns
        assert_rows_equal(on_given_table[name].result(), expected.fetchall())


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(on_empty_table, name):
    result_df = on_empty_table[name].result()
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == f"doc_id bigint, {EXPECTED_SCHEMAS[name]}"
    )
    assert result_df.isEmpty()


def test_secret_and_license_scan_reports(spark, documents, tmp_path):
    # The token is synthetic test data.
    text = f"é token={'a' * 24}. CC-BY-SA; all rights reserved"
    folder = write_corpus(documents([(1, text, None), (2, None, None)]), tmp_path)
    spans = "assign:2:33,hex:8:32"
    assert_rows_equal(
        queries.secret_scan(spark, folder),
        [
            (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
        ],
    )
    assert_rows_equal(
        queries.license_scan(spark, folder),
        [
            (1, 9, 2, 3, 6, "cc-by,reserved", "cc-by,cc-by-sa,reserved", 1.0),
            (2, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_suffix_dedup_and_sequence_packing_checksums(spark, documents, tmp_path):
    repeated_text = generate_prose(1, 90)
    rows = [
        (1, f"{repeated_text} é {generate_prose(2, 900)} {repeated_text}", None),
        (2, repeated_text, None),
        (3, None, None),
    ]
    folder = write_corpus(documents(rows), tmp_path)
    assert_rows_equal(
        queries.suffix_array_dedup(spark, folder),
        [
            (
                *counts,
                len(spans),
                hashlib.sha256(deduped_bytes).hexdigest(),
                deduped_bytes.decode(),
            )
            for *counts, spans, deduped_bytes in reference_suffix_dedup(rows, 400)
        ],
    )
    tokenizer = Tokenizer.from_file(load_default_tokenizer())
    chunks = queries.sequence_packing(spark, folder).collect()
    assert len(chunks) > len(rows)
    for chunk in chunks:
        token_ids = [
            *tokenizer.encode(
                rows[chunk.doc_id - 1][1] or "", add_special_tokens=False
            ).ids,
            0,
        ]
        packed = struct.pack(
            f"<{chunk.length}I", *token_ids[chunk.start :][: chunk.length]
        )
        assert chunk.ids_crc32 == zlib.crc32(packed)
