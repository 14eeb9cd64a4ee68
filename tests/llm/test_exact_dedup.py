"""Test the perfect hash, and exact deduplication with and without a history index."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, sha2, unhex

from footfall.llm import exact_dedup
from footfall.llm.exact_dedup import DedupHistory, build_index, find_exact_duplicates
from footfall.llm.perfect_hash import PerfectHash
from tests.llm.corpus import id_sort_key, build_doc_rows, generate_prose, tokenize
from tests.support import assert_rows_equal

ROWS = build_doc_rows(
    ["a b", "ab", "a\n\tb", " a b", "A b", "a b", "😀", "😀 "]
    + [generate_prose(n % 40, 5) + " " * (n % 7) for n in range(100)]
)
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ranked = sorted(rows, key=lambda row: (-len(row[1] or ""), id_sort_key(row[0])))
    group_sizes = Counter("".join(tokenize(text)) for _, text, _ in rows)
    keep_ids, results = {}, []
    for doc_id, text, _ in ranked:
        is_first = (content := "".join(tokenize(text))) not in keep_ids
        digest = hashlib.sha256(content.encode()).digest()
        keep_id = keep_ids.setdefault(content, doc_id)
        results.append((doc_id, keep_id, group_sizes[content], is_first, digest))
    return results


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 2)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 9, 20_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys + 50, 4), np.uint64)
    perfect_hash = PerfectHash.of(keys[:n_keys])
    assert sorted(perfect_hash.slots(keys[:n_keys])) == list(range(n_keys))
    assert all(-1 <= slot < n_keys for slot in perfect_hash.slots(keys[n_keys:]))
    assert 8 * len(perfect_hash.bits) <= 3.5 * n_keys + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 4), np.uint64))


def test_input_is_indexed_and_deduplicated_without_history(documents):
    result = find_exact_duplicates(documents(ROWS))
    assert_rows_equal(
        result.filter("is_indexed").select(*RESULT_COLUMNS, "digest"),
        reference_exact_dedup(ROWS),
    )


def test_deduplicates_against_history_and_within_batch(spark, documents, tmp_path):
    texts = ["seen", "s e e n", "resent", ""]
    archive = documents([(n, text, None) for n, text in enumerate(texts, 1)])
    build_index(archive).write.parquet(path := str(tmp_path / "index"))
    new_rows = [(n + 100, generate_prose(n % 20, 4), None) for n in range(30)]
    seen_rows = [(10, "   seen    ", None), (3, "resent", None), (11, None, None)]
    result = find_exact_duplicates(
        documents(seen_rows + new_rows), DedupHistory(archive, spark.read.parquet(path))
    )
    expected_seen = [
        (10, 2, 1, False, True),
        (3, 3, 1, True, True),
        (11, 4, 1, False, True),
    ]
    expected_new = [(*row[:-1], False) for row in reference_exact_dedup(new_rows)]
    assert_rows_equal(
        result.select(*RESULT_COLUMNS, "is_indexed"), expected_seen + expected_new
    )


def test_hash_collisions_are_resolved_by_comparing_content(documents, monkeypatch):
    def hash_by_length(normalised):
        return unhex(sha2((length(normalised) % 3).cast("string"), 256))

    monkeypatch.setattr(exact_dedup, "_digest_of", hash_by_length)
    result = find_exact_duplicates(documents(ROWS)).select(RESULT_COLUMNS)
    assert_rows_equal(result, [row[:-1] for row in reference_exact_dedup(ROWS)])
