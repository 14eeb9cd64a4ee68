"""Tests for atomic multi-table commits and upserts that rewrite only the affected buckets."""

from pathlib import Path

import pytest

from footfall.jobs.standard import rewrite_table
from footfall.sources.keyed import lookup, upsert
from footfall.sources.store import Store
from tests.support import assert_rows_equal, count_scanned_rows

SCHEMA = "key string, value int"


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


@pytest.fixture
def large_store(spark, reopen):
    """Return a store whose ``rows`` table has 20,000 keys in 20 buckets."""
    with reopen().commit() as commit:
        df = spark.range(20_000).selectExpr("string(id) AS key", "0 AS value")
        commit.replace("rows", df, ["key"], n_buckets=20)
    return reopen()


def test_reading_missing_table_requires_schema(reopen):
    assert reopen().read("rows", SCHEMA).isEmpty()
    with pytest.raises(LookupError):
        reopen().read("rows")


def test_upsert_inserts_updates_and_deletes_rows(reopen, table):
    batches = [{"a": 1, "b": 1}, {"b": 2, "c": 2}, {"a": 3}, {"b": 4}, {}, {}, {"c": 5}]
    expected = {}
    for updates, deleted_keys in zip(batches, [[], ["a"], ["c"], [], ["a"], ["b"], []]):
        deletes_df = table(zip(deleted_keys), "key string")
        with reopen().commit() as commit:
            upsert(commit, "rows", table(updates.items(), SCHEMA), ["key"], deletes_df)
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key not in deleted_keys
        }
        assert_rows_equal(reopen().read("rows"), expected.items())


def test_interrupted_commit_leaves_tables_unchanged(reopen, table):
    with reopen().commit(step=1) as commit:
        upsert(commit, "rows", table([("a", 1)], SCHEMA), ["key"])
    with pytest.raises(KeyboardInterrupt), reopen().commit(step=2) as commit:
        upsert(commit, "rows", table([("a", 2), ("b", 2)], SCHEMA), ["key"])
        commit.append("log", table([("b", 2)], SCHEMA))
        raise KeyboardInterrupt
    assert reopen().notes == {"step": 1} and "log" not in reopen()
    assert_rows_equal(reopen().read("rows"), [("a", 1)])
    assert not reopen().superseded()


def test_rejects_commit_from_stale_writer(reopen):
    first_writer, second_writer = reopen(), reopen()
    with first_writer.commit(writer="first"):
        pass
    with pytest.raises(FileExistsError), second_writer.commit(writer="second"):
        pass
    assert reopen().notes == {"writer": "first"}


def test_upsert_rewrites_only_affected_buckets(large_store, table):
    folders_before = set(large_store.folders("rows"))
    snapshot_df = large_store.read("rows")
    with large_store.commit() as commit:
        upsert(
            commit,
            "rows",
            table([("1", 7)], SCHEMA),
            ["key"],
            table([("2",)], "key string"),
        )
    folders_after = set(large_store.folders("rows"))
    assert len(folders_after) == 20 and len(folders_after - folders_before) == 2
    assert large_store.superseded() == sorted(folders_before - folders_after)
    assert all(Path(folder).is_dir() for folder in folders_before)
    agg_exprs = ["count(*)", "sum(value)"]
    assert_rows_equal(large_store.read("rows").selectExpr(*agg_exprs), [(19_999, 7)])
    assert_rows_equal(snapshot_df.selectExpr(*agg_exprs), [(20_000, 0)])


def test_lookup_prunes_buckets_by_key(large_store, table):
    matched_df = lookup(large_store, "rows", table(zip(["3", "unknown"]), "key string"))
    assert_rows_equal(matched_df, [("3", 0)])
    assert count_scanned_rows(matched_df) < 2_200


def test_rewrite_table_changes_bucket_count(spark, large_store, reopen, table):
    rewrite_table(spark, large_store.path, "rows", buckets=3)
    assert len(reopen().folders("rows")) == 3 and len(reopen().superseded()) == 1
    assert reopen().read("rows").count() == 20_000
    assert_rows_equal(
        lookup(reopen(), "rows", table([("5",)], "key string")), [("5", 0)]
    )
