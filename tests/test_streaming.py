"""Tests for streaming jobs with out-of-order input and failures injected before and after a commit."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.recommend.factors import FactorModel, FactorSettings
from footfall.queries import deliveries_sql, streams_sql
from footfall.sources.readers import table_path
from footfall.sources.schemas import PAIR, RATING, TABLE_SCHEMAS
from footfall.sources.store import Store
from footfall.streaming import ratings, reviews
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, write_rows


@contextmanager
def stopped(after_publishing: bool, only: str = ""):
    """Inject a failure at the end of a stream's next commit, forcing Spark to replay the batch.

    :param only: if set, fail only commits to the store at this path.
    """
    original_commit = Store.commit

    @contextmanager
    def failing_commit(store, **metadata):
        with original_commit(store, **metadata) as open_commit:
            yield open_commit
            if not after_publishing:
                raise ConnectionError("stopped by the test")
        raise ConnectionError("stopped by the test")

    def patched_commit(store, **metadata):
        return (failing_commit if only in ("", store.path) else original_commit)(
            store, **metadata
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", patched_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def feed(awkward_site, tmp_path, store):
    """Run a job on a table's rows in two randomly ordered batches, failing and replaying the second."""

    def run_with_restart(table_name, job, after_publishing=True):
        _, rows = run_sql(awkward_site, f"FROM {table_name}")
        random.Random(3).shuffle(rows)
        input_dir = tmp_path / "inbox"
        split_index = len(rows) * 4 // 5
        write_rows(
            input_dir / "1.parquet", rows[:split_index], TABLE_SCHEMAS[table_name]
        )
        job(str(input_dir), store=store)
        write_rows(
            input_dir / "2.parquet", rows[split_index:], TABLE_SCHEMAS[table_name]
        )
        with stopped(after_publishing):
            job(str(input_dir), store=store)
        return job(str(input_dir), store=store)

    return run_with_restart


def test_review_totals(spark, awkward_site, feed):
    totals_df = feed("reviews", partial(reviews.follow_review_totals, spark))
    assert_matches_sql(totals_df, awkward_site, streams_sql.STREAM_REVIEW_TOTALS)


def test_running_job_picks_up_new_files(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = partial(reviews.follow_top_reviewed, spark, str(input_dir), store, every=1)
    with pytest.raises(ValueError, match="give the file format"):
        job()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, file_format="text")
        deadline = time.monotonic() + 300
        for batch_id in range(2):
            (staged_file := tmp_path / f"{batch_id}.json").write_text(
                '{"user_id":"u","business_id":"b"}'
            )
            staged_file.rename(input_dir / staged_file.name)
            while (
                Store(spark, store).notes.get("batch") != batch_id
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert_rows_equal(
            future.result(), [("user", 1, "u", 2), ("business", 1, "b", 2)]
        )


def test_top_reviewed(spark, awkward_site, feed):
    top_df = feed("reviews", partial(reviews.follow_top_reviewed, spark))
    assert_matches_sql(top_df, awkward_site, streams_sql.STREAM_TOP_REVIEWED)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_state_ranking(spark, awkward_site, feed, after_publishing):
    businesses_path = table_path(awkward_site, "businesses")
    job = partial(reviews.follow_state_ranking, spark, businesses=businesses_path)
    ranking_df = feed("reviews", job, after_publishing)
    assert_matches_sql(ranking_df, awkward_site, streams_sql.STREAM_STATE_RANKING)


def test_review_lines(spark, awkward_site, feed, store):
    versions_df = feed("review_lines", partial(reviews.follow_review_lines, spark))
    columns, expected = run_sql(awkward_site, streams_sql.STREAM_REVIEW_LANDING)
    assert_rows_equal(versions_df.select(*columns), expected)
    invalid_lines_sql = f"""
        SELECT review_lines.*, status FROM review_lines
        JOIN ({deliveries_sql.REVIEW_JSON_INGEST}) USING (line_id) WHERE status != 'ok'
    """
    assert_matches_sql(
        Store(spark, store).read("quarantine"), awkward_site, invalid_lines_sql
    )


def test_business_means(spark, awkward_site, feed):
    means_df = feed("rating_lines", partial(ratings.follow_business_means, spark))
    assert_matches_sql(means_df, awkward_site, streams_sql.STREAM_BUSINESS_MEANS)


def test_requests_are_scored_exactly_once_with_pinned_model(
    spark, table, tmp_path, store
):
    input_dir = tmp_path / "inbox"
    model_path = str(tmp_path / "model")
    job = partial(
        ratings.follow_rating_requests, spark, str(input_dir), model_path, store
    )

    def save_model(user_factor):
        vectors = [
            ("user", "u", [user_factor]),
            ("business", "a", [2.0]),
            ("business", "b", [4.0]),
        ]
        schema = "kind string, id string, factors array<float>"
        FactorModel(table(vectors, schema), FactorSettings(rank=1)).save(
            Store(spark, model_path)
        )

    save_model(2.0)
    write_rows(
        input_dir / "1.parquet",
        [("u", "a", 3.0), ("v", "a", 5.0), (None, "a", 1.0)],
        RATING,
    )
    job()
    save_model(0.5)
    write_rows(input_dir / "2.parquet", [("u", "a", 1.0), ("u", "b", 10.0)], RATING)
    with stopped(after_publishing=True):
        job()
    assert_rows_equal(
        job(),
        [
            ("u", "a", 3.0, False, 4.0),
            ("v", "a", 5.0, True, 3.0),
            ("u", "a", 1.0, False, 4.0),
            ("u", "b", 10.0, False, 5.0),
        ],
    )
    metrics_df = Store(spark, store).read("error").select("is_cold", "n_rated", "rmse")
    assert_rows_equal(metrics_df, [(False, 2, 5**0.5), (True, 1, 2.0)])
