"""Tests that streams backed by Spark's state store do not rescan rows written by earlier batches."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from random import Random

from footfall.sources.schemas import LINE, PAIR
from footfall.sources.store import Store
from footfall.streaming.intake import follow_drop_folders
from footfall.streaming.ratings import follow_business_means
from footfall.streaming.reviews import follow_review_lines
from tests.support import assert_rows_equal, write_rows
from tests.test_streaming import stopped


@contextmanager
def unreadable(*folders: Path) -> Iterator[None]:
    """Temporarily zero out the existing Parquet files in ``folders`` so that scanning them fails."""
    originals = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    assert originals
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


def test_review_lines_are_deduplicated_without_scanning_stored_tables(spark, tmp_path):
    def write_batch(name, stars_by_line_id):
        review = {"review_id": "r", "user_id": "u", "business_id": "b"}
        lines = [
            (n, name, json.dumps(review | {"stars": s}))
            for n, s in stars_by_line_id.items()
        ]
        write_rows(tmp_path / "inbox" / f"{name}.parquet", lines, LINE)

    store = tmp_path / "store"
    job = partial(follow_review_lines, spark, str(tmp_path / "inbox"), str(store))
    write_batch("first", {5: 1, 6: 2, 7: 2, 8: 99})
    job()
    write_batch("second", {1: 1, 9: 3, 10: 3, 11: 99})
    with unreadable(store / "versions", store / "deliveries"):
        with stopped(after_publishing=False):
            job()
        versions_df = job().select("stars", "line_id", "n_deliveries")
    assert_rows_equal(versions_df, [(1.0, 1, 2), (2.0, 6, 2), (3.0, 9, 2)])
    assert_rows_equal(
        Store(spark, str(store)).read("quarantine").select("line_id"), [(8,), (11,)]
    )


def test_stored_ratings_are_scanned_only_for_corrections(spark, tmp_path):
    def write_batch(name, lines):
        rows = [(line_id, name, line) for line_id, line in lines.items()]
        write_rows(tmp_path / "inbox" / f"{name}.parquet", rows, LINE)

    store = tmp_path / "store"
    job = partial(follow_business_means, spark, str(tmp_path / "inbox"), str(store))
    write_batch("first", {5: "u,b,1", 6: "v,b,2"})
    job()
    # A stale record, a duplicate, and a new pair that is corrected within the same batch.
    write_batch("second", {1: "u,b,5", 7: "v,b,2", 8: "w,b,4", 9: "w,b,3"})
    with unreadable(store / "ratings"):
        assert_rows_equal(job(), [("b", 3, 2.0, 3)])
    write_batch("third", {10: "u,b,4"})
    assert_rows_equal(job(), [("b", 3, 3.0, 4)])
    ratings_df = Store(spark, str(store)).read("ratings")
    assert_rows_equal(ratings_df, [("u", "b", 4.0), ("v", "b", 2.0), ("w", "b", 3.0)])


def test_in_order_files_are_ingested_without_scanning_claims_table(spark, tmp_path):
    (ratings_dir := tmp_path / "ratings").mkdir()
    folders = (
        str(tmp_path / name) for name in ("reviews", "businesses", "ratings", "store")
    )
    job = partial(follow_drop_folders, spark, *folders)
    (ratings_dir / "1.csv").write_text("w,b,3\nu,b,1\nv,b,2\n")
    job()
    (ratings_dir / "2.csv").write_text("user,business,stars\nu,b,1\nx,b,4\nx,b,4\n")
    with unreadable(tmp_path / "store" / "claims"):
        job()
    # The header of 1.csv reappears as a rating. 0.csv sorts first, so its duplicate line becomes the original.
    (ratings_dir / "3.csv").write_text("user,business,stars\nw,b,3\n")
    (ratings_dir / "0.csv").write_text("user,business,stars\nv,b,2\n")
    expected = [("0.csv", 1, 0), ("1.csv", 2, 1), ("2.csv", 3, 2), ("3.csv", 1, 0)]
    assert_rows_equal(job().select("file_name", "n_ok", "n_redelivered"), expected)
