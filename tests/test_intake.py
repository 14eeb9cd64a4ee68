"""Tests of drop-folder ingestion with out-of-order files and restarts, on synthetic data."""

import gzip
import os
from functools import partial

import pytest

from footfall.sources.store import Store
from footfall.streaming.intake import FEEDS, follow_drop_folders
from tests.support import assert_rows_equal
from tests.test_streaming import stopped

REVIEW_LINE = (
    '{"review_id": "r", "user_id": "u", "business_id": "b", "stars": 9, "stars": 4}'
)
RATING_LINES = [f"u{n},b,{n % 5 + 1}" for n in range(30)]
FILES = {
    "rating/b.csv": "\r\n".join(
        ["who,what,how", *RATING_LINES, "who,what,how", "", "u1,b,2", "u,b,6"]
    ),
    "rating/c d+%é.csv": "u0,b,1\ru1,b,2\ru0,b,1\rv,b,3\r",
    "rating/a/late.csv.gz": "x,y,z\nu2,b,3\nv,b,3\n",
    "review/1.json": f"{REVIEW_LINE}\n{REVIEW_LINE[:-1]}\n{REVIEW_LINE}\n",
    "business/1.json": f"{REVIEW_LINE}\n{{}}\n",
}
EXPECTED_FILE_STATS = [
    ("rating", "a/late.csv.gz", 3, 2, 1, 0, 0),
    ("rating", "b.csv", 35, 31, 2, 2, 2),
    ("rating", "c d+%é.csv", 4, 2, 2, 0, 2),
    ("review", "1.json", 3, 2, 0, 1, 1),
    ("business", "1.json", 2, 1, 0, 1, 0),
]


@pytest.fixture
def drop(tmp_path):
    def write_files(*names):
        for name in names:
            (path := tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            content = FILES[name].encode()
            path.write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )

    return write_files


@pytest.fixture
def take_in(spark, tmp_path):
    folders = (str(tmp_path / name) for name in [*FEEDS, "store"])
    return partial(follow_drop_folders, spark, *folders)


def test_ingests_out_of_order_files_across_restarts(
    spark, drop, take_in, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "64"})
    assert take_in().isEmpty()
    drop("rating/c d+%é.csv", "review/1.json")
    with stopped(after_publishing=False):
        take_in()
    drop("rating/b.csv", "business/1.json")
    with stopped(after_publishing=True):
        take_in()
    take_in()
    drop("rating/a/late.csv.gz")
    os.utime(tmp_path / "rating/a/late.csv.gz", (10**9, 10**9))
    assert_rows_equal(take_in(), EXPECTED_FILE_STATS)

    store = Store(spark, str(tmp_path / "store"))
    assert_rows_equal(
        store.read("quarantine"),
        [
            ("rating", 33, "b.csv", "", "bad_field_count"),
            ("rating", 35, "b.csv", "u,b,6", "bad_stars"),
            ("review", 2, "1.json", REVIEW_LINE[:-1], "malformed"),
            ("business", 2, "1.json", "{}", "missing_id"),
        ],
    )
    assert_rows_equal(
        store.read("ratings")
        .filter("file_name = 'b.csv'")
        .select("line_id", "user_id", "stars"),
        [*((n + 2, f"u{n}", n % 5 + 1.0) for n in range(30)), (34, "u1", 2.0)],
    )
    assert_rows_equal(
        store.read("reviews").select("line_id", "stars"), [(1, 4.0), (3, 4.0)]
    )
    assert_rows_equal(store.read("businesses").select("business_id"), [("b",)])
