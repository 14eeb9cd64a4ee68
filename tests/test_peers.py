"""Tests of rating encoding and neighbour weighting in packed blocks against Python references."""

from math import sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from footfall.operators import meetings, tallies
from footfall.operators.recommend.matrix import (
    RatingMatrix,
    clean_ratings,
    compute_rating_means,
    with_means,
)
from footfall.plans import grouping
from footfall.plans.staging import materialize
from footfall.sources.schemas import RATING
from tests.support import assert_rows_equal

MAX_LISTED = 12


def test_pack_unpack_round_trip_is_lossless():
    ids = [0, 7, 8, 1032, 2**31, 2**40, 2**57]
    values = [5.0, 0.5, 7.5, 8.0, 0.0, -2.0, 10 / 3]
    entries = [
        (row_index, *entry) for row_index in (1, 2, 4) for entry in zip(ids, values)
    ]
    packed = tallies._pack(*map(np.array, zip(*reversed(entries))), 6)
    unpacked = tallies._unpack(
        pa.chunked_array([packed[:2], packed[2:], pa.nulls(1, packed.type)])
    )
    assert list(zip(*unpacked)) == entries


@pytest.mark.parametrize("hot_rows", [10, 1000])
def test_matrix_cleans_ratings_and_encodes_ids_with_and_without_hot_keys(
    table, monkeypatch, hot_rows
):
    monkeypatch.setattr(grouping, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(grouping, "TASK_ROWS", 40)
    rows = [(f"u{n}", "busy", 1.1) for n in range(30)]
    rows += [("busy", f"b{n % 35}", 1.0 + n % 4) for n in range(70)]
    rows += [
        (None, "b1", 3.0),
        ("u1", None, 3.0),
        ("u2", "busy", 9.0),
        ("unrated", "b1", None),
    ]
    raw_df = materialize(table(rows, RATING))
    matrix = RatingMatrix.of(raw_df, clean=True)
    cleaned_df = clean_ratings(raw_df)
    assert_rows_equal(matrix.means.drop("code"), compute_rating_means(cleaned_df))
    assert_rows_equal(
        matrix.ratings,
        with_means(cleaned_df, matrix.means).select(matrix.ratings.columns),
    )
    codes = [
        row.code
        for row in matrix.means.orderBy(matrix.means.kind.desc(), "id").collect()
    ]
    assert codes == sorted(set(codes))


def reference_similarity(
    shared_keys: set, left_ratings: dict, right_ratings: dict, centred: bool
) -> float | None:
    if not shared_keys:
        return 0.0
    x, y = (
        np.array([ratings[key] for key in shared_keys])
        for ratings in (left_ratings, right_ratings)
    )
    if centred:
        if len(set(x)) == 1 or len(set(y)) == 1:
            return None
        x, y = x - x.mean(), y - y.mean()
    return float(x @ y / (sqrt((x @ x) * (y @ y)) or 1))
