"""Tests for set similarity joins and itemset mining with non-default parameters and heavy skew."""

import random
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import sort_array

from footfall.operators import minhash
from footfall.operators.baskets import collect_basket_items, build_large_baskets
from footfall.operators.itemsets import frequent_itemsets, find_son_candidates
from footfall.operators.overlap import jaccard_pairs, overlap_pairs
from footfall.plans.staging import materialize
from tests.support import assert_rows_equal

_rng = random.Random(5)
SETS_BY_ID = {
    f"s{n}": {int(_rng.paretovariate(0.6)) for _ in range(_rng.randint(1, 30))}
    for n in range(60)
}
EXPECTED_OVERLAPS = [
    (
        left,
        right,
        len(SETS_BY_ID[left] & SETS_BY_ID[right]),
        len(SETS_BY_ID[left] | SETS_BY_ID[right]),
    )
    for left, right in combinations(sorted(SETS_BY_ID), 2)
]


@pytest.fixture(scope="module")
def sets(spark):
    rows = [
        (key, str(member)) for key, members in SETS_BY_ID.items() for member in members
    ]
    return materialize(
        spark.createDataFrame(rows, "key string, member string").coalesce(2)
    )


def test_minhash_pairs_are_independent_of_bucket_size_threshold(sets, monkeypatch):
    layout = minhash.BandLayout(n_bands=2, n_rows=2)
    baseline_pairs = minhash.similar_pairs(sets, 0.3, layout).collect()
    monkeypatch.setattr(minhash, "CROWDED_BUCKET", 1)
    assert_rows_equal(minhash.similar_pairs(sets, 0.3, layout), baseline_pairs)
    assert (
        0
        < len(baseline_pairs)
        < sum(row[2] / row[3] >= 0.3 for row in EXPECTED_OVERLAPS)
    )


def test_rejects_zero_threshold(sets):
    for operator in (overlap_pairs, jaccard_pairs, frequent_itemsets):
        with pytest.raises(ValueError):
            operator(sets, 0)


def test_itemsets_match_fp_growth_regardless_of_chunking(sets):
    baskets_df = sets.toDF("basket", "item")
    model = FPGrowth(itemsCol="items", minSupport=11.5 / len(SETS_BY_ID)).fit(
        collect_basket_items(baskets_df)
    )
    expected = model.freqItemsets.select(sort_array("items"), "freq").collect()
    assert max(len(items) for items, _ in expected) >= 4
    assert_rows_equal(frequent_itemsets(baskets_df, 12), expected)
    assert_rows_equal(
        find_son_candidates(baskets_df, 12, 3).filter("support >= 12").drop("n_chunks"),
        expected,
    )


def test_basket_size_ignores_duplicates_and_nulls(table):
    visits = {
        "above": "abc",
        "at": "ab",
        "repeats": "aabb",
        "nulls": ["a", "b", None],
        None: "abc",
    }
    rows = [
        (user, business)
        for user, businesses in visits.items()
        for business in businesses
    ]
    baskets_df = build_large_baskets(
        table(rows, "user_id string, business_id string"), 2
    )
    assert_rows_equal(baskets_df, [("above", business) for business in "abc"])


def test_support_threshold_is_inclusive(table):
    # In floating point 7 / 25 * 25 exceeds 7.
    rows = [
        (f"b{n}", item) for n in range(25) for item in ("xy" if n < 7 else [f"own {n}"])
    ]
    candidates_df = find_son_candidates(
        materialize(table(rows, "basket string, item string")), 7, 1
    )
    assert_rows_equal(candidates_df, [(["x"], 1, 7), (["y"], 1, 7), (["x", "y"], 1, 7)])
