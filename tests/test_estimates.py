"""Tests comparing sketch, sampling and MinHash estimates with exact results."""

from collections import Counter
from fractions import Fraction
from statistics import mean

import pytest

from footfall.operators import baskets, itemsets, minhash, sketches
from footfall.operators.similarity import users_by_business
from footfall.plans.staging import materialize
from footfall.queries import reviews
from footfall.queries.similarity_sql import overlaps_sql
from footfall.sources.readers import load_table
from tests.support import assert_rows_equal, get_data_folder, run_sql


@pytest.fixture(params=["given", "awkward"])
def folder(request, awkward_site):
    return get_data_folder("sf0.01") if request.param == "given" else awkward_site


def compute_exact_similarities(folder: str) -> dict[tuple[str, str], float]:
    pairs_sql = f"SELECT key_1, key_2, similarity FROM {overlaps_sql('ratings_train')} WHERE key_1 < key_2"
    return {row[:2]: row[2] for row in run_sql(folder, pairs_sql)[1]}


def test_approx_distinct_counts(spark, folder):
    _, exact_rows = run_sql(
        folder,
        """
        SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT business_id)
        FROM (SELECT *, unnest(if(strftime(try_cast(date[:10] AS DATE), '%Y-%m-%d') = date[:10],
                                  [date[:7], date[:4], 'all'], ['all'])) AS period FROM reviews)
        GROUP BY period
        """,
    )
    rows = reviews.approx_distinct_reviewers(spark, folder).collect()
    estimates = {row.period: row for row in rows}
    assert len(estimates) == len(exact_rows)
    for period, n_reviews, *counts in exact_rows:
        assert estimates[period].n_reviews == n_reviews
        assert estimates[period][2:] == pytest.approx(counts, rel=0.03, abs=1)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_case_sql = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 150 = 1 THEN '' WHEN id % 375 = 2 THEN 'mild'"
    reviews_df = spark.range(300_000).selectExpr(
        f"{user_case_sql} ELSE string(id) END AS user_id",
        "IF(id % 2 = 0, NULL, string(id)) AS business_id",
    )
    estimates = {
        row[:2]: row.n_reviews
        for row in sketches.find_heavy_hitters(reviews_df).collect()
    }
    assert estimates == pytest.approx(
        {("user", "hot"): 100_000, ("user", ""): 2000}, abs=300
    )


def test_heavy_hitters_of_reviews(spark, folder):
    _, rows = run_sql(folder, "SELECT user_id, business_id FROM reviews")
    non_null_keys = (
        key
        for row in rows
        for key in zip(("user", "business"), row)
        if key[1] is not None
    )
    exact_counts = Counter(non_null_keys)
    estimates = {
        row[:2]: row[2] for row in reviews.approx_heavy_hitters(spark, folder).collect()
    }
    assert (
        estimates.keys()
        >= {key for key, n in exact_counts.items() if n >= 0.005 * len(rows)}
        != set()
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.003 * len(rows)
        assert abs(estimate - exact_counts[key]) < 0.001 * len(rows) + 1


def test_basket_size_quantiles(spark, folder):
    rows = reviews.approx_basket_size_quantiles(spark, folder).collect()
    pairs_sql = (
        "(SELECT DISTINCT * FROM visits WHERE user_id NOTNULL AND business_id NOTNULL)"
    )
    assert len(rows) == 10
    for row in rows:
        _, counts = run_sql(
            folder, f"SELECT count(*) FROM {pairs_sql} GROUP BY {row.kind}_id"
        )
        sizes = [size for (size,) in counts]
        assert (row.n_baskets, row.max_size) == (
            len(sizes),
            max(sizes),
        ) and row.size in sizes
        assert mean(size < row.size for size in sizes) <= row.percentile / 100 + 0.001
        assert mean(size <= row.size for size in sizes) >= row.percentile / 100 - 0.001


def test_sampling_keeps_baskets_intact(spark):
    def to_baskets(df):
        items_expr = "explode(filter(array(1, 2, 3, 30), n -> id % n = 0)) AS item"
        return df.filter("id < 200000").selectExpr("id AS basket", items_expr)

    sample_df = baskets.sample_baskets(
        spark.range(400_000), "id", to_baskets, error=0.02
    )
    frequent_df = itemsets.mine_by_relative_support(sample_df, Fraction(1, 10))
    relative_supports = {
        tuple(items): support for items, _, support in frequent_df.collect()
    }
    exact = {(2,): 1 / 2, (3,): 1 / 3, (2, 3): 1 / 6}
    assert 26_000 < baskets.count_baskets(sample_df) < 40_000
    assert relative_supports == pytest.approx(
        {
            (1,): 1,
            **exact,
            **{(1, *items): support for items, support in exact.items()},
        },
        abs=0.02,
    )


def assert_high_recall(actual_rows, folder):
    expected = {
        pair: value
        for pair, value in compute_exact_similarities(folder).items()
        if value >= 0.5
    }
    actual_pairs = {row[:2] for row in actual_rows}
    assert_rows_equal(actual_rows, [(*pair, expected[pair]) for pair in actual_pairs])
    assert len(actual_pairs) >= 0.98 * len(expected)
    assert all(pair in actual_pairs for pair, value in expected.items() if value == 1)


def test_oversized_lsh_buckets_preserve_recall(spark, awkward_site, monkeypatch):
    monkeypatch.setattr(minhash, "CROWDED_BUCKET", 3)
    sets_df = materialize(
        users_by_business(load_table(spark, awkward_site, "ratings_train"))
    )
    assert_high_recall(minhash.similar_pairs(sets_df, 0.5).collect(), awkward_site)
