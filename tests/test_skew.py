"""Skew tests with one hot member in every set (a third of all rows). A self-join would yield billions of rows."""

import pytest

from footfall.operators.itemsets import frequent_itemsets
from footfall.operators.minhash import similar_pairs
from footfall.operators.overlap import jaccard_pairs, overlap_pairs
from footfall.operators.similarity import top_n_by_overlap, cluster_similar_sets
from footfall.plans.staging import materialize
from tests.support import assert_rows_equal

N_SETS = 50_000


@pytest.fixture(scope="module")
def sets(spark):
    """Build sets of three members: the hot key 'hub', one shared with one other set, and one unique."""
    members_expr = (
        "explode(array('hub', concat('pair ', id DIV 2), concat('own ', id))) AS member"
    )
    return materialize(
        spark.range(N_SETS).selectExpr("string(id) AS key", members_expr)
    )


def count_by(df, *columns):
    return df.groupBy(*columns).count()


def test_overlap_pairs_with_hot_key(sets):
    assert_rows_equal(count_by(overlap_pairs(sets, 2), "n_shared"), [(2, N_SETS // 2)])


def test_jaccard_pairs_with_hot_key(sets):
    assert_rows_equal(
        count_by(jaccard_pairs(sets, 0.5), "similarity"), [(0.5, N_SETS // 2)]
    )


def test_minhash_pairs_with_hot_key(sets):
    assert 0.97 * N_SETS / 2 <= similar_pairs(sets, 0.5).count() <= N_SETS / 2


def test_top_n_by_overlap_with_hot_key(sets):
    expected = [(1, 2, N_SETS), (2, 1, N_SETS)]
    assert_rows_equal(
        count_by(top_n_by_overlap(sets, 2), "position", "n_shared"), expected
    )


def test_itemsets_with_one_huge_basket(sets):
    itemsets_df = frequent_itemsets(sets.toDF("item", "basket"), 2)
    assert_rows_equal(count_by(itemsets_df, "support"), [(3, N_SETS), (2, N_SETS // 2)])


def test_identical_sets_form_one_cluster(sets):
    clusters_df = cluster_similar_sets(sets.filter("member = 'hub'"))
    expected = [("0", N_SETS, N_SETS - 1, N_SETS)]
    assert_rows_equal(
        count_by(clusters_df, "cluster_id", "cluster_size", "n_links"), expected
    )
