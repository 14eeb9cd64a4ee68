"""Tests that shuffle volume scales with input size rather than with the number of pairs."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from footfall.jobs.itemsets import mine_each_state
from footfall.operators import meetings, similarity
from footfall.operators.baskets import build_large_baskets
from footfall.operators.itemset_upkeep import update_itemsets, initialize_itemsets
from footfall.operators.itemsets import frequent_itemsets, sweep_support_thresholds
from footfall.operators.minhash import DEFAULT_LAYOUT, build_band_buckets, signatures
from footfall.operators.overlap import jaccard_pairs
from footfall.operators.recommend.matrix import RatingMatrix, clean_and_sort_ratings
from footfall.plans import grouping
from footfall.plans.staging import materialize
from footfall.queries.ratings import item_cf_predictions, user_cf_predictions
from footfall.sources.readers import table_path
from footfall.sources.store import Store
from tests.support import assert_rows_equal

N_KEYS, N_MEMBERS = 2000, 200


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Measure shuffle writes (``rows``, ``bytes``) and output bytes (``written``) for jobs in the block."""
    sc = spark.sparkContext
    metrics = Counter()
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(written=stage.outputBytes())
    assert metrics["rows"]


@pytest.fixture(scope="module")
def sets(spark):
    """Build about 20,000 rows with each member in about 100 sets, giving a million co-occurring pairs."""
    sampled_df = spark.range(N_KEYS * N_MEMBERS).filter("pmod(hash(id), 20) = 0")
    id_exprs = (
        f"md5(string(id % {N_KEYS})) AS key",
        f"md5(string(id DIV {N_KEYS})) AS member",
    )
    return materialize(sampled_df.selectExpr(*id_exprs))


def test_top_n_by_overlap_avoids_pairwise_shuffle(spark, sets):
    with shuffled(spark) as metrics:
        assert len(similarity.top_n_by_overlap(sets, 5).collect()) == 5 * N_KEYS
    assert metrics["rows"] < 10 * sets.count()


def test_infrequent_pairs_are_not_shuffled(spark, sets):
    augmented_df = sets.unionByName(sets.selectExpr("key", "key || member AS member"))
    baskets_df = materialize(augmented_df.toDF("item", "basket"))
    with shuffled(spark) as metrics:
        assert len(frequent_itemsets(baskets_df, 6).collect()) > N_KEYS / 2
    assert metrics["rows"] < 5 * baskets_df.count()


def test_top_n_by_jaccard_avoids_pairwise_shuffle(spark, sets):
    with shuffled(spark) as metrics:
        assert (
            len(similarity.top_n_by_jaccard(sets, 5, min_shared=2).collect())
            > 4 * N_KEYS
        )
    assert metrics["rows"] < 10 * sets.count()


def test_band_buckets_are_shuffled_once_across_repeated_reads(spark, sets, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    signatures_df = materialize(signatures(sets, DEFAULT_LAYOUT.n_hashes))
    with shuffled(spark) as metrics:
        buckets_df = build_band_buckets(signatures_df, [DEFAULT_LAYOUT])
        assert (
            len({buckets_df.select(column).count() for column in buckets_df.columns})
            == 1
        )
    assert metrics["rows"] < 2 * N_KEYS * DEFAULT_LAYOUT.n_bands


def test_update_itemsets_avoids_reshuffling_large_baskets(
    spark, sets, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    baskets_df = sets.selectExpr("member AS basket", "key AS item")
    store = Store(spark, str(tmp_path))
    updates_df = materialize(
        baskets_df.selectExpr("basket", "'new' AS item").distinct()
    )
    with store.commit() as commit:
        initialize_itemsets(commit, baskets_df, 50, 30)
    with shuffled(spark) as metrics, store.commit() as commit:
        assert_rows_equal(
            update_itemsets(commit, updates_df, 50, 30),
            [(["new"], 0, N_MEMBERS, "added")],
        )
    assert metrics["rows"] < 2 * sets.count()


@pytest.mark.parametrize("has_lists", [True, False])
def test_update_itemsets_merges_split_baskets_and_covers(
    spark, table, monkeypatch, tmp_path, has_lists
):
    monkeypatch.setattr(grouping, "HOT_ROWS", 2)
    store = Store(spark, str(tmp_path))
    schema = "basket string, item string"
    initial_df = table(
        map(tuple, "1a 1b 1c 1d 1e 2a 2b 2f 3a 3b 4a 4g 4h".split()), schema
    )
    updates_df = table(map(tuple, "1a 2a 4a 5a 2c 3c".split()), schema)
    with store.commit() as commit:
        if has_lists:
            initialize_itemsets(commit, initial_df, 2, 3)
        else:
            commit.replace("baskets", initial_df, ["basket"])
    previous_support = {"b": 2, "c": 1, "ab": 2, "ac": 1, "bc": 1, "abc": 1}
    added = [
        (list(items), support, 3, "added")
        for items, support in previous_support.items()
    ]
    with store.commit() as commit:
        assert_rows_equal(
            update_itemsets(commit, updates_df, 2, 3), [(["a"], 3, 4, "grown"), *added]
        )


def test_sorted_ratings_allow_map_side_aggregation_by_user(spark, sets, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ratings_df = sets.selectExpr(
        "key user_id", "member business_id", "explode(array(2D, 4D, 9D)) stars"
    )
    sorted_df = materialize(clean_and_sort_ratings(ratings_df))
    assert_rows_equal(sorted_df, ratings_df.filter("stars = 4"))
    with shuffled(spark) as metrics:
        assert len(sorted_df.groupBy("user_id").count().collect()) == N_KEYS
    assert metrics["rows"] < 1.1 * N_KEYS


def test_jaccard_pairs_prunes_dissimilar_candidates_before_shuffle(spark, sets):
    with shuffled(spark) as metrics:
        assert len(jaccard_pairs(sets, 0.5).collect()) < N_KEYS
    assert metrics["rows"] < 6 * sets.count()


def test_numbered_baskets_have_deterministic_ids_without_materialization(
    sets, monkeypatch
):
    monkeypatch.setattr(grouping, "TASK_ROWS", 5000)
    pairs_df = sets.toDF("business_id", "user_id")
    baskets_df = build_large_baskets(pairs_df, 50, numbered=True)
    assert set(baskets_df.inputFiles()) == set(pairs_df.inputFiles())
    assert baskets_df.select("basket").distinct().count() == N_MEMBERS
    assert_rows_equal(
        baskets_df, build_large_baskets(pairs_df.repartition(3), 50, numbered=True)
    )


def test_support_sweep_avoids_shuffling_frequent_pairs_per_basket(spark):
    sampled_df = spark.range(1000 * 30).filter("pmod(hash(id), 4) = 0")
    baskets_df = materialize(
        sampled_df.selectExpr("id DIV 30 AS basket", "id % 30 AS item")
    )
    with shuffled(spark) as metrics:
        assert_rows_equal(
            sweep_support_thresholds(baskets_df, [35]).select("size", "n_items"),
            [(1, 30), (2, 30)],
        )
    assert metrics["bytes"] < 60 * baskets_df.count()


def test_mine_each_state_avoids_reshuffling_long_ids(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    visits_path, listings_path = (
        str(tmp_path / f"{name}.parquet") for name in ("visits", "listings")
    )
    business_expr = "sha2(string(id % 2000), 512) AS business_id"
    spark.range(40_000).selectExpr(
        "string(id DIV 100) AS user_id", business_expr
    ).write.parquet(visits_path)
    # Every business is listed three times, in two states.
    state_expr = "IF(id < 4000, 'AA', 'bb') AS state"
    spark.range(6000).selectExpr(business_expr, state_expr).write.parquet(listings_path)
    with shuffled(spark) as metrics:
        assert mine_each_state(
            spark, 70, 21, visits_path, listings_path, str(tmp_path / "out")
        ).isEmpty()
    assert metrics["bytes"] < 3 * 128 * 40_000


def run_neighbourhood_method(sets, method):
    ratings_df = sets.selectExpr(
        "key user_id", "member business_id", "1D + pmod(hash(*), 5) AS stars"
    )
    business_expr = "md5(string(pmod(hash(user_id), 100))) AS business_id"
    requests_df = materialize(
        ratings_df.selectExpr("user_id", business_expr).distinct()
    )
    return method(RatingMatrix.of(ratings_df), requests_df)


def test_top_n_by_jaccard_shuffles_lists_as_narrow_integers(spark, sets, monkeypatch):
    monkeypatch.setattr(meetings, "BLOCK_MEETINGS", 20_000)
    with shuffled(spark) as metrics:
        assert (
            len(similarity.top_n_by_jaccard(sets, 5, min_shared=2).collect())
            > 4 * N_KEYS
        )
    assert metrics["bytes"] < 195 * sets.count()


def test_summing_set_sizes_does_not_overflow_narrow_integers(table):
    rows = [
        (key, n + offset) for key, offset in (("a", 0), ("b", 27)) for n in range(127)
    ]
    nearest_df = similarity.top_n_by_jaccard(
        table(rows, "key string, member int"), 1, min_shared=2
    )
    assert_rows_equal(
        nearest_df, [("a", 1, "b", 100, 100 / 154), ("b", 1, "a", 100, 100 / 154)]
    )


@pytest.fixture(scope="module")
def ratings(sets):
    stars_expr = "1D + pmod(hash(*), 5) AS stars"
    return materialize(
        sets.selectExpr("key AS user_id", "member AS business_id", stars_expr)
    )


def test_rating_matrix_shuffles_each_rating_once_per_axis(spark, ratings, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with shuffled(spark) as metrics:
        matrix = RatingMatrix.of(ratings, clean=True)
    assert matrix.totals.n_ratings == ratings.count()
    assert metrics["rows"] < 3 * ratings.count()


def measure_bytes_written(query, ratings_df, folder) -> int:
    """Return the bytes a query writes when ``ratings_df`` is both its training and validation set."""
    for table_name in ("ratings_train", "ratings_val"):
        ratings_df.write.parquet(table_path(folder, table_name))
    with shuffled(ratings_df.sparkSession) as metrics:
        assert (
            len(query(ratings_df.sparkSession, folder).collect()) == ratings_df.count()
        )
    return metrics["written"]


def test_user_cf_does_not_materialize_per_neighbour_weights(ratings, tmp_path):
    assert (
        measure_bytes_written(user_cf_predictions, ratings, str(tmp_path))
        < 60 * ratings.count()
    )


def test_item_cf_does_not_materialize_per_neighbour_weights(ratings, tmp_path):
    transposed_df = ratings.toDF("business_id", "user_id", "stars")
    assert (
        measure_bytes_written(item_cf_predictions, transposed_df, str(tmp_path))
        < 60 * ratings.count()
    )
