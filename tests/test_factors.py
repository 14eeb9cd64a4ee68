"""Tests of the ALS model and its downstream uses, by held-out accuracy and against brute force."""

from collections import Counter
from math import sqrt
from pathlib import Path
from statistics import mean

import numpy as np
import pytest
from footfall.operators.recommend import retrieval
from footfall.operators.recommend.factors import (
    FactorModel,
    FactorSettings,
    evaluate_hyperparameters,
)
from footfall.operators.recommend.matrix import assign_dense_ids, translate
from footfall.plans.staging import materialize
from footfall.queries import ratings
from footfall.queries.ratings_sql import COLD_START_SPLIT, RATING_DEVIATIONS
from footfall.sources.readers import load_tables
from footfall.sources.schemas import PAIR, RATING
from tests.support import assert_rows_equal, get_data_folder, run_sql

VECTORS_SCHEMA = (
    "kind string, id string, n_ratings bigint, mean double, factors array<float>"
)


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def training(folder):
    return run_sql(
        folder, f"SELECT user_id, business_id, stars FROM ({RATING_DEVIATIONS})"
    )[1]


@pytest.fixture(scope="module")
def error_ratio(training):
    """Return a function giving the RMSE of (stars, prediction) rows relative to a training-mean baseline."""
    global_mean = mean(stars for _, _, stars in training)

    def compute_rmse_ratio(rows):
        rows = list(rows)
        squared_error = sum((stars - predicted) ** 2 for stars, predicted in rows)
        return sqrt(
            squared_error / sum((stars - global_mean) ** 2 for stars, _ in rows)
        )

    return compute_rmse_ratio


def build_model(table, users: dict, businesses: dict) -> FactorModel:
    vectors_by_kind = {"user": users, "business": businesses}
    rows = [
        (kind, entity_id, 1, 3.0, [float(value) for value in vector])
        for kind, vectors in vectors_by_kind.items()
        for entity_id, vector in vectors.items()
    ]
    return FactorModel(
        table(rows, VECTORS_SCHEMA), FactorSettings(rank=len(rows[0][-1]))
    )


def test_predictions_for_known_ids_beat_mean_baseline(spark, folder, error_ratio):
    rows = ratings.als_rating_predictions(spark, folder).collect()
    known_pairs_sql = f"SELECT user_id, business_id FROM ({COLD_START_SPLIT}) WHERE kind IN ('warm', 'seen')"
    assert_rows_equal([row[:2] for row in rows], run_sql(folder, known_pairs_sql)[1])
    assert all(1 <= row.prediction <= 5 for row in rows)
    assert error_ratio(row[2:] for row in rows) < 0.9


def test_grid_search_deletes_model_files_after_each_evaluation(
    spark, table, monkeypatch
):
    rows = [(f"u{n % 41}", f"b{n % 23}", 1.0 + n % 5) for n in range(400)]
    ratings_df = materialize(table(rows, RATING))
    original_train = FactorModel.train
    model_files = []

    def train_spy(*args):
        assert not any(path.exists() for path in model_files)
        assert (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )
        model = original_train(*args)
        model_files.extend(
            Path(uri.removeprefix("file:")) for uri in model.vectors.inputFiles()
        )
        assert model_files[-1].exists()
        return model

    monkeypatch.setattr(FactorModel, "train", train_spy)
    grid = [FactorSettings(rank=rank, iterations=2) for rank in (1, 2)]
    assert (
        evaluate_hyperparameters(ratings_df, ratings_df, grid)
        .filter("n_pairs = 400")
        .count()
        == 2
    )
    assert not any(path.exists() for path in model_files)


def test_top_recommendations_are_open_unrated_and_ranked_by_score(
    spark, folder, training
):
    rows = ratings.als_top_recommendations(spark, folder).collect()
    open_business_cities = dict(
        run_sql(folder, "SELECT business_id, city FROM businesses WHERE is_open = 1")[1]
    )
    scores = {row[:2]: row.score for row in rows}
    assert len(scores) == len(rows) > 1000
    assert not {(row.user_id, row.business_id) for row in rows} & {
        row[:2] for row in training
    }
    for user, rank, city, business, score in rows:
        assert open_business_cities[business] == city and rank <= 10
        assert rank == 1 or score <= scores[user, rank - 1]


def test_exported_factors_fit_training_ratings(spark, folder, training, error_ratio):
    exported = {
        row[:2]: row for row in ratings.als_factor_export(spark, folder).collect()
    }
    keyed_ratings = [
        (("user", user), ("business", business), stars)
        for user, business, stars in training
    ]
    assert {key: row.n_ratings for key, row in exported.items()} == Counter(
        key for row in keyed_ratings for key in row[:2]
    )
    predictions = (
        (stars, np.dot(exported[x].factors, exported[y].factors))
        for x, y, stars in keyed_ratings
    )
    assert error_ratio(predictions) < 0.85


def test_cold_start_predictions_fall_back_to_means(spark, awkward_site):
    centred_rows = run_sql(awkward_site, RATING_DEVIATIONS)[1]
    user_means, business_means = (
        {row[i]: row[3 + i] for row in centred_rows} for i in (0, 1)
    )
    rows = ratings.als_cold_start_fallback(spark, awkward_site).collect()
    assert len(rows) == len(run_sql(awkward_site, COLD_START_SPLIT)[1])
    assert {row.source for row in rows} == {
        "model",
        "user_mean",
        "business_mean",
        "default",
    }
    for user, business, _, source, prediction in rows:
        assert (source == "model") == (
            user in user_means and business in business_means
        )
        fallback = user_means.get(user, business_means.get(business, 3))
        assert (
            1 <= prediction <= 5
            if source == "model"
            else prediction == pytest.approx(fallback)
        )


def test_parameter_search(spark, folder):
    rows = ratings.als_parameter_search(spark, folder).collect()
    (best,) = (row for row in rows if row.is_best)
    assert (
        len({row[:2] for row in rows}) == 6 and len({row.n_pairs for row in rows}) == 1
    )
    assert best.rmse == min(row.rmse for row in rows) < 0.9 * best.baseline_rmse


def test_blended_predictions_beat_baseline(spark, folder, error_ratio):
    rows = ratings.blended_rating_predictions(spark, folder).collect()
    assert len(rows) == len(run_sql(folder, COLD_START_SPLIT)[1])
    assert all(1 <= row.prediction <= 5 for row in rows)
    baseline_ratio = error_ratio((row.stars, row.baseline) for row in rows)
    assert (
        error_ratio((row.stars, row.prediction) for row in rows) < 0.95 * baseline_ratio
    )


def test_new_user_fold_in_beats_mean_baseline(spark):
    rows = ratings.als_new_user_fold_in(spark, get_data_folder("sf0.1")).collect()
    mean_stars = mean(row.stars for row in rows)
    assert len(rows) >= 200
    assert sum((row.stars - row.prediction) ** 2 for row in rows) < sum(
        (row.stars - mean_stars) ** 2 for row in rows
    )


def test_pruned_recommendations_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(retrieval, "FIRST_LOOK", 0)
    rng = np.random.default_rng(2)
    users = {f"u{n}": rng.integers(-4, 12, 3) / 8 for n in range(40)}
    businesses = {f"b{n}": rng.integers(-2, 12, 3) / 8 for n in range(150)}
    cities = {
        business: "Ashby" if n > 3 else "Brill" for n, business in enumerate(businesses)
    }
    closed = {"b0", "b10", "b20"}
    rated_by_user = {
        user: set(rng.choice(list(businesses)[4:], 9).tolist()) for user in users
    }
    rated_by_user["u0"] = {"b1"}

    expected = []
    for user, rated in rated_by_user.items():
        city = cities[min(rated)]
        candidates = [
            business
            for business in businesses.keys() - rated - closed
            if cities[business] == city
        ]
        top_n = sorted(
            (-float(users[user] @ businesses[business]), business)
            for business in candidates
        )[:4]
        expected += [
            (user, n + 1, city, business, -score)
            for n, (score, business) in enumerate(top_n)
        ]
    listings = [
        (business, city, int(business not in closed))
        for business, city in cities.items()
    ]
    recommendations_df = retrieval.recommend_in_home_city(
        build_model(table, users, businesses),
        table(
            (
                (user, business)
                for user, rated in rated_by_user.items()
                for business in rated
            ),
            PAIR,
        ),
        table(listings, "business_id string, city string, is_open int"),
        n=4,
    )
    assert_rows_equal(recommendations_df, expected)


def test_dense_id_encoding_round_trips(spark, awkward_site):
    tables = load_tables(spark, awkward_site, "ratings_train", "ratings_val")
    id_mapping = assign_dense_ids(*tables)
    pairs_df = tables[1].drop("stars")
    encoded_df = translate(pairs_df, id_mapping, "id", "dense_id")
    assert dict(encoded_df.dtypes) == {"user_id": "bigint", "business_id": "bigint"}
    assert_rows_equal(translate(encoded_df, id_mapping, "dense_id", "id"), pairs_df)
