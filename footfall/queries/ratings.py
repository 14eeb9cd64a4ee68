"""Rating prediction and business recommendation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.jobs import prediction
from footfall.jobs.retraining import refresh_rating_model
from footfall.operators.overlap import rename_pair_keys
from footfall.operators.recommend import evaluation, item_based, ranking
from footfall.operators.recommend.factors import (
    FactorModel,
    FactorSettings,
    evaluate_hyperparameters,
)
from footfall.operators.recommend.item_based import ItemNeighbourhood
from footfall.operators.recommend.matrix import RatingMatrix, clean_ratings
from footfall.operators.recommend.retrieval import recommend_in_home_city
from footfall.operators.recommend.user_based import UserNeighbourhood, user_weights
from footfall.operators.similarity import SIMILARITY_THRESHOLD
from footfall.plans.staging import (
    materialize,
    new_scratch_path,
    run_concurrently,
    union_all,
)
from footfall.sources.readers import load_table, table_path, table_paths


def dense_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a dense integer ID for every user and business in the rating tables."""
    input_paths = table_paths(folder, "ratings_train", "ratings_val")
    return prediction.store_dictionary(
        spark, *input_paths, new_scratch_path(spark, "dictionary")
    )


def rating_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Centre each rating on its user's mean, and write the user profiles and business means."""
    training_path = table_path(folder, "ratings_train")
    return prediction.store_profiles(
        spark, training_path, new_scratch_path(spark, "profiles")
    )


def cold_start_split(spark: SparkSession, folder: str) -> DataFrame:
    """Label validation pairs by cold-start status to show which need a fallback."""
    return evaluation.label_cold_start_pairs(
        _load_training(spark, folder), _load_validation(spark, folder)
    )


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of the constant and mean baselines that any model should outperform."""
    return evaluation.evaluate_baselines(
        _load_training(spark, folder), _load_validation(spark, folder)
    )


def user_user_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating similarity for user pairs with at least three co-rated businesses."""
    return rename_pair_keys(
        user_weights(_load_training(spark, folder), min_corated=3), "user_id"
    )


def item_item_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating correlation for business pairs with at least two raters in common."""
    weights = item_based.item_weights(_load_training(spark, folder), min_corated=2)
    return rename_pair_keys(weights, "business_id")


def user_cf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings from the thirty most similar raters."""
    matrix = _load_rating_matrix(spark, folder)
    validation = _load_validation(spark, folder)
    return UserNeighbourhood(matrix, validation, read_once=True).predict()


def user_cf_all_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings from all raters of the business, without clamping."""
    matrix = _load_rating_matrix(spark, folder)
    validation = _load_validation(spark, folder)
    return UserNeighbourhood(matrix, validation, read_once=True).predict_from_all()


def user_cf_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest neighbours that explain each user-based prediction."""
    matrix = _load_rating_matrix(spark, folder)
    validation = _load_validation(spark, folder)
    return UserNeighbourhood(matrix, validation, read_once=True).like_minded()


def item_cf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings from five correlated businesses, without mean-centring."""
    matrix = _load_rating_matrix(spark, folder)
    validation = _load_validation(spark, folder)
    return ItemNeighbourhood(matrix, validation, read_once=True).predict_uncentred()


def item_cf_centred_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings from five correlated businesses, mean-centred and clamped."""
    matrix = _load_rating_matrix(spark, folder)
    validation = _load_validation(spark, folder)
    return ItemNeighbourhood(matrix, validation, read_once=True).predict()


def item_cf_similar_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings from businesses with similar sets of raters."""
    training = _load_training(spark, folder)
    return item_based.predict_from_similar(
        training, _load_validation(spark, folder), SIMILARITY_THRESHOLD
    )


def item_cf_top_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten businesses per user that correlate with those the user rated highly."""
    return item_based.recommend_from_neighbours(_load_training(spark, folder), n=10)


def recommendation_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare top-10 ranking metrics for item-based recommendations and a popularity baseline."""
    training = _load_training(spark, folder)
    relevant_pairs = materialize(
        ranking.get_relevant_pairs(training, _load_validation(spark, folder))
    )
    item_cf_recs, popular_recs = run_concurrently(
        spark,
        lambda: item_based.recommend_from_neighbours(training, n=10),
        lambda: ranking.recommend_most_rated(training, relevant_pairs, n=10),
    )
    return ranking.evaluate_rankings(
        {"item_cf": item_cf_recs, "popular": popular_recs}, relevant_pairs, n=10
    )


def cf_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the validation errors of the four neighbourhood-based predictors."""
    matrix = _load_rating_matrix(spark, folder)
    validation = _load_validation(spark, folder)
    user_cf, item_cf = run_concurrently(
        spark,
        lambda: UserNeighbourhood(matrix, validation),
        lambda: ItemNeighbourhood(matrix, validation),
    )
    predictors = {
        "user_cf_predictions": user_cf.predict,
        "user_cf_all_neighbours": user_cf.predict_from_all,
        "item_cf_predictions": item_cf.predict_uncentred,
        "item_cf_centred_predictions": item_cf.predict,
    }
    return evaluation.build_error_report(
        dict(zip(predictors, run_concurrently(spark, *predictors.values())))
    )


def als_rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict validation ratings with ALS where both user and business appear in training."""
    model = FactorModel.train(_load_training(spark, folder))
    return model.predict_known(_load_validation(spark, folder)).drop("estimate")


def als_cold_start_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Predict all validation ratings with ALS, falling back to means for cold-start pairs."""
    return FactorModel.train(_load_training(spark, folder)).predict_all(
        _load_validation(spark, folder)
    )


def als_factor_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ALS user and business factors for later scoring, and return them."""
    training_path = table_path(folder, "ratings_train")
    model = prediction.train_factor_model(
        spark, training_path, new_scratch_path(spark, "model")
    )
    return model.vectors.drop("mean")


def als_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search two ALS ranks and three regularisation values, comparing validation error."""
    grid = [
        FactorSettings(rank=rank, regularisation=regularisation)
        for rank in (5, 10)
        for regularisation in (0.1, 0.2, 0.3)
    ]
    return evaluate_hyperparameters(
        _load_training(spark, folder), _load_validation(spark, folder), grid
    )


def als_top_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the ten open businesses with the highest ALS scores in each user's home city."""
    training = _load_training(spark, folder)
    model = FactorModel.train(training)
    return recommend_in_home_city(
        model, training, load_table(spark, folder, "businesses"), n=10
    )


def als_new_user_fold_in(spark: SparkSession, folder: str) -> DataFrame:
    """Fold new users into the saved ALS model and evaluate on each user's last rating."""
    training_path, lines_path = table_paths(folder, "ratings_train", "rating_lines")
    model_path = new_scratch_path(spark, "model")
    prediction.train_factor_model(spark, training_path, model_path)
    return prediction.fold_in_users(spark, lines_path, model_path)


def blended_rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict all validation ratings with a learned blend of ALS, neighbourhood and mean models."""
    input_paths = table_paths(folder, "ratings_train", "ratings_val")
    return prediction.blend_ratings(
        spark, *input_paths, new_scratch_path(spark, "blend")
    )


def rating_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return predictions from models trained before and after ingesting the new rating batches.

    Each row includes its run's RMSE and whether that run produced the final published model.
    """
    *input_paths, lines_path = table_paths(
        folder, "ratings_train", "ratings_val", "rating_lines"
    )
    model_path = new_scratch_path(spark, "model")
    runs = [
        refresh_rating_model(spark, *input_paths, model_path, path)
        for path in ("", lines_path)
    ]
    published_run = runs[1] if runs[1].is_published else runs[0]
    return union_all(
        run.predictions.select(
            lit(run_number).alias("run_number"),
            "*",
            lit(run.rmse).cast("double").alias("rmse"),
            lit(run is published_run).alias("is_published"),
        )
        for run_number, run in enumerate(runs, start=1)
    )


def _load_training(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(clean_ratings(load_table(spark, folder, "ratings_train")))


def _load_validation(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ratings(load_table(spark, folder, "ratings_val"))


def _load_rating_matrix(spark: SparkSession, folder: str) -> RatingMatrix:
    return RatingMatrix.of(load_table(spark, folder, "ratings_train"), clean=True)
