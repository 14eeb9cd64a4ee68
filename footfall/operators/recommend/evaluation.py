"""Error metrics for rating predictions, and detection of cold-start pairs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from footfall.functions.ratings import DEFAULT_STARS, mae, rmse
from footfall.operators.recommend.matrix import compute_rating_means, with_means
from footfall.plans.staging import materialize, union_all
from footfall.sources.schemas import PAIR_KEY

# An absolute error of at least this many stars counts as large.
LARGE_ERROR_THRESHOLD = 2


def root_mean_squared_error(
    predictions: DataFrame, prediction_col: str = "prediction"
) -> float | None:
    """Return the RMSE of ``prediction_col`` against ``stars``, or None for empty input."""
    return predictions.agg(rmse(col(prediction_col))).first()[0]


def build_error_report(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of error metrics per method, comparing ``prediction`` with ``stars``."""
    metrics = [
        *_error_metrics(col("prediction")),
        expr(
            f"count_if(round(abs(prediction - stars), 6) >= {LARGE_ERROR_THRESHOLD}) AS n_far"
        ),
    ]
    return union_all(
        df.agg(lit(method).alias("method"), *metrics)
        for method, df in predictions.items()
    )


def label_cold_start_pairs(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label each pair ``seen``, ``both_new``, ``new_user``, ``new_business`` or ``warm``."""
    kind_expr = """
        CASE WHEN is_seen THEN 'seen'
             WHEN user_mean IS NULL AND business_mean IS NULL THEN 'both_new'
             WHEN user_mean IS NULL THEN 'new_user'
             WHEN business_mean IS NULL THEN 'new_business'
             ELSE 'warm' END AS kind
    """
    flagged_pairs = pairs.join(
        training.selectExpr(*PAIR_KEY, "true AS is_seen"), PAIR_KEY, "left"
    )
    return with_means(
        flagged_pairs, materialize(compute_rating_means(training))
    ).selectExpr(
        *PAIR_KEY,
        kind_expr,
        "coalesce(n_user_ratings, 0) AS n_user_ratings",
        "coalesce(n_business_ratings, 0) AS n_business_ratings",
    )


def evaluate_baselines(training: DataFrame, validation: DataFrame) -> DataFrame:
    """Compute error metrics for four baseline predictors on warm, cold and all pairs."""
    means = materialize(compute_rating_means(training))
    global_mean = means.selectExpr("sum(n_ratings * mean) / sum(n_ratings)").first()[0]
    baselines_expr = """
        stack(4, 'constant', double(NULL), 'global_mean', global_mean,
                 'user_mean', user_mean, 'business_mean', business_mean) AS (method, estimate)
    """
    segments_expr = (
        "explode(array('all', IF(user_mean + business_mean IS NULL, 'cold', 'warm')))"
    )
    prediction = coalesce("estimate", lit(DEFAULT_STARS))
    return (
        with_means(validation, means)
        .withColumn("global_mean", lit(global_mean).cast("double"))
        .withColumn("segment", expr(segments_expr))
        .selectExpr("segment", "stars", baselines_expr)
        .groupBy("method", "segment")
        .agg(*_error_metrics(prediction))
    )


def _error_metrics(prediction: Column) -> list[Column]:
    metrics = rmse(prediction).alias("rmse"), mae(prediction).alias("mae")
    return [expr("count(*) AS n_pairs"), *metrics]
