"""Job that retrains the rating model and publishes it unless it underperforms the current one."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from footfall.jobs.prediction import read_ratings
from footfall.operators.recommend.factors import (
    DEFAULT_SETTINGS,
    FactorModel,
    FactorSettings,
)
from footfall.plans.ordering import top_per_group
from footfall.plans.staging import materialize
from footfall.sources.deliveries import accepted, parse_rating_lines
from footfall.sources.files import SharedPath
from footfall.sources.publishing import Publication
from footfall.sources.readers import read_lines
from footfall.sources.schemas import PAIR_KEY
from footfall.sources.sinks import write_csv
from footfall.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Predictions, metrics and publication status of a :func:`refresh_rating_model` run."""

    predictions: DataFrame
    """The validation ratings with the new model's ``is_cold`` and ``prediction`` columns."""
    rmse: float | None
    incumbent_rmse: float | None
    """RMSE of the previously published model on the same ratings; None if there was no model."""
    is_published: bool


def refresh_rating_model(
    spark: SparkSession,
    training: str,
    validation: str,
    destination: str,
    deliveries: str = "",
    rank: int = DEFAULT_SETTINGS.rank,
    iterations: int = DEFAULT_SETTINGS.iterations,
    regularisation: float = DEFAULT_SETTINGS.regularisation,
) -> RefreshResult:
    """Retrain the factor model and publish it unless the current model has a lower RMSE.

    Ratings from ``deliveries`` are upserted into the training set, and validation pairs are
    excluded from it. Both models are evaluated on the current validation set, predicting 3 stars
    for cold-start pairs. If the validation set is empty, the new model is published.

    ``DESTINATION/current`` contains the ``model`` store, which other jobs load, ``predictions`` as
    CSV with a header, and ``report.json``. All three are replaced in one atomic operation.
    """
    settings = FactorSettings(rank, iterations, regularisation)
    publication = Publication(spark, destination, "current")
    holdout = materialize(read_ratings(spark, validation))
    ratings = read_ratings(spark, training)
    if deliveries:
        ratings = _apply_corrections(ratings, read_lines(spark, deliveries))
    model = FactorModel.train(
        materialize(ratings.join(holdout, PAIR_KEY, "anti")), settings
    )
    predictions = materialize(model.score(holdout))

    rmse = _compute_prediction_error(predictions)
    incumbent_rmse = None
    if publication.exists():
        incumbent_rmse = _compute_prediction_error(
            FactorModel.load(Store(spark, f"{publication.path}/model")).score(holdout)
        )
    if is_published := incumbent_rmse is None or rmse <= incumbent_rmse:
        with publication.replace() as staging_path:
            model.save(Store(spark, f"{staging_path}/model"))
            sorted_predictions = predictions.select(*PAIR_KEY, "prediction").orderBy(
                *PAIR_KEY
            )
            write_csv(sorted_predictions, f"{staging_path}/predictions")
            report = {
                "rmse": rmse,
                "incumbent_rmse": incumbent_rmse,
                "validation": validation,
            }
            SharedPath(spark, f"{staging_path}/report.json").publish_text(
                json.dumps(report)
            )
    outcome = "published" if is_published else "not published"
    logger.info(
        "root mean squared error %s against %s: %s", rmse, incumbent_rmse, outcome
    )
    return RefreshResult(predictions, rmse, incumbent_rmse, is_published)


def _apply_corrections(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the latest valid incoming rating for each user-business pair into ``ratings``."""
    updates = top_per_group(
        accepted(parse_rating_lines(lines)), PAIR_KEY, [desc("line_id")], 1
    )
    updates = materialize(updates.select(ratings.columns))
    return ratings.join(updates, PAIR_KEY, "anti").unionByName(updates)


def _compute_prediction_error(predictions: DataFrame) -> float | None:
    """Compute RMSE, summing as decimals so that equal models tie regardless of row order."""
    sse_sql = "sum(cast(pow(prediction - stars, 2) AS decimal(18, 15)))"
    return predictions.selectExpr(
        f"sqrt(double({sse_sql}) / nullif(count(*), 0))"
    ).first()[0]
