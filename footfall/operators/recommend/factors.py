"""Matrix factorisation of explicit ratings, trained by alternating least squares (ALS).

Spark's built-in ALS processes all ratings for an id in one task, which does not scale to hot keys.
The trainer in :mod:`.blocks` builds the normal equations for such ids from partial sums instead.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
)

from footfall.functions.ratings import DEFAULT_STARS, clamp_rating, dot_product, rmse
from footfall.operators.recommend.blocks import RatingBlocks
from footfall.operators.recommend.equations import solve
from footfall.operators.recommend.matrix import KINDS, with_means
from footfall.plans.staging import materialize, materialize_alone, scratch_scope
from footfall.session import temporary_settings
from footfall.sources.keyed import upsert
from footfall.sources.store import Store

# Ridge penalty that shrinks a new user's vector towards the mean user vector.
FOLD_IN_PENALTY = 4.0

_VECTOR_KEY = ["kind", "id"]
# Each training step is materialized, so shuffle files from earlier steps can be cleaned up.
_TRAINING_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. ``regularisation`` is scaled by the rating count of each id."""

    rank: int = 5
    iterations: int = 10
    regularisation: float = 0.3
    seed: int = 7

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError("rank, iterations and regularisation must be positive")


DEFAULT_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class FactorModel:
    """Latent factor vectors for users and businesses, whose dot product estimates a rating."""

    vectors: DataFrame
    """``(kind, id, n_ratings, mean, factors)``, keyed by the original ids."""
    settings: FactorSettings

    @classmethod
    def train(
        cls,
        ratings: DataFrame | RatingBlocks,
        settings: FactorSettings = DEFAULT_SETTINGS,
    ) -> "FactorModel":
        """Fit a factor vector for each user and business from all their ratings.

        :param ratings: materialized output of :func:`.matrix.clean_ratings`, or prebuilt blocks.
        """
        is_prebuilt = isinstance(ratings, RatingBlocks)

        def fit_vectors() -> DataFrame:
            blocks = ratings if is_prebuilt else RatingBlocks.of(ratings, settings.rank)
            return blocks.means.join(blocks.alternate(**asdict(settings)), _VECTOR_KEY)

        spark = (ratings.means if is_prebuilt else ratings).sparkSession
        return cls(materialize_alone(spark, fit_vectors), settings)

    @classmethod
    def load(cls, store: Store) -> "FactorModel":
        """Load the most recently saved model from ``store``."""
        return cls(store.read("vectors"), FactorSettings(**store.notes["settings"]))

    def save(self, store: Store) -> None:
        """Save the vectors and settings, overwriting any existing model."""
        with store.commit(settings=asdict(self.settings)) as commit:
            commit.replace("vectors", self.vectors, _VECTOR_KEY)

    def side(self, kind: str) -> DataFrame:
        """Return the vectors for one entity kind, e.g. ``(user_id, user_factors)``."""
        kind_vectors = self.vectors.filter(f"kind = '{kind}'")
        return kind_vectors.selectExpr(f"id AS {kind}_id", f"factors AS {kind}_factors")

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add the unclamped ``estimate``, which is null if the user or business is unknown."""
        joined = pairs
        for kind in KINDS:
            joined = joined.join(self.side(kind), f"{kind}_id", "left")
        product = dot_product("user_factors", "business_factors", self.settings.rank)
        return joined.select(*pairs.columns, product.alias("estimate"))

    def predict_known(self, pairs: DataFrame) -> DataFrame:
        """Add ``estimate`` and the clamped ``prediction``, dropping cold-start pairs."""
        known_pairs = self.estimate(pairs).filter("estimate IS NOT NULL")
        return known_pairs.withColumn("prediction", clamp_rating(col("estimate")))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``is_cold`` and ``prediction``; pairs with an unknown id get the default rating."""
        return self.estimate(pairs).select(
            *pairs.columns,
            isnull("estimate").alias("is_cold"),
            coalesce(clamp_rating(col("estimate")), lit(DEFAULT_STARS)).alias(
                "prediction"
            ),
        )

    def predict_all(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``source``: model, user mean, business mean or default."""
        source_expr = """
            CASE WHEN estimate IS NOT NULL THEN 'model'
                 WHEN user_mean IS NOT NULL THEN 'user_mean'
                 WHEN business_mean IS NOT NULL THEN 'business_mean'
                 ELSE 'default' END AS source
        """
        fallbacks = ("user_mean", "business_mean", lit(DEFAULT_STARS))
        return with_means(self.estimate(pairs), self.vectors).select(
            *pairs.columns,
            expr(source_expr),
            coalesce(clamp_rating(col("estimate")), *fallbacks).alias("prediction"),
        )

    def fit_users(self, ratings: DataFrame) -> DataFrame:
        """Fold in the users in ``ratings``: fit their vectors with the business vectors fixed.

        Each vector is the mean user vector plus a ridge regression on the residuals, so a user
        with few ratings stays close to the mean.
        """
        dims = range(self.settings.rank)
        mean_vector = (
            self.side("user")
            .select(*(avg(col("user_factors")[i]) for i in dims))
            .first()
        )
        residuals = (
            ratings.join(self.side("business").toDF("business_id", "x"), "business_id")
            .withColumn("prior", lit(list(mean_vector)).cast("array<double>"))
            .withColumn("residual", col("stars") - dot_product("prior", "x", len(dims)))
        )
        fitted = residuals.groupBy("user_id", "prior").agg(
            expr("count(*) AS n_ratings"),
            expr("avg(stars) AS mean"),
            _fit_ridge("residual", f"{FOLD_IN_PENALTY}D", len(dims)).alias("shift"),
        )
        return fitted.selectExpr(
            "'user' AS kind",
            "user_id AS id",
            "n_ratings",
            "mean",
            "zip_with(prior, shift, (start, step) -> float(start + step)) AS factors",
        )


def upsert_vectors(store: Store, vectors: DataFrame) -> None:
    """Upsert ``vectors`` into a saved model, leaving all other vectors unchanged."""
    with store.commit() as commit:
        upsert(commit, "vectors", vectors, _VECTOR_KEY)


def evaluate_hyperparameters(
    ratings: DataFrame, validation: DataFrame, candidates: Sequence[FactorSettings]
) -> DataFrame:
    """Train a model per candidate and compute its validation RMSE, excluding cold-start pairs.

    Models are trained sequentially and each one's scratch files are deleted before the next starts,
    so disk usage does not grow with the number of candidates.
    """
    spark = validation.sparkSession
    validation = materialize(validation)
    global_mean = lit(ratings.agg(avg("stars")).first()[0]).cast("double")
    blocks = RatingBlocks.of(ratings, max(settings.rank for settings in candidates))

    def evaluate_candidate(settings: FactorSettings) -> tuple:
        with scratch_scope(spark), temporary_settings(spark, _TRAINING_SETTINGS):
            predictions = FactorModel.train(blocks, settings).predict_known(validation)
            metrics = predictions.agg(
                count("*"), rmse(global_mean), rmse(col("prediction"))
            )
            return settings.rank, settings.regularisation, *metrics.first()

    results = [evaluate_candidate(settings) for settings in candidates]
    best = min(results, key=lambda result: (result[-1] or 0.0, result[0], -result[1]))
    return spark.createDataFrame(
        [(*result, result is best) for result in results],
        "factor_rank int, regularisation double, n_pairs bigint, "
        "baseline_rmse double, rmse double, is_best boolean",
    )


def _fit_ridge(target_col: str, penalty: str, rank: int) -> Column:
    """Build an aggregate for the ridge coefficients of ``target_col`` on the array column ``x``.

    Spark aggregates the normal equations; only the resulting small systems are solved in Python.
    """
    row_indices, col_indices = np.triu_indices(rank)
    gram = (
        f"sum(double(x[{i}]) * x[{j}]) + {penalty if i == j else 0}"
        for i, j in zip(row_indices, col_indices)
    )
    moments = (f"sum(x[{i}] * {target_col})" for i in range(rank))

    @arrow_udf("array<double>")
    def solve_batch(systems: pa.Array) -> pa.Array:
        sums = (
            systems.flatten().to_numpy().reshape(len(systems), len(row_indices) + rank)
        )
        solutions = solve(sums, rank).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1, dtype=np.int32) * rank, solutions
        )

    return solve_batch(expr(f"array({', '.join([*gram, *moments])})")).alias("x")
