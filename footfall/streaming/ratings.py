"""Streaming jobs that maintain mean ratings per business and score prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from footfall.functions.ratings import is_valid_rating
from footfall.operators.rankings import sum_by
from footfall.operators.recommend.factors import FactorModel
from footfall.plans.staging import materialize
from footfall.sources import schemas
from footfall.sources.deliveries import accepted, parse_rating_lines
from footfall.sources.keyed import lookup, upsert
from footfall.sources.schemas import PAIR_KEY
from footfall.sources.store import Commit, Store
from footfall.streaming.runner import (
    FileFormat,
    follow_csv,
    follow_together,
    read_line_stream,
)

# Sum stars as decimals so that subtracting a replaced rating leaves no floating-point error.
_DECIMAL_TYPE = "decimal(38, 16)"
_MEANS_SCHEMA = f"""
    business_id string, n_users bigint, n_replaced bigint, star_sum {_DECIMAL_TYPE}, mean_stars double
"""
_SCORES_SCHEMA = "user_id string, business_id string, stars double, is_cold boolean, prediction double"


def follow_business_means(
    spark: SparkSession, lines: str, store: str, every: int = 0
) -> DataFrame:
    """Maintain the ``ratings`` and ``means`` tables, applying rating corrections as upserts.

    Streaming state identifies a batch's new user-business pairs and its stale or duplicate lines.
    New ratings are appended, so only corrections read and rewrite their buckets of ``ratings``.
    """
    table_store = Store(spark, store)
    valid_df = accepted(parse_rating_lines(read_line_stream(spark, lines)))
    pair_state_df = valid_df.groupBy(*PAIR_KEY).agg(
        expr("max_by(stars, line_id) AS stars"),
        expr("max(line_id) AS last_line"),
        expr("count(*) AS n_so_far"),
        expr("min(stars) < max(stars) AS has_varied"),
    )

    def process_batch(batch_df: DataFrame, state_df: DataFrame, commit: Commit) -> None:
        pairs_df = materialize(
            batch_df.groupBy(*PAIR_KEY)
            .agg(expr("count(*) AS n_lines"), expr("max(line_id) AS line_id"))
            .join(state_df, PAIR_KEY)
            .withColumn("is_new", expr("n_lines = n_so_far"))
            .withColumn(
                "is_corrected",
                expr("NOT is_new AND line_id = last_line AND has_varied"),
            )
        )
        corrections_df = pairs_df.filter("is_corrected").select(schemas.RATING.names)
        deltas_df = materialize(
            _compute_business_deltas(
                pairs_df, lookup(table_store, "ratings", corrections_df, schemas.RATING)
            )
        )
        existing_df = lookup(table_store, "means", deltas_df, _MEANS_SCHEMA).drop(
            "mean_stars"
        )
        means_df = sum_by(existing_df.unionByName(deltas_df), "business_id").withColumn(
            "mean_stars", expr("double(star_sum) / n_users")
        )
        if "ratings" in table_store:
            upsert(commit, "ratings", corrections_df, PAIR_KEY)
        commit.append(
            "ratings", pairs_df.filter("is_new").select(schemas.RATING.names), PAIR_KEY
        )
        upsert(commit, "means", means_df, ["business_id"])

    follow_together(
        [valid_df, pair_state_df], table_store, process_batch, every
    ).awaitTermination()
    return table_store.read("means", _MEANS_SCHEMA).select(
        "business_id", "n_users", "mean_stars", "n_replaced"
    )


def follow_rating_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    store: str,
    every: int = 0,
    file_format: FileFormat = FileFormat.AUTO,
) -> DataFrame:
    """Append a prediction for each incoming pair to ``scores`` and track the RMSE in ``error``.

    The first run copies the model into the store, so retraining does not affect later scores.
    The running RMSE is tracked separately for warm and cold-start pairs, over valid ratings only.
    """
    table_store = Store(spark, store)
    if "vectors" not in table_store:
        FactorModel.load(Store(spark, model)).save(table_store)
    pinned_model = FactorModel.load(table_store)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        scores_df = pinned_model.score(batch_df.dropna(subset=PAIR_KEY))
        errors_df = (
            commit.append("scores", scores_df)
            .filter(is_valid_rating(col("stars")))
            .selectExpr(
                "is_cold", "1L AS n_rated", "pow(prediction - stars, 2) AS square_sum"
            )
        )
        existing_df = table_store.read("error", errors_df.schema).drop("rmse")
        totals_df = sum_by(errors_df.unionByName(existing_df), "is_cold")
        commit.replace(
            "error", totals_df.withColumn("rmse", expr("sqrt(square_sum / n_rated)"))
        )

    follow_csv(
        requests, schemas.RATING, table_store, process_batch, every, file_format
    ).awaitTermination()
    return table_store.read("scores", _SCORES_SCHEMA)


def _compute_business_deltas(pairs_df: DataFrame, replaced_df: DataFrame) -> DataFrame:
    """Compute a batch's net change to each business's totals, subtracting replaced ratings."""
    additions_df = pairs_df.selectExpr(
        "business_id",
        "bigint(is_new) AS n_users",
        "n_lines - bigint(is_new) AS n_replaced",
        f"cast(IF(is_new OR is_corrected, stars, 0) AS {_DECIMAL_TYPE}) AS star_sum",
    )
    retractions_df = replaced_df.selectExpr(
        "business_id", "0L", "0L", f"cast(-stars AS {_DECIMAL_TYPE})"
    )
    return sum_by(additions_df.union(retractions_df), "business_id")
