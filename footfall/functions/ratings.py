"""Column expressions for ratings: range checks, similarity weights and error metrics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

# Bounds of the rating scale, and the fallback prediction for cold starts.
MIN_STARS = 1.0
MAX_STARS = 5.0
DEFAULT_STARS = 3.0

# Round weights so that ties do not depend on floating-point summation order.
ROUNDING_DECIMALS = 9

PairwiseSumTerms = Mapping[str, Callable[[Column, Column], Column]]

# Terms summed over (x, y) pairs to compute the similarity weights below.
MOMENT_TERMS: PairwiseSumTerms = {
    "sum_x": lambda x, y: x,
    "sum_y": lambda x, y: y,
    "sum_xx": lambda x, y: x * x,
    "sum_yy": lambda x, y: y * y,
    "sum_xy": lambda x, y: x * y,
}

# A variance this small relative to the mean square is rounding error in a constant series.
ZERO_VARIANCE_TOLERANCE = 1e-13


def is_valid_rating(stars: Column) -> Column:
    """Return whether ``stars`` is within the rating scale; false for null and NaN."""
    return coalesce(stars.between(MIN_STARS, MAX_STARS), lit(False))


def clamp_rating(estimate: Column) -> Column:
    """Clamp an estimate to the rating scale, preserving nulls."""
    clamped = greatest(lit(MIN_STARS), least(lit(MAX_STARS), estimate))
    return when(estimate.isNotNull(), clamped)


def build_sum_aggregates(terms: PairwiseSumTerms, x: str, y: str) -> list[Column]:
    """Build one sum aggregate per named term over columns ``x`` and ``y``."""
    return [F.sum(term(col(x), col(y))).alias(name) for name, term in terms.items()]


def cosine_similarity() -> Column:
    """Compute cosine similarity from ``MOMENT_TERMS``; 0 if either series is empty or all zero."""
    return expr(
        f"IF(sum_xx * sum_yy > 0, round(sum_xy / sqrt(sum_xx * sum_yy), {ROUNDING_DECIMALS}), 0D)"
    )


def pearson_correlation() -> Column:
    """Compute Pearson's r from ``n_shared`` and ``MOMENT_TERMS``; null if a series is constant."""
    scaled_var_x = "(n_shared * sum_xx - sum_x * sum_x)"
    scaled_var_y = "(n_shared * sum_yy - sum_y * sum_y)"
    return expr(f"""
        CASE WHEN n_shared > 1
              AND {scaled_var_x} > {ZERO_VARIANCE_TOLERANCE} * n_shared * sum_xx
              AND {scaled_var_y} > {ZERO_VARIANCE_TOLERANCE} * n_shared * sum_yy
        THEN round((n_shared * sum_xy - sum_x * sum_y) / sqrt({scaled_var_x} * {scaled_var_y}), {ROUNDING_DECIMALS})
        END
        """)


def dot_product(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns, unrolled to allow whole-stage codegen."""
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def rmse(prediction: Column) -> Column:
    """Build an aggregate for the root mean squared error against the ``stars`` column."""
    error = prediction - col("stars")
    return sqrt(avg(error * error))


def mae(prediction: Column) -> Column:
    """Build an aggregate for the mean absolute error against the ``stars`` column."""
    return avg(F.abs(prediction - col("stars")))
