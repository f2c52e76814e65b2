"""Exact arithmetic on scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale. Only the review table enforces it; surveys may use another.
MIN_SCORE = 1
MAX_SCORE = 5

SCORE_IN_RANGE = f"score BETWEEN {MIN_SCORE} AND {MAX_SCORE}"


def score_sum() -> Column:
    """The exact total of `score`. The plain sum of a decimal(5,2) would overflow at 10^13."""
    return F.expr("CAST(sum(CAST(score AS decimal(8,2))) AS decimal(20,2))")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning a double, or null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), {denominator})")


def mean_score() -> Column:
    """Compute the mean of `score` from its exact sum; `avg` on decimals keeps only six decimal places."""
    return F.try_divide(score_sum().cast("double"), F.count("score"))
