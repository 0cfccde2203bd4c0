"""Logistic regression settings shared by the studies."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flags(column: str, values: list) -> list[Column]:
    """One 0/1 number per value; null is a value like any other."""
    return [F.col(column).eqNullSafe(F.lit(v)).cast("double") for v in values]


def vector(numbers: list[Column]) -> Column:
    return array_to_vector(F.array(*[n.cast("double") for n in numbers]))


def fit_logistic(rows: DataFrame, penalty: float, scaled: bool) -> LogisticRegressionModel:
    """Minimise the mean log-loss of ``label`` given ``features`` (rows count
    ``weight`` times) plus ``penalty`` times the sum of squared coefficients.

    ``scaled`` divides features by their standard deviation first. The
    intercept is not penalised.
    """
    return LogisticRegression(weightCol="weight", regParam=2 * penalty, standardization=scaled,
                              family="binomial", tol=1e-13, maxIter=2000).fit(rows)
