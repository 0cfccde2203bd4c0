"""How often customers who may have left will buy again: the BG/NBD model of Fader, Hardie and Lee.

Active customers buy at random at a constant rate, gamma distributed over customers
(shape r, rate alpha). After each repeat purchase a customer leaves for good with
a chance that is beta distributed (a, b).
"""

from __future__ import annotations

import collections
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the steps by which the curvature is measured, in logarithms of the parameters.
_STEP = 1e-4
_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function for positive ``x``."""
    x, below = np.array(x, float), 0.0
    for _ in range(10):  # the series below needs large numbers
        below, x = below - 1 / x, x + 1
    inverse = 1 / x ** 2
    return below + np.log(x) - 0.5 / x - inverse * (1 / 12 - inverse * (1 / 120 - inverse * (1 / 252 - inverse * (1 / 240 - inverse / 132))))


def log_likelihood(logs: np.ndarray, repeats: np.ndarray, last: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Summed log-likelihood of customers and its derivatives by the logarithms of r, alpha, a and b.

    ``repeats`` counts purchases after the first; ``last`` and ``end`` are the times
    from the first purchase to the last one and to the end of the data.
    """
    r, alpha, a, b = np.exp(logs)
    x, back = np.unique(repeats, return_inverse=True)
    table = lambda f: np.array(f, float)[back]
    some = repeats > 0
    stay = -(r + repeats) * np.log(alpha + end)
    odds = np.log(a / np.where(some, b + repeats - 1, 1)) - (r + repeats) * np.log(alpha + last)
    total = np.where(some, np.logaddexp(stay, odds), stay)
    left = np.where(some, np.exp(odds - total), 0.0)  # chance of having left
    gamma = table(_lgamma(r + x) - math.lgamma(r)) + r * math.log(alpha)
    beta = table(_lgamma(b + x) - _lgamma(a + b + x)) + math.lgamma(a + b) - math.lgamma(b)
    dr = table(digamma(r + x)) - digamma(r) + math.log(alpha) - (1 - left) * np.log(alpha + end) - left * np.log(alpha + last)
    dalpha = r / alpha - (r + repeats) * ((1 - left) / (alpha + end) + left / (alpha + last))
    both = digamma(a + b) - table(digamma(a + b + x))
    da = both + left / a
    db = both + table(digamma(b + x)) - digamma(b) - left / np.where(some, b + repeats - 1, 1)
    return np.array([np.sum(gamma + beta + total), r * dr.sum(), alpha * dalpha.sum(), a * da.sum(), b * db.sum()])


def fit_lifetimes(customers: DataFrame, penalty: float) -> np.ndarray:
    """r, alpha, a and b for ``customers`` (repeats, last, end, in any unit of time).

    They maximise the mean log-likelihood less ``penalty`` times the sum of the
    squared logarithms of the parameters. Each step of Newton's method is one pass
    over the table, in which every task sums what its customers contribute.
    Without customers all parameters are 1.
    """
    moves = np.vstack([np.zeros(4), _STEP * np.eye(4), -_STEP * np.eye(4)])

    def evaluate(logs):
        def sums(frames):
            total, n = np.zeros((len(moves), 5)), 0
            for frame in frames:
                values = [frame[c].to_numpy(float) for c in ("repeats", "last", "end")]
                total += [log_likelihood(logs + move, *values) for move in moves]
                n += len(frame)
            yield pd.DataFrame({"place": np.arange(total.size + 1), "value": [*total.ravel(), n]})

        found = collections.defaultdict(float)
        found |= {r.place: r.value for r in customers.select("repeats", "last", "end").mapInPandas(
            sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()}
        values = np.array([found[i] for i in range(len(moves) * 5)]).reshape(-1, 5) / max(found[len(moves) * 5], 1)
        slopes = values[:, 1:] - 2 * penalty * (logs + moves)
        curve = (slopes[1:5] - slopes[5:]) / (2 * _STEP)
        return values[0, 0] - penalty * logs @ logs, slopes[0], (curve + curve.T) / 2

    logs = np.zeros(4)
    value, slope, curve = evaluate(logs)
    for _ in range(100):
        sizes, axes = np.linalg.eigh(curve)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(sizes), 1e-8))  # uphill, also where the surface bends upwards
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-9:
            break
        new = evaluate(logs + step)
        while new[0] < value - 1e-12 and np.abs(step).max() > 1e-9:
            step /= 4
            new = evaluate(logs + step)
        logs, (value, slope, curve) = logs + step, new
    return np.exp(logs)


def still_active(parameters: np.ndarray, repeats: np.ndarray, last: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The chance that each customer hasn't left."""
    r, alpha, a, b = parameters
    odds = np.log(a / np.maximum(b + repeats - 1, 1e-300)) + (r + repeats) * (np.log(alpha + end) - np.log(alpha + last))
    return np.where(repeats > 0, 1 / (1 + np.exp(np.minimum(odds, 700))), 1.0)


def purchases_if_active(parameters: np.ndarray, repeats: np.ndarray, end: np.ndarray, ahead: float, nodes: int = 48) -> np.ndarray:
    """Purchases to expect within ``ahead`` from a customer who is active at ``end``.

    With a leaving chance p they are (1 - (1 + p * ahead / (alpha + end)) ** -(r + repeats)) / p. The mean
    over p, which is beta distributed (a, b + repeats), is taken by Gauss's quadrature for that distribution.
    """
    r, alpha, a, b = parameters
    x, back = np.unique(repeats, return_inverse=True)
    p, weights = beta_quadrature(a, b + x, nodes)
    p, weights = p[back], weights[back]
    scale = (ahead / (alpha + end))[:, None]
    return (-np.expm1(-(r + repeats)[:, None] * np.log1p(p * scale)) / p * weights).sum(axis=1)


def beta_quadrature(a: float, b: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and weights for means over beta distributions (``a``, each of ``b``), from the Jacobi polynomials' recurrence."""
    n, s, d = np.arange(nodes), (a + b - 2)[:, None], (a - b)[:, None]
    first = d / (s + 2)
    with np.errstate(invalid="ignore", divide="ignore"):
        middle = np.where(n == 0, first, d * s / ((2 * n + s) * (2 * n + s + 2)))
        k = n[1:]
        beside = 4 * k * (k + a - 1) * (k + b[:, None] - 1) * (k + s) / ((2 * k + s) ** 2 * (2 * k + s + 1) * (2 * k + s - 1))
        one = 4 * a * b[:, None] / ((s + 2) ** 2 * (s + 3))
    beside = np.sqrt(np.where(k == 1, one, beside))
    matrix = np.zeros((len(b), nodes, nodes))
    matrix[:, n, n] = middle
    matrix[:, k, k - 1] = matrix[:, k - 1, k] = beside
    values, vectors = np.linalg.eigh(matrix)
    return np.clip((1 + values) / 2, 1e-300, 1), vectors[:, 0] ** 2


def expected_purchases(customers: DataFrame, parameters: np.ndarray, ahead: float) -> DataFrame:
    """``customers`` with ``p_active`` and ``expected``, the purchases to expect within ``ahead``."""
    @F.pandas_udf("p_active double, expected double")
    def outlook(repeats: pd.Series, last: pd.Series, end: pd.Series) -> pd.DataFrame:
        x, t, e = (s.to_numpy(float) for s in (repeats, last, end))
        active = still_active(parameters, x, t, e)
        return pd.DataFrame({"p_active": active, "expected": active * purchases_if_active(parameters, x, e, ahead)})

    return customers.withColumn("_outlook", outlook("repeats", "last", "end")).select(
        *customers.columns, "_outlook.p_active", "_outlook.expected")
