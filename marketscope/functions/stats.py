"""Distribution functions for test statistics.

Spark SQL has no error function or distribution tails, so p-values are
computed in vectorised pandas UDFs. They run on aggregated rows only (one row
per test, segment or attribute), never on fact rows. The numerical methods
are the textbook ones: the regularised incomplete gamma function by its power
series or continued fraction, and the regularised incomplete beta function by
its continued fraction (modified Lentz algorithm).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NORMAL = NormalDist()
_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10_000


def norm_ppf(p: float) -> float:
    """Standard normal quantile."""
    return _NORMAL.inv_cdf(p)


def norm_cdf(x: float) -> float:
    """Standard normal distribution function."""
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_two_sided_p(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_p_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    denom = a
    for _ in range(_MAX_ITER):
        denom += 1.0
        term *= x / denom
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_p_series(a, x)
    return _gamma_q_fraction(a, x)


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution."""
    return gamma_q(dof / 2.0, x / 2.0)


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of a Student t statistic with ``dof`` degrees of freedom."""
    return beta_inc(dof / 2.0, 0.5, dof / (dof + t * t))


def t_quantile(p: float, dof: float) -> float:
    """Student t quantile for ``p`` above one half, by bisection."""
    low, high = 0.0, 1.0
    while t_two_sided_p(high, dof) > 2 * (1 - p):
        low, high = high, 2 * high
    for _ in range(100):
        middle = (low + high) / 2
        if t_two_sided_p(middle, dof) > 2 * (1 - p):
            low = middle
        else:
            high = middle
    return high


def _lift(fn, *series: pd.Series) -> pd.Series:
    out = np.full(len(series[0]), np.nan)
    values = [s.to_numpy(dtype="float64", na_value=np.nan) for s in series]
    ok = np.all([~np.isnan(v) for v in values], axis=0)
    for i in np.flatnonzero(ok):
        out[i] = fn(*[float(v[i]) for v in values])
    return pd.Series(out).where(~np.isnan(out), None)


@F.pandas_udf(T.DoubleType())
def normal_cdf_udf(x: pd.Series) -> pd.Series:
    """Column form of the standard normal distribution function."""
    return _lift(norm_cdf, x)


@F.pandas_udf(T.DoubleType())
def normal_p_udf(z: pd.Series) -> pd.Series:
    """Column form of the two-sided normal p-value."""
    return _lift(normal_two_sided_p, z)


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    """Column form of the chi-square upper tail."""
    return _lift(chi2_sf, x, dof)


@F.pandas_udf(T.DoubleType())
def t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Column form of the two-sided Student t p-value."""
    return _lift(t_two_sided_p, t, dof)


@F.pandas_udf(T.DoubleType())
def t_quantile_udf(p: pd.Series, dof: pd.Series) -> pd.Series:
    """Column form of the Student t quantile."""
    return _lift(t_quantile, p, dof)
