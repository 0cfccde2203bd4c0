"""Phi-K association between categorical and binned numeric columns.

phi-K (Baak, Koopman, Snoek and Klous, arXiv:1811.11440) maps a contingency
table's chi-square onto the correlation of a bivariate normal distribution, so
categorical, ordinal and interval columns get one comparable measure in [0, 1].

The work is split the Spark way: every row is unpivoted into its column
pairs, the contingency cells of all pairs are counted in one aggregation and
chi-square is summed over them; only one row per pair goes to a pandas function
that solves for the correlation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscope.functions.columns import with_totals

GRID_EDGE = 5.0
TAIL = 10.0
MAX_CELLS = 100_000  # the solver's memory grows with the cells of a table; this many take about 80 MB
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


_erfc = np.vectorize(math.erfc, otypes=[float])


def _interval_mass(edges: np.ndarray) -> np.ndarray:
    """Standard normal mass between consecutive edges along the last axis.

    Intervals above 0 come from upper tails, the rest from lower ones, so small
    masses are never differences of values near 1."""
    below, above = 0.5 * _erfc(-edges / math.sqrt(2.0)), 0.5 * _erfc(edges / math.sqrt(2.0))
    return np.where(edges[..., :-1] > 0, above[..., :-1] - above[..., 1:], below[..., 1:] - below[..., :-1])


def _edges(n: int) -> np.ndarray:
    edges = np.linspace(-GRID_EDGE, GRID_EDGE, n + 1)
    edges[0], edges[-1] = -np.inf, np.inf
    return edges


def cell_masses(rows: int, cols: int, rho: float) -> np.ndarray:
    """Mass of each cell of an even rows x cols grid on [-5, 5]^2 (outer cells
    open) under a standard bivariate normal with correlation rho."""
    ex, ey = _edges(rows), _edges(cols)
    if rho >= 1.0:
        low, high = np.maximum.outer(ex[:-1], ey[:-1]), np.minimum.outer(ex[1:], ey[1:])
        return np.where(high > low, _interval_mass(np.stack([low, np.maximum(low, high)], axis=-1))[..., 0], 0.0)
    if rho == 0.0:
        return np.outer(_interval_mass(ex), _interval_mass(ey))
    # For each x in a row's interval, the share of y in each column's.
    low, high = np.maximum(ex[:-1], -TAIL), np.minimum(ex[1:], TAIL)
    half = (high - low)[:, None] / 2.0
    x = low[:, None] + half * (_NODES + 1.0)
    shares = _interval_mass((ey - rho * x[..., None]) / math.sqrt(1.0 - rho * rho))
    weights = half * _WEIGHTS * np.exp(-x * x / 2.0) / math.sqrt(2.0 * math.pi)
    return (weights[..., None] * shares).sum(axis=1)


def phik_from_counts(counts: np.ndarray) -> tuple[float, float | None]:
    """(chi2, phi-K) of a contingency table of counts; phi-K is None when a
    side has a single level."""
    counts = np.asarray(counts, dtype=float)
    counts = counts[counts.sum(axis=1) > 0][:, counts.sum(axis=0) > 0]
    if counts.shape[0] > counts.shape[1]:
        # g depends only on the table's shape: one orientation keeps phi-K
        # exactly symmetric in its two columns.
        counts = counts.T
    n = counts.sum()
    r, k = counts.shape
    if n == 0 or r < 2 or k < 2:
        return float("nan"), None
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0))
    chi2 = float(n * ((counts * counts / expected).sum() - 1.0))
    return chi2, phik_from_chi2(chi2, n, r, k)


def phik_from_chi2(chi2: float, n: float, r: int, k: int) -> float | None:
    """phi-K of an r x k table with this chi-square over n rows; None when a side has a single level.

    Tables of more than MAX_CELLS cells are refused: a column with so many levels is an id, not a category."""
    r, k = min(r, k), max(r, k)
    if r < 2:
        return None
    if r * k > MAX_CELLS:
        raise ValueError(f"columns with {r} and {k} levels are not categories; bin them or leave the id-like one out")
    floor = (r - 1) * (k - 1)
    ceiling = n * min(r - 1, k - 1)
    if chi2 <= floor or ceiling <= floor:
        return 0.0
    target = min(1.0, (chi2 - floor) / (ceiling - floor))
    base = cell_masses(r, k, 0.0)

    def g(rho: float) -> float:
        return float((((cell_masses(r, k, rho) - base) ** 2) / base).sum())

    top = g(1.0)
    lo, hi = 0.0, 1.0
    for _ in range(40):
        mid = (lo + hi) / 2.0
        if g(mid) / top < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


@F.pandas_udf(T.DoubleType())
def _phik(chi2: pd.Series, n: pd.Series, levels_a: pd.Series, levels_b: pd.Series) -> pd.Series:
    """phi-K for one row per column pair."""
    return pd.Series([phik_from_chi2(*row) for row in zip(chi2, n, levels_a, levels_b)], dtype=float)


def binned(df: DataFrame, interval: list[str], bins: int) -> DataFrame:
    """Replace each interval column by its equal-width bin 1..bins over the
    column's range (the maximum in the last bin; a constant column is one bin)."""
    if not interval:
        return df
    rng = df.agg(*[F.min(c).cast("double").alias(f"_lo_{c}") for c in interval],
                 *[F.max(c).cast("double").alias(f"_hi_{c}") for c in interval])
    out = with_totals(df, rng)
    for c in interval:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        b = F.when(hi == lo, F.lit(1)).otherwise(
            F.least(F.floor((F.col(c) - lo) / ((hi - lo) / bins)).cast("int") + 1, F.lit(bins)))
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), b))
    return out.drop(*[f"_lo_{c}" for c in interval], *[f"_hi_{c}" for c in interval])


def phik_matrix(df: DataFrame, categorical: list[str], interval: list[str],
                bins: int = 10) -> DataFrame:
    """phi-K, chi-square and support for every pair of the given columns,
    over rows where both values are present. An id-like column fails the job
    (see ``phik_from_chi2``)."""
    cols = list(categorical) + list(interval)
    data = binned(df.select(*cols), list(interval), bins)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    unpivoted = data.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("string").alias("va"),
                 F.col(b).cast("string").alias("vb")) for a, b in pairs])).alias("_p")).select("_p.*")
    cells = (unpivoted.where(F.col("va").isNotNull() & F.col("vb").isNotNull())
             .groupBy("a", "b", "va", "vb").agg(F.count(F.lit(1)).alias("o")))
    in_row, in_col = (F.sum("o").over(Window.partitionBy("a", "b", side)) for side in ("va", "vb"))
    share = F.col("o").cast("double") * F.col("o") / (F.col("in_row").cast("double") * F.col("in_col"))
    tables = (cells.withColumn("in_row", in_row).withColumn("in_col", in_col).groupBy("a", "b").agg(
        F.sum("o").alias("n"), F.count_distinct("va").cast("int").alias("levels_a"),
        F.count_distinct("vb").cast("int").alias("levels_b"), F.sum(share).alias("shares")))
    tested = (F.col("levels_a") > 1) & (F.col("levels_b") > 1)
    chi2 = F.when(tested, F.col("n") * (F.col("shares") - 1.0))
    return (tables.withColumn("chi2", chi2)
            .withColumn("phik", F.when(tested, _phik(F.coalesce("chi2", F.lit(0.0)), "n", "levels_a", "levels_b")))
            .select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "n", "levels_a", "levels_b", "chi2", "phik"))
