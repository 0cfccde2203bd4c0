"""phi-K: known answers, properties and the Spark job against a direct
computation over the same rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from marketscope.operators.association import cell_masses, phik_from_chi2, phik_from_counts, phik_matrix
from marketscope.plans import venues


def test_two_by_two_known_answer():
    chi2, phik = phik_from_counts([[30, 10], [10, 30]])
    assert chi2 == pytest.approx(20.0)
    assert phik == pytest.approx(0.69638, abs=1e-5)
    assert phik == pytest.approx(math.sin(math.pi / 2 * math.sqrt(19 / 79)), abs=1e-6)


def test_properties():
    rng = np.random.default_rng(3)
    for _ in range(5):
        table = rng.integers(0, 40, size=(rng.integers(2, 6), rng.integers(2, 6)))
        _, a = phik_from_counts(table)
        _, b = phik_from_counts(table.T)
        assert 0.0 <= a <= 1.0 and a == pytest.approx(b, abs=1e-6)
    assert phik_from_counts([[20, 20], [20, 20]])[1] == 0.0
    assert phik_from_counts([[50, 0], [0, 50]])[1] == pytest.approx(1.0, abs=1e-6)
    assert phik_from_counts([[5, 7, 9]])[1] is None
    for rho in (0.0, 0.4, 1.0):
        assert cell_masses(4, 3, rho).sum() == pytest.approx(1.0, abs=1e-6)


def test_job_matches_direct_computation(spark, odd):
    got = {(r["col_a"], r["col_b"]): r for r in venues.phik_matrix(spark, odd).collect()}
    cols = venues.PHIK_CATEGORICAL + venues.PHIK_INTERVAL
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    raw = pd.read_parquet(f"{odd}/eateries.parquet")
    frame = pd.DataFrame({
        "category": raw["category"], "district": raw["district"],
        "chain": raw["chain"].astype("Int64").astype(str), "price": raw["price"],
        "rating": raw["rating"]})
    a, b = "category", "price"
    both = frame[[a, b]].dropna()
    table = pd.crosstab(both[a], both[b]).to_numpy()
    chi2, phik = phik_from_counts(table)
    row = got[(a, b)]
    assert row["n"] == len(both)
    assert row["chi2"] == pytest.approx(chi2) and row["phik"] == pytest.approx(phik, abs=1e-9)
    for r in got.values():
        assert r["phik"] is None or 0.0 <= r["phik"] <= 1.0


def test_cell_masses_are_exact_in_the_tails():
    from marketscope.operators.association import cell_masses

    base, full = cell_masses(10, 10, 0.0), cell_masses(10, 10, 1.0)
    assert abs((((full - base) ** 2) / base).sum() - 9) < 1e-9
    near = cell_masses(10, 10, 0.5)
    assert abs(near.sum() - 1) < 1e-9 and (near > 0).all()
    # The corner cell beyond -4 on both axes, integrated numerically on a fine grid.
    x = np.linspace(-9, -4, 2001)
    density = np.exp(-(x[:, None] ** 2 - x[:, None] * x[None] + x[None] ** 2) / 1.5) / (2 * np.pi * np.sqrt(0.75))
    assert abs(near[0, 0] / np.trapezoid(np.trapezoid(density, x), x) - 1) < 1e-3


def test_id_like_columns_are_refused(spark):
    with pytest.raises(ValueError, match="not categories"):
        phik_from_chi2(10.0, 1e6, 50_000, 3)
    rows = spark.range(400).select(F.col("id").alias("key"), (F.col("id") * 7 % 400).alias("other"))
    with pytest.raises(PythonException, match="not categories"):
        phik_matrix(rows, ["key", "other"], []).collect()
