"""Core operators against brute-force versions on small tables built here,
including null keys, null values, ties and one-row groups."""

import numpy as np
import pandas as pd
import pytest

from marketscope.operators.quantiles import group_quantiles, medians_of
from marketscope.operators.snapshots import latest_per_key


@pytest.fixture(scope="module")
def groups(spark):
    rng = np.random.default_rng(1)
    n = 30_000
    g = rng.choice(["a", "b", None], size=n, p=[0.7, 0.29, 0.01])
    v = np.round(rng.lognormal(3, 1, size=n), 1)
    v[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": g, "v": v})
    pdf.loc[len(pdf)] = ["solo", 5.0]
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("accuracy", [10_000, 100, 20])
def test_group_quantiles_are_exact(groups, accuracy):
    pdf, df = groups
    probs = {"q01": 0.01, "q25": 0.25, "med": 0.5, "q99": 0.99, "q0": 0.0, "q1": 1.0}
    got = group_quantiles(df, ["g"], "v", probs, accuracy=accuracy).toPandas()
    assert len(got) == 4
    for _, row in got.iterrows():
        sel = (pdf.g == row.g) if row.g is not None else pdf.g.isna()
        values = pdf[sel].v.dropna().to_numpy()
        for name, p in probs.items():
            assert row[name] == pytest.approx(np.quantile(values, p), abs=1e-9)


def test_global_quantile(groups):
    pdf, df = groups
    got = group_quantiles(df, [], "v", {"med": 0.5}, accuracy=50).collect()[0]["med"]
    assert got == pytest.approx(np.nanquantile(pdf.v.to_numpy(dtype=float), 0.5))


def test_latest_per_key_collapses_copies(spark):
    rows = [(1, 1, "old"), (1, 2, "new"), (1, 2, "new"), (2, 5, "only")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect())
    assert got == [(1, 2, "new"), (2, 5, "only")]


def test_latest_whole_rows_equal_latest_columns(spark):
    df = spark.createDataFrame([(1, 1, "old", 7), (1, 2, None, 8), (2, None, "undated", 1), (None, 3, "x", 2), (None, 4, "y", None)],
                               "k int, t int, v string, w int")
    by_column, whole = (latest_per_key(df, "k", "t", ["v", "w"], whole=w) for w in (False, True))
    assert by_column.schema == whole.schema
    assert {tuple(r) for r in by_column.collect()} == {tuple(r) for r in whole.collect()} == {
        (1, 2, None, 8), (2, None, None, None), (None, 4, "y", None)}


def test_medians_of_several_columns(spark):
    rng = np.random.default_rng(3)
    n = 5_000
    g = rng.choice(["a", "b", None], size=n, p=[0.6, 0.39, 0.01])
    x = rng.normal(10, 3, size=n).round(2)
    y = rng.integers(0, 50, size=n).astype(float)
    y[g == "b"] = np.nan                      # a column with no values in one group
    x[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"g": g, "x": x, "y": y})
    pdf.loc[len(pdf)] = ["solo", 1.5, 7.0]
    got = medians_of(spark.createDataFrame(pdf), ["g"], {"mx": "x", "my": "y"}).toPandas()
    assert len(got) == 4
    for _, row in got.iterrows():
        sel = (pdf.g == row.g) if row.g is not None else pdf.g.isna()
        for name, col in (("mx", "x"), ("my", "y")):
            values = pdf[sel][col].dropna().to_numpy()
            if len(values) == 0:
                assert row[name] is None or np.isnan(row[name])
            else:
                assert row[name] == pytest.approx(np.median(values), abs=1e-9)
