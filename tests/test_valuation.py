"""Valuations of flats against least squares in numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketscope.operators.regression import fitted_values
from marketscope.plans import exploration, realty, valuation
from marketscope.sources.store import committed_versions
from tests.oracle import duckdb_frame

CURRENT = """
SELECT ad_id, locality_id, rooms, last_price, total_area, floor, floors_total, days_exposition, year(first_day_exposition) AS year
FROM flat_ads QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1"""


def indicators(frame, columns):
    text = frame[columns].astype(object).where(frame[columns].notna(), "none").astype(str)
    return pd.get_dummies(text, columns=columns).to_numpy(float)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_valuations_equal_numpy(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    kept = exploration.trim_outliers(spark, data).select("ad_id").toPandas()
    places = realty.locality_canonical(spark, data).select("locality_id", "canonical_id").toPandas()
    rows = duckdb_frame(data, CURRENT).merge(kept, on="ad_id").merge(places, on="locality_id", how="left")
    rows = rows[(rows.last_price > 0) & (rows.total_area > 0)].reset_index(drop=True)
    rows["floor_type"] = np.select([rows.floors_total.isna() | (rows.floor > rows.floors_total).fillna(True).astype(bool),
                                    (rows.floor == 1).fillna(False).astype(bool),
                                    (rows.floor == rows.floors_total).fillna(False).astype(bool)], ["none", "first", "last"], "other")
    x = np.column_stack([np.log(rows.total_area), indicators(rows, ["canonical_id", "rooms", "year", "floor_type"])])
    y = np.log(rows.last_price / rows.total_area)
    rows["expected"] = np.exp(x @ np.linalg.lstsq(x, y, rcond=None)[0]) * rows.total_area
    rows["others"] = rows.groupby(["canonical_id", "rooms"], dropna=False).ad_id.transform("count") - 1

    out = str(tmp_path / "valuations")
    valuation.listing_valuation(spark, data, out)
    got = valuation.listing_valuation(spark, data, out).toPandas()
    both = got.merge(rows[rows.days_exposition.isna()], on="ad_id", how="outer", suffixes=("", "_want"))
    assert len(got) and len(got) == len(both) == rows.days_exposition.isna().sum()
    np.testing.assert_allclose(both.expected_price, both.expected, rtol=1e-7)
    np.testing.assert_allclose(both.price_ratio, both.last_price_want / both.expected, rtol=1e-7)
    assert (both.comparables == both.others).all()
    assert len(committed_versions(spark, out)) == 2


def test_redundant_indicators_and_many_absorbed_values(spark):
    """Two factors that say the same, and more places than rows per place."""
    rng = np.random.default_rng(4)
    rows = [(int(g), float(x), int(f), str(f), float(3 * x + g % 7 + f + rng.normal())) for g, x, f in
            zip(rng.integers(0, 300, 900), rng.normal(size=900), rng.integers(0, 4, 900))]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, g int, x double, f int, same string, y double")
    got = {r.id: r.fitted for r in fitted_values(df, "y", "x", ["f", "same"], "g").collect()}
    frame = pd.DataFrame(rows, columns=["g", "x", "f", "same", "y"])
    x = np.column_stack([frame.x, indicators(frame, ["g", "f"])])
    want = x @ np.linalg.lstsq(x, frame.y, rcond=None)[0]
    np.testing.assert_allclose([got[i] for i in range(900)], want, atol=1e-8)
    assert fitted_values(df.limit(0), "y", "x", ["f"], "g").count() == 0
