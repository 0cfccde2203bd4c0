"""Price breaks: the search against all possible cuts, planted shifts and noise."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np

from marketscope.functions.breaks import best_stretches, level_breaks
from marketscope.plans import valuation


def all_cuts(values, weights, per_cut):
    best = None
    for n in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), n):
            starts = [0, *cuts]
            cost = n * per_cut
            for s, e in zip(starts, [*cuts, len(values)]):
                mean = np.average(values[s:e], weights=weights[s:e])
                cost += (weights[s:e] * (values[s:e] - mean) ** 2).sum()
            if best is None or cost < best[0] - 1e-9:
                best = cost, starts
    return best[1]


def test_search_finds_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(30):
        values, weights = rng.integers(0, 4, 9).astype(float), rng.integers(1, 4, 9).astype(float)
        assert best_stretches(values, weights, 2.0) == all_cuts(values, weights, 2.0)
    assert level_breaks(np.zeros(6), np.ones(6)) == [0] and level_breaks(np.ones(1), np.ones(1)) == [0]


def test_planted_shifts_are_found_and_noise_has_none(spark):
    rng = np.random.default_rng(7)
    months = [dt.date(2014 + m // 12, m % 12 + 1, 1) for m in range(66)]
    rows = []
    for rooms in range(12):
        for i, month in enumerate(months):
            n = int(rng.integers(20, 200))
            shift = 0.15 * (i >= 25) - 0.1 * (i >= 48) if rooms < 6 else 0
            rows.append(("city", rooms, month, n, float(np.exp(11 + shift + 0.05 * np.sin(month.month) + rng.normal() * 0.2 / n ** 0.5))))
    got = valuation.segment_breaks(spark.createDataFrame(rows, "zone string, rooms int, month date, listings long, ppm double")).toPandas()
    found = got.groupby("rooms").from_month.apply(list)
    for rooms in range(12):
        want = [months[0], *([months[25], months[48]] if rooms < 6 else [])]
        assert len(found[rooms]) == len(want)
        assert all(abs((a - b).days) <= 62 for a, b in zip(found[rooms], want))
    assert got.listings.sum() == sum(r[3] for r in rows)


def test_stretches_cover_all_priced_listings(spark, sf001, odd):
    for data in (sf001, odd):
        got = valuation.price_breaks(spark, data).toPandas().sort_values(["zone", "rooms", "from_month"])
        listings = valuation.priced_listings(valuation.load(spark, data, "flat_ads"), valuation.load(spark, data, "localities"), ["rooms"])
        assert got.listings.sum() == listings.count() and (got.from_month <= got.to_month).all()
        first = ~got.duplicated(["zone", "rooms"])
        assert got.change[first].isna().all() and got.change[~first].notna().all()
