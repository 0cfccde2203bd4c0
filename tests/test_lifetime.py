"""Expected purchases against simulated players and the model's published formula."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketscope.operators import lifetime
from marketscope.plans import game


def simulate(parameters, n, seed, ahead=90.0):
    """Histories of simulated customers, and their purchases within ``ahead`` after the end."""
    rng = np.random.default_rng(seed)
    r, alpha, a, b = parameters
    rows = []
    for rate, leave, end in zip(rng.gamma(r, 1 / alpha, n), rng.beta(a, b, n), rng.uniform(30, 365, n)):
        times, t = [], 0.0
        while True:
            t += rng.exponential(1 / rate) if rate > 0 else math.inf
            if t > end + ahead:
                break
            times.append(t)
            if rng.random() < leave:
                break
        seen = [t for t in times if t <= end]
        rows.append((len(seen), seen[-1] if seen else 0.0, float(end), len(times) - len(seen)))
    return rows


def test_parameters_and_forecasts_of_simulated_players(spark):
    truth = (0.8, 12.0, 0.9, 3.0)
    df = spark.createDataFrame(simulate(truth, 30_000, 1), "repeats long, last double, end double, later long").persist()
    found = lifetime.fit_lifetimes(df, 1e-4)
    np.testing.assert_allclose(found, truth, rtol=0.15)
    rows = lifetime.expected_purchases(df, found, 90.0).toPandas()
    assert rows.expected.mean() == pytest.approx(rows.later.mean(), rel=0.05)
    heavy = rows[rows.repeats >= 5]
    assert heavy.expected.mean() == pytest.approx(heavy.later.mean(), rel=0.08)
    assert rows.p_active.between(0, 1).all() and (rows.p_active[rows.repeats == 0] == 1).all()


def test_slopes_are_those_of_the_likelihood():
    x, last, end = np.array([0., 1, 3, 40]), np.array([0., 5, 9, 80.5]), np.array([0., 30, 10, 81])
    logs = np.log([0.7, 9, 1.3, 2])
    slopes = lifetime.log_likelihood(logs, x, last, end)[1:]
    for i, step in enumerate(np.eye(4) * 1e-5):
        up, down = (lifetime.log_likelihood(logs + s, x, last, end)[0] for s in (step, -step))
        assert slopes[i] == pytest.approx((up - down) / 2e-5, rel=1e-6)


def published_forecast(parameters, x, last, end, ahead):
    """Equation 10 of the model's paper, with the hypergeometric function summed term by term."""
    r, alpha, a, b = parameters
    z, term, total = ahead / (alpha + end + ahead), 1.0, 1.0
    for k in range(20_000):
        term *= (r + x + k) * (b + x + k) / (a + b + x - 1 + k) / (k + 1) * z
        total += term
    top = (a + b + x - 1) / (a - 1) * (1 - ((alpha + end) / (alpha + end + ahead)) ** (r + x) * total)
    return top / (1 + (a / (b + x - 1) * ((alpha + end) / (alpha + last)) ** (r + x) if x else 0))


@pytest.mark.parametrize("parameters", [(0.8, 12.0, 0.5, 3.0), (0.24, 4.4, 0.79, 2.4), (2.0, 3.0, 1.7, 0.9)])
def test_forecasts_equal_the_published_formula(parameters):
    x, last, end = np.array([0., 1, 4, 60, 0]), np.array([0., 5, 9, 80, 0]), np.array([20., 30, 10, 81, 0.])
    got = lifetime.still_active(parameters, x, last, end) * lifetime.purchases_if_active(parameters, x, end, 90.0)
    want = [published_forecast(parameters, *row, 90.0) for row in zip(x, last, end)]
    np.testing.assert_allclose(got, want, rtol=1e-8)


def test_values_are_stored_for_every_buyer(spark, sf001, odd, tmp_path):
    for data in (sf001, odd):
        got = game.player_value(spark, data, str(tmp_path / data[-3:])).toPandas().set_index("player_id")
        paid = game.distinct_purchases(game.load(spark, data, "game_purchases")).where("amount > 0").toPandas()
        by_player = paid.groupby("player_id", dropna=False).amount
        assert len(got) == len(by_player)
        np.testing.assert_allclose(got.purchases.sort_index(), by_player.size())
        np.testing.assert_allclose(got.mean_amount.sort_index(), by_player.mean())
        assert (got.expected_90 >= 0).all() and got.p_active.between(0, 1).all()
        np.testing.assert_allclose(got.expected_spend, got.expected_90 * got.mean_amount)


def test_no_purchases(spark):
    none = spark.createDataFrame([], "repeats long, last double, end double")
    assert np.array_equal(lifetime.fit_lifetimes(none, 1e-4), np.ones(4))
