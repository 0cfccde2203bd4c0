"""Fitted models and adjusted tests against direct computation with numpy."""

import numpy as np
import pandas as pd
import pytest

from marketscope.plans import experiments, game, realty, startups
from tests.oracle import assert_job_matches, duckdb_frame


def newton(x, y, penalty):
    """Coefficients and intercept of a penalised logistic regression."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([2 * penalty] * (x.shape[1] - 1) + [0])
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w[:-1], w[-1]


@pytest.mark.parametrize("module, name", [(realty, "time_to_close_curve"), (game, "item_affinity")])
def test_matches_reference(spark, sf001, odd, module, name):
    for data in (sf001, odd):
        assert_job_matches(spark, getattr(module, name), name, data)


def test_payer_drivers(spark, sf001):
    found = game.payer_drivers(spark, sf001).toPandas()
    players = game.load(spark, sf001, "gamers").withColumn("age_band", game.age_band(game.F.col("birth_date"))).toPandas()
    attributes = [*game.ATTRIBUTES, "age_band"]
    flags = pd.get_dummies(players[attributes].fillna("none"), prefix_sep="=").astype(float)
    w, intercept = newton(flags.to_numpy(), players["payer"].to_numpy(), game.DRIVER_PENALTY)
    assert len(found) == flags.shape[1]
    for row in found.itertuples():
        changed = flags.copy()
        changed[[c for c in flags if c.startswith(f"{row.attribute}=")]] = 0.0
        changed[f"{row.attribute}={row.value or 'none'}"] = 1.0
        expected = (1 / (1 + np.exp(-changed.to_numpy() @ w - intercept))).mean()
        assert row.adjusted_share == pytest.approx(expected, rel=1e-5)
        assert row.relative == pytest.approx(expected / players["payer"].mean(), rel=1e-5)


def test_startup_exit_outlook(spark, sf001):
    found = startups.startup_exit_outlook(spark, sf001).toPandas().set_index("company_id").sort_index()
    sql = """
    SELECT c.company_id, coalesce(category_code, 'none') AS category, status, ln(1 + sum(raised_amount)) AS raised, count(*)::DOUBLE AS rounds,
           (DATE '{0}' - max(funded_at))::DOUBLE AS days,
           (company_id IN (SELECT acquired_company_id FROM company_deals WHERE acquired_at BETWEEN '2010-01-01' AND '2013-12-31'))::INT AS sold
    FROM companies c JOIN (SELECT DISTINCT * FROM company_rounds WHERE funded_at < '{0}') r USING (company_id)
    WHERE (closed_at IS NULL OR closed_at >= '{0}')
      AND company_id NOT IN (SELECT acquired_company_id FROM company_deals WHERE acquired_at IS NULL OR acquired_at < '{0}')
    GROUP BY ALL"""
    past, now = (duckdb_frame(sf001, sql.format(day)) for day in startups.OUTLOOK_DAYS)
    now = now[now["status"] == "operating"].set_index("company_id").sort_index()
    features = lambda rows: pd.get_dummies(rows[["raised", "rounds", "days", "category"]], columns=["category"]).astype(float)
    x = features(past)
    x = x.loc[:, x.std() > 0]
    w, intercept = newton((x / x.std()).to_numpy(), past["sold"].to_numpy(), startups.OUTLOOK_PENALTY)
    scored = features(now).reindex(columns=x.columns, fill_value=0.0) / x.std()
    assert list(found.index) == list(now.index) and 0 < past["sold"].mean() < 1
    np.testing.assert_allclose(found["p_sale"], 1 / (1 + np.exp(-scored.to_numpy() @ w - intercept)), rtol=1e-5)


def test_history_adjusted_means(spark, sf001):
    found = experiments.history_adjusted_means(spark, sf001).toPandas().set_index("test_name")
    units = experiments.unit_metrics(spark, sf001).where("sessions > 0").toPandas()
    sessions = duckdb_frame(sf001, """SELECT user_id, session_date, page_counter FROM app_sessions
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1""")
    both = units[["test_name", "user_id", "assigned_on"]].merge(sessions, on="user_id")
    both = both[pd.to_datetime(both["session_date"]) < pd.to_datetime(both["assigned_on"])]
    units = units.merge(both.groupby(["test_name", "user_id"])["page_counter"].mean().rename("x").reset_index(), how="left")
    for name, rows in units.groupby("test_name"):
        known = rows.dropna(subset="x")
        theta = np.cov(known["x"], known["pages_per_session"])[0, 1] / known["x"].var()
        adjusted = rows["pages_per_session"] - (theta * (rows["x"] - known["x"].mean())).fillna(0)
        a, b = (adjusted[rows["test_group"] == arm] for arm in "AB")
        got = found.loc[name]
        assert (got.with_history, got.n_a, got.n_b) == (len(known), len(a), len(b))
        expected = [theta, b.mean() - a.mean(), (b.mean() - a.mean()) / (a.var() / len(a) + b.var() / len(b)) ** 0.5,
                    adjusted.var() / rows["pages_per_session"].var()]
        np.testing.assert_allclose([got.theta, got["diff"], got.t, got.variance_ratio], expected, rtol=1e-6)
