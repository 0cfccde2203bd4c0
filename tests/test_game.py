"""Game jobs against their reference SQL; p-values against direct formulas."""

import pytest

from marketscope.functions.stats import chi2_sf
from marketscope.plans import game, reference_sql
from marketscope.plans.game import chi_square_effects
from tests.oracle import assert_matches

JOBS = ["payer_share_by_race", "payer_share_by_class", "payer_share_by_profile",
        "purchase_activity", "purchase_frequency", "item_popularity", "daily_purchases",
        "spend_concentration", "cohort_spend", "purchase_hours"]


def test_attribute_effects(spark, sf001, odd):
    for data in (sf001, odd):
        got = game.attribute_effects(spark, data)
        assert_matches(got.drop("p_value"), data, reference_sql("attribute_effects_statistics"))
        for row in got.collect():
            assert row["p_value"] == pytest.approx(chi2_sf(row["chi2"], row["dof"]), abs=1e-12)


def test_chi_square_known_answer(spark):
    rows = [("a", 1)] * 30 + [("a", 0)] * 10 + [("b", 1)] * 10 + [("b", 0)] * 30
    df = spark.createDataFrame(rows, "x string, payer int")
    r = chi_square_effects(df, ["x"], "payer").collect()[0]
    assert r["chi2"] == pytest.approx(20.0)
    assert r["cramers_v"] == pytest.approx(0.5)
    assert r["dof"] == 1


def test_single_level_attribute_has_null_v(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), (None, 1)], "x string, payer int")
    r = chi_square_effects(df, ["x"], "payer").collect()[0]
    assert r["levels"] == 1 and r["n"] == 2 and r["cramers_v"] is None and r["p_value"] is None


def test_curate_game_purchases(spark, odd, tmp_path):
    from marketscope.sources.store import read_version
    out = str(tmp_path / "purchases")
    assert_matches(game.curate_game_purchases(spark, odd, out), odd,
                   reference_sql("curate_game_purchases"))
    assert read_version(spark, f"{out}/quarantine_unknown_players").count() > 0
    neg = read_version(spark, f"{out}/quarantine_negative_amounts")
    assert neg.where("amount >= 0").count() == 0


def test_cohort_spending_by_hand(spark):
    import datetime as dt
    ts = dt.datetime
    gamers = spark.createDataFrame(
        [(1, ts(2024, 1, 10, 10)), (2, ts(2024, 1, 31, 23)), (3, ts(2024, 3, 15)),
         (4, ts(2024, 2, 1))], "player_id long, registered_at timestamp")
    rows = [(10, 1, ts(2024, 1, 10, 9), 5.0),      # day 0, before the registration hour
            (11, 1, ts(2024, 2, 8, 23), 10.0),     # day 29: inside 30 days
            (11, 1, ts(2024, 2, 8, 23), 10.0),     # repeated delivery
            (12, 1, ts(2024, 2, 9), 20.0),         # day 30: 60 and 90 days only
            (13, 1, ts(2024, 1, 5), 100.0),        # before registration
            (14, 1, ts(2024, 1, 11), 0.0),         # free
            (15, 1, ts(2024, 1, 12), -3.0),        # negative
            (16, 3, ts(2024, 3, 15), 7.0),         # cohort too young for any horizon
            (17, 4, ts(2024, 3, 31, 8), 4.0),      # day 59
            (18, 99, ts(2024, 3, 31, 12), 1.0)]    # unknown player; data ends this day
    purchases = game.distinct_purchases(spark.createDataFrame(
        [(t, p, at, at, 1, a) for t, p, at, a in rows],
        "transaction_id long, player_id long, purchased_at timestamp, received_at timestamp, "
        "item_code int, amount double"))
    got = {r["cohort_month"]: r.asDict() for r in game.cohort_spending(gamers, purchases).collect()}
    jan, feb, mar = (got[dt.date(2024, m, 1)] for m in (1, 2, 3))
    assert (jan["players"], jan["players_30d"], jan["buyers_30d"], jan["spent_30d"]) == (2, 2, 1, 15.0)
    assert jan["spend_per_player_30d"] == 7.5
    assert (jan["players_60d"], jan["buyers_60d"], jan["spent_60d"]) == (2, 1, 35.0)
    assert (jan["players_90d"], jan["buyers_90d"], jan["spent_90d"]) == (0, 0, None)
    assert jan["spend_per_player_90d"] is None
    assert (feb["players_30d"], feb["buyers_30d"], feb["spent_30d"]) == (1, 0, 0.0)
    assert (feb["players_60d"], feb["buyers_60d"], feb["spent_60d"]) == (1, 1, 4.0)
    assert feb["players_90d"] == 0
    assert (mar["players"], mar["players_30d"], mar["spent_30d"]) == (1, 0, None)


def test_delays_do_not_depend_on_the_session_time_zone(spark):
    from marketscope.functions.columns import seconds_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = "select timestamp_ntz'2024-03-31 01:30:00' a, timestamp_ntz'2024-03-31 03:30:00.5' b"
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert float(spark.sql(rows).select(seconds_between("a", "b")).first()[0]) == 7200.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_decomposed_letters_match_composed_ones(spark):
    from marketscope.functions.text import norm_place

    pair = spark.createDataFrame([("Зеленый и\u0306",), ("зелёный й",)], "name string")
    assert pair.select(norm_place(pair["name"])).distinct().count() == 1
