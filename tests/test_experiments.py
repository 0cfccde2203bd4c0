"""A/B-test jobs against reference SQL; p-values and power against the
formulas; statistical operators on known answers."""

import pytest
from pyspark.sql import functions as F

from marketscope.functions.stats import (chi2_sf, norm_cdf, norm_ppf, normal_two_sided_p,
                                         t_two_sided_p)
from marketscope.plans import experiments, reference_sql
from tests.oracle import assert_matches, duckdb_frame

JOBS = ["unit_metrics", "sample_size", "experiment_duration", "assign_arms", "metric_over_time",
        "test_overlap", "retention_cohorts", "daily_active_users", "heavy_users",
        "registration_funnel"]


def test_split_checks(spark, sf001, odd):
    for data in (sf001, odd):
        got = experiments.split_checks(spark, data)
        assert_matches(got.drop("p_value", "srm"), data, reference_sql("split_checks_statistics"))
        for r in got.collect():
            assert r["p_value"] == pytest.approx(chi2_sf(r["chi2"], 1), abs=1e-12)
            assert r["srm"] == (r["p_value"] < 0.01)


def test_segment_effects(spark, sf001, odd):
    for data in (sf001, odd):
        got = experiments.segment_effects(spark, data)
        assert_matches(got.drop("p_value", "significant", "significant_adjusted"), data,
                       reference_sql("segment_effects_statistics"))
        for r in got.collect():
            if r["z"] is None:  # an empty arm or no variation in the segment
                assert r["p_value"] is None and r["significant_adjusted"] is None
                continue
            assert r["p_value"] == pytest.approx(normal_two_sided_p(r["z"]), abs=1e-12)
            assert r["significant_adjusted"] == (r["p_value"] < 0.05 / r["segments"])


def test_compare_means(spark, sf001, odd):
    for data in (sf001, odd):
        got = experiments.compare_means(spark, data)
        assert_matches(got.drop("p_value", "significant"), data,
                       reference_sql("compare_means_statistics"))
        for r in got.collect():
            assert r["p_value"] == pytest.approx(t_two_sided_p(r["t"], r["dof"]), abs=1e-12)


def test_power_table(spark, sf001):
    got = experiments.power_table(spark, sf001)
    assert_matches(got.drop("power"), sf001, reference_sql("power_table_inputs"))
    za = norm_ppf(0.975)
    for r in got.collect():
        p0, d, n = r["p0"], r["effect"], r["n_per_arm"]
        p1, pm = p0 + d, p0 + d / 2
        if p1 > 1 or n == 0:
            assert r["power"] is None
            continue
        x = (d * n ** 0.5 - za * (2 * pm * (1 - pm)) ** 0.5) / (p0 * (1 - p0) + p1 * (1 - p1)) ** 0.5
        assert r["power"] == pytest.approx(norm_cdf(x), abs=1e-12)


def test_approx_daily_users_within_tolerance(spark, odd):
    got = {(r["session_date"], r["device"]): r
           for r in experiments.approx_daily_users(spark, odd).collect()}
    exact = duckdb_frame(odd, "SELECT session_date, device, count(DISTINCT user_id) AS u, "
                              "count(DISTINCT session_id) AS s FROM app_sessions GROUP BY ALL")
    assert len(got) == len(exact)
    for row in exact.itertuples():
        device = None if row.device is None or row.device != row.device else row.device
        g = got[(row.session_date.date(), device)]
        assert g["sessions"] == row.s
        assert abs(g["users"] - row.u) <= (1 if row.u < 20 else 0.05 * row.u)


def test_sample_size_known_answers(spark):
    df = spark.createDataFrame([(0.30, 10.0)], "p0 double, sd double")
    r = df.select(experiments.n_for_proportion(F.col("p0"), 0.03).alias("a"),
                  experiments.n_for_mean(F.col("sd"), 2.0).alias("b")).collect()[0]
    assert (r["a"], r["b"]) == (3763, 393)


def test_proportions_known_answer_and_arm_swap(spark):
    rows = ([("t", "A", True)] * 200 + [("t", "A", False)] * 800
            + [("t", "B", True)] * 250 + [("t", "B", False)] * 750)
    units = spark.createDataFrame(rows, "test_name string, test_group string, engaged boolean")
    r = experiments.proportions_test(units).collect()[0]
    assert r["z"] == pytest.approx(2.677398, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.007420, abs=1e-6)
    assert (r["ci_low"], r["ci_high"]) == (pytest.approx(0.013464, abs=1e-6),
                                          pytest.approx(0.086536, abs=1e-6))
    swapped = units.withColumn("test_group", F.when(F.col("test_group") == "A", "B").otherwise("A"))
    s = experiments.proportions_test(swapped).collect()[0]
    assert s["z"] == pytest.approx(-r["z"]) and s["lift_abs"] == pytest.approx(-r["lift_abs"])


def test_welch_known_answer_and_small_arm(spark):
    rows = [("t", "A", float(v), 1) for v in (1, 2, 3, 4, 5)] + \
           [("t", "B", float(v), 1) for v in (2, 4, 6, 8, 10)] + [("u", "A", 1.0, 1), ("u", "B", 2.0, 1)]
    units = spark.createDataFrame(rows, "test_name string, test_group string, "
                                        "pages_per_session double, sessions int")
    got = {r["test_name"]: r for r in experiments.welch_test(units).collect()}
    assert got["t"]["t"] == pytest.approx(1.897367, abs=1e-6)
    assert got["t"]["dof"] == pytest.approx(5.882353, abs=1e-6)
    assert got["t"]["p_value"] == pytest.approx(0.107531, abs=1e-6)
    assert got["u"]["t"] is None and got["u"]["p_value"] is None


def test_arm_assignment_is_layout_independent(spark, sf001):
    a = experiments.assign_arms(spark, sf001)
    b = experiments.assign_arms(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrolment_with_nulls_and_repeats(spark):
    day = "2025-10-21 10:00:00"
    rows = [(1, "t", "A", day), (1, "t", "A", day), (1, "u", "B", None), (2, "t", "A", day), (2, "t", "B", day),
            (None, "t", "A", day), (None, "u", "A", day), (None, "u", "B", day), (3, None, "A", day), (3, "t", "B", day),
            (4, "v", None, day), (5, "t", "A", day), (5, "t", None, day)]
    raw = spark.createDataFrame(rows, "user_id long, test_name string, test_group string, at string").select(
        "user_id", "test_name", "test_group", F.col("at").cast("timestamp_ntz").alias("assigned_at"))
    found = experiments.clean_members(raw).select("user_id", "test_name", "test_group", "in_other_test").collect()
    assert {tuple(r) for r in found} == {(1, "t", "A", True), (1, "u", "B", True), (3, None, "A", False),
                                         (3, "t", "B", False), (5, "t", "A", False)}
    assert len(found) == 5
    both = experiments.users_in_both_arms(raw).collect()
    assert sorted(tuple(r) for r in both if r["user_id"]) == [(2, "t")]
    assert [r["test_name"] for r in both if r["user_id"] is None] == ["u"]
    checks = experiments.split_check(raw).select("test_name", "both_arms", "n_a", "n_b", "in_other_test").collect()
    assert {tuple(r) for r in checks} == {("t", 1, 2, 1, 1), ("u", 1, 0, 1, 1), ("v", 0, 0, 0, 0), (None, 0, 0, 0, 0)}


def test_usage_of_members_without_assignment_time(spark):
    members = spark.createDataFrame([(1, "t", "A", None), (2, "t", "A", "2025-10-22 09:00:00"), (3, "t", "A", "2025-10-18 09:00:00")],
                                    "user_id long, test_name string, test_group string, at string").select(
        "user_id", "test_name", "test_group", F.col("at").cast("timestamp_ntz").alias("assigned_at"))
    sessions = spark.createDataFrame(
        [(10 * user + i, user, f"2025-{day}") for user in (1, 2, 3) for i, day in enumerate(["10-19", "10-21", "10-23", "12-01"])],
        "session_id long, user_id long, day string").select(
        "session_id", "user_id", F.col("day").cast("date").alias("session_date"),
        F.col("day").cast("timestamp_ntz").alias("session_start_ts"), F.lit("r").alias("region"), F.lit("d").alias("device"),
        F.lit(2).alias("page_counter"), F.lit(0).alias("registration_flag"))
    units = {r["user_id"]: r["sessions"] for r in experiments.units(members, sessions).collect()}
    assert units == {1: 0, 2: 1, 3: 3}
    curve = experiments.daily_curves(members, sessions).where("sessions > 0").collect()
    assert {str(r["session_date"]): r["sessions"] for r in curve} == {"2025-10-21": 2, "2025-10-23": 3}


def some_sessions(spark):
    """Sessions with nulls, a repeated delivery and users seen only before or only in the test."""
    rows = [("a", "u1", "2025-09-01", "EU", 5, 1), ("b", "u1", "2025-09-02", "US", 2, 1), ("b", "u1", "2025-09-02", "US", 3, 2),
            ("c", "u1", "2025-10-25", "US", 9, 1), ("d", "u2", "2025-10-22", "EU", 9, 1), ("e", None, "2025-09-03", "EU", 4, 1),
            ("f", "u3", "2025-09-03", None, None, 1), ("g", "u4", "2025-09-04", "EU", None, 1), ("h", "u4", "2025-09-04", "US", 1, 1),
            ("i", None, "2025-10-21", "EU", 1, 1), ("j", "u5", None, "EU", 7, 1), ("k", "u6", "2025-01-01", "EU", 7, 1)]
    return spark.createDataFrame(rows, "session_id string, user_id string, day string, region string, page_counter int, hour int").select(
        "session_id", "user_id", F.col("day").cast("date").alias("session_date"), "region", "page_counter",
        F.col("day").cast("timestamp_ntz").alias("session_start_ts"), F.lit("PC").alias("device"),
        F.make_timestamp_ntz(F.lit(2025), F.lit(12), F.lit(1), "hour", F.lit(0), F.lit(0)).alias("loaded_at"))


def test_history_of_users_with_nulls(spark):
    found = experiments.history_users(experiments.latest_sessions(some_sessions(spark))).collect()
    assert sorted(tuple(r) for r in found) == [("u1", "EU", True, 4.0), ("u3", None, None, None), ("u4", "EU", False, 0.5)]


def leaves(df) -> list[str]:
    """The tables a query reads, kept ones included, once for each time they are read."""
    found = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [found.apply(i).nodeName() for i in range(found.size())]


def test_sample_size_reads_sessions_once(spark, sf001):
    assert len(leaves(experiments.sample_size(spark, sf001))) == 1


def test_experiment_duration_scans_sessions_once(spark, sf001):
    plan = experiments.experiment_duration(spark, sf001)._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    final = plan.toString().partition("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_fill_days_by_hand(spark):
    sizes = spark.createDataFrame([("EU", 1), ("US", 1), (None, 1), ("MENA", None)], "region string, n_prop long")
    rows = [("EU", "2025-10-20"), ("EU", "2025-10-23"), ("EU", "2025-11-30"), ("EU", "2025-12-01"), ("US", "2025-10-20"),
            (None, "2025-10-21"), (None, "2025-10-21"), ("MENA", "2025-10-21"), ("ASIA", "2025-10-21")]
    sessions = spark.createDataFrame([(f"s{i}", f"u{i}", *row) for i, row in enumerate(rows)],
                                     "session_id string, user_id string, region string, day string").select(
        "session_id", "user_id", "region", F.col("day").cast("date").alias("session_date"), F.lit("PC").alias("device"),
        F.col("day").cast("timestamp_ntz").alias("session_start_ts"), F.lit(1).alias("page_counter"))
    found = {tuple(r) for r in experiments.fill_days(sessions, sizes).collect()}
    assert found == {("EU", 1, 3, 4), ("US", 1, 1, None), (None, 1, 2, 2), ("MENA", None, 1, None)}


def test_marts_share_kept_user_histories(spark):
    sessions = experiments.latest_sessions(some_sessions(spark), experiments.HISTORY_COLUMNS, whole=True)
    sizes = spark.createDataFrame([("EU", 1)], "region string, n_prop long")
    users = experiments.user_histories(sessions).persist()
    try:
        assert leaves(experiments.sizes(sessions)) == ["InMemoryRelation"]
        assert leaves(experiments.fill_days(sessions, sizes)).count("InMemoryRelation") == 1
    finally:
        users.unpersist()


def test_funnel_by_hand(spark):
    import datetime as dt
    d = dt.date
    # (session_id, user_id, session_date, install_date, registration_flag)
    rows = [(1, 1, d(2025, 3, 3), d(2025, 3, 3), 0),
            (2, 1, d(2025, 3, 5), d(2025, 3, 3), 1),     # day 2: within 3 and 7 days
            (3, 2, d(2025, 3, 4), d(2025, 3, 4), 1),     # day 0
            (4, 3, d(2025, 3, 6), d(2025, 3, 6), 0),     # never registers
            (5, 3, d(2025, 3, 1), d(2025, 3, 6), 1),     # flag before install: ignored
            (6, 4, d(2025, 3, 14), d(2025, 3, 14), 1)]   # too late for 3 and 7 days
    sessions = spark.createDataFrame(
        [(sid, uid, day, inst, flag, "north", "phone", 3,
          dt.datetime(day.year, day.month, day.day, 8)) for sid, uid, day, inst, flag in rows],
        "session_id long, user_id long, session_date date, install_date date, "
        "registration_flag int, region string, device string, page_counter int, "
        "session_start_ts timestamp")
    got = {r["install_week"]: r.asDict() for r in experiments.funnel(sessions).collect()}
    first, second = got[d(2025, 3, 3)], got[d(2025, 3, 10)]
    assert (first["users"], first["users_1d"], first["registered_1d"]) == (3, 3, 1)
    assert (first["users_3d"], first["registered_3d"]) == (3, 2)
    assert (first["users_7d"], first["registered_7d"]) == (3, 2)
    assert (second["users"], second["users_1d"], second["registered_1d"]) == (1, 1, 1)
    assert (second["users_3d"], second["registered_3d"], second["registration_rate_3d"]) == (0, 0, None)


def test_superiority_agrees_with_the_two_sided_tests(spark, sf001, odd):
    for data in (sf001, odd):
        got = {(r["test_name"], r["metric"]): r for r in experiments.superiority_tests(spark, data).collect()}
        for metric, rows, value, diff in (("engaged", experiments.compare_proportions(spark, data), "z", "lift_abs"),
                                          ("pages_per_session", experiments.compare_means(spark, data), "t", "diff")):
            for r in rows.collect():
                g = got[r["test_name"], metric]
                assert (g["n_a"], g["n_b"]) == (r["n_a"], r["n_b"])
                assert g["diff"] == pytest.approx(r[diff]) and g["statistic"] == pytest.approx(r[value])
                if r["p_value"] is not None:
                    assert 2 * min(g["p_value"], 1 - g["p_value"]) == pytest.approx(r["p_value"])
                    assert g["better"] == (g["p_value"] < 0.05)


def test_uneven_split_counts_every_user(spark, sf001, tmp_path):
    rows = experiments.uneven_split(spark, sf001, out_dir=str(tmp_path)).collect()
    users = duckdb_frame(sf001, "SELECT count(DISTINCT user_id) AS n FROM app_sessions")["n"][0]
    assert sum(r["n_a"] + r["n_b"] for r in rows) == users
    assert sum(r["n_b"] for r in rows) / users == pytest.approx(0.1, abs=0.02)
    for r in rows:
        assert r["planned_a"] == pytest.approx(0.9 * (r["n_a"] + r["n_b"]))
        assert r["p_value"] == pytest.approx(chi2_sf(r["chi2"], 1), abs=1e-12)
