"""Exploration and data-quality jobs against reference SQL, plus operator
properties on small hand-made tables."""

import pytest

from marketscope.operators import explore
from marketscope.plans import exploration, quality
from tests.oracle import assert_job_matches, duckdb_frame

JOBS = [(exploration, "profile_columns"), (exploration, "fill_missing"),
        (exploration, "trim_outliers"), (exploration, "histogram"),
        (exploration, "box_summary"), (exploration, "pivot_summary"),
        (exploration, "correlations"), (quality, "repeat_report"), (quality, "late_arrivals")]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_reference(spark, sf001, odd, module, name):
    for data in (sf001, odd):
        assert_job_matches(spark, getattr(module, name), name, data)


def test_approx_profile_within_five_percent(spark, odd):
    got = {r["column_name"]: r for r in quality.approx_profile(spark, odd).collect()}
    cols = list(got)
    exact = duckdb_frame(odd, "SELECT " + ", ".join(
        f"count(DISTINCT {c}) AS {c}" for c in cols) + " FROM app_sessions").iloc[0]
    for c in cols:
        true = int(exact[c])
        est = got[c]["approx_distinct"]
        assert abs(est - true) <= (1 if true < 20 else 0.05 * true), (c, est, true)


def test_histogram_known_answer(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    rows = explore.histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["listings"] for r in rows] == [2, 2, 2, 2, 3]


def test_histogram_constant_column_is_one_bin(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (None,)], "x double")
    rows = explore.histogram(df, "x", 20).collect()
    assert [(r["bin"], r["listings"]) for r in rows] == [(1, 2)]


def test_box_summary_known_answer(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)], "g int, x double")
    r = explore.box_summary(df, "x", ["g"]).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.75, 4.5, 6.25)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 7.0, 1)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)],
                               "a double, b double, c double")
    rows = {(r["col_a"], r["col_b"]): r for r in explore.correlations(df, ["a", "b", "c"]).collect()}
    assert rows[("a", "c")]["r"] is None
    assert rows[("a", "b")]["r"] == pytest.approx(0.9933992677987827)


def test_profile_of_empty_table_lists_every_column(spark):
    df = spark.createDataFrame([], "a int, b string")
    rows = {r["column_name"]: r for r in explore.profile(df).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"]["row_count"] == 0 and rows["a"]["min_value"] is None


def test_histogram_per_group(spark):
    rows = [("a", float(i)) for i in range(11)] + [("b", 3.0), ("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["bin"]): r["listings"] for r in explore.histogram(df, "x", 5, ["g"]).collect()}
    assert [got[("a", b)] for b in range(1, 6)] == [2, 2, 2, 2, 3]
    assert got[("b", 1)] == 2 and ("b", 2) not in got


def test_deduplicate_folds_case_and_spacing(spark):
    # Made-up venue rows for the test.
    rows = [(3, "Cafe  Luna", "x"), (1, " cafe luna", "x"), (2, "Bar", "x"), (4, "bar", "y")]
    df = spark.createDataFrame(rows, "id int, name string, district string")
    got = sorted(r["id"] for r in explore.deduplicate(df, ["name", "district"], ["id"],
                                                      normalize=["name"]).collect())
    assert got == [1, 2, 4]


def test_pivot_summary(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 2014, 2.0), (1, 2015, 4.0), (2, 2014, 6.0)],
                               "rooms int, y int, v double")
    got = {r["rooms"]: r for r in explore.pivot_summary(df, ["rooms"], "y", [2014, 2015],
                                                        F.avg("v")).collect()}
    assert got[1]["2014"] == 2.0 and got[2]["2015"] is None
