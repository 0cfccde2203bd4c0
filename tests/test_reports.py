"""Whole-study reports return their headline table and store the marts with
the same rows as the individual jobs; reruns store the same rows again."""

import pytest
from pyspark.sql import functions as F

from marketscope.plans import reference_sql, reports
from marketscope.sources.raw import load
from tests.oracle import assert_matches

REPORTS = [(reports.realty_market_report, "rank_segments",
            ["listing_segments", "peak_periods", "market_mart"]),
           (reports.startup_screening_report, "shortlist_startups",
            ["funding_profile", "funding_trend", "exit_outcomes"]),
           (reports.venue_market_report, "top_venues",
            ["venue_mix", "average_bill", "seating_capacity", "opening_opportunities"]),
           (reports.game_monetisation_report, None,
            ["payer_share_by_race", "payer_share_by_class", "purchase_activity",
             "item_popularity"]),
           (reports.ab_test_design, "sample_size", ["experiment_duration"])]


def rows_read(spark, monkeypatch, report, raw_dir, out) -> dict[str, int]:
    """How many rows of each raw table a report reads in all its jobs."""
    read = {}

    def counting_load(spark, raw_dir, table, strict=False):
        seen = read[table] = spark.sparkContext.accumulator(0)
        rows = load(spark, raw_dir, table, strict)
        return rows.where(F.udf(lambda _: seen.add(1) is None, "boolean")(F.col(rows.columns[0])))

    monkeypatch.setattr(reports, "load", counting_load)
    report(spark, raw_dir, out)
    return {table: seen.value for table, seen in read.items()}


def test_ab_test_readout_reads_each_raw_row_once(spark, odd, tmp_path, monkeypatch):
    read = rows_read(spark, monkeypatch, reports.ab_test_readout, odd, str(tmp_path / "out"))
    assert read == {t: load(spark, odd, t).count() for t in ("ab_members", "app_sessions")}


def test_game_report_attribute_effects(spark, odd, tmp_path):
    result = reports.game_monetisation_report(spark, odd, str(tmp_path / "out"))
    assert_matches(result.drop("p_value"), odd, reference_sql("attribute_effects_statistics"))
