"""Venue turnover jobs against their reference SQL on regular and odd data."""

import pytest

from marketscope.plans import turnover
from tests.oracle import assert_job_matches


@pytest.mark.parametrize("name", ["curate_venue_history", "chain_expansion", "venue_survival", "nearby_competition"])
def test_matches_reference(spark, sf001, odd, name):
    for data in (sf001, odd):
        assert_job_matches(spark, getattr(turnover, name), name, data)


def test_competition_at_one_spot_and_across_the_date_line(spark):
    rows = [(1, "bar", 0.0, 180.0, 4.0), (2, "bar", 0.0, -179.999, None), (3, "bar", 0.0, 180.0, 2.0), (4, "cafe", 0.0, 179.999, 5.0),
            (5, "bar", 50.0, 10.0, 3.0)]
    venues = spark.createDataFrame(rows, "venue_id long, category string, lat double, lng double, rating double")
    found = {r.venue_id: r for r in turnover.competition(venues.selectExpr("*", "'d' as district")).collect()}
    assert [(found[i].neighbours, found[i].competitors) for i in range(1, 6)] == [(3, 2), (3, 2), (3, 2), (3, 0), (0, 0)]
    assert [found[i].competitor_rating for i in range(1, 6)] == [2.0, 3.0, 4.0, None, None]
    assert found[1].nearest_m == 0 and found[4].nearest_m is None and 111 < found[2].nearest_m < 112


def test_competition_keeps_venues_without_place_or_category(spark):
    rows = [(1, "bar", 50.0, 10.0, 4.0), (2, None, 50.0, 10.0, 3.0), (3, None, 50.0, 10.0, 2.0), (4, "bar", None, 10.0, 5.0),
            (5, "bar", 50.0, None, None)]
    venues = spark.createDataFrame(rows, "venue_id long, category string, lat double, lng double, rating double")
    found = {r.venue_id: tuple(r)[3:] for r in turnover.competition(venues.selectExpr("*", "'d' as district")).collect()}
    assert found == {i: (2 if i < 4 else 0, 0, None, None) for i in range(1, 6)}
