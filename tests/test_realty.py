"""Listing jobs against their reference SQL on regular and odd data."""

import pytest

from marketscope.plans import realty

JOBS = ["listing_segments", "rank_segments", "time_on_market_bands", "locality_canonical",
        "compare_localities", "seller_seasonality", "buyer_seasonality", "peak_periods",
        "listing_price_revisions", "floor_position_prices", "center_distance_bands",
        "listing_quality_report", "segment_price_trend", "amenity_prices",
        "weekday_prices"]


def test_market_mart_is_stored_partitioned(spark, sf001, tmp_path):
    from tests.oracle import assert_matches
    from marketscope.plans import reference_sql
    out = str(tmp_path / "mart")
    stored = realty.market_mart(spark, sf001, out)
    assert_matches(stored, sf001, reference_sql("market_mart"))
    version = next(p for p in (tmp_path / "mart").iterdir() if p.is_dir())
    levels = sorted(p.name for p in version.iterdir() if p.name.startswith("level="))
    assert levels == [f"level={i}" for i in range(8)]


def test_curate_flat_ads_splits_quarantine(spark, odd, tmp_path):
    from tests.oracle import assert_matches
    from marketscope.plans import reference_sql
    from marketscope.sources.store import read_version
    out = str(tmp_path / "curated")
    result = realty.curate_flat_ads(spark, odd, out)
    assert_matches(result, odd, reference_sql("curate_flat_ads"))
    quarantine = read_version(spark, f"{out}/listings_quarantine")
    assert quarantine.where("valid").count() == 0
    assert quarantine.count() > 0


def test_feature_levels_at_edges(spark):
    rows = [(0, 0, 9_999.0, True, False, False),
            (1, 3, 10_000.0, False, True, True),     # both studio and open plan: studio
            (2, None, 30_000.0, None, False, True),
            (None, 1, None, None, False, False)]
    df = spark.createDataFrame(rows, "balcony int, parks_around3000 int, airports_nearest double, "
                                     "is_apartment boolean, studio boolean, open_plan boolean")
    levels = realty.feature_levels()
    got = [tuple(r) for r in df.select(*[lv.alias(name) for name, lv in levels]).collect()]
    assert [name for name, _ in levels] == ["balcony", "parks_within_3km", "airport_distance",
                                            "apartment_status", "layout"]
    assert got == [("none", "none", "under 10 km", "apartment", "standard"),
                   ("one", "one or more", "10-20 km", "flat", "studio"),
                   ("two or more", "unknown", "30+ km", "unknown", "open plan"),
                   ("unknown", "one or more", "unknown", "unknown", "standard")]
