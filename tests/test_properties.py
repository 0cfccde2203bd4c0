"""Properties the jobs must keep whatever the data: shares sum to one,
results do not depend on partitioning, sample sizes fall as effects grow."""

import pytest
from pyspark.sql import functions as F

from marketscope.plans import experiments, realty, venues
from marketscope.sources import raw


def test_shares_sum_to_one(spark, odd):
    mix = venues.venue_mix(spark, odd)
    per_district = mix.groupBy("district").agg(F.sum("share_of_district").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in per_district)
    assert mix.agg(F.sum("share_of_city")).first()[0] == pytest.approx(1.0)
    bands = realty.time_on_market_bands(spark, odd)
    per_zone = bands.groupBy("zone").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in per_zone)


def test_result_does_not_depend_on_partitioning(spark, odd, monkeypatch):
    before = sorted(map(tuple, realty.listing_segments(spark, odd).collect()), key=str)
    original = raw.read_raw_table

    def scattered(*args, **kwargs):
        return original(*args, **kwargs).repartition(13)

    monkeypatch.setattr(raw, "read_raw_table", scattered)
    after = sorted(map(tuple, realty.listing_segments(spark, odd).collect()), key=str)
    assert len(before) == len(after)
    for b, a in zip(before, after):
        assert b[:3] == a[:3] and all(x == pytest.approx(y) for x, y in zip(b[3:], a[3:])
                                      if x is not None)


def test_sample_size_falls_as_effect_grows(spark):
    df = spark.createDataFrame([(0.3, 2.0)], "p0 double, sd double")
    sizes = [df.select(experiments.n_for_proportion(F.col("p0"), d)).first()[0]
             for d in (0.01, 0.02, 0.05, 0.1)]
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) == 4
    means = [df.select(experiments.n_for_mean(F.col("sd"), d)).first()[0] for d in (0.1, 0.5, 1.0)]
    assert means == sorted(means, reverse=True)
