"""What flats are worth: asking prices against those of comparable listings, and when price levels shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.breaks import level_breaks
from marketscope.functions.columns import join_on_keys
from marketscope.operators.explore import trim_outliers
from marketscope.operators.quantiles import median_of
from marketscope.operators.regression import fitted_values
from marketscope.plans.realty import SEASON_YEARS, SEGMENT, canonical_localities, current_listings
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version


def priced_listings(flat_ads: DataFrame, localities: DataFrame, columns: list[str]) -> DataFrame:
    """Current listings with a price and area, without each zone's extreme prices per m²."""
    kept = trim_outliers(current_listings(flat_ads, localities, columns), "ppm", ["zone"])
    return kept.where((F.col("last_price") > 0) & (F.col("total_area") > 0)).drop("lo", "hi")


def comparison_rows(flat_ads: DataFrame, localities: DataFrame) -> DataFrame:
    """What the prices of listings are compared by: area, place, rooms, year and floor."""
    places = canonical_localities(localities).select("locality_id", "canonical_id")
    floor_type = (F.when(F.col("floors_total").isNull() | (F.col("floor") > F.col("floors_total")), None)
                  .when(F.col("floor") == 1, "first").when(F.col("floor") == F.col("floors_total"), "last").otherwise("other"))
    return (priced_listings(flat_ads, localities, ["rooms", "floor", "floors_total"])
            .join(places, "locality_id", "left")
            .select("ad_id", "canonical_id", "rooms", "last_price", "total_area", "closed",
                    F.log(F.col("last_price") / F.col("total_area")).alias("log_ppm"), F.log("total_area").alias("log_area"),
                    F.year("first_day_exposition").alias("year"), floor_type.alias("floor_type")))


def valuations(listings: DataFrame) -> DataFrame:
    """Every open listing's expected price, from a regression of the price per m² over all
    ``listings``, and how many others share its place and rooms."""
    fitted = fitted_values(listings, "log_ppm", "log_area", ["rooms", "year", "floor_type"], "canonical_id")
    similar = listings.groupBy("canonical_id", "rooms").agg((F.count(F.lit(1)) - 1).alias("comparables"))
    expected = F.exp("fitted") * F.col("total_area")
    return join_on_keys(fitted.where(~F.col("closed")), similar, ["canonical_id", "rooms"]).select(
        "ad_id", "canonical_id", "rooms", "last_price", expected.alias("expected_price"),
        (F.col("last_price") / expected).alias("price_ratio"), "comparables")


def listing_valuation(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Value all open listings, store the valuations in place of the last ones and return them."""
    out_dir = out_dir or work_dir(spark, "listing_valuation", raw_dir)
    listings = comparison_rows(load(spark, raw_dir, "flat_ads"), load(spark, raw_dir, "localities")).persist()
    try:
        return read_path(spark, write_version(valuations(listings), out_dir))
    finally:
        listings.unpersist()


def segment_breaks(monthly: DataFrame) -> DataFrame:
    """Stretches of steady prices per segment of ``monthly`` (zone, rooms, month, listings, ppm), apart from the season."""
    def stretches(segment: pd.DataFrame) -> pd.DataFrame:
        segment = segment.sort_values("month").reset_index(drop=True)
        price, month = np.log(segment.ppm), pd.to_datetime(segment.month)
        whole = month.dt.year.between(*SEASON_YEARS)
        season = (price - price.groupby(month.dt.year).transform("mean"))[whole].groupby(month.dt.month[whole]).mean()
        price = (price - month.dt.month.map(season).fillna(0.0)).to_numpy(float)
        weights = segment.listings.to_numpy(float)
        starts = level_breaks(price, weights)
        ends = [*starts[1:], len(segment)]
        levels = np.exp([np.average(price[s:e], weights=weights[s:e]) for s, e in zip(starts, ends)])
        return pd.DataFrame({"zone": segment.zone.iloc[0], "rooms": segment.rooms.iloc[0],
                             "from_month": [segment.month[s] for s in starts], "to_month": [segment.month[e - 1] for e in ends],
                             "listings": [segment.listings[s:e].sum() for s, e in zip(starts, ends)], "level": levels,
                             "change": [None, *(levels[1:] / levels[:-1] - 1)]})

    return monthly.groupBy(*SEGMENT).applyInPandas(
        stretches, "zone string, rooms int, from_month date, to_month date, listings bigint, level double, change double")


def price_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months in which the price level of a housing segment shifted for good."""
    listings = priced_listings(load(spark, raw_dir, "flat_ads"), load(spark, raw_dir, "localities"), ["rooms"]).withColumn(
        "month", F.trunc("first_day_exposition", "month"))
    by = [*SEGMENT, "month"]
    counts = listings.groupBy(*by).agg(F.count(F.lit(1)).alias("listings"))
    return segment_breaks(join_on_keys(counts, median_of(listings, by, "ppm", "ppm"), by))
