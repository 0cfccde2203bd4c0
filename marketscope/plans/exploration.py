"""Exploratory analysis of the listing archive: profiles, cleaning and the
tables behind histograms, box plots, heat maps and correlation matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.operators import explore
from marketscope.operators.snapshots import latest_per_key
from marketscope.plans.realty import current_listings
from marketscope.sources.raw import load

# Plausible ceiling heights in metres; values outside do not feed medians.
CEILING_RANGE = (2.0, 6.0)
HISTOGRAM_BINS = 20
PIVOT_YEARS = [2014, 2015, 2016, 2017, 2018, 2019]
CORRELATED = ["last_price", "total_area", "living_area", "kitchen_area", "rooms",
              "ceiling_height", "floor", "floors_total", "days_exposition",
              "city_centers_nearest"]


def profile_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per column of the raw listing table: rows, nulls, exact distinct values
    and numeric summaries, over all rows including repeats."""
    return explore.profile(load(spark, raw_dir, "flat_ads"))


def fill_missing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fill unknown ceiling heights with the median of plausible heights in
    the same zone and building height, flagging filled rows."""
    cur = current_listings(load(spark, raw_dir, "flat_ads"), load(spark, raw_dir, "localities"),
                           ["floors_total", "ceiling_height"])
    filled = explore.fill_missing(cur, "ceiling_height", ["zone", "floors_total"],
                                  "ceiling_filled", valid=CEILING_RANGE)
    return filled.select("ad_id", "zone", "floors_total", "ceiling_height",
                         "ceiling_filled", "filled")


def trim_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current listings whose price per m² lies within their zone's 1st to
    99th percentile."""
    cur = current_listings(load(spark, raw_dir, "flat_ads"), load(spark, raw_dir, "localities"))
    return explore.trim_outliers(cur, "ppm", ["zone"], 0.01, 0.99).select(
        "ad_id", "zone", "ppm", "lo", "hi")


def _current(spark: SparkSession, raw_dir: str, columns: list[str]) -> DataFrame:
    return latest_per_key(load(spark, raw_dir, "flat_ads"), "ad_id", "exported_at", columns)


def histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closed listings by days on market in 20 equal-width bins."""
    cur = _current(spark, raw_dir, ["days_exposition"])
    return explore.histogram(cur, "days_exposition", HISTOGRAM_BINS)


def box_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Box-plot figures of listing prices per room count."""
    cur = _current(spark, raw_dir, ["rooms", "last_price"])
    return explore.box_summary(cur, "last_price", ["rooms"])


def pivot_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median price per m² by room count and publication year (heat-map table)."""
    cur = (_current(spark, raw_dir, ["rooms", "last_price", "total_area",
                                     "first_day_exposition"])
           .withColumn("ppm", F.try_divide("last_price", "total_area"))
           .withColumn("pub_year", F.year("first_day_exposition")))
    return explore.pivot_medians(cur, ["rooms"], "pub_year", PIVOT_YEARS, "ppm", "y")


def correlations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric listing attributes."""
    return explore.correlations(_current(spark, raw_dir, CORRELATED), CORRELATED)
