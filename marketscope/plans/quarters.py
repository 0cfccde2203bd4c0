"""Areas where food venues stand close together, whatever district they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.operators.components import linked_groups
from marketscope.plans.turnover import EARTH_RADIUS_M
from marketscope.plans.venues import venue_duplicates
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version

QUARTER_DISTANCE_M = 300
#: Venues, itself included, that make a venue central.
CENTRAL_VENUES = 5


def near_spots(spots: DataFrame, radius: float) -> DataFrame:
    """Pairs of ``spots`` (spot, lat, lng, n) at most ``radius`` metres apart, each with itself too.

    Spots meet through cubes of ``radius`` edge in space: whatever lies within the
    radius is in the same or a neighbouring cube, at any latitude.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    cubes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    spots = spots.withColumns({axis: F.floor(place * EARTH_RADIUS_M / radius) for axis, place in cubes.items()})
    around = spots.select(F.col("spot").alias("other"), F.col("lat").alias("lat2"), F.col("lng").alias("lng2"), F.col("n").alias("n2"), *cubes)
    for axis in cubes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half_chord = (F.sin((lat - F.radians("lat2")) / 2) ** 2
                  + F.cos(lat) * F.cos(F.radians("lat2")) * F.sin((lng - F.radians("lng2")) / 2) ** 2)
    metres = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    return spots.join(around, list(cubes)).withColumn("metres", metres).where(F.col("metres") <= radius).select(
        "spot", "other", "n2", "metres")


def quarters(venues: DataFrame) -> DataFrame:
    """Each venue's quarter: linked central venues, and others next to one of them.

    Venues at one spot count together first; a spot is named by its smallest venue_id.
    A venue without a place is in no quarter.
    """
    spots = venues.where("lat is not null and lng is not null").groupBy("lat", "lng").agg(
        F.min("venue_id").alias("spot"), F.count(F.lit(1)).alias("n"))
    spark = venues.sparkSession
    near = read_path(spark, write_version(near_spots(spots, QUARTER_DISTANCE_M), work_dir(spark, "near_spots")))
    central = near.groupBy("spot").agg(F.sum("n2").alias("around")).where(F.col("around") >= CENTRAL_VENUES).select("spot")
    to_central = near.join(central.withColumnRenamed("spot", "other"), "other")
    links = to_central.join(central, "spot", "left_semi").select(F.col("spot").alias("a"), F.col("other").alias("b"))
    groups = linked_groups(links).withColumnsRenamed({"id": "other", "component": "quarter_id"})
    # A central spot is its own nearest one.
    nearest = to_central.groupBy("spot").agg(F.min(F.struct("metres", "other")).alias("best")).select("spot", "best.other")
    placed = nearest.join(groups, "other").join(spots, "spot").select(
        "lat", "lng", (F.col("spot") == F.col("other")).alias("central"), "quarter_id")
    named = venues.select("venue_id", "district", "lat", "lng").join(placed, ["lat", "lng"], "left")
    sizes = named.where("quarter_id is not null").groupBy("quarter_id").agg(
        F.count(F.lit(1)).alias("quarter_venues"), F.array_sort(F.collect_set("district")).alias("districts"))
    return named.join(sizes, "quarter_id", "left").select(
        "venue_id", F.coalesce("central", F.lit(False)).alias("central"), "quarter_id", "quarter_venues", "districts")


def venue_quarters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dense areas of the city across district borders; venues listed twice count once."""
    kept = venue_duplicates(spark, raw_dir).where("kept").select("venue_id")
    return quarters(load(spark, raw_dir, "eateries").join(kept, "venue_id", "left_semi"))
