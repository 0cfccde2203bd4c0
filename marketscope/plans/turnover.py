"""Venue turnover: when venues opened and closed, how chains grow, how long new
venues last and how much competition stands around each venue.

The directory of venues is exported once a quarter. A venue missing from an
export between two others was open all the same; one missing from the last
exports and from the current directory has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import ratio, with_totals
from marketscope.functions.text import norm_name
from marketscope.operators.calendar import year_spine
from marketscope.plans.venues import venue_duplicates
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version

HISTORY_COLUMNS = ("venue_id", "name", "category", "district", "chain", "first_seen", "last_seen",
                   "opening_known", "open_now", "closed_by", "missed", "names")
SURVIVAL_YEARS = (1, 2, 3)
EARTH_RADIUS_M = 6_371_000
WALKING_DISTANCE_M = 500


# ---------------------------------------------------------------- building blocks

def venue_histories(snapshots: DataFrame, eateries: DataFrame) -> DataFrame:
    """One row per venue of the snapshots, described as in its latest one."""
    # One date per export: the list stays short however many venues there are.
    exports = snapshots.agg(F.array_sort(F.collect_set("snapshot_on")).alias("exports"))
    venues = snapshots.withColumn("name", norm_name(F.col("name"))).groupBy("venue_id").agg(
        *[F.max_by(c, "snapshot_on").alias(c) for c in ("name", "category", "district", "chain")],
        F.min("snapshot_on").alias("first_seen"), F.max("snapshot_on").alias("last_seen"),
        F.size(F.collect_set("snapshot_on")).alias("seen"),
        F.size(F.collect_set("name")).cast("long").alias("names"))
    listed = eateries.select("venue_id", F.lit(True).alias("listed")).distinct()
    venues = with_totals(venues.join(listed, "venue_id", "left"), exports)
    first, last = (F.array_position("exports", F.col(c)) for c in ("first_seen", "last_seen"))
    open_now = F.col("listed").isNotNull() | (last == F.size("exports"))
    return venues.withColumns({
        "opening_known": first > 1, "open_now": open_now,
        "closed_by": F.when(~open_now, F.get("exports", last.cast("int"))),
        "missed": last - first + 1 - F.col("seen")}).select(*HISTORY_COLUMNS)


def chain_growth(histories: DataFrame) -> DataFrame:
    """Per chain and year: venues opened, closed and open at the year's end,
    and the districts entered."""
    venues = histories.where("chain = 1")
    last_year = histories.agg(F.year(F.max("last_seen")).alias("last_year"))
    spans = with_totals(venues.groupBy("name").agg(F.year(F.min("first_seen")).alias("first_year")), last_year)
    events = venues.select("name", F.inline(F.array(
        F.struct(F.year("first_seen").alias("year"), F.col("opening_known").cast("long").alias("opened"),
                 F.lit(0).cast("long").alias("closed"), F.lit(1).alias("change")),
        F.struct(F.year("closed_by").alias("year"), F.lit(0).cast("long").alias("opened"),
                 F.lit(1).cast("long").alias("closed"), F.lit(-1).alias("change")))))
    events = events.groupBy("name", "year").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "change")])
    entries = (venues.groupBy("name", "district")
               .agg(F.min("first_seen").alias("since"), F.min_by("opening_known", "first_seen").alias("known"))
               .where("known").groupBy("name", F.year("since").alias("year"))
               .agg(F.array_sort(F.collect_set("district")).alias("entered")))
    years = (year_spine(spans, ["name"], "first_year", "last_year", "year")
             .join(events, ["name", "year"], "left").join(entries, ["name", "year"], "left"))
    none = F.array().cast("array<string>")
    so_far = Window.partitionBy("name").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return years.select(
        "name", "year", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("opened", "closed")],
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("long").alias("venues_end"),
        F.size(F.coalesce("entered", none)).alias("new_districts"), F.coalesce("entered", none).alias("entered"))


def survival(histories: DataFrame) -> DataFrame:
    """Per category and chain flag: share of newly opened venues still open
    after whole years, among those opened long enough ago."""
    latest = histories.agg(F.max("last_seen").alias("latest"))
    venues = with_totals(histories.where("opening_known"), latest)
    shares = []
    for years in SURVIVAL_YEARS:
        anniversary = F.add_months("first_seen", 12 * years)
        old_enough = anniversary <= F.col("latest")
        still_open = F.col("closed_by").isNull() | (F.col("closed_by") > anniversary)
        shares.append(ratio(F.count_if(old_enough & still_open), F.count_if(old_enough)).alias(f"open_{years}y"))
    return venues.groupBy("category", "chain").agg(
        F.count("*").alias("opened"), F.count("closed_by").alias("closed"), *shares)


def competition(venues: DataFrame, radius: float = WALKING_DISTANCE_M) -> DataFrame:
    """Per venue: others within ``radius`` metres and those of its own category.

    Venues of one category at one spot are counted together first. Spots meet
    through cubes of ``radius`` edge in space: whatever lies within the radius
    is in the same or a neighbouring cube, at any latitude.
    """
    spot = ["lat", "lng", "category"]
    lat, lng = F.radians("lat"), F.radians("lng")
    cubes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    spots = venues.groupBy(*spot).agg(F.count("*").alias("n"), F.count("rating").alias("rated"),
                                      F.sum("rating").alias("stars")).withColumns(
        {axis: F.floor(place * EARTH_RADIUS_M / radius) for axis, place in cubes.items()})
    around = spots.select(*[F.col(c).alias(f"_{c}") for c in [*spot, "n", "rated", "stars"]], *cubes)
    for axis in cubes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    half_chord = (F.sin((F.radians("lat") - F.radians("_lat")) / 2) ** 2
                  + F.cos(F.radians("lat")) * F.cos(F.radians("_lat")) * F.sin((F.radians("lng") - F.radians("_lng")) / 2) ** 2)
    metres = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    rival = F.col("category") == F.col("_category")
    elsewhere = (F.col("lat") != F.col("_lat")) | (F.col("lng") != F.col("_lng"))
    near = (spots.select(*spot, "n", *cubes).join(around, list(cubes)).withColumn("metres", metres)
            .where(F.col("metres") <= radius).groupBy(*spot, "n").agg(
                (F.sum("_n") - 1).alias("neighbours"), (F.sum(F.when(rival, F.col("_n"))) - 1).alias("competitors"),
                F.min(F.when(rival & elsewhere, F.col("metres"))).alias("nearest"),
                F.sum(F.when(rival, F.col("_rated"))).alias("rated"), F.sum(F.when(rival, F.col("_stars"))).alias("stars")))
    own = F.coalesce("rating", F.lit(0.0))
    # Venues without a place or category have no competitors, but a row.
    near = near.withColumnsRenamed({c: f"_{c}" for c in spot})
    same_spot = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in spot]
    return venues.join(near, same_spot, "left").select(
        "venue_id", "category", "district",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("neighbours", "competitors")],
        F.when((F.col("n") > 1) & F.col("category").isNotNull(), 0.0).otherwise(F.col("nearest")).alias("nearest_m"),
        ratio(F.col("stars") - own, F.col("rated") - F.col("rating").isNotNull().cast("int")).alias("competitor_rating"))


# ---------------------------------------------------------------- jobs

def _histories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return venue_histories(load(spark, raw_dir, "eatery_snapshots"), load(spark, raw_dir, "eateries"))


def curate_venue_history(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one history per venue, with when it opened and closed."""
    path = write_version(_histories(spark, raw_dir), out_dir or work_dir(spark, "venue_history", raw_dir))
    return read_path(spark, path).select(*HISTORY_COLUMNS)


def chain_expansion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per chain and year: venues opened and closed and districts entered."""
    return chain_growth(_histories(spark, raw_dir))


def venue_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of newly opened venues still open after one, two and three years."""
    return survival(_histories(spark, raw_dir))


def nearby_competition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Competitors within walking distance of each venue and their rating;
    venues listed twice count once."""
    kept = venue_duplicates(spark, raw_dir).where("kept").select("venue_id")
    return competition(load(spark, raw_dir, "eateries").join(kept, "venue_id", "left_semi"))
