"""Flats that were published again under a new id.

Nothing in the exports marks such listings, so how much it says that two of them
agree on a detail is learned from the listings themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.operators.chains import follow_links
from marketscope.operators.linkage import candidate_pairs, match_chances
from marketscope.operators.snapshots import first_per_key, latest_per_key
from marketscope.plans.realty import canonical_localities
from marketscope.sources.raw import load

#: Details of a flat that stay the same, with the difference that measuring again may make.
DETAILS = {"rooms": 0, "floor": 0, "floors_total": 0, "total_area": 0.5, "living_area": 0.5, "kitchen_area": 0.5,
           "ceiling_height": 0.05, "airports_nearest": 100, "city_centers_nearest": 100, "balcony": 0}
#: Listings are compared if they agree on all columns of one of these.
BLOCKS = {"position": ["place", "floor", "floors_total", "near_airport", "near_centre"],
          "areas": ["place", "floor", "floors_total", "total_area", "living_area", "kitchen_area"],
          "height": ["place", "floor", "rooms", "total_area", "ceiling_height"],
          "text": ["place", "rooms", "long_text"]}
#: Shorter descriptions are shared by chance.
LONG_TEXT = 200
#: A flat offered again later than this after its last listing ended was sold in between.
LONGEST_GAP_DAYS = 180
#: Listings of one flat may overlap for a week.
OVERLAP_DAYS = 7
CHANCE = 0.95
#: So many details, and this share of the known ones, must agree however telling each is.
AGREEING, AGREEING_SHARE = 6, 0.75


def listing_details(flat_ads: DataFrame, localities: DataFrame) -> DataFrame:
    """Per listing: details of the flat, when it was offered, and its first and last price."""
    now = latest_per_key(flat_ads, "ad_id", "exported_at",
                         ["locality_id", "first_day_exposition", "days_exposition", "last_price", "description", *DETAILS])
    first = first_per_key(flat_ads, "ad_id", "exported_at", ["last_price"]).select("ad_id", F.col("last_price").alias("first_price"))
    places = canonical_localities(localities).select("locality_id", F.col("canonical_id").alias("place"))
    ended = F.coalesce(F.date_add("first_day_exposition", F.floor("days_exposition").cast("int")), F.to_date("exported_at"))
    return now.join(first, "ad_id").join(places, "locality_id", "left").select(
        "ad_id", "place", F.col("first_day_exposition").alias("published"), ended.alias("ended"), "first_price", "last_price",
        F.round(F.col("airports_nearest") / 200).alias("near_airport"), F.round(F.col("city_centers_nearest") / 200).alias("near_centre"),
        F.when(F.length("description") >= LONG_TEXT, F.md5("description")).alias("long_text"),
        F.md5("description").alias("text"), *DETAILS)


def agreements(a: str, b: str) -> dict[str, Column]:
    """Whether two listings agree on each detail; null where one doesn't tell."""
    same = {d: F.abs(F.col(f"{a}.{d}") - F.col(f"{b}.{d}")) <= slack for d, slack in DETAILS.items()}
    return same | {"text": F.col(f"{a}.text") == F.col(f"{b}.text")}


def relistings(listings: DataFrame) -> DataFrame:
    """Each listing of a flat that was offered before, with the flat's history since its first listing."""
    pairs = candidate_pairs(listings, "ad_id", BLOCKS)
    rows = lambda name: F.struct(*listings.columns).alias(name)
    details = agreements("x", "y")
    compared = (pairs.join(listings.select(F.col("ad_id").alias("a"), rows("x")), "a")
                .join(listings.select(F.col("ad_id").alias("b"), rows("y")), "b")
                .select("x", "y", *[column.alias(f"same_{name}") for name, column in details.items()]))
    flags = [f"same_{name}" for name in details]
    count = lambda hits: sum((hit.cast("int") for hit in hits), F.lit(0))
    agreeing, known = count(F.coalesce(f, F.lit(False)) for f in flags), count(F.col(f).isNotNull() for f in flags)
    same = match_chances(compared, flags).where(
        (F.col("chance") >= CHANCE) & (agreeing >= AGREEING) & (agreeing >= AGREEING_SHARE * known))
    # The listing published first is the earlier one; those of one day are ordered by id.
    earlier = F.struct("x.published", "x.ad_id") < F.struct("y.published", "y.ad_id")
    same = same.select(F.when(earlier, F.col("x")).otherwise(F.col("y")).alias("old"),
                       F.when(earlier, F.col("y")).otherwise(F.col("x")).alias("new"), "chance")
    gap = F.date_diff("new.published", "old.ended")
    links = same.where(gap.between(-OVERLAP_DAYS, LONGEST_GAP_DAYS)).groupBy(F.col("new.ad_id").alias("id")).agg(
        F.max_by(F.struct(F.col("old.ad_id").alias("next"), "chance"), F.struct("old.published", "old.ad_id")).alias("before"))
    chains = follow_links(links.select("id", "before.next"))
    new = listings.select(F.col("ad_id").alias("id"), "published", "ended", "last_price")
    first = listings.select(F.col("ad_id").alias("last"), F.col("published").alias("first_published"), "first_price")
    return (chains.join(links.select("id", "before.chance"), "id").join(new, "id").join(first, "last").select(
        F.col("id").alias("ad_id"), F.col("next").alias("previous_ad_id"), F.col("last").alias("first_ad_id"),
        (F.col("steps") + 1).alias("listing_number"), "chance", "first_published", "published",
        F.date_diff("ended", "first_published").alias("days_since_first"), "first_price", "last_price",
        (F.try_divide("last_price", "first_price") - 1).alias("price_change")))


def relisted_flats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Listings of flats that had been offered under another id before, so that time on market
    and price cuts count from the flat's first listing."""
    listings = listing_details(load(spark, raw_dir, "flat_ads"), load(spark, raw_dir, "localities"))
    return relistings(listings)
