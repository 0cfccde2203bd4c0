"""Residential sale listings: segments, seasonality and price structure.

The raw table holds one row per listing per export, plus exact repeats. Every
analysis first reduces it to the current snapshot of each listing (its newest
export) and attaches the listing's zone from the locality table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys, ratio
from marketscope.functions.text import norm_place
from marketscope.operators.calendar import month_spine
from marketscope.operators.quantiles import group_quantiles, median_of, medians_of
from marketscope.operators.ranking import mean_of_present, percent_rank_small
from marketscope.operators.snapshots import first_per_key, latest_per_key
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version
from marketscope.session import work_dir

SEGMENT = ["zone", "rooms"]
# Whole years used for seasonality; partial years at the ends of the archive
# would look like seasonal swings.
SEASON_YEARS = (2015, 2018)
# Time-to-close bands: label and inclusive upper edge in days.
CLOSE_BANDS = (("1-30", 30), ("31-90", 90), ("91-180", 180))
CURVE_DAYS = (30, 90, 180)
MIN_SEGMENT_LISTINGS = 50
MIN_LOCALITY_LISTINGS = 20
# Distance-to-airport bands: label and exclusive upper edge in metres.
AIRPORT_BANDS = (("under 10 km", 10_000), ("10-20 km", 20_000), ("20-30 km", 30_000))


# ---------------------------------------------------------------- building blocks

def current_listings(flat_ads: DataFrame, localities: DataFrame,
                     columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Current snapshot per ad_id (greatest exported_at) with its zone.

    Adds ``zone`` (null for a null or unknown locality), ``ppm`` (price per m²),
    ``closed`` and ``close_date``. Only ``columns`` plus those needed for the
    derived fields are read.
    """
    need = {"locality_id", "last_price", "total_area", "days_exposition",
            "first_day_exposition", *columns}
    cols = [c for c in flat_ads.columns if c in need]
    cur = latest_per_key(flat_ads, "ad_id", "exported_at", cols)
    zones = localities.select("locality_id", "zone")
    return (cur.join(zones, "locality_id", "left")
            .withColumn("ppm", ratio("last_price", "total_area"))
            .withColumn("closed", F.col("days_exposition").isNotNull())
            .withColumn("close_date", F.when(
                F.col("closed"), F.date_add("first_day_exposition",
                                            F.floor("days_exposition").cast("int")))))


def segment_measures(listings: DataFrame, by: list[str]) -> DataFrame:
    """Listing count, median price per m², median days on market of closed
    listings and share closed per group of ``by``."""
    counts = listings.groupBy(*by).agg(F.count(F.lit(1)).alias("listings"),
                                       F.count_if("closed").alias("_closed"))
    out = join_on_keys(counts, medians_of(listings, by, {"median_ppm": "ppm",
                                                         "median_days": "days_exposition"}), by)
    return out.select(*by, "listings", "median_ppm", "median_days",
                      ratio("_closed", "listings").alias("share_closed"))


def rank_attractiveness(segments: DataFrame, min_listings: int) -> DataFrame:
    """Percent-rank score of segments by volume, share closed and speed of sale."""
    s = segments.where(F.col("listings") >= min_listings)
    s = percent_rank_small(s, "listings", "s_volume")
    s = percent_rank_small(s, "share_closed", "s_closed")
    s = percent_rank_small(s, "median_days", "s_speed", ascending=False)
    s = s.withColumn("score", mean_of_present(["s_volume", "s_closed", "s_speed"]))
    order = [F.col("score").desc_nulls_last(), F.col("zone").asc_nulls_last(),
             F.col("rooms").asc_nulls_last()]
    return s.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def canonical_localities(localities: DataFrame) -> DataFrame:
    """Map each locality id to the smallest id sharing its normalised name."""
    named = localities.select("locality_id", "locality_name", "zone",
                              norm_place(F.col("locality_name")).alias("norm_name"))
    groups = named.groupBy("norm_name").agg(
        F.min(F.struct("locality_id", "locality_name", "zone")).alias("_c"),
        F.count(F.lit(1)).alias("variants"))
    return named.join(groups, "norm_name").select(
        "locality_id", "norm_name", F.col("_c.locality_id").alias("canonical_id"),
        F.col("_c.locality_name").alias("canonical_name"),
        F.col("_c.zone").alias("canonical_zone"), "variants")


def _in_years(col: str) -> F.Column:
    return F.year(col).between(*SEASON_YEARS)


def monthly_activity(listings: DataFrame, date_col: str, count_name: str) -> DataFrame:
    """Per zone and calendar month of ``date_col`` (whole seasonal years only):
    count, median price per m² and seasonal index; all 12 months present."""
    events = listings.where(_in_years(date_col)).withColumn(
        "cal_month", F.month(date_col))
    counts = events.groupBy("zone", "cal_month").agg(F.count(F.lit(1)).alias(count_name))
    spine = month_spine(listings.select("zone"))
    out = join_on_keys(spine, counts, ["zone", "cal_month"])
    out = join_on_keys(out, median_of(events, ["zone", "cal_month"], "ppm", "median_ppm"),
                       ["zone", "cal_month"])
    total = F.sum(F.coalesce(F.col(count_name), F.lit(0))).over(Window.partitionBy("zone"))
    return out.select("zone", "cal_month",
                      F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
                      "median_ppm",
                      ratio(F.coalesce(F.col(count_name), F.lit(0)), total / 12)
                      .alias("seasonal_index"))


def _listings(spark: SparkSession, raw_dir: str, columns=()) -> DataFrame:
    return current_listings(load(spark, raw_dir, "flat_ads"),
                            load(spark, raw_dir, "localities"), columns)


def closing_curve(listings: DataFrame, by: list[str]) -> DataFrame:
    """Share of listings still open after 30, 90 and 180 days and the median
    time to close (Kaplan-Meier): an open listing counts until its last export."""
    days = F.coalesce(F.floor("days_exposition").cast("int"), F.date_diff(F.to_date("exported_at"), "first_day_exposition"))
    times = (listings.withColumn("days", F.greatest(days, F.lit(0))).groupBy(*by, "days")
             .agg(F.count("*").alias("n"), F.count_if("closed").alias("ended")))
    later = Window.partitionBy(*by).orderBy(F.desc("days"))
    times = times.withColumn("left", 1 - F.col("ended") / F.sum("n").over(later))
    times = times.withColumn("open", F.product("left").over(Window.partitionBy(*by).orderBy("days")))
    return times.groupBy(*by).agg(
        F.sum("n").alias("listings"), F.sum("ended").alias("closed"),
        *[F.coalesce(F.min(F.when(F.col("days") <= d, F.col("open"))), F.lit(1.0)).alias(f"open_{d}") for d in CURVE_DAYS],
        F.min(F.when(F.col("open") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"))


# ---------------------------------------------------------------- jobs

def listing_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per housing segment (zone, rooms): listings, median price per m²,
    median days on market of closed listings and share closed."""
    return segment_measures(_listings(spark, raw_dir, ["rooms"]), SEGMENT)


def rank_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank segments with enough listings by volume, share closed and speed."""
    ranked = rank_attractiveness(listing_segments(spark, raw_dir), MIN_SEGMENT_LISTINGS)
    return ranked.select("zone", "rooms", "listings", "s_volume", "s_closed", "s_speed",
                         "score", F.col("position").cast("int"))


def time_on_market_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per zone, how listings split by time to close, with median area and
    price per m² of each band."""
    cur = _listings(spark, raw_dir)
    band = F.when(F.col("days_exposition").isNull(), F.lit("open"))
    for label, edge in CLOSE_BANDS:
        band = band.when(F.col("days_exposition") <= edge, F.lit(label))
    cur = cur.withColumn("band", band.otherwise(F.lit("181+")))
    by = ["zone", "band"]
    counts = cur.groupBy(*by).agg(F.count(F.lit(1)).alias("listings"))
    out = join_on_keys(counts, medians_of(cur, by, {"median_area": "total_area",
                                                    "median_ppm": "ppm"}), by)
    zone_total = F.sum("listings").over(Window.partitionBy("zone"))
    return out.select("zone", "band", "listings", ratio(F.col("listings"), zone_total)
                      .alias("share"), "median_area", "median_ppm")


def locality_canonical(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every locality id with its canonical locality after merging spellings."""
    return canonical_localities(load(spark, raw_dir, "localities")).select(
        "locality_id", "norm_name", "canonical_id", "canonical_name", "variants")


def compare_localities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per canonical locality with enough listings: measures and their ratio
    to the same measures over the locality's whole zone."""
    flat_ads = load(spark, raw_dir, "flat_ads")
    canon = canonical_localities(load(spark, raw_dir, "localities"))
    cur = latest_per_key(flat_ads, "ad_id", "exported_at",
                         ["locality_id", "last_price", "total_area", "days_exposition"])
    cur = (cur.join(canon.select("locality_id", "canonical_id", "canonical_name",
                                 F.col("canonical_zone").alias("zone")), "locality_id")
           .withColumn("ppm", ratio("last_price", "total_area"))
           .withColumn("closed", F.col("days_exposition").isNotNull()))
    local = segment_measures(cur, ["canonical_id", "canonical_name", "zone"]).where(
        F.col("listings") >= MIN_LOCALITY_LISTINGS)
    zone = segment_measures(cur, ["zone"]).select(
        "zone", *[F.col(c).alias(f"_z_{c}") for c in ("median_ppm", "median_days",
                                                       "share_closed")])
    out = join_on_keys(local, zone, ["zone"])
    return out.select(
        F.col("canonical_id").cast("int"), "canonical_name", "zone", "listings",
        "median_ppm", "median_days", "share_closed",
        ratio("median_ppm", "_z_median_ppm").alias("ppm_ratio"),
        ratio("median_days", "_z_median_days").alias("days_ratio"),
        ratio("share_closed", "_z_share_closed").alias("closed_ratio"))


def seller_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publications per zone and calendar month over whole years, with median
    price per m² and seasonal index."""
    return monthly_activity(_listings(spark, raw_dir), "first_day_exposition", "publications")


def buyer_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closings (a sale proxy) per zone and calendar month of closing over
    whole years, with median price per m² and seasonal index."""
    return monthly_activity(_listings(spark, raw_dir), "close_date", "closings")


def peak_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller and buyer rank of each month per zone, top-3 flags and closings
    per publication."""
    return peaks(_listings(spark, raw_dir))


def peaks(cur: DataFrame) -> DataFrame:
    """Peak-month table from current listings (see ``peak_periods``)."""
    sell = monthly_activity(cur, "first_day_exposition", "publications")
    buy = monthly_activity(cur, "close_date", "closings").select("zone", "cal_month", "closings")
    both = join_on_keys(sell.select("zone", "cal_month", "publications"), buy,
                        ["zone", "cal_month"])
    by_zone = Window.partitionBy("zone")
    seller_rank = F.rank().over(by_zone.orderBy(F.col("publications").desc()))
    buyer_rank = F.rank().over(by_zone.orderBy(F.col("closings").desc()))
    return (both.withColumn("seller_rank", seller_rank.cast("int"))
            .withColumn("buyer_rank", buyer_rank.cast("int"))
            .select("zone", "cal_month", "publications", "closings", "seller_rank",
                    "buyer_rank", (F.col("seller_rank") <= 3).alias("seller_peak"),
                    (F.col("buyer_rank") <= 3).alias("buyer_peak"),
                    ratio("closings", "publications").alias("closings_per_publication")))


MART_DIMS = ("zone", "rooms", "pub_year")


def grouping_sets(rows: DataFrame) -> DataFrame:
    """Every row once per subset of MART_DIMS, as ``cube`` does, tagged with a
    bit mask ``level``: 4 when zone is rolled up, 2 rooms, 1 pub_year."""
    sets = []
    for level in range(8):
        sets.append(F.struct(
            F.lit(level).alias("level"),
            *[(F.lit(None).cast(rows.schema[d].dataType) if level & (4 >> i)
               else F.col(d)).alias(d) for i, d in enumerate(MART_DIMS)]))
    rest = [c for c in rows.columns if c not in MART_DIMS]
    return rows.select(F.inline(F.array(*sets)), *rest)


def cube_measures(listings: DataFrame) -> DataFrame:
    """Segment measures for every subset of the dashboard filters.

    Counts are rolled up from the finest segments. Medians cannot be, so each
    price is expanded into its grouping sets and goes to the skew-safe quantile
    operator, since the fully rolled-up set holds every row.
    """
    by = ["level", *MART_DIMS]
    finest = listings.groupBy(*MART_DIMS).agg(F.count(F.lit(1)).alias("listings"), F.count_if("closed").alias("_closed"))
    counts = grouping_sets(finest).groupBy(*by).agg(F.sum("listings").alias("listings"), F.sum("_closed").alias("_closed"))
    prices = grouping_sets(listings.select(*MART_DIMS, "ppm"))
    out = join_on_keys(counts, median_of(prices, by, "ppm", "median_ppm"), by)
    return out.select(F.col("level").cast("int"), *MART_DIMS, "listings", "median_ppm",
                      ratio("_closed", "listings").alias("share_closed"))


def market_mart_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard cube as a lazy DataFrame (not stored)."""
    cur = _listings(spark, raw_dir, ["rooms"]).withColumn(
        "pub_year", F.year("first_day_exposition"))
    return cube_measures(cur)


def store_market_mart(mart: DataFrame, out_dir: str) -> str:
    """Store the cube partitioned by level, so a dashboard reading one level
    prunes the others."""
    return write_version(mart, out_dir, partition_by=["level"])


def market_mart(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the dashboard cube, store it partitioned by level and return the
    stored rows."""
    out_dir = out_dir or work_dir(spark, "market_mart", raw_dir)
    path = store_market_mart(market_mart_table(spark, raw_dir), out_dir)
    return read_path(spark, path).select(
        F.col("level").cast("int"), *MART_DIMS, "listings", "median_ppm", "share_closed")


def listing_price_revisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per zone: listings whose price was exported more than once, the share
    lowered between first and last export, and the median relative change."""
    flat_ads = load(spark, raw_dir, "flat_ads")
    cols = ["last_price", "locality_id"]
    first = first_per_key(flat_ads, "ad_id", "exported_at", cols)
    last = latest_per_key(flat_ads, "ad_id", "exported_at", cols)
    pairs = (first.select("ad_id", F.col("exported_at").alias("_t0"),
                          F.col("last_price").alias("_p0"))
             .join(last.select("ad_id", F.col("exported_at").alias("_t1"),
                               F.col("last_price").alias("_p1"), "locality_id"), "ad_id")
             .where(F.col("_t1") > F.col("_t0")))
    zones = load(spark, raw_dir, "localities").select("locality_id", "zone")
    pairs = (pairs.join(zones, "locality_id", "left")
             .withColumn("_change", ratio("_p1", "_p0") - 1))
    counts = pairs.groupBy("zone").agg(
        F.count(F.lit(1)).alias("revised"),
        ratio(F.count_if(F.col("_p1") < F.col("_p0")), F.count(F.lit(1))).alias("share_lowered"))
    return join_on_keys(counts, median_of(pairs, ["zone"], "_change", "median_change"),
                        ["zone"]).select("zone", "revised", "share_lowered", "median_change")


def floor_position_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per zone: price per m² and speed of sale of first-floor, top-floor and
    other flats."""
    cur = _listings(spark, raw_dir, ["floor", "floors_total"]).where(
        F.col("floors_total").isNotNull() & (F.col("floor") <= F.col("floors_total")))
    cur = cur.withColumn("floor_type", F.when(F.col("floor") == 1, F.lit("first"))
                         .when(F.col("floor") == F.col("floors_total"), F.lit("last"))
                         .otherwise(F.lit("other")))
    m = segment_measures(cur, ["zone", "floor_type"])
    return m.select("zone", "floor_type", "listings", "median_ppm", "share_closed",
                    "median_days")


def center_distance_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """In the metropolis, price per m² by whole kilometre from the centre."""
    cur = _listings(spark, raw_dir, ["city_centers_nearest"]).where(
        (F.col("zone") == "metropolis") & F.col("city_centers_nearest").isNotNull())
    cur = cur.withColumn("km", F.floor(F.col("city_centers_nearest") / 1000).cast("int"))
    counts = cur.groupBy("km").agg(F.count(F.lit(1)).alias("listings"),
                                   F.avg("ppm").alias("mean_ppm"))
    out = join_on_keys(counts, medians_of(cur, ["km"], {"median_ppm": "ppm",
                                                        "median_area": "total_area"}), ["km"])
    return out.select("km", "listings", "median_ppm", "mean_ppm", "median_area")


def weekday_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per zone and weekday of publication (1 = Monday): listings, median
    price per m², share closed and median days on market, with the median
    price's ratio to the zone's, to see whether the day an ad goes up matters."""
    cur = _listings(spark, raw_dir).withColumn(
        "weekday", (F.weekday("first_day_exposition") + 1).cast("int"))
    m = segment_measures(cur, ["zone", "weekday"])
    m = join_on_keys(m, median_of(cur, ["zone"], "ppm", "_zone_ppm"), ["zone"])
    return m.select("zone", "weekday", "listings", "median_ppm",
                    ratio("median_ppm", "_zone_ppm").alias("ratio_to_zone"),
                    "share_closed", "median_days")


def amenity_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per zone, listing feature and feature level: listings, median price per
    m² and its ratio to the zone's median, to show which features go with
    higher prices (balconies, parks within 3 km, airport distance, apartment
    status and layout)."""
    cur = _listings(spark, raw_dir, ["balcony", "parks_around3000", "airports_nearest",
                                     "is_apartment", "studio", "open_plan"])
    return feature_prices(cur)


def feature_levels() -> list[tuple[str, F.Column]]:
    """(feature, level expression) pairs; an unknown value is its own level."""
    def known(col: str, level: F.Column) -> F.Column:
        return F.when(F.col(col).isNull(), F.lit("unknown")).otherwise(level)

    airport = None
    for label, upper in AIRPORT_BANDS:
        nearer = F.col("airports_nearest") < upper
        airport = (F.when(nearer, F.lit(label)) if airport is None
                   else airport.when(nearer, F.lit(label)))
    return [
        ("balcony", known("balcony", F.when(F.col("balcony") == 0, F.lit("none"))
                          .when(F.col("balcony") == 1, F.lit("one"))
                          .otherwise(F.lit("two or more")))),
        ("parks_within_3km", known("parks_around3000", F.when(
            F.col("parks_around3000") == 0, F.lit("none")).otherwise(F.lit("one or more")))),
        ("airport_distance", known("airports_nearest",
                                   airport.otherwise(F.lit(f"{AIRPORT_BANDS[-1][1] // 1000}+ km")))),
        ("apartment_status", known("is_apartment", F.when(
            F.col("is_apartment"), F.lit("apartment")).otherwise(F.lit("flat")))),
        ("layout", F.when(F.col("studio"), F.lit("studio"))
         .when(F.col("open_plan"), F.lit("open plan")).otherwise(F.lit("standard"))),
    ]


def feature_prices(cur: DataFrame) -> DataFrame:
    """Feature price table from current listings (see ``amenity_prices``).

    Each listing is unpivoted to one row per feature, so all features share
    one count and one exact-median pass over (zone, feature, level).
    """
    keys = ["zone", "feature", "level"]
    long = cur.select("zone", "ppm", F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), level.alias("level"))
        for name, level in feature_levels()])))
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    out = join_on_keys(counts, median_of(long, keys, "ppm", "median_ppm"), keys)
    out = join_on_keys(out, median_of(cur, ["zone"], "ppm", "_zone_ppm"), ["zone"])
    return out.select(*keys, "listings", "median_ppm",
                      ratio("median_ppm", "_zone_ppm").alias("ratio_to_zone"))


def approx_price_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate deciles of price per m² per zone, from a mergeable sketch."""
    cur = _listings(spark, raw_dir)
    deciles = [d / 10 for d in range(1, 10)]
    agg = cur.groupBy("zone").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("ppm", deciles, 10_000).alias("_q"))
    return agg.select("zone", F.posexplode("_q").alias("_d", "decile_value"), "listings") \
        .select("zone", (F.col("_d") + 1).cast("int").alias("decile"),
                F.col("decile_value").cast("double"), "listings")


def quality_rules(listings: DataFrame) -> dict[str, F.Column]:
    """Plausibility rules; each applies only where its inputs are known."""
    return {
        "floor_above_top": F.col("floor") > F.col("floors_total"),
        "ceiling_out_of_range": ~F.col("ceiling_height").between(2, 6),
        "areas_exceed_total": (F.col("living_area") + F.col("kitchen_area"))
        > F.col("total_area"),
        "null_locality": F.col("locality_id").isNull(),
    }


def listing_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count current listings breaking each plausibility rule."""
    cur = latest_per_key(load(spark, raw_dir, "flat_ads"), "ad_id", "exported_at",
                         ["floor", "floors_total", "ceiling_height", "living_area",
                          "kitchen_area", "total_area", "locality_id"])
    rules = quality_rules(cur)
    counts = cur.agg(F.count(F.lit(1)).alias("_all"),
                     *[F.count_if(F.coalesce(rule, F.lit(False))).alias(name)
                       for name, rule in rules.items()])
    stacked = F.stack(F.lit(len(rules)), *[x for name in rules
                                           for x in (F.lit(name), F.col(name))])
    return counts.select(stacked.alias("rule", "listings"), "_all").select(
        "rule", F.col("listings").cast("long"), ratio("listings", "_all").alias("share"))


CURATED_COLUMNS = ("ad_id", "exported_at", "locality_id", "zone", "first_day_exposition",
                   "days_exposition", "closed", "close_date", "last_price", "total_area",
                   "price_per_m2", "rooms", "floor", "floors_total", "ceiling_height", "valid")


def curated_listings(flat_ads: DataFrame, localities: DataFrame) -> DataFrame:
    """Current snapshot per listing with zone, price per m², closing and a
    validity flag; invalid rows are kept and flagged."""
    cur = current_listings(flat_ads, localities,
                           ["rooms", "floor", "floors_total", "ceiling_height",
                            "living_area", "kitchen_area"])
    broken = None
    for rule_name, rule in quality_rules(cur).items():
        if rule_name == "null_locality":
            continue
        hit = F.coalesce(rule, F.lit(False))
        broken = hit if broken is None else broken | hit
    return (cur.withColumn("price_per_m2", F.col("ppm")).withColumn("valid", ~broken)
            .select(*CURATED_COLUMNS))


def store_curated_listings(curated: DataFrame, out_dir: str) -> list[str]:
    """Write valid listings partitioned by publication year and invalid ones
    to a quarantine table, from one materialisation of the input."""
    curated = curated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with_year = curated.withColumn("pub_year", F.year("first_day_exposition"))
        return [write_version(with_year.where("valid").hint("rebalance", "pub_year"),
                              f"{out_dir}/listings", partition_by=["pub_year"]),
                write_version(with_year.where(~F.col("valid")), f"{out_dir}/listings_quarantine",
                              partition_by=["pub_year"])]
    finally:
        curated.unpersist()


def read_curated_listings(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Valid and quarantined listings as stored, in the curated layout."""
    parts = [read_path(spark, path) for path in paths]
    return parts[0].unionByName(parts[1]).select(*CURATED_COLUMNS)


def curate_flat_ads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reduce raw exports to one validated row per listing and store them."""
    out_dir = out_dir or work_dir(spark, "curated_listings", raw_dir)
    paths = store_curated_listings(curated_listings(load(spark, raw_dir, "flat_ads"),
                                                    load(spark, raw_dir, "localities")), out_dir)
    return read_curated_listings(spark, paths)


def segment_price_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per housing segment and publication month: listings, median price per
    m² and its change on the same month a year before (null without one)."""
    cur = _listings(spark, raw_dir, ["rooms"]).withColumn(
        "pub_month", F.trunc("first_day_exposition", "month"))
    by = ["zone", "rooms", "pub_month"]
    counts = cur.groupBy(*by).agg(F.count(F.lit(1)).alias("listings"))
    monthly = join_on_keys(counts, median_of(cur, by, "ppm", "median_ppm"), by)
    year_before = monthly.select(
        "zone", "rooms", F.add_months("pub_month", 12).alias("pub_month"),
        F.col("median_ppm").alias("_prev"))
    out = join_on_keys(monthly, year_before, by)
    return out.select(*by, "listings", "median_ppm",
                      (ratio("median_ppm", "_prev") - 1).alias("yoy_change"))


def time_to_close_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per housing segment: chance that a listing is still open after 30, 90
    and 180 days and its typical time to close."""
    return closing_curve(_listings(spark, raw_dir, ["rooms"]), SEGMENT)
