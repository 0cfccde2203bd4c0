"""Food-service venues in one city: market mix, bills, seating, top venues,
chains and opening opportunities.

The raw venue list publishes the average bill as free text
('Средний счёт:1200–1700 ₽', 'Средний счёт:от 500 ₽', 'Цена чашки капучино:…'),
which is parsed into numbers with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys, ratio, with_totals
from marketscope.functions.text import (average_bill as parse_bill, bill_kind, bill_numbers,
                                        cup_price, nfc, norm_name, norm_place,
                                        trim_spaces)
from marketscope.operators.association import phik_matrix as phik
from marketscope.operators.explore import duplicate_groups
from marketscope.operators.quantiles import group_quantiles, median_of
from marketscope.operators.ranking import (mean_of_present, percent_rank_small, top_k,
                                           top_k_per_group)
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version

TOP_K = 15
TOP_STREETS = 10
MIN_CELL_VENUES = 10
ROUND_THE_CLOCK = "круглосуточно"


def _venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load(spark, raw_dir, "eateries")


def _best_first() -> list:
    return [F.col("rating").desc(), F.col("venue_id").asc()]


# ---------------------------------------------------------------- building blocks

def mix(venues: DataFrame) -> DataFrame:
    """Venue count and share per (district, category), within the district
    and within the city."""
    cells = venues.groupBy("district", "category").agg(F.count(F.lit(1)).alias("venues"))
    city = venues.agg(F.count(F.lit(1)).alias("_city"))
    district_total = F.sum("venues").over(Window.partitionBy("district"))
    return with_totals(cells, city).select(
        "district", "category", "venues",
        ratio(F.col("venues"), district_total).alias("share_of_district"),
        ratio("venues", "_city").alias("share_of_city"))


def bills(venues: DataFrame) -> DataFrame:
    """Per category: venues, known bills, their mean and median, and the
    median's ratio to the city-wide median bill."""
    v = venues.withColumn("bill", parse_bill(F.col("avg_bill")))
    counts = v.groupBy("category").agg(F.count(F.lit(1)).alias("venues"),
                                       F.count("bill").alias("known"),
                                       F.avg("bill").alias("mean_bill"))
    out = join_on_keys(counts, median_of(v, ["category"], "bill", "median_bill"), ["category"])
    out = _attach_city(out, median_of(v, [], "bill", "_city"))
    return out.select("category", "venues", "known", "mean_bill", "median_bill",
                      ratio("median_bill", "_city").alias("ratio_to_city"))


def _attach_city(df: DataFrame, city: DataFrame) -> DataFrame:
    # The city median has at most one row (none without any bill).
    return with_totals(df, city)


def seating(venues: DataFrame) -> DataFrame:
    """Per category: seat totals, mean and quartiles over known seat counts
    (0 counts as unknown) and the share of venues with unknown seating."""
    v = venues.withColumn("_seats", F.when(F.col("seats") > 0, F.col("seats")))
    counts = v.groupBy("category").agg(
        F.count(F.lit(1)).alias("venues"), F.count("_seats").alias("known"),
        F.sum("_seats").cast("long").alias("total_seats"), F.avg("_seats").alias("mean_seats"))
    q = group_quantiles(v, ["category"], "_seats", {"q1": 0.25, "median_seats": 0.5, "q3": 0.75})
    return join_on_keys(counts, q, ["category"]).select(
        "category", "venues", "known", "total_seats", "mean_seats", "q1", "median_seats", "q3",
        (1 - ratio("known", "venues")).alias("share_unknown"))


def best_venues(venues: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best rated venues, rating descending then venue_id."""
    rated = venues.where(F.col("rating").isNotNull()).select(
        "venue_id", trim_spaces(F.col("name")).alias("name"), "category", "district", "rating")
    return top_k(rated, _best_first(), k).select(
        F.col("position").cast("int"), "venue_id", "name", "category", "district", "rating")


def opportunities(venues: DataFrame, min_venues: int = MIN_CELL_VENUES) -> DataFrame:
    """Score district × category cells for a new venue: few competitors,
    a high median bill and weak ratings."""
    v = venues.withColumn("bill", parse_bill(F.col("avg_bill")))
    by = ["district", "category"]
    cells = v.groupBy(*by).agg(F.count(F.lit(1)).alias("venues"),
                               F.avg("rating").alias("mean_rating"))
    cells = join_on_keys(cells, median_of(v, by, "bill", "median_bill"), by)
    cells = cells.where(F.col("venues") >= min_venues)
    cells = percent_rank_small(cells, "venues", "p_few", ascending=False)
    cells = percent_rank_small(cells, "median_bill", "p_bill")
    cells = percent_rank_small(cells, "mean_rating", "p_weak", ascending=False)
    cells = cells.withColumn("score", mean_of_present(["p_few", "p_bill", "p_weak"]))
    order = [F.col("score").desc_nulls_last(), F.col("district").asc(), F.col("category").asc()]
    return cells.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "district", "category", "venues", "median_bill", "mean_rating", "p_few", "p_bill",
        "p_weak", "score", F.col("position").cast("int"))


CLEAN_COLUMNS = ("venue_id", "name_norm", "category", "district", "chain", "rating", "bill_kind",
                 "bill_low", "bill_high", "bill_mid", "seats_clean")


def clean_venues(venues: DataFrame) -> DataFrame:
    """One clean row per venue: normalised name, parsed bill and seats."""
    low, high, _ = bill_numbers(F.col("avg_bill"))
    return venues.select(
        "venue_id", norm_name(F.col("name")).alias("name_norm"), "category", "district",
        "chain", "rating", bill_kind(F.col("avg_bill")).alias("bill_kind"),
        low.alias("bill_low"), high.alias("bill_high"),
        F.when(high.isNull(), low).otherwise((low + high) / 2).alias("bill_mid"),
        F.when(F.col("seats") != 0, F.col("seats")).alias("seats_clean"))


# ---------------------------------------------------------------- jobs

def venue_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Venue count and share by category within each district and overall."""
    return mix(_venues(spark, raw_dir))


def average_bill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: known average bills, mean, median and ratio to the city."""
    return bills(_venues(spark, raw_dir))


def seating_capacity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: total, mean and quartiles of seats and share unknown."""
    return seating(_venues(spark, raw_dir))


def top_venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The city's 15 best venues by rating."""
    return best_venues(_venues(spark, raw_dir))


def top_venues_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 15 best venues by rating within each category."""
    rated = _venues(spark, raw_dir).where(F.col("rating").isNotNull())
    return top_k_per_group(rated, ["category"], _best_first(), TOP_K).select(
        "category", F.col("position").cast("int"), "venue_id", "district", "rating")


def opening_opportunities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ranked district × category cells for opening a new venue."""
    return opportunities(_venues(spark, raw_dir))


def chain_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per district and category: chain share and mean rating of chain and
    independent venues."""
    chain = F.col("chain") == 1
    return _venues(spark, raw_dir).groupBy("district", "category").agg(
        F.count(F.lit(1)).alias("venues"),
        ratio(F.count_if(chain), F.count(F.lit(1))).alias("chain_share"),
        F.avg(F.when(chain, F.col("rating"))).alias("chain_rating"),
        F.avg(F.when(~chain, F.col("rating"))).alias("own_rating"))


def largest_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 15 largest chains by venues, with districts, mean rating and main
    category; names compare without case and spacing."""
    v = _venues(spark, raw_dir).where(F.col("chain") == 1).withColumn(
        "name", norm_name(F.col("name")))
    per_cat = v.groupBy("name", "category").agg(F.count(F.lit(1)).alias("_n"))
    main = per_cat.groupBy("name").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), "category")).alias("_m"))
    groups = v.groupBy("name").agg(F.count(F.lit(1)).alias("venues"),
                                   F.count_distinct("district").alias("districts"),
                                   F.avg("rating").alias("mean_rating"))
    groups = groups.join(main, "name").withColumn("main_category", F.col("_m.category"))
    return top_k(groups, [F.col("venues").desc(), F.col("name").asc()], TOP_K).select(
        F.col("position").cast("int"), "name", "venues", "districts", "mean_rating",
        "main_category")


def street_key(address: F.Column) -> F.Column:
    """Street of an address 'city, street, number[, building]' as a place-name
    key (case, spacing and ё do not matter); null when the address has no
    second part."""
    street = norm_place(F.get(F.split(address, ","), 1))
    return F.when(street != "", street)


def street_groups(venues: DataFrame) -> DataFrame:
    """Venues, chains and ratings per street, district and category; addresses
    without a street are left out. Venues are counted per street as written
    first, so only distinct spellings are normalised."""
    written = venues.groupBy(F.get(F.split("address", ","), 1).alias("written"), "district", "category").agg(
        F.min("address").alias("address"), F.count(F.lit(1)).alias("venues"), F.count_if(F.col("chain") == 1).alias("chains"),
        F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    return written.withColumn("street", street_key(F.col("address"))).where("street is not null")


def top_streets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 10 streets with the most venues, with their districts, chain share,
    mean rating and main category."""
    groups = street_groups(_venues(spark, raw_dir))
    per_cat = groups.groupBy("street", "category").agg(F.sum("venues").alias("_n"))
    main = per_cat.groupBy("street").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), "category")).alias("_m"))
    streets = groups.groupBy("street").agg(
        F.sum("venues").alias("venues"), F.count_distinct("district").alias("districts"),
        ratio(F.sum("chains"), F.sum("venues")).alias("chain_share"),
        ratio(F.sum("stars"), F.sum("rated")).alias("mean_rating"))
    streets = streets.join(main, "street").withColumn("main_category", F.col("_m.category"))
    return top_k(streets, [F.col("venues").desc(), F.col("street").asc()], TOP_STREETS).select(
        F.col("position").cast("int"), "street", "venues", "districts", "chain_share",
        "mean_rating", "main_category")


def single_venue_streets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per district: streets with a venue there, streets with exactly one
    venue in the whole city that lie there, and their share."""
    groups = street_groups(_venues(spark, raw_dir))
    singles = (groups.groupBy("street").agg(F.sum("venues").alias("_n"), F.min("district").alias("district"))
               .where(F.col("_n") == 1).groupBy("district")
               .agg(F.count(F.lit(1)).alias("single_venue_streets")))
    streets = groups.groupBy("district").agg(F.count_distinct("street").alias("streets"))
    out = join_on_keys(streets, singles, ["district"])
    single = F.coalesce(F.col("single_venue_streets"), F.lit(0))
    return out.select("district", "streets", single.alias("single_venue_streets"),
                      ratio(single, "streets").alias("single_share"))


def cappuccino_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per district: median, lowest and highest published cappuccino price."""
    v = _venues(spark, raw_dir).withColumn("cup", cup_price(F.col("avg_bill"))).where(
        F.col("avg_bill").startswith("Цена чашки капучино:"))
    counts = v.groupBy("district").agg(F.count(F.lit(1)).alias("shops"),
                                       F.min("cup").alias("min_cup"),
                                       F.max("cup").alias("max_cup"))
    return join_on_keys(counts, median_of(v, ["district"], "cup", "median_cup"),
                        ["district"]).select("district", "shops", "median_cup", "min_cup",
                                             "max_cup")


def round_the_clock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: share of venues open round the clock and with unknown hours."""
    all_day = F.lower(F.col("hours")).contains(ROUND_THE_CLOCK)
    return _venues(spark, raw_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("venues"),
        ratio(F.count_if(all_day), F.count(F.lit(1))).alias("share_24h"),
        ratio(F.count_if(F.col("hours").isNull()), F.count(F.lit(1))).alias("share_unknown"))


def price_band_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per published price band and category: venues, share of the band,
    median bill and mean rating."""
    v = _venues(spark, raw_dir).withColumn("bill", parse_bill(F.col("avg_bill")))
    by = ["price", "category"]
    counts = v.groupBy(*by).agg(F.count(F.lit(1)).alias("venues"),
                                F.avg("rating").alias("mean_rating"))
    out = join_on_keys(counts, median_of(v, by, "bill", "median_bill"), by)
    band_total = F.sum("venues").over(Window.partitionBy("price"))
    return out.select("price", "category", "venues",
                      ratio(F.col("venues"), band_total).alias("share"),
                      "median_bill", "mean_rating")


def venue_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Venues listed more than once under the same name and address,
    ignoring case and spacing, with the one to keep."""
    key = [norm_name(nfc(F.col("name"))), norm_name(nfc(F.col("address")))]
    return duplicate_groups(_venues(spark, raw_dir), "venue_id", key)


def curate_eateries(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise names, parse bills and seats, and store the clean venue table."""
    out_dir = out_dir or work_dir(spark, "clean_venues", raw_dir)
    path = write_version(clean_venues(_venues(spark, raw_dir)), out_dir)
    return read_path(spark, path).select(*CLEAN_COLUMNS)


PHIK_CATEGORICAL = ["category", "district", "chain", "price"]
PHIK_INTERVAL = ["rating", "seats", "bill"]
PHIK_BINS = 10


def phik_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """phi-K association between venue attributes: category, district, chain
    and price band as categories; rating, known seats and the parsed average
    bill in ten equal-width bins."""
    v = _venues(spark, raw_dir).select(
        *PHIK_CATEGORICAL[:3], "price", "rating",
        F.when(F.col("seats") > 0, F.col("seats")).alias("seats"),
        parse_bill(F.col("avg_bill")).alias("bill"))
    return phik(v, PHIK_CATEGORICAL, PHIK_INTERVAL, PHIK_BINS)
